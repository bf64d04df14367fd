"""Three strategies for loading new releases into a stored table: archive, upsert and partition overwrite by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from statpanel.model import ANY_RELEASE_SCHEMA, LABELLED_SCHEMA, ROW_ID
from statpanel.operators.labels import conform_to_schema, add_value_status
from statpanel.operators.releases import merge_values, deduplicate_cells
from statpanel.plans.concurrency import repartition_for_write
from statpanel.plans.joins import joining_in_groups
from statpanel.sources.layout import validate_release_name
from statpanel.sources.parquet import read_parquet, write_parquet, write_partitioned
from statpanel.sources.versions import VersionedFolder

_RELEASE = StructField("release", StringType())
_ROW_ID = StructField(ROW_ID, LongType())

_ARCHIVED_SCHEMA = StructType([_ROW_ID, *ANY_RELEASE_SCHEMA])
_YEARLY_SCHEMA = StructType([_RELEASE, _ROW_ID, *LABELLED_SCHEMA])


def archive_release(raw_df: DataFrame, release: str, archive_path: str) -> None:
    """Label a release and write it to its own archive partition, overwriting any release with the same name.

    Columns are matched by name, and missing columns are filled with null.
    """
    partition_path = f"{archive_path}/release={validate_release_name(release)}"
    write_parquet(
        repartition_for_write(
            conform_to_schema(add_value_status(raw_df), _ARCHIVED_SCHEMA)
        ),
        partition_path,
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all archived releases. Filters on ``release`` benefit from partition pruning."""
    schema = StructType([_RELEASE, *_ARCHIVED_SCHEMA])
    return read_parquet(spark, archive_path, schema).select(*schema.names)


def merge_release(raw_df: DataFrame, table_path: str) -> None:
    """Upsert a release into a table with one row per cell, creating the table if it does not exist.

    A missing value never overwrites a non-missing one. The result is written to a new version directory and then
    committed, so an interrupted merge leaves the previous version readable and can be retried.
    """
    spark = raw_df.sparkSession
    versions = VersionedFolder(spark, table_path)
    base_version = versions.latest()
    incoming_df = deduplicate_cells(raw_df)
    stored_df = (
        read_parquet(spark, versions.path(base_version.notes["folder"]))
        if base_version
        else incoming_df.limit(0)
    )
    version_dir = versions.new_folder()
    # Stored rows are co-partitioned with the incoming rows. Each side has one row per series and year.
    with joining_in_groups(spark):
        write_parquet(merge_values(stored_df, incoming_df), versions.path(version_dir))
    versions.commit(base_version, folder=version_dir)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the merged table. The ``action`` column records how the last merge affected each row."""
    versions = VersionedFolder(spark, table_path)
    return read_parquet(spark, versions.path(versions.current().notes["folder"]))


def write_by_year(raw_df: DataFrame, release: str, table_path: str) -> None:
    """Label a release and write it partitioned by year, overwriting the whole table."""
    write_partitioned(_repartition_by_year(raw_df, release), table_path, ["year"])


def refresh_years(raw_df: DataFrame, release: str, table_path: str, since: int) -> None:
    """Overwrite the year partitions present in the release from ``since`` onwards, leaving the others unchanged."""
    recent_df = _repartition_by_year(raw_df.filter(col("year") >= since), release)
    write_partitioned(recent_df, table_path, ["year"], keep_others=True)


def read_by_year(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the year-partitioned table, including each row's source ``release``."""
    return read_parquet(spark, table_path, _YEARLY_SCHEMA).select(*_YEARLY_SCHEMA.names)


def _repartition_by_year(raw_df: DataFrame, release: str) -> DataFrame:
    """Label and range-partition the rows evenly, so each task handles few years and a large year spans many tasks."""
    labelled_df = conform_to_schema(
        add_value_status(raw_df).withColumn("release", lit(release)), _YEARLY_SCHEMA
    )
    return labelled_df.repartitionByRange("year", ROW_ID)
