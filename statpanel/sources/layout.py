"""Directory layout and table discovery for a processed release."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from statpanel.model import ROW_ID
from statpanel.plans.joins import union_all
from statpanel.sources import files, stamps
from statpanel.sources.csv import read_csv
from statpanel.sources.parquet import read_parquet

log = logging.getLogger(__name__)

FULL = "full"

_SUFFIXES = {"parquet": ".parquet", "csv": ".csv", "csv_gz": ".csv.gz"}
_SAMPLE_PREFIX = "sample_"
_SAMPLE_FILE_PATTERN = re.compile(rf"({_SAMPLE_PREFIX}.+)\.parquet")


@dataclass(frozen=True)
class Layout:
    """Output directories: one for the full table and its dimensions, one for the samples."""

    processed_dir: str
    samples_dir: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        """Return the default layout under ``root``."""
        return cls(f"{root}/processed", f"{root}/samples")

    def path(self, table_name: str, file_format: str = "parquet") -> str:
        """Return a table's directory for the given format: ``parquet``, ``csv`` or ``csv_gz``."""
        base_dir = (
            self.samples_dir
            if table_name.startswith(_SAMPLE_PREFIX)
            else self.processed_dir
        )
        return f"{base_dir}/{table_name}{_SUFFIXES[file_format]}"

    def stored_paths(self, spark: SparkSession) -> set[str]:
        """Return the directories of all existing tables, in any format."""
        return {
            f"{base_dir}/{name}"
            for base_dir in (self.processed_dir, self.samples_dir)
            for name in files.list_names(spark, base_dir)
            if name.endswith(tuple(_SUFFIXES.values()))
        }

    def is_current(self, spark: SparkSession, table_name: str) -> bool:
        """Return whether a table exists and matches the fingerprint of the last processed input, if recorded."""
        path = self.path(table_name)
        if not files.exists(spark, path):
            return False
        return stamps.read_input_fingerprint(spark, path.rpartition("/")[0]) in (
            None,
            stamps.read_input_fingerprint(spark, path),
        )

    def read(
        self, spark: SparkSession, table_name: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a stored table, raising if it does not exist. CSV columns are read as strings."""
        reader = read_parquet if file_format == "parquet" else read_csv
        return reader(spark, self.path(table_name, file_format))


@dataclass(frozen=True)
class LoadedObservations:
    """Labelled observations and the name of their source table."""

    frame: DataFrame
    name: str

    @property
    def is_sample(self) -> bool:
        """Whether results from these rows may be incomplete."""
        return self.name != FULL


def sample_name(size: int) -> str:
    """Return the table name for a sample of the given size."""
    return f"{_SAMPLE_PREFIX}{size}"


def preview_name(size: int) -> str:
    """Return the preview table name for a sample of the given size."""
    return f"{sample_name(size)}_preview"


def validate_release_name(release: str) -> str:
    """Return the release name, or raise ``ValueError`` if it is not a safe path component."""
    if not re.fullmatch(r"\w[\w.-]*", release):
        raise ValueError(
            f"A release name holds only letters, digits, '_', '.' and '-', not {release!r}"
        )
    return release


def list_stored_samples(spark: SparkSession, layout: Layout) -> list[str]:
    """Return stored sample names sorted by code point, so ``sample_1000`` comes before ``sample_500``."""
    matches = (
        _SAMPLE_FILE_PATTERN.fullmatch(name)
        for name in files.list_names(spark, layout.samples_dir)
    )
    return sorted(match[1] for match in matches if match)


def find_first_current_sample(spark: SparkSession, layout: Layout) -> str | None:
    """Return the first sample from ``list_stored_samples`` that is not stale, or ``None``."""
    return next(
        (
            name
            for name in list_stored_samples(spark, layout)
            if layout.is_current(spark, name)
        ),
        None,
    )


def load_observations(spark: SparkSession, layout: Layout) -> LoadedObservations:
    """Load the full table, falling back to a sample if it is missing. An unreadable table raises an error."""
    name = (
        FULL
        if files.exists(spark, layout.path(FULL))
        else find_first_current_sample(spark, layout)
    )
    if name is None:
        raise FileNotFoundError(
            f"Neither {layout.path(FULL)} nor a sample in {layout.samples_dir} exists"
        )
    observations = LoadedObservations(layout.read(spark, name), name)
    if observations.is_sample:
        log.warning(
            "The full table is absent; results come from %s and may be incomplete", name
        )
    return observations


def shape(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count`` and ``column_count`` (excluding ``row_id``)."""
    column_count = sum(name != ROW_ID for name in df.columns)
    return df.agg(
        count("*").alias("row_count"), lit(column_count).alias("column_count")
    )


def build_inventory(spark: SparkSession, layout: Layout) -> DataFrame:
    """Report which of the five published tables exist, with their ``name``, row and column counts, and size in MiB.

    Stale tables from a previous input are reported as missing.
    """
    tables = {
        "Full dataset": FULL,
        "Catalogue": "catalogue",
        "Objects": "objects",
        "Sections": "sections",
        "Sample": find_first_current_sample(spark, layout),
    }
    column_types = {
        "name": "string",
        "row_count": "long",
        "column_count": "int",
        "size_mib": "double",
    }
    null_columns = [
        lit(None).cast(data_type).alias(column)
        for column, data_type in column_types.items()
    ]
    inventory_dfs = [
        spark.range(1).select(explode(lit(list(tables))).alias("label"), *null_columns)
    ]
    for label, name in tables.items():
        if name is not None and layout.is_current(spark, name):
            size_df = files.list_data_files(spark, layout.path(name)).agg(
                (F.sum("length") / 2**20).alias("size_mib")
            )
            stats_df = union_all([shape(layout.read(spark, name)), size_df])
            inventory_dfs.append(
                stats_df.withColumns({"label": lit(label), "name": lit(name)})
            )
    is_present = (count("row_count") > 0).alias("present")
    return (
        union_all(inventory_dfs)
        .groupBy("label")
        .agg(is_present, *(F.max(name).alias(name) for name in column_types))
    )
