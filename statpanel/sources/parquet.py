"""Readers and writers for Parquet, the format used for all inputs and stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from statpanel.model import ROW_ID
from statpanel.plans.joins import lookup
from statpanel.plans.numbering import with_row_number
from statpanel.sources import files

CODECS = ("zstd", "snappy", "lz4", "none")

# Spark's lz4 codec splits pages over 255 KiB into multiple blocks, which PyArrow cannot read. These options keep
# pages under that limit, provided no four consecutive strings exceed 190 KiB in total.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size": "65536",
    "parquet.dictionary.page.size": "196608",
    "parquet.page.size.check.estimate": "false",
    "parquet.page.size.row.check.min": "4",
}

# Parquet min/max statistics require a bytewise comparison of every string. These columns are never used in range
# filters, and dictionary filtering still lets readers skip row groups.
_DESCRIPTION_COLUMNS = (
    "section",
    "indicator_name",
    "subsection",
    "object_name",
    "object_level",
    "indicator_unit",
    "comment",
    "source",
)
_REDUCED_STATISTICS_OPTIONS = {
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in _DESCRIPTION_COLUMNS
    },
    "parquet.size.statistics.enabled": "false",
}

# Number of low bits of a derived row ID reserved for the row index. The high bits hold the file number.
_ROW_INDEX_BITS = 36


@dataclass(frozen=True)
class Compression:
    """Parquet compression settings. ``level`` applies to zstd only."""

    codec: str = "zstd"
    level: int = 3

    def __post_init__(self) -> None:
        if self.codec not in CODECS:
            raise ValueError(
                f"Unknown codec {self.codec!r}; choose from {', '.join(CODECS)}"
            )

    def options(self) -> dict[str, str]:
        """Return the writer options for these compression settings."""
        codec_options = {
            "zstd": {"parquet.compression.codec.zstd.level": str(self.level)},
            "lz4": _SMALL_PAGE_OPTIONS,
        }
        return {"compression": self.codec, **codec_options.get(self.codec, {})}


DEFAULT_COMPRESSION = Compression()


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, raising if it does not exist. The schema is inferred unless provided."""
    files.require_exists(spark, path)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read an input release, deriving ``row_id`` from file order if the column is missing."""
    release_df = read_parquet(spark, path)
    return (
        release_df
        if ROW_ID in release_df.columns
        else with_file_order(release_df, ROW_ID)
    )


def with_file_order(scan_df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique ID column to an untransformed file scan, increasing by file path and then row index.

    Spark does not preserve row order, so "the first row" is only well defined if the order is captured at read time.
    """
    indexed_df = scan_df.withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    file_numbers_df = with_row_number(
        indexed_df.select("_file").distinct(), ["_file"], "_number"
    )
    row_id = shiftleft(col("_number").cast("long") - 1, _ROW_INDEX_BITS) + col("_index")
    numbered_df = lookup(indexed_df, file_numbers_df, ["_file"]).select(
        row_id.alias(name), "*"
    )
    return numbered_df.drop("_file", "_index", "_number")


def write_parquet(
    frame: DataFrame, path: str, compression: Compression = DEFAULT_COMPRESSION
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    return _overwrite_and_read(frame, path, compression.options())


def write_observations(
    frame: DataFrame, path: str, compression: Compression = DEFAULT_COMPRESSION
) -> DataFrame:
    """Write a full release like ``write_parquet``, but skip statistics for its long, repetitive string columns."""
    return _overwrite_and_read(
        frame, path, _REDUCED_STATISTICS_OPTIONS | compression.options()
    )


def _overwrite_and_read(
    frame: DataFrame, path: str, options: Mapping[str, str]
) -> DataFrame:
    files.require_replaceable(frame.sparkSession, path)
    frame.write.mode("overwrite").options(**options).parquet(path)
    return read_parquet(frame.sparkSession, path, frame.schema)


def write_partitioned(
    frame: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    *,
    keep_others: bool = False,
    compression: Compression = DEFAULT_COMPRESSION,
) -> None:
    """Write a Parquet table partitioned by ``partition_columns``.

    ``keep_others`` enables dynamic partition overwrite, replacing only the partitions present in ``frame``. Each
    task writes one file per partition value it holds, so repartition by the partition columns first.
    """
    files.require_replaceable(frame.sparkSession, path)
    (
        frame.write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic" if keep_others else "static",
            **compression.options(),
        )
        .partitionBy(*partition_columns)
        .parquet(path)
    )
