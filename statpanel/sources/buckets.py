"""Hash-bucketed tables that support key lookups without a full table scan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from statpanel.plans.sizing import estimate_partition_count
from statpanel.sources.parquet import read_parquet, write_partitioned
from statpanel.sources.versions import VersionedFolder

BUCKET_ROWS = 250_000


def write_bucketed(
    df: DataFrame,
    root: str,
    key: Sequence[str],
    row_count: int,
    rows_per_bucket: int = BUCKET_ROWS,
) -> None:
    """Write ``df`` partitioned by hash bucket of ``key``, unless the table already exists.

    ``row_count`` may be an estimate. Each bucket is written by one task, so no single key
    should have more than ``rows_per_bucket`` rows.
    """
    versions = VersionedFolder(df.sparkSession, root)
    if versions.latest() is None:
        num_buckets = max(math.ceil(row_count / rows_per_bucket), 1)
        folder = versions.new_folder()
        bucketed_df = df.withColumn("bucket", _bucket(key, num_buckets))
        repartitioned_df = bucketed_df.repartitionById(
            estimate_partition_count(df.sparkSession, row_count),
            col("bucket").cast("int"),
        )
        write_partitioned(repartitioned_df, versions.path(folder), ["bucket"])
        versions.commit(
            None,
            folder=folder,
            key=list(key),
            buckets=num_buckets,
            schema=bucketed_df.schema.jsonValue(),
        )


class BucketedTable:
    """Reader for a table written by ``write_bucketed``. Files are listed once, when the table is opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        versions = VersionedFolder(spark, root)
        metadata = versions.current().notes
        self._bucket = _bucket(metadata["key"], metadata["buckets"])
        self._rows = read_parquet(
            spark,
            versions.path(metadata["folder"]),
            StructType.fromJson(metadata["schema"]),
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to, pruning the other partitions."""
        bucket_ids = [
            str(bucket_id)
            for (bucket_id,) in keys_df.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(f"bucket IN ({', '.join(bucket_ids) or 'NULL'})").drop(
            "bucket"
        )


def _bucket(key: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key), lit(num_buckets))
