"""Staging of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

_FIELD_BYTES = 8


@dataclass(frozen=True)
class Staged:
    """A materialised DataFrame with its row count and measured uncompressed size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    def select(self, *columns: Column | str) -> "Staged":
        """Select or rename a subset of the columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="statpanel-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/statpanel/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_stats(frame: DataFrame) -> Staged:
    """Checkpoint a DataFrame and collect its row count and size in the same pass, for planning downstream steps."""
    row_bytes = lit(_FIELD_BYTES * (len(frame.columns) + 1)).cast("long")
    for field in frame.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += coalesce(_content_bytes(field), lit(0))
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    metrics = observation.get
    return Staged(checkpointed, metrics["rows"], metrics["bytes"] or 0)


def materialise_as_parquet(frame: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    Prefer this to ``checkpoint`` in loops, because it also resets the optimiser's size estimate, which
    would otherwise be multiplied by every join, and for large tables that benefit from column pruning.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "spool")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _content_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return array_size(field.name) * _FIELD_BYTES
    return octet_length(col(field.name).cast("string"))
