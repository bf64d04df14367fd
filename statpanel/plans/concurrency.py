"""Helpers that increase parallelism when a single action would leave most cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright, spark_partition_id

from statpanel.model import ROW_ID

# Below this many rows per partition, writing directly is faster than shuffling.
_MIN_REPARTITION_ROWS = 100_000
# Shuffle rows in runs of 2**_RUN_BITS consecutive IDs to preserve repeated values that compress well.
_RUN_BITS = 11


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_write(scan: DataFrame) -> DataFrame:
    """Repartition a scan whose non-empty partitions would use fewer than half of the cores.

    A release is often delivered as one file with a row group or two, and encoding costs several times as much
    as a shuffle. A large table already has enough input splits and is returned unchanged, without being read.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > 2 * cores:
        return scan
    row_counts = [
        n
        for _, n in scan.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    if (
        2 * len(row_counts) >= cores
        or max(row_counts, default=0) < _MIN_REPARTITION_ROWS
    ):
        return scan
    return scan.repartition(cores, shiftright(ROW_ID, _RUN_BITS))
