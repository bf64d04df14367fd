"""Shuffle partition sizing by row count, so larger tables get more partitions rather than larger ones.

Spark sizes partitions by compressed bytes. Observations compress so well that one task would sort millions of rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

TASK_ROWS = 250_000

# Above this many shuffle partitions, Spark buffers a task's whole output before writing it. Partitions may grow to
# ``_STRETCH`` times ``TASK_ROWS`` to stay within this limit.
_UNBUFFERED_TASKS = 200
_STRETCH = 8

# Group keys are hashed into this many buckets for counting, which bounds the size of the collected counts.
_SLOTS = 1024
# A bucket is hot when its row count exceeds both ``TASK_ROWS`` and this multiple of the mean.
_CROWD_FACTOR = 4


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the number of partitions for the given row count, with at least one per core."""
    target = math.ceil(rows / TASK_ROWS)
    return max(
        spark.sparkContext.defaultParallelism,
        min(target, _UNBUFFERED_TASKS),
        math.ceil(target / _STRETCH),
    )


def repartition_by_size(frame: DataFrame, rows: int, by: Sequence[str]) -> DataFrame:
    """Repartition on ``by`` with a partition count based on ``rows``, unless the data fits in a single task."""
    return (
        frame
        if rows <= TASK_ROWS
        else frame.repartition(estimate_partition_count(frame.sparkSession, rows), *by)
    )


def aggregate_by_partition(
    frame: DataFrame,
    within: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    headroom: float = 0,
) -> DataFrame:
    """Repartition on ``within`` into partitions of about ``TASK_ROWS`` rows and apply ``aggregate``.

    ``aggregate`` must group by at least ``within``, return its input columns, and accept its own output as part of
    its input. Downstream windows and aggregations within those groups reuse the partitioning. ``headroom`` is the
    fraction added to the row count when sizing partitions, since groups do not fill them evenly.

    Counting the groups takes an extra pass over ``frame``. Inputs that fit in a single task are aggregated directly.
    Hot buckets are pre-aggregated before repartitioning, so a hot key's duplicates never all end up in one task.
    """
    bucket = pmod(xxhash64(*within), lit(_SLOTS))
    bucket_counts = dict(frame.groupBy(bucket).count().collect())
    rows = sum(bucket_counts.values())
    if rows <= TASK_ROWS:
        return aggregate(frame)
    if hot_buckets := [
        b
        for b, n in bucket_counts.items()
        if n > max(TASK_ROWS, _CROWD_FACTOR * rows / _SLOTS)
    ]:
        frame = frame.filter(~bucket.isin(hot_buckets)).unionByName(
            aggregate(frame.filter(bucket.isin(hot_buckets)))
        )
    num_partitions = estimate_partition_count(
        frame.sparkSession, round(rows * (1 + headroom))
    )
    return aggregate(frame.repartition(num_partitions, *within))
