"""Global row numbering that avoids moving an unbounded table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from statpanel.functions.columns import long_array
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint, checkpoint_with_stats

# Maximum number of rows to sort and number in a single task.
SINGLE_TASK_ROWS = 100_000

SortOrder = Sequence[Column | str]


def top(
    frame: DataFrame, order: SortOrder, count: int, name: str = "position"
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with a 1-based row number as the first column."""
    if count > SINGLE_TASK_ROWS:
        return with_row_number(frame, order, name).filter(col(name) <= count)
    row_number = F.row_number().over(Window.orderBy(*order))
    return frame.orderBy(*order).limit(count).select(row_number.alias(name), "*")


def with_row_number(
    frame: DataFrame, order: SortOrder, name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number as the first column.

    Inputs too large for a single task are range-partitioned. Each partition numbers its own rows, offset by the
    sizes of the preceding partitions, so only one count per partition is collected.
    """
    staged = checkpoint_with_stats(frame)
    if staged.rows <= SINGLE_TASK_ROWS:
        return top(staged.frame, order, staged.rows, name)
    partitioned = checkpoint(
        staged.frame.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: start - min_id
        for (index, min_id, _), start in zip(partition_stats, starts)
    }
    offset_array = long_array(
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    )
    row_number = col("_serial") + offset_array[col("_range")]
    return partitioned.select(row_number.cast("int").alias(name), *frame.columns)


def with_group_row_number(
    frame: DataFrame,
    group_key: Sequence[str],
    order: SortOrder,
    group_rows: int,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. ``group_rows`` is an upper bound on the group size."""
    if group_rows <= SINGLE_TASK_ROWS:
        return frame.select(
            F.row_number()
            .over(Window.partitionBy(*group_key).orderBy(*order))
            .alias(name),
            "*",
        )
    numbered = with_row_number(frame, [*group_key, *order], name)
    group_starts = numbered.groupBy(*group_key).agg(F.min(name).alias("_start"))
    joined = lookup(numbered, group_starts, group_key, nulls_match=True)
    return joined.withColumn(name, col(name) - col("_start") + 1).drop("_start")
