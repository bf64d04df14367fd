"""DataFrame utilities shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from statpanel.functions.columns import named
from statpanel.llm.words import iter_text_chunks, list_array
from statpanel.model import ROW_ID
from statpanel.plans.concurrency import get_shuffle_partitions
from statpanel.plans.joins import lookup, salted_join
from statpanel.plans.staging import materialise_as_parquet

_NUM_SLICES = 16
_SLICE_SCHEMA = "part long, slice long, values binary"


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    rows: DataFrame, total_rows: int, max_rows: int, sample_key: Column
) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``sample_key``, a ``uniform_hash`` column.

    ``total_rows`` is the approximate input row count. Keys far too large to be selected are filtered out during the
    scan, so the cost of the final sort does not grow with the table.
    """
    return (
        rows.filter(sample_key * total_rows < (math.sqrt(max_rows) + 3) ** 2)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns of a row. Nested values are cast to strings because maps cannot be hashed."""
    simple_types = (StringType, NumericType)
    cols = [
        (
            named(f.name)
            if isinstance(f.dataType, simple_types)
            else named(f.name).cast("string")
        )
        for f in rows.schema
    ]
    return xxhash64(*cols)


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Assign rows uniformly to buckets in ``[0, n_buckets)`` by hashing ``cols``."""
    return pmod(xxhash64(*cols), lit(n_buckets))


def hash_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join wide rows to a narrow table whose size scales with them.

    Hot keys are salted, and a shuffle hash join avoids sorting the rows.
    """
    return salted_join(
        rows, table.hint("shuffle_hash"), on, how, nulls_match=nulls_match
    )


def join_on_computed_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Column],
    how: str = "inner",
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join ``rows`` of any schema to ``table``; ``keys`` maps the table's join keys to expressions over ``rows``.

    The join is null-safe. The table's non-key columns follow those of ``rows`` and replace any of the same name.
    """
    right_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in table.columns if name not in keys]
    )
    left_cols = [named(name) for name in rows.drop(*right_cols).columns]
    packed_df = rows.select(
        struct(*left_cols).alias("_row"),
        row_hash(rows).alias(ROW_ID),
        *(key.alias(name) for name, key in keys.items()),
    )
    return join_fn(packed_df, table, list(keys), how, nulls_match=True).select(
        "_row.*", *right_cols
    )


def most_frequent_words(
    partial_counts: DataFrame, max_words: int, min_count: int
) -> tuple[pa.Array, int]:
    """Return the most frequent words by descending count, and the total count over all words.

    ``partial_counts`` has the columns ``word`` and ``count``. The cutoff comes from a histogram of the counts, so no
    task sorts the whole vocabulary. Words with tied counts are either all included or all excluded.
    """
    counts = materialise_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    n_words = histogram["words"].to_numpy()
    cutoff = max(
        min_count, int(frequencies[np.cumsum(n_words) > max_words].max(initial=0)) + 1
    )
    top_words = (
        counts.filter(col("count") >= cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return top_words["word"].combine_chunks(), int(frequencies @ n_words)


def count_slots(
    texts: DataFrame, extract_slots: Callable[[list[bytes]], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often ``extract_slots`` returns each of ``n_slots`` slots across all chunks of the ``text`` column.

    Each task pre-aggregates locally and emits its non-zero counts as one row per reducer. Reducers sum these partial
    counts incrementally.
    """
    block_size = math.ceil(n_slots / get_shuffle_partitions(texts.sparkSession))
    schema = "first long, slots array<int>, counts array<long>"

    def to_sparse_batch(counts: np.ndarray, offset: int = 0) -> pa.RecordBatch:
        nonzero = np.flatnonzero(counts)
        block_ids, starts = np.unique(nonzero // block_size, return_index=True)
        lists = (
            list_array([*starts, len(nonzero)], x)
            for x in ((nonzero % block_size).astype("i4"), counts[nonzero])
        )
        return pa.record_batch(
            [offset + block_ids * block_size, *lists], ["first", "slots", "counts"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                np.add.at(counts, extract_slots(chunk), 1)
        yield to_sparse_batch(counts)

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(block_size, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                *(batch[name].flatten().to_numpy() for name in ("slots", "counts")),
            )
        yield to_sparse_batch(counts, key[0].as_py())

    sums = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("first")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    totals = np.zeros(n_slots, np.int64)
    for offset, slots, counts in zip(*sums.columns):
        totals[offset.as_py() + slots.values.to_numpy()] = counts.values.to_numpy()
    return totals


def sum_over_parts(
    df: DataFrame, compute_fn: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Group by ``part``, compute one array per group and return the element-wise sum.

    The arrays are summed on the executors, slice by slice in a deterministic order; only the sum is collected.
    """

    def compute_slices(rows: pa.Table) -> pa.Table:
        return _slice_array(rows["part"][0].as_py(), compute_fn(rows))

    return _sum_slices(
        df.groupBy("part").applyInArrow(compute_slices, _SLICE_SCHEMA), shape
    )


def sum_over_partitions(
    rows: DataFrame,
    compute_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_over_parts``, but with one array per partition, so the rows are neither shuffled nor buffered."""

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _slice_array(
            TaskContext.get().partitionId(), compute_fn(batches)
        ).to_batches()

    return _sum_slices(rows.mapInArrow(compute_slices, _SLICE_SCHEMA), shape)


def _slice_array(part_id: int, array: np.ndarray) -> pa.Table:
    values = [
        chunk.tobytes()
        for chunk in np.array_split(array.astype(np.float32).ravel(), _NUM_SLICES)
    ]
    return pa.table(
        {"part": [part_id] * _NUM_SLICES, "slice": range(_NUM_SLICES), "values": values}
    )


def _sum_slices(slices_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    def sum_slice(rows: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer(), np.float32)
            for values in rows.sort_by("part")["values"]
        )
        return pa.table({"slice": rows["slice"][:1], "values": [total.tobytes()]})

    sums = (
        slices_df.groupBy("slice")
        .applyInArrow(sum_slice, "slice long, values binary")
        .toArrow()
        .sort_by("slice")
    )
    if not sums.num_rows:
        return np.zeros(shape, np.float32)
    return np.frombuffer(b"".join(sums["values"].to_pylist()), np.float32).reshape(
        shape
    )
