"""Join strategies that keep partitions balanced when join keys are skewed."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import IntegralType

from statpanel.functions.columns import all_of, long_array
from statpanel.model import ROW_ID
from statpanel.plans.concurrency import get_shuffle_partitions
from statpanel.plans.sizing import estimate_partition_count
from statpanel.plans.staging import (
    Staged,
    materialise_as_parquet,
    checkpoint_with_stats,
)

# Keys are hashed into this many buckets to measure skew, which bounds the size of the collected counts.
_HASH_BUCKETS = 4096
# A bucket is hot when its row count exceeds this multiple of the mean.
_HOT_KEY_FACTOR = 4

_SIZE_UNITS = "bkmgtp"

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def lookup(
    facts: DataFrame,
    table: DataFrame | Staged,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a derived lookup table of unknown size.

    ``table`` is checkpointed and measured first. If it fits ``spark.sql.autoBroadcastJoinThreshold`` it is
    broadcast and ``facts`` is not shuffled; otherwise the hot keys of ``facts`` are salted.
    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Detecting hot keys takes an extra pass over ``facts``; set
    ``costly`` to materialise it before that pass if it is expensive to recompute, e.g. the result of a shuffle.
    """
    staged = table if isinstance(table, Staged) else checkpoint_with_stats(table)
    if staged.size_bytes <= _get_broadcast_threshold(facts.sparkSession):
        return _join(facts, broadcast(staged.frame), on, how, nulls_match)
    return salted_join(
        materialise_as_parquet(facts) if costly else facts,
        staged.frame,
        on,
        how,
        nulls_match=nulls_match,
    )


def lookup_unique(
    facts: DataFrame, table: Staged, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup`` without skew detection, for facts with one row per join key.

    A table too large to broadcast uses a shuffle hash join, with the partition count based on its row count. The
    facts are streamed and never sorted, so their row count does not affect task memory.
    """
    spark = facts.sparkSession
    if table.size_bytes <= _get_broadcast_threshold(spark):
        return lookup(facts, table, on, how)
    num_partitions = max(
        estimate_partition_count(spark, table.rows), get_shuffle_partitions(spark)
    )
    build_side = table.frame.repartition(num_partitions, *on).hint("shuffle_hash")
    return _join(
        facts.repartition(num_partitions, *on), build_side, on, how, nulls_match=False
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its share of the rows.

    Only the rows of ``table`` that may match a hot key are replicated. The salt is a deterministic hash of the
    row, so a retried task sends its rows to the same partitions.
    """
    bucket_counts = dict(facts.groupBy(_hash_bucket(facts, on)).count().collect())
    total = sum(bucket_counts.values())
    hot_buckets = {
        b: n
        for b, n in bucket_counts.items()
        if n * _HASH_BUCKETS > _HOT_KEY_FACTOR * total and n > 1
    }
    if not hot_buckets:
        return _join(facts, table, on, how, nulls_match)

    num_splits = max(
        _HASH_BUCKETS // _HOT_KEY_FACTOR, get_shuffle_partitions(facts.sparkSession)
    )
    rows_per_salt = max(total / num_splits, 1)
    num_salts = long_array(
        math.ceil(hot_buckets.get(b, 1) / rows_per_salt) for b in range(_HASH_BUCKETS)
    )
    id_cols = [ROW_ID] if ROW_ID in facts.columns else facts.columns
    salted = facts.withColumn(
        "_salt", pmod(xxhash64(*id_cols), num_salts[_hash_bucket(facts, on)])
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts[_hash_bucket(table, on)] - 1))
    )
    return _join(salted, replicated, [*on, "_salt"], how, nulls_match).drop("_salt")


@contextmanager
def joining_in_groups(spark: SparkSession) -> Iterator[None]:
    """Let joins executed in this context reuse an existing partitioning on a subset of the join keys.

    By default Spark reshuffles by the full join key to guard against skew, so use this only with small groups. The
    setting applies to the whole session while the context is active, and an explicitly set value is left unchanged.
    """
    was_unset = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF, None) is None
    if was_unset:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_REQUIRE_ALL_CLUSTER_KEYS_CONF)


def upsert(stored: DataFrame, fresh: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all ``fresh`` rows plus the ``stored`` rows with no matching key. Key comparison is null-safe."""
    return lookup(
        stored, fresh.select(*key), key, "anti", nulls_match=True
    ).unionByName(fresh)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def _join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"Cannot keep the unmatched rows of a replicated table in a {how!r} join"
        )
    key_aliases = {name: f"_table_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) if nulls_match else col(name) == col(alias)
        for name, alias in key_aliases.items()
    )
    return facts.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _hash_bucket(frame: DataFrame, on: Sequence[str]) -> Column:
    # Equal integers of different widths match in a join, so cast to long to give them the same hash.
    key = [
        (
            col(name).cast("long")
            if isinstance(frame.schema[name].dataType, IntegralType)
            else col(name)
        )
        for name in on
    ]
    return pmod(xxhash64(*key), lit(_HASH_BUCKETS)).cast("int")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(rf"(-?\d+)([{_SIZE_UNITS}]?)", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit or "b")
