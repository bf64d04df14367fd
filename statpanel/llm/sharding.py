"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child gets an exponential variate derived from a hash of the key and the child's name, divided by
its weight. The child with the smallest value is selected, as in the straw buckets of Weil et al., "CRUSH" (2006). A
child's value is independent of its siblings, so reweighting only moves keys into, out of or within the affected subtrees.

Shards added later form a new generation, and each region is hashed separately per generation. Scaling out therefore
takes keys evenly from all existing shards and moves them only to the new ones.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    row_number,
    struct,
    transform,
)

from statpanel.functions.columns import long_array, named
from statpanel.llm.frames import row_hash, temp_column_name, uniform_hash
from statpanel.plans.concurrency import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. It receives keys in proportion to its weight; a weight of zero drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


_LEVEL_KEY_FUNCS: tuple[Callable[[Shard], str], ...] = (
    lambda shard: f"{shard.generation}/{shard.region}",
    lambda shard: f"{shard.generation}/{shard.region}/{shard.rack}",
    lambda shard: f"{shard.generation}/{shard.region}/{shard.rack}/{shard.number}",
)


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards if shard.number >= 0}) < len(
            self.shards
        ):
            raise ValueError(
                "The numbers of the shards must differ and cannot be negative"
            )
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        locations = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            [
                Shard(number, f"region-{region}", f"rack-{rack}")
                for number, (region, rack, _) in enumerate(locations)
            ]
        )

    def grown(self, *new_shards: Shard) -> "ShardTree":
        """Return a copy of the tree with ``new_shards`` added as the next generation."""
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            [
                *self.shards,
                *(replace(shard, generation=generation) for shard in new_shards),
            ]
        )

    def reweighted(self, number: int, weight: float) -> "ShardTree":
        """Return a copy of the tree with the given shard's weight updated."""
        return ShardTree(
            [
                replace(shard, weight=weight) if shard.number == number else shard
                for shard in self.shards
            ]
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for ``key``. Keys are cast to string, and null is a valid key."""
        string_key = (col(key) if isinstance(key, str) else key).cast("string")

        def compute_straw(child: Column) -> Column:
            straw = -log(uniform_hash(string_key, child["name"])) / child["weight"]
            return struct(straw.alias("straw"), child["node"].alias("node"))

        nodes, selected_node = [
            [shard for shard in self.shards if shard.weight > 0]
        ], lit(0)
        for key_func in _LEVEL_KEY_FUNCS:
            children, nodes = _expand_tree_level(nodes, key_func)
            selected_node = array_min(
                transform(children[selected_node], compute_straw)
            )["node"]
        return _json_literal([leaf.number for (leaf,) in nodes], "array<int>")[
            selected_node
        ]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Append the columns ``shard`` and ``slot``, the row's zero-based position within its shard.

    The shard depends only on ``doc_id``, so rows with the same ID (including null) share a shard. Slots are ordered by
    a hash of the whole row, giving a reproducible random order with duplicates adjacent. Empty input stays empty.

    To avoid numbering a whole shard in one task, each shard is split into hash ranges in proportion to its size, and
    each range is offset by the number of preceding rows. ``docs`` is re-read for these counts and must be deterministic.
    """
    hash_col = temp_column_name("order")
    range_col = temp_column_name("stretch")
    offset_col = temp_column_name("before")
    df = docs.drop("shard", "slot")
    sharded = df.withColumns({"shard": tree.shard_of("doc_id"), hash_col: row_hash(df)})
    sharded = sharded.withColumn(
        range_col, floor((col(hash_col) / 2.0**64 + 0.5) * _range_count(sharded))
    )

    # The offsets table has one row per hash range: at most one per shard plus a few per shuffle partition.
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    ) - col("count")
    offsets = (
        sharded.groupBy("shard", range_col)
        .count()
        .select("shard", range_col, preceding_rows.alias(offset_col))
    )
    index_in_range = (
        row_number().over(Window.partitionBy("shard", range_col).orderBy(hash_col)) - 1
    )
    return sharded.join(broadcast(offsets), ["shard", range_col]).select(
        *map(named, df.columns),
        "shard",
        (col(offset_col) + index_in_range).alias("slot"),
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new path as Parquet partitioned by shard, and read it back."""
    sharded = assign_shards(docs, tree)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _range_count(sharded: DataFrame) -> Column:
    """Return the number of hash ranges for each row's ``shard``."""
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    ranges_per_row = (
        _RANGES_PER_PARTITION
        * get_shuffle_partitions(sharded.sparkSession)
        / max(sum(shard_sizes.values()), 1)
    )
    counts = (
        math.ceil(shard_sizes.get(shard, 0) * ranges_per_row)
        for shard in range(max(shard_sizes, default=0) + 1)
    )
    return get(long_array(counts), col("shard"))


def _expand_tree_level(
    nodes: list[list[Shard]], key_func: Callable[[Shard], str]
) -> tuple[Column, list[list[Shard]]]:
    """Return a literal column listing each node's children, along with the shards under each child."""
    adjacency_list, next_level = [], []
    for shards in nodes:
        children = defaultdict(list)
        for shard in shards:
            children[key_func(shard)].append(shard)
        adjacency_list.append(
            [
                {
                    "node": node,
                    "name": name,
                    "weight": math.fsum(shard.weight for shard in child_shards),
                }
                for node, (name, child_shards) in enumerate(
                    children.items(), len(next_level)
                )
            ]
        )
        next_level.extend(children.values())
    return (
        _json_literal(
            adjacency_list,
            "array<array<struct<node: int, name: string, weight: double>>>",
        ),
        next_level,
    )


def _json_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
