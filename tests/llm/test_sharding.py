from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from statpanel.llm.queries import shard_manifest
from statpanel.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparing import largest_task_share, rows
from tests.llm.corpus import assert_columns_preserved

TREE = ShardTree.even(2, 3, 4)
NUM_KEYS = 100_000


def count_shard_moves(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> dict[tuple[int, int], int]:
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            old_tree.shard_of("id").alias("old"), new_tree.shard_of("id").alias("new")
        )
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect() if old != new}


def assert_slots_contiguous(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_load_is_proportional_to_weight_regardless_of_tree_position(spark):
    shards = [
        Shard(7, "a", "1", 1),
        Shard(3, "a", "1", 2),
        Shard(5, "a", "2", 3),
        Shard(0, "b", "1", 4),
    ]
    tree = ShardTree([*shards, Shard(9, "c", "1", 0)])
    loads = dict(
        spark.range(NUM_KEYS)
        .groupBy(tree.shard_of("id").alias("shard"))
        .count()
        .collect()
    )
    assert loads == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 10 for shard in shards}, rel=0.04
    )
    assert not count_shard_moves(spark, tree, ShardTree(shards[::-1]))


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    tree = TREE
    for new_shard in (24, 25):
        expanded_tree = tree.grown(Shard(new_shard, "region-0", "rack-1"))
        moves_per_shard = NUM_KEYS / new_shard / (new_shard + 1)
        assert count_shard_moves(spark, tree, expanded_tree) == pytest.approx(
            {(old_shard, new_shard): moves_per_shard for old_shard in range(new_shard)},
            rel=0.3,
        )
        tree = expanded_tree


def test_reweighting_within_rack_moves_keys_only_within_rack(spark):
    moves = count_shard_moves(spark, TREE, TREE.reweighted(4, 1.5).reweighted(5, 0.5))
    assert {shard for pair in moves for shard in pair} == {4, 5, 6, 7}


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    for old, new in count_shard_moves(spark, TREE, TREE.reweighted(0, 3.0)):
        into_region = old >= 12 > new
        into_rack = old >= 4 > new
        into_shard = new == 0
        assert into_region or into_rack or into_shard


def test_slots_are_contiguous_and_independent_of_partitioning(spark, settings):
    docs = spark.range(5000).select(col("id").alias("doc_id"), lit("x").alias("text"))
    assignments = rows(assign_shards(docs, TREE), "shard", "slot", "doc_id")
    assert_slots_contiguous(row[:2] for row in assignments)
    settings("spark.sql.shuffle.partitions", "37")
    assert (
        rows(assign_shards(docs.repartition(3), TREE), "shard", "slot", "doc_id")
        == assignments
    )


def test_slot_assignment_distributes_skewed_key_across_tasks(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    doc_id = when(col("id") % 2 == 0, col("id"))
    docs = spark.range(40_000).select(doc_id.alias("doc_id"), F.hex("id").alias("text"))
    assert largest_task_share(assign_shards(docs, TREE).filter("slot >= 0")) < 0.25


def test_preserves_edge_case_rows_and_overwrites_existing_assignments(odd):
    sharded_df = assign_shards(
        odd.withColumns({"shard": lit("old"), "Slot": lit("old")}), TREE
    )
    assert sharded_df.columns[len(odd.columns) :] == ["shard", "slot"]
    assert_columns_preserved(sharded_df, odd)
    assert_slots_contiguous(rows(sharded_df, "shard", "slot"))
    assert rows(sharded_df, "doc_id", "text") == rows(odd, "doc_id", "text")
    assert len(set(rows(sharded_df, "doc_id", "shard"))) == len(
        set(rows(odd, "doc_id"))
    )


def test_write_shards_sorts_rows_by_slot_and_handles_empty_input(
    spark, nothing, tmp_path
):
    assert (
        write_shards(spark.range(3000).toDF("doc_id"), TREE, f"{tmp_path}/full").count()
        == 3000
    )
    for part_file in tmp_path.glob("full/shard=*/part-*"):
        slots = pq.ParquetFile(part_file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
    assert write_shards(nothing, TREE, f"{tmp_path}/empty").isEmpty()


@pytest.mark.parametrize(
    "change", [{"number": 1}, {"weight": -1.0}, {"weight": float("nan")}]
)
def test_rejects_invalid_shard_tree(change):
    with pytest.raises(ValueError):
        ShardTree([replace(TREE.shards[0], **change), TREE.shards[1]])


def test_manifest_includes_every_document(spark, ordinary_dir, duck):
    manifest = shard_manifest(spark, ordinary_dir).collect()
    documents = duck.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    assert Counter(row[:3] for row in manifest) == Counter(
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in documents
    )
    assert_slots_contiguous((row.shard, row.slot) for row in manifest)
    assert {row.shard for row in manifest} == set(range(24))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {24}
