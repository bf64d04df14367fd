import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, expr, lit, nullif, repeat, when

from statpanel.plans import numbering, text_matching
from statpanel.plans.components import find_connected_components, group_by_shared_links
from statpanel.plans.concurrency import repartition_for_write, run_concurrently
from statpanel.plans.joins import lookup
from statpanel.plans.staging import (
    checkpoint,
    scratch_path,
    get_checkpoint_dir,
    checkpoint_with_stats,
)
from tests import brute_force
from tests.building import columns
from tests.comparing import largest_task_share, get_query_plan, rows


def make_fake_cluster_session(checkpoint_dir):
    """Return a stub SparkSession with a YARN master and the given checkpoint directory."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session("hdfs://shared/work/")
    assert scratch_path(session, "x").startswith("hdfs://shared/work/statpanel/x-")
    assert scratch_path(session, "x") != scratch_path(session, "x")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session(None))


def test_checkpoint_stats_include_string_bytes(spark):
    staged = checkpoint_with_stats(
        columns(spark, text=["я" * 1000, None], words=[["я" * 500], []])
    )
    assert staged.rows == 2
    assert 3000 < staged.size_bytes < 3200


def test_lookup_broadcasts_only_below_size_threshold(spark, settings):
    facts_df = spark.range(100)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    settings("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert "strategy=broadcast" in get_query_plan(
        lookup(facts_df, lookup_df, ["id"]), "extended"
    )
    settings("spark.sql.autoBroadcastJoinThreshold", "64k")
    assert "strategy=broadcast" not in get_query_plan(
        lookup(facts_df, lookup_df, ["id"]), "extended"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how, nulls_match):
    join_key = (
        when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id")).cast("int")
    )
    facts_df = spark.range(3000).select("id", join_key.alias("key"))
    lookup_df = columns(spark, key=[7, 7, None, 1, 2, 4], found=list("abcdef"))
    right_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = facts_df.join(
        right_df, expr("key <=> other" if nulls_match else "key = other"), how
    ).drop("other")
    assert rows(
        lookup(facts_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == rows(expected_df)


def test_salting_distributes_hot_key_across_partitions(spark, no_broadcasts, settings):
    settings("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(30_000).select(
        "id", when(col("id") % 2 == 0, 1).otherwise(col("id")).alias("key")
    )
    assert (
        largest_task_share(lookup(facts_df, spark.range(30_000).toDF("key"), ["key"]))
        < 0.2
    )


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_range_partitioned_row_numbers_are_consecutive(spark, monkeypatch, settings):
    monkeypatch.setattr(numbering, "SINGLE_TASK_ROWS", 10)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).select("id", nullif(col("id") % 3, lit(0)).alias("group"))
    numbered_df = numbering.with_row_number(df, [desc("id")])
    assert largest_task_share(numbered_df) < 0.25
    assert rows(numbered_df, "position", "id") == [
        (position, 500 - position) for position in range(1, 501)
    ]
    assert rows(numbering.top(df, ["id"], 20), "position", "id") == [
        (i + 1, i) for i in range(20)
    ]
    group_numbered_df = numbering.with_group_row_number(
        df, ["group"], ["id"], group_rows=500
    )
    assert rows(group_numbered_df, "id", "position") == [
        (i, i // 3 + 1) for i in range(500)
    ]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(400), 400)
    chain_edges = list(zip(nodes[:150], nodes[1:150]))
    hub_edges = [(nodes[150], node) for node in nodes[150:250]]
    random_edges = [tuple(rng.choices(nodes[250:380], k=2)) for _ in range(90)]
    edges = [*chain_edges, *hub_edges, *random_edges, *chain_edges[:5]]
    component_by_node = brute_force.components(nodes, edges)
    sizes = Counter(component_by_node.values())
    src, dst = zip(*edges)
    result_df = find_connected_components(
        columns(spark, member=nodes), columns(spark, one=src, other=dst), "member"
    )
    assert rows(result_df, "member", "group", "group_size") == [
        (node, component, sizes[component])
        for node, component in sorted(component_by_node.items())
    ]


def test_null_link_keys_do_not_connect_nodes(spark, no_broadcasts):
    links_df = columns(
        spark, name=list("abbcde"), code=["1", "1", "2", "2", None, None]
    )
    groups_df = group_by_shared_links(
        links_df.select("name").distinct(), links_df, "name", ["code"]
    )
    assert rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


@pytest.mark.parametrize(
    ("threshold", "others_only"), [(0.6, False), (0.3, True), (1.0, True)]
)
def test_text_matching_is_exact_and_breaks_ties_lexicographically(
    spark, threshold, others_only
):
    rng = random.Random(2)
    vocabulary = [
        "число",
        "объем",
        "школ",
        "мостов",
        "в городах",
        "в селах",
        "всего",
        "на конец года",
        "а",
        "бб",
    ]
    phrases = [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 7))) for _ in range(300)
    ]
    texts = set(phrases[:150])
    candidates = set(phrases[150:])

    def get_exclusions(text):
        return {text} if others_only else set()

    scores = {
        text: {
            other: brute_force.trigram_similarity(text, other)
            for other in candidates - get_exclusions(text)
        }
        for text in sorted(texts)
    }
    texts_df = columns(spark, text=[*texts, None, ""])
    candidates_df = columns(spark, text=[*candidates, None, ""])
    matches = rows(
        text_matching.find_best_matches(
            texts_df, candidates_df, threshold, others_only=others_only
        )
    )
    assert [text for text, _, _ in matches] == [
        text for text in scores if max(scores[text].values()) >= threshold
    ]
    for text, match, similarity in matches:
        assert similarity == scores[text][match] == max(scores[text].values())
        tied = [other for other, score in scores[text].items() if score == similarity]
        assert match == (text if text in tied else min(tied))


def test_tie_break_is_unaffected_by_unrelated_candidates(spark):
    tied = [f"число вечерних школ {letter}" for letter in "дгвб"]
    unrelated = [f"{number} школ б" for number in range(2000)]
    for candidates in (tied, tied + unrelated):
        texts_df = columns(spark, text=["число вечерних школ а"])
        candidates_df = columns(spark, text=candidates)
        assert rows(
            text_matching.find_best_matches(texts_df, candidates_df, 0.6), "match"
        ) == [("число вечерних школ б",)]


def test_near_duplicate_matching_avoids_all_pairs_comparison(spark, monkeypatch):
    prefix = "выпуск изделий по перечню в натуральном счете без учета временно закрытых и переданных в другое ведение"
    variants = [
        f"{prefix} {number}"
        for number in random.Random(4).sample(range(10**5, 10**6), 4000)
    ]
    texts_df = columns(spark, text=variants[:1000])
    candidates_df = columns(spark, text=variants[1000:])
    pair_counts = []

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        pair_counts.append(
            checkpointed_df.count()
            if checkpointed_df.columns == ["id", "other_id"]
            else 0
        )
        return checkpointed_df

    monkeypatch.setattr(text_matching, "checkpoint", spy_checkpoint)
    matches = rows(text_matching.find_best_matches(texts_df, candidates_df, 0.6))
    assert len(matches) == 1000
    assert 1000 <= sum(pair_counts) < 1000 * 3000 / 100
    assert (
        rows(
            text_matching.find_best_matches(
                texts_df.repartition(3), candidates_df.repartition(5), 0.6
            )
        )
        == matches
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_repartition_for_write_only_splits_large_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    shapes = [(400_000, 1), (400_000, cores), (9, 1)]
    unsplit_df, split_df, small_df = (
        spark.range(0, size, 1, splits).toDF("row_id") for size, splits in shapes
    )
    assert repartition_for_write(split_df) is split_df
    assert repartition_for_write(small_df) is small_df
    assert repartition_for_write(unsplit_df).rdd.getNumPartitions() == (
        cores if cores > 2 else 1
    )
