from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from statpanel.llm import mixing
from statpanel.llm.queries import source_mix
from tests.building import columns
from tests.comparing import largest_task_share, get_query_plan, rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sizes = columns(spark, source=[None, "b", "B", "𝛽", "ｚ", "a10", "a9"])
    expected = {"B": 1, "a10": 2, "a9": 3, "b": 1, "ｚ": 2, "𝛽": 3, None: 1}
    assert dict(mixing.cyclic_weights(sizes).collect()) == expected


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_rate(spark):
    sizes = columns(
        spark,
        source=["tiny", "small", None, "huge", "empty"],
        source_size=[10, 90, 300, 600, 0],
    )
    weights = columns(
        spark, source=["tiny", "small", None, "huge", "empty"], weight=[3, 1, 2, 0.5, 1]
    )
    assert {
        source: values
        for source, *values in mixing.compute_sampling_rates(sizes, weights).collect()
    } == {
        "tiny": [10, 30.0, 3.0],
        "small": [90, 270.0, 3.0],
        None: [300, 560.0, 560 / 300],
        "huge": [600, 140.0, 140 / 600],
        "empty": [0, 0.0, 0.0],
    }


def test_budget_is_capped_by_max_rate_and_unweighted_sources_get_zero(spark):
    sizes = columns(spark, source=list("abcd"), source_size=[10, 20, 30, 40])
    weights = columns(spark, source=list("aabc"), weight=[1.0, 5.0, 1.0, None])
    rates = mixing.compute_sampling_rates(sizes, weights, budget=2, max_rate=2)
    assert rows(rates, "source", "target") == [
        ("a", 20.0),
        ("b", 40.0),
        ("c", 0.0),
        ("d", 0.0),
    ]


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(list("ab"))[col("id") % 2].alias("source")
    )
    rates = columns(spark, source=list("ab"), rate=[2.25, 0.6])
    mixed = rows(mixing.mix(docs, rates))
    copy_histogram = Counter(
        (source, count) for (_, source), count in Counter(mixed).items()
    )
    assert copy_histogram == pytest.approx(
        {("a", 2): 7500, ("a", 3): 2500, ("b", 1): 6000}, abs=170
    )
    assert (
        rows(mixing.mix(docs.repartition(5), rates))
        == mixed
        != rows(mixing.mix(docs, rates, seed=1))
    )


def test_skewed_source_is_balanced_across_partitions_without_python_udfs(
    spark, no_broadcasts, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    source = when(col("id") % 2 == 0, 0).otherwise(col("id")).cast("string")
    docs = spark.range(30_000).select(col("id").alias("doc_id"), source.alias("source"))
    mixed = mixing.mix(docs, docs.select("source", lit(1.5).alias("rate")).distinct())
    assert largest_task_share(mixed) < 0.2
    assert "Python" not in get_query_plan(mixed) and "Arrow" not in get_query_plan(
        mixed
    )


def test_edge_case_rows_are_sized_and_upsampled_with_columns_preserved(
    spark, odd, no_broadcasts
):
    sizes = mixing.source_sizes(odd)
    assert rows(sizes) == [
        (None, 80),
        (
            "web",
            sum(len(split_words(text)) for _, text, *_ in make_edge_case_rows()) - 80,
        ),
    ]
    mixed = mixing.mix(
        odd,
        mixing.compute_sampling_rates(sizes, mixing.cyclic_weights(sizes), budget=3),
    )
    assert Counter(rows(mixed, "doc_id")) == Counter(3 * rows(odd, "doc_id"))
    assert_columns_preserved(mixed, odd)


def test_empty_input_returns_empty_mix(nothing):
    sizes = mixing.source_sizes(nothing)
    assert mixing.mix(
        nothing, mixing.compute_sampling_rates(sizes, mixing.cyclic_weights(sizes))
    ).isEmpty()


def test_report_matches_mix_for_duplicate_rows_and_null_ids(spark, tmp_path):
    duplicate_rows = [(1, generate_text(1, 10), "small")] * 2
    null_id_rows = [(None, generate_text(seed, 20), "large") for seed in range(40)]
    make_corpus(spark, [*duplicate_rows, *null_id_rows]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = Counter(rows(source_mix(spark, str(tmp_path)), "doc_id", "size", "taken"))

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    n_sampled = mixing.mix(
        docs, columns(spark, source=["large"], rate=[760 / 800])
    ).count()
    assert report == Counter(
        {(1, 10, 30): 2, (None, 20, 20): n_sampled, (None, 20, 0): 40 - n_sampled}
    )


def test_full_corpus_mix_is_within_tolerance_of_targets(spark, ordinary_dir, duck):
    duck.register("mixed", source_mix(spark, ordinary_dir).toArrow())
    sizes = duck.sql(
        "SELECT size, text FROM documents FULL JOIN mixed USING (doc_id)"
    ).fetchall()
    assert all(size == len(split_words(text)) for size, text in sizes)
    source_stats = duck.sql("""
        SELECT sum(size), max(source_size), max(target), sum(taken), sqrt(sum(size * size)) / 2, max(taken - 3 * size)
        FROM documents JOIN mixed USING (doc_id) GROUP BY source""").fetchall()
    assert sum(target for _, _, target, *_ in source_stats) == pytest.approx(
        sum(size for size, _ in sizes)
    )
    for size, source_size, target, sampled_size, max_stddev, excess in source_stats:
        assert (
            size == source_size
            and excess <= 0
            and abs(sampled_size - target) < 4 * max_stddev
        )
