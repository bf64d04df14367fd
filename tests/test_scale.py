"""Test query plan properties that only matter at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from statpanel.jobs.maintain import write_by_year
from statpanel.jobs.validate import validate
from statpanel.operators import changes, dedup, names, sampling, search, units
from statpanel.plans import sizing
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint_with_stats
from statpanel.queries.index import QUERIES
from statpanel.queries.tables import load_labelled
from statpanel.sources.buckets import BucketedTable
from statpanel.streaming.values import store_published_values
from tests.building import FEED_ARROW_SCHEMA, frame, make_message, row
from tests.comparing import assert_same_table, largest_task_share, get_query_plan, rows


@pytest.fixture
def half_one_key(spark):
    """Return 40,000 skewed observations, half of which share a single hot key."""
    row_id = col("row_id")
    is_hot = row_id % 2 == 0
    replicated_df = frame(spark, [row()]).withColumn(
        "row_id", explode(sequence(lit(1), lit(40_000)))
    )
    key_exprs = {
        "indicator_code": when(is_hot, "hot").otherwise((row_id % 3000).cast("string")),
        "year": when(is_hot, 2020).otherwise(2001 + row_id % 25),
    }
    return replicated_df.withColumns(key_exprs)


def test_queries_avoid_cross_joins_and_row_wise_python_udfs(tables):
    assert len(tables.plans) > len(QUERIES)
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        "".join(tables.plans),
    )


def test_ranking_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, ordinary_dir
):
    plan = get_query_plan(QUERIES["top_latest_first"](spark, ordinary_dir))
    [pushed_filters], [read_schema] = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert (
        "EqualTo(object_level" in pushed_filters
        and "StringContains(indicator_name" in pushed_filters
    )
    assert "comment" not in read_schema and "source" not in read_schema
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "reduce",
    [dedup.keep_first, dedup.keep_largest, dedup.keep_latest_edition, dedup.cells],
)
def test_dedup_uses_partial_aggregation_before_single_shuffle(half_one_key, reduce):
    after_shuffle, before_shuffle = get_query_plan(
        reduce(half_one_key), "simple"
    ).split("Exchange")
    assert "partial_min_by" in before_shuffle
    assert "Window" not in after_shuffle


def test_run_checks_uses_two_scans_and_one_hash_shuffle(spark, ordinary_dir):
    plan = get_query_plan(QUERIES["run_checks"](spark, ordinary_dir), "simple")
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 1)


@pytest.mark.parametrize(
    "operator",
    [
        dedup.rows_of_repeated_keys,
        units.harmonise,
        lambda df: search.get_observations_for_entries(
            df, df.select("indicator_code", "indicator_name").distinct()
        ),
    ],
    ids=["repeated keys", "units", "search"],
)
def test_hot_key_does_not_cause_partition_skew(
    half_one_key, no_broadcasts, settings, operator
):
    settings("spark.sql.adaptive.enabled", "false")
    assert largest_task_share(operator(half_one_key)) < 0.2


def test_large_change_batch_uses_shuffled_hash_join_with_small_partitions(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    current_df = checkpoint_with_stats(
        changes.initialise_current_values(
            frame(spark, [row(code=f"K{n}") for n in range(300)])
        )
    ).frame
    feed_df = frame(
        spark,
        [make_message(n, n, code=f"K{n % 200}", value=float(n)) for n in range(400)],
        FEED_ARROW_SCHEMA,
    )
    older_df, newer_df = (
        checkpoint_with_stats(
            changes.get_latest_changes(
                changes.filter_valid_changes(feed_df.filter(predicate))
            )
        ).frame
        for predicate in ("message_id < 200", "message_id >= 200")
    )
    assert newer_df.rdd.getNumPartitions() >= 20
    updated_df = changes.apply_changes(current_df, newer_df)
    plan = get_query_plan(updated_df, "simple")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert (
        min(map(int, re.findall(r"Exchange hashpartitioning.* (\d+)\), ", plan))) >= 20
    )
    expected = [(None, 1.0)] * 100 + [(n, float(n)) for n in range(200, 400)]
    assert (
        rows(
            changes.apply_changes(checkpoint_with_stats(updated_df).frame, older_df),
            "message_id",
            "indicator_value",
        )
        == expected
    )


def test_write_by_year_splits_skewed_year_without_fragmenting_small_years(
    half_one_key, settings, tmp_path
):
    settings("spark.sql.adaptive.enabled", "false")
    write_by_year(half_one_key, "v1", str(tmp_path))
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("year=2020/part-*")
        )
        < 8000
    )
    assert len(list(tmp_path.glob("year=2002/part-*"))) <= 2


def test_task_retries_do_not_change_results(half_one_key, no_broadcasts):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure staged by the test")

    stable_df = half_one_key.repartition(3, "row_id")
    flaky_df = stable_df.mapInArrow(fail_on_first_attempt, stable_df.schema)
    assert checkpoint_with_stats(flaky_df).rows == 40_000
    for operator in (sampling.stratified_sample, dedup.rows_of_repeated_keys):
        assert_same_table(operator(flaky_df).toArrow(), operator(stable_df).toArrow())


def test_validation_and_release_comparison_use_four_scans_each(
    spark, ordinary_dir, tmp_path, monkeypatch
):
    assert (
        get_query_plan(
            QUERIES["release_comparison"](spark, ordinary_dir), "simple"
        ).count("FileScan")
        == 4
    )
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def spy_checkpoint(df):
        plans.append(get_query_plan(df, "simple"))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", spy_checkpoint)
    result = validate(
        load_labelled(spark, ordinary_dir), "release", f"{tmp_path}/report.md"
    )
    assert (
        "".join([*plans, get_query_plan(result.entries, "simple")]).count("FileScan")
        == 4
    )


def test_message_burst_for_one_key_does_not_cause_partition_skew(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    message_ids = explode(sequence(lit(1), lit(200_000)))
    df = frame(spark, [make_message(0, 0)], FEED_ARROW_SCHEMA).withColumn(
        "message_id", message_ids
    )
    message_id = col("message_id")
    df = df.withColumns(
        {
            "published_at": timestamp_millis(message_id),
            "indicator_value": message_id.cast("double"),
        }
    )
    assert largest_task_share(changes.build_state_timeline(df)) < 0.25
    assert largest_task_share(changes.history(df)) < 0.25


def test_crosswalk_avoids_join_explosion_when_codes_share_two_names(spark, monkeypatch):
    join_row_counts = []

    def spy_lookup(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(names, "lookup", spy_lookup)
    df = frame(
        spark,
        [
            row(code=f"K{n}", name=name)
            for n in range(1000)
            for name in ("Всего", "Итого", f"Имя {n}")
        ],
    )
    assert rows(names.build_crosswalk(df, df), "candidate_count") == [(1000,)] * 1000
    assert max(join_row_counts) <= 3000


def test_small_batch_reads_only_matching_buckets(spark, half_one_key, tmp_path):
    store_published_values(half_one_key, str(tmp_path), bucket_rows=1000)
    pruned_df = BucketedTable(spark, str(tmp_path)).around(
        frame(spark, [row(code="7"), row(code="9")])
    )
    scanned_rows = pruned_df.select(input_file_name(), "indicator_code").collect()
    assert {"7", "9"} <= {code for _, code in scanned_rows}
    assert (
        len({file_name for file_name, _ in scanned_rows})
        <= 2
        < 30
        < len(list(tmp_path.rglob("part-*")))
    )
