"""Partition counts must scale with table size, keeping task size bounded without changing results."""

import re

import pytest

from statpanel.models import classification, imputation
from statpanel.operators import dedup
from statpanel.plans import sizing
from statpanel.plans.joins import lookup
from statpanel.queries.index import QUERIES
from statpanel.queries.tables import release
from statpanel.streaming import values
from tests.building import row, write
from tests.comparing import assert_same_table, get_query_plan

TASK_ROWS = 200
NUM_CELLS = 100 * 6 * 10
NUM_COPIES = 3000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a synthetic release of 100 panels (six regions, ten years), followed by many duplicates of its first key."""
    observations = [
        row(
            code=f"K{code}",
            name=f"Число {code}",
            section=f"Раздел {code % 50}",
            place=f"Область {region}",
            year=year,
            value=100.0 + code + region * (year % 7) + (5000 if year == 2015 else 0),
        )
        for code in range(100)
        for region in range(6)
        for year in (2009, *range(2011, 2020))
    ]
    duplicates = [
        observations[0] | {"indicator_value": float(i)} for i in range(NUM_COPIES)
    ]
    release_dir = tmp_path_factory.mktemp("panels")
    write(release_dir / "raw_observations.parquet", [*observations, *duplicates])
    return str(release_dir)


@pytest.fixture
def assert_small_tasks(spark, data_dir, monkeypatch):
    """Return a helper asserting that a query repartitions before any sort or aggregation, with unchanged results."""

    def check_query(query_name: str, expected_shuffles: int = 1) -> None:
        expected = QUERIES[query_name](spark, data_dir).toArrow()
        monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
        result_df = QUERIES[query_name](spark, data_dir)
        plan_above_union = get_query_plan(result_df, "simple").split("Union")[0]
        assert plan_above_union.count("Exchange") == expected_shuffles
        assert (
            int(re.search(r"(\d+)\), REPARTITION_BY_NUM.*\W+$", plan_above_union)[1])
            >= NUM_CELLS / TASK_ROWS
        )
        assert expected.num_rows
        assert_same_table(result_df.toArrow(), expected)

    return check_query


def test_rows_per_partition_stay_bounded_for_any_row_count(spark):
    assert all(
        10**exponent / sizing.estimate_partition_count(spark, 10**exponent) <= 2_000_000
        for exponent in range(13)
    )


def test_imputation_accuracy_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("imputation_accuracy", expected_shuffles=2)


def test_imputation_windows_share_one_shuffle_and_use_small_tasks(assert_small_tasks):
    assert_small_tasks("impute_missing_values")


def test_interpolation_sorts_only_gaps_and_adjacent_values(
    spark, data_dir, monkeypatch
):
    sorted_row_counts = []
    original_interpolate = imputation._with_interpolation

    def interpolation_spy(points):
        sorted_row_counts.append(points.count())
        return original_interpolate(points)

    monkeypatch.setattr(imputation, "_with_interpolation", interpolation_spy)
    estimates = QUERIES["impute_missing_values"](spark, data_dir).toArrow()
    assert sorted_row_counts[0] <= 3 * estimates.num_rows < NUM_CELLS
    monkeypatch.setattr(
        imputation,
        "_with_gap_mark",
        lambda points: points.selectExpr("*", "true AS at_gap"),
    )
    assert_same_table(
        estimates, QUERIES["impute_missing_values"](spark, data_dir).toArrow()
    )
    assert sorted_row_counts[1] == NUM_CELLS


def test_name_scoring_partition_count_scales_with_names_and_sections(
    spark, data_dir, monkeypatch
):
    partition_counts = []

    def lookup_spy(facts, table, on, *how):
        if on == ["indicator_name"]:
            partition_counts.append(table.rdd.getNumPartitions())
        return lookup(facts, table, on, *how)

    expected = QUERIES["classify_indicator_section"](spark, data_dir).toArrow()
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(classification, "lookup", lookup_spy)
    assert_same_table(
        QUERIES["classify_indicator_section"](spark, data_dir).toArrow(), expected
    )
    num_names, num_training_sections = 100, 40
    assert min(partition_counts) >= num_names * num_training_sections / TASK_ROWS


def test_balanced_panels_use_small_tasks(assert_small_tasks):
    assert_small_tasks("balanced_panels")


def test_published_value_buckets_are_written_in_parallel(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
    values.store_published_values(
        release(spark, data_dir), str(tmp_path), bucket_rows=TASK_ROWS
    )
    partition_ids = [
        part_file.name.split("-")[1] for part_file in tmp_path.rglob("part-*")
    ]
    assert len(set(partition_ids)) == len(partition_ids) >= NUM_CELLS / TASK_ROWS


def test_region_year_effects_use_small_tasks(assert_small_tasks):
    assert_small_tasks("region_year_effects")


@pytest.mark.parametrize(
    "name", ["resolve_latest_edition", "dedup_keep_first", "dedup_keep_max"]
)
def test_deduplication_uses_small_tasks(assert_small_tasks, name):
    assert_small_tasks(name)


def test_hot_key_duplicates_are_aggregated_before_shuffle_and_all_counted(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
    latest_df = dedup.keep_latest_edition(release(spark, data_dir))
    assert "partial_min_by" in get_query_plan(latest_df, "simple").split("Exchange")[-1]
    assert latest_df.filter("candidates > 1").select(
        "row_id", "candidates"
    ).collect() == [(1, NUM_COPIES + 1)]


def test_gap_filling_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("fill_series_gaps")


def test_outlier_detection_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("series_outliers")


def test_trend_forecast_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("series_trend_forecast")


def test_initial_stream_values_are_written_in_parallel(
    spark, data_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)
    values.store_starting_values(release(spark, data_dir), str(tmp_path))
    assert len(list(tmp_path.rglob("part-*"))) >= NUM_CELLS / TASK_ROWS
    assert values.read_current_values(spark, str(tmp_path)).count() == NUM_CELLS


def test_year_over_year_change_uses_small_tasks(assert_small_tasks):
    assert_small_tasks("year_over_year_change")
