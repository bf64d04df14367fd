"""Tests with hand-computed expected results for operators that are otherwise checked only against SQL."""

import pytest

from statpanel.model import DISTRICT, HIDDEN_VALUE, NO_DATA_VALUE
from statpanel.models.imputation import imputation_error
from statpanel.operators import (
    dedup,
    issues,
    panels,
    profile,
    rankings,
    releases,
    series,
    territories,
)
from statpanel.operators.labels import add_value_status
from tests.building import columns, frame, row
from tests.comparing import rows


def build_cells(spark, observations):
    return dedup.cells(frame(spark, observations))


def test_outlier_score_uses_median_absolute_deviation(spark):
    values = [10.0, 12.0, 11.0, 130.0, 14.0]
    outliers_df = series.detect_outliers(
        build_cells(
            spark, [row(year=2001 + n, value=value) for n, value in enumerate(values)]
        )
    )
    assert rows(outliers_df, "year", "series_median", "mad", "score") == [
        (2004, 12.0, 2.0, pytest.approx(39.7955))
    ]


def test_trend_is_fitted_only_on_values_in_latest_unit(spark):
    points = [
        (2000, 900.0, "кг"),
        (2001, 1.0, "тонн"),
        (2002, 2.0, "тонн"),
        (2003, 6.0, "тонн"),
    ]
    forecast_df = series.forecast_linear_trend(
        build_cells(
            spark, [row(year=year, value=x, unit=unit) for year, x, unit in points]
        )
    )
    assert rows(forecast_df, "point_count", "slope", "forecast_year", "forecast") == [
        pytest.approx((3, 2.5, 2004, 8.0))
    ]


def test_spread_statistics_for_four_regions(spark):
    spread_df = territories.compute_spread(
        build_cells(spark, [row(place=f"R{x}", value=x) for x in (1.0, 2.0, 3.0, 10.0)])
    )
    [stats] = rows(
        spread_df,
        "region_count",
        "value_min",
        "p10",
        "median",
        "p90",
        "value_max",
        "gini",
    )
    assert stats == pytest.approx((4, 1.0, 1.3, 2.5, 7.9, 10.0, 0.4375))


def test_per_capita_values_use_max_population_of_same_year(spark):
    population_rows = [
        row(code="P", subsection=f"S{x}", name="Численность населения", value=x)
        for x in (20.0, 50.0)
    ]
    per_capita_df = territories.per_capita(
        frame(spark, [*population_rows, row(value=200.0), row(year=2021, value=300.0)])
    )
    assert rows(
        per_capita_df.filter("indicator_code = 'K1'"),
        "year",
        "population",
        "per_capita",
    ) == [
        (2020, 50.0, 4.0),
        (2021, None, None),
    ]


def test_issue_triage_assigns_all_four_verdicts(spark):
    reports_df = columns(
        spark,
        issue_id=[1, 2, 3, 4],
        indicator_codes=[["K1", "K1", "K9"], ["K1"], ["K1"], None],
        object_name=[" СЕВЕРНАЯ область "] * 4,
        year=[2020] * 4,
        seen_value=[5.0, 7.0, 7.0, 5.0],
        expected_value=[6.0, 6.0, 8.0, 6.0],
    )
    assert rows(
        issues.triage_reports(
            reports_df, frame(spark, [row(value=5.0), row(value=6.0)])
        )
    ) == [
        (1, "K1", 2, "confirmed"),
        (1, "K9", 0, "not_found"),
        (2, "K1", 2, "already_fixed"),
        (3, "K1", 2, "differs"),
        (4, None, 0, "not_found"),
    ]


def test_duplicate_key_classification_assigns_all_three_causes(spark):
    variants = [
        {"place": "Южная область", "value": 2.0},
        {"source": "Свод", "value": 2.0},
        {"value": HIDDEN_VALUE},
    ]
    duplicate_rows = [
        row(year=year, **overrides)
        for year, variant in enumerate(variants, start=2001)
        for overrides in ({}, variant)
    ]
    assert rows(
        dedup.classify_duplicate_keys(frame(spark, [*duplicate_rows, row()])),
        "year",
        "cause",
        "conflicting",
    ) == [
        (2001, "shared_code", False),
        (2002, "overlapping_sources", True),
        (2003, "repeated", False),
    ]


def test_row_count_change_is_attributed_to_broadest_cause(spark):
    old_rows = [
        row(),
        row(year=2019),
        row(subsection="gone"),
        row(code="gone"),
        row(code="gone", year=2001),
    ]
    new_rows = [
        row(),
        row(),
        row(year=2019),
        row(year=2021),
        row(code="new", subsection="new"),
    ]
    assert rows(
        releases.reconcile_row_counts(frame(spark, old_rows), frame(spark, new_rows)),
        "cause",
        "change",
    ) == [
        ("more_rows", 1),
        ("new_indicator", 1),
        ("new_year", 1),
        ("same_rows", 0),
        ("withdrawn_breakdown", -1),
        ("withdrawn_indicator", -2),
    ]


def test_indicator_diff_uses_first_row_per_code(spark):
    old_df = frame(spark, [row(code=code) for code in "12345"])
    changed_rows = [
        row(code="2", name=None),
        row(code="3", section="Труд"),
        row(code="4", name="Новое", section="Труд"),
    ]
    new_df = frame(
        spark,
        [row(code="1"), row(code="1", name="Позднее"), *changed_rows, row(code="6")],
    )
    expected = [
        ("2", "renamed"),
        ("3", "moved"),
        ("4", "renamed_and_moved"),
        ("5", "withdrawn"),
        ("6", "added"),
    ]
    assert (
        rows(releases.diff_indicators(old_df, new_df), "indicator_code", "change")
        == expected
    )


def test_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_indicators(spark):
    observations = [
        row(),
        row(year=None, value=HIDDEN_VALUE),
        row(code="K2", value=NO_DATA_VALUE),
    ]
    cube_df = profile.build_coverage_cube(add_value_status(frame(spark, observations)))
    output_columns = (
        "all_years",
        "year",
        "row_count",
        "rows_ok",
        "rows_no_data",
        "rows_hidden",
        "indicator_count",
    )
    assert cube_df.count() == 12
    assert rows(cube_df.filter("all_sections AND all_levels"), *output_columns) == [
        (False, None, 1, 0, 0, 1, 1),
        (False, 2020, 2, 1, 1, 0, 2),
        (True, None, 3, 1, 1, 1, 2),
    ]


def test_region_ranking_uses_latest_year_and_breaks_ties_by_file_order(spark):
    region_values = [("Б", 5.0), ("А", 5.0), ("В", 9.0), ("А", 99.0)]
    excluded_rows = [
        row(place="Г", year=2019, value=99.0),
        row(place="Округ", level=DISTRICT, year=2021, value=99.0),
    ]
    observations_df = frame(
        spark,
        [
            *(row(place=region, value=value) for region, value in region_values),
            *excluded_rows,
        ],
    )
    assert rows(
        rankings.rank_regions_per_indicator(observations_df, 2),
        "rank",
        "object_name",
        "region_count",
    ) == [(1, "В", 3), (2, "Б", 3)]


def test_imputation_errors_are_relative_and_exclude_zero_and_null_actuals(spark):
    actual_values = [*[-100.0] * 10, 0.0, None]
    estimates = [
        *(-100.0 + abs_error * (-1) ** abs_error for abs_error in range(1, 11)),
        5.0,
        5.0,
    ]
    errors_df = imputation_error(
        columns(
            spark,
            indicator_code=["K1"] * 12,
            actual_value=actual_values,
            estimate=estimates,
        )
    )
    assert rows(errors_df) == [("K1", 10, 0.05, 0.09)]


def test_indices_are_chained_over_consecutive_years(spark):
    points = [(2001, 200.0), (2002, 50.0), (2003, 800.0), (2004, 0.0), (2005, 110.0)]
    index_rows = [
        row(year=year, value=value, unit="в процентах к прошлому году")
        for year, value in points
    ]
    chained_df = series.chain_indices(
        build_cells(spark, [*index_rows, row(year=2006, value=5.0)])
    )
    expected = [
        (2001, 2000, 200, 200),
        (2002, 2000, 100, 100),
        (2003, 2000, 800, 200),
        (2005, 2004, 110, 110),
    ]
    assert rows(chained_df, "year", "base_year", "chained_index", "mean_index") == [
        *map(pytest.approx, expected)
    ]


@pytest.mark.parametrize(
    ("years_by_region", "expected"),
    [
        (["1234", "1234", "23", "234"], (2, 4, 3)),
        (["1245", "1245"], (4, 5, 2)),
        (["123", "123", "23"], (1, 3, 2)),
        (["123456789", "19"], None),
    ],
    ids=["largest", "later end", "earlier start", "none"],
)
def test_selects_largest_balanced_panel(spark, years_by_region, expected):
    observations = [
        row(place=f"R{n}", year=int(year))
        for n, years in enumerate(years_by_region)
        for year in years
    ]
    actual = rows(
        panels.build_largest_balanced_panels(build_cells(spark, observations)),
        "year_from",
        "year_to",
        "region_count",
    )
    assert actual == (
        [expected] * (expected[1] - expected[0] + 1) * expected[2] if expected else []
    )
