"""Unit tests for operator behaviour on small datasets."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from statpanel.model import HIDDEN_VALUE, NO_DATA_VALUE
from statpanel.operators import (
    changes,
    dedup,
    dimensions,
    names,
    profile,
    rankings,
    reshape,
    series,
    territories,
    units,
)
from statpanel.operators.labels import add_value_status, filter_valid
from statpanel.operators.releases import compare_release_metrics, diff_values
from statpanel.operators.search import run_search_requests, search
from tests.building import (
    FEED_ARROW_SCHEMA,
    NAN,
    START_TIME,
    columns,
    frame,
    make_message,
    row,
)
from tests.comparing import rows


def test_catalogue_uses_first_description_and_most_frequent_valid_unit_with_alphabetical_tiebreak(
    spark,
):
    observations = [
        row(section="Я", name=None, unit="я"),
        *(
            row(section="А", unit=unit)
            for unit in ["б", "я", "б", "ND", "ND", "ND", None, None, None]
        ),
        row(code="K2", name="Без единицы", unit="CD"),
        row(code=None, name="Без кода"),
    ]
    assert rows(dimensions.catalogue(frame(spark, observations).repartition(5))) == [
        (None, "Без кода", "Население", None),
        ("K1", None, "Я", "б"),
        ("K2", "Без единицы", "Население", None),
    ]


def test_section_row_count_excludes_null_codes_but_share_includes_them(spark):
    observations = [
        *[row()] * 17,
        *[row(code=None, value=HIDDEN_VALUE)] * 783,
        row(section=None),
    ]
    assert rows(dimensions.sections(add_value_status(frame(spark, observations)))) == [
        ("Население", 17, 1, 2020, 2020, 0.0213)
    ]


def test_nan_counts_as_ok_but_is_excluded_from_value_statistics(spark):
    metrics_df = profile.compute_summary_metrics(
        add_value_status(
            frame(spark, [row(value=x) for x in (1.0, 3.0, NAN, HIDDEN_VALUE)])
        )
    )
    assert rows(
        metrics_df, "rows_ok", "valid_value_min", "valid_value_max", "valid_value_mean"
    ) == [(3, 1.0, 3.0, 2.0)]


@pytest.mark.parametrize(
    ("ranking", "expected"),
    [
        (rankings.top_by_first_row, [("Б", 5.0), ("А", 1.0), ("Г", None)]),
        (rankings.top_by_largest_row, [("А", 9.0), ("Б", 5.0), ("Г", None)]),
        (
            rankings.top_of_latest_year,
            [("А", 9.0), ("Б", 5.0), ("А", 1.0), ("Г", None)],
        ),
        (
            rankings.top_rows,
            [("В", 99.0), ("А", 9.0), ("Б", 5.0), ("А", 1.0), ("Г", None)],
        ),
    ],
)
def test_rankings_select_different_candidate_rows(spark, ranking, expected):
    data = [("Г", 2020, NAN), ("А", 2020, 1.0), ("А", 2020, 9.0), ("Б", 2020, 5.0)]
    data += [("В", 2019, 99.0), ("В", 2021, NO_DATA_VALUE)]
    valid_df = filter_valid(
        add_value_status(
            frame(
                spark,
                [
                    row(place=region, year=year, value=value)
                    for region, year, value in data
                ],
            )
        )
    )
    assert [
        record[1:]
        for record in rows(ranking(valid_df), "rank", "object_name", "indicator_value")
    ] == expected


def test_ranking_is_empty_when_all_years_are_null(spark):
    assert rankings.top_by_first_row(frame(spark, [row(year=None)])).isEmpty()


def test_pivot_drops_early_year_columns_but_keeps_rows(spark):
    recent_rows = [row(place="А", year=2015, value=value) for value in (2.0, 3.0)]
    wide_df = reshape.pivot_yearly_means(
        frame(spark, [*recent_rows, row(place="Б", year=2014)])
    )
    assert (wide_df.columns, rows(wide_df)) == (
        ["object_name", "y2015"],
        [("А", 2.0), ("Б", None)],
    )


def test_search_ignores_cyrillic_case_and_supports_literal_matching(spark):
    catalogue_df = columns(
        spark,
        indicator_code=["1", "2", "3"],
        indicator_name=["Зарплата (средняя)", "Учёт", None],
    )
    for pattern, expected_codes in {
        "ЗАРПЛАТА": ["1"],
        "з.*а": ["1"],
        r"^\w+$": ["2"],
        "учет": [],
        "": ["1", "2"],
    }.items():
        assert [
            code for (code,) in rows(search(catalogue_df, pattern), "indicator_code")
        ] == expected_codes
    assert search(catalogue_df, "А (СР", literal=True).count() == 1
    with pytest.raises(ValueError, match="comment"):
        search(catalogue_df, "а", "comment")


def test_batching_search_requests_does_not_change_results(spark):
    catalogue_df = dimensions.catalogue(
        frame(spark, [row(code=f"K{number}", name="а" * number) for number in range(6)])
    )
    patterns = ["а", "а{4}", "б", "а", "("]
    requests_df = columns(
        spark,
        request_id=range(5),
        search_field=["indicator_name"] * 5,
        search_text=patterns,
    )
    assert rows(
        run_search_requests(catalogue_df, requests_df, searches_per_pass=2)
    ) == [
        (0, "ok", 5, "K1,K2,K3"),
        (1, "ok", 2, "K4,K5"),
        (2, "ok", 0, ""),
        (3, "ok", 5, "K1,K2,K3"),
        (4, "bad_pattern", None, None),
    ]


def test_dedup_prefers_valid_value_over_sentinel_in_later_edition(spark):
    editions = [
        ("Свод", 1.0),
        ("Свод, 2022", 2.0),
        ("Свод, 2023", 3.0),
        ("Свод, 2023", 4.0),
        ("2024", HIDDEN_VALUE),
    ]
    deduplicated_df = dedup.keep_latest_edition(
        frame(spark, [row(source=source, value=value) for source, value in editions])
    )
    assert rows(deduplicated_df, "indicator_value", "edition", "candidates") == [
        (3.0, 2023, 5)
    ]


def test_series_are_not_compared_or_interpolated_across_unit_change(spark):
    points = [(2010, -10.0, "т"), (2011, 0.0, "т"), (2012, 6.0, "т"), (2014, 8.0, "т")]
    points += [(2016, 1.0, "кг"), (2017, 2.0, None)]
    cells_df = dedup.cells(
        frame(
            spark,
            [row(year=year, value=value, unit=unit) for year, value, unit in points],
        )
    )
    assert [
        record[1:]
        for record in rows(
            series.compute_yearly_change(cells_df),
            "year",
            "unit_changed",
            "change",
            "growth",
        )
    ] == [
        (None, None, None),
        (False, 10.0, 1.0),
        (False, 6.0, None),
        (None, None, None),
        (None, None, None),
        (True, None, None),
    ]
    filled_df = series.fill_gaps(cells_df).filter(col("origin") != "observed")
    assert rows(filled_df, "year", "value", "origin") == [
        (2013, 7.0, "interpolated"),
        (2015, None, "unit_break"),
    ]


def test_reconcile_totals_returns_all_four_verdicts(spark):
    total_and_parts = [
        (5.0, 2.0, 3.0),
        (2.5, 2.0, 3.0),
        (9.0, 2.0, 3.0),
        (2.0, 2.0, NAN),
        (2.0, 2.0, 3.0),
    ]
    observations = [
        row(year=year, place=region, value=value)
        for year, values in enumerate(total_and_parts, start=2001)
        for region, value in zip("ОАБ", values)
    ]
    hierarchy_df = columns(
        spark,
        object_name=list("ААБ"),
        parent_name=list("ООО"),
        year_from=[2001] * 3,
        year_to=[None, None, 2004],
    )
    verdicts = rows(
        territories.reconcile_totals(frame(spark, observations), hierarchy_df),
        "year",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == [
        "sum",
        "between",
        "mismatch",
        "incomplete",
        "sum",
    ]


def test_diff_of_identical_releases_is_empty(spark):
    release_df = frame(
        spark, [row(unit=None), row(year=2021, value=NAN), row(year=2022, value=-0.0)]
    )
    assert diff_values(release_df, release_df).isEmpty()


def test_release_comparison_detects_new_failure_when_old_failure_is_fixed(spark):
    old_df, new_df = (
        add_value_status(frame(spark, [record]))
        for record in (row(year=None), row(value=None))
    )
    assert rows(
        compare_release_metrics(old_df, new_df).filter("metric = 'failing_checks'")
    ) == [("failing_checks", 1, 1, 0, False)]


def test_converts_values_to_primary_unit_and_preserves_sentinels(spark):
    observations = [
        *(row(year=year, value=2500.0, unit="тыс. руб.") for year in range(2001, 2005)),
        row(year=2010, value=3.5, unit="млн руб."),
        row(year=2010, value=HIDDEN_VALUE, unit="млн руб."),
        row(year=2010, value=4.0, unit="ND"),
        row(year=2011, value=700.0, unit="руб."),
        row(year=2012, value=8.0, unit="тыс. руб. (оценка)"),
        *[row(year=2013, value=1.0, unit="тонн")] * 2,
        row(year=2013, value=2.0, unit="в тыс. тонн"),
        row(year=2013, value=500.0, unit="кг"),
        row(year=2013, value=3.0, unit=None),
    ]
    converted_df = units.with_unit_conversion(frame(spark, observations))
    converted_rows = rows(converted_df, "row_id", "value", "unit", "factor", "outcome")
    assert [record[1:] for record in converted_rows[3:]] == [
        (2500.0, "тыс. руб.", 1.0, "unchanged"),
        (3500.0, "тыс. руб.", 1000.0, "rescaled"),
        (HIDDEN_VALUE, "тыс. руб.", 1.0, "relabelled"),
        (4.0, "ND", None, "no_unit"),
        (0.7, "тыс. руб.", 0.001, "rescaled"),
        (8.0, "тыс. руб.", 1.0, "relabelled"),
        *[(1.0, "тонн", 1.0, "incompatible")] * 2,
        (2000.0, "тонн", 1000.0, "incompatible"),
        (0.5, "тонн", 0.001, "incompatible"),
        (3.0, None, None, "no_unit"),
    ]
    assert set(rows(converted_df, "primary_unit")) == {("тыс. руб.",)}
    harmonised_rows = rows(
        units.harmonise(frame(spark, observations)),
        "row_id",
        "indicator_value",
        "indicator_unit",
    )
    assert harmonised_rows == [record[:3] for record in converted_rows]


def test_null_unit_passes_filter_but_is_excluded_from_unit_counts(spark):
    df = frame(spark, [row(unit=unit) for unit in ("ND", "CD", None, None, "шт.")])
    assert rows(units.without_placeholder_units(df), "indicator_unit") == [
        (None,),
        (None,),
        ("шт.",),
    ]
    assert rows(units.count_units(df), "indicator_unit", "row_count") == [("шт.", 1)]


def test_crosswalk_counts_distinct_candidate_codes(spark):
    current = [row(code=f"K{number}", name="Всего") for number in range(50)]
    current += [row(code="K1", name="Итого"), row(code="K99", name="ИТОГО")]
    legacy = [
        row(code="1", name="всего:"),
        row(code="1", name="итого"),
        row(code="2", name="—"),
    ]
    assert rows(
        names.build_crosswalk(
            frame(spark, legacy), frame(spark, [*current, row(name="…")])
        )
    ) == [
        ("1", None, 51, "ambiguous", 2),
        ("2", None, 0, "unmatched", 1),
    ]


def test_crosswalk_matches_brute_force_for_common_and_rare_names(spark):
    rng = random.Random(5)

    def generate_names_by_code(code_count):
        choices = [
            *["всего", "итого", "прочие"] * 15,
            *(f"имя {number}" for number in range(60)),
        ]
        return {
            f"K{code}": set(rng.choices(choices, k=rng.randint(1, 4)))
            for code in range(code_count)
        }

    legacy_names = generate_names_by_code(70)
    current_names = generate_names_by_code(90)
    legacy_df, current_df = (
        frame(
            spark,
            [
                row(code=code, name=name)
                for code in names_by_code
                for name in names_by_code[code]
            ],
        )
        for names_by_code in (legacy_names, current_names)
    )
    candidates = {
        code: [
            candidate
            for candidate in current_names
            if legacy_names[code] & current_names[candidate]
        ]
        for code in legacy_names
    }
    expected = [
        (code, matches[0] if len(matches) == 1 else None, len(matches))
        for code, matches in sorted(candidates.items())
    ]
    assert (
        rows(
            names.build_crosswalk(legacy_df, current_df),
            "legacy_code",
            "current_code",
            "candidate_count",
        )
        == expected
    )


@pytest.mark.parametrize("periods", [1, 5, 1000])
def test_history_matches_sequential_replay_regardless_of_period_count(
    spark, monkeypatch, periods
):
    monkeypatch.setattr(changes, "PERIODS_PER_PARTITION", periods)
    rng = random.Random(3)
    change_kinds = ["upsert"] * 4 + ["delete"]
    values = [1.0] * 6 + [NAN, NAN, None]
    hours = rng.choices(range(200), k=300)
    messages = [
        make_message(n, hour, rng.choice(change_kinds), value=rng.choice(values))
        for n, hour in enumerate(hours)
    ]
    expected_versions, current_state = [], None
    for published_at, message in sorted(
        {message["published_at"]: message for message in messages}.items()
    ):
        new_state = (
            repr(message["indicator_value"])
            if message["change_kind"] == "upsert"
            else None
        )
        if new_state != current_state:
            if current_state:
                expected_versions[-1]["valid_to"] = published_at
            if new_state:
                expected_versions.append(
                    {
                        "message_id": message["message_id"],
                        "valid_from": published_at,
                        "valid_to": None,
                    }
                )
            current_state = new_state
    history_df = changes.history(frame(spark, messages * 2, FEED_ARROW_SCHEMA))
    assert (
        history_df.toArrow()
        .select(list(expected_versions[0]))
        .sort_by("valid_from")
        .to_pylist()
        == expected_versions
    )


def test_reinsert_after_delete_within_period_creates_new_version(spark):
    messages = [
        make_message(1, 0.0),
        make_message(2, 0.25, "delete"),
        make_message(3, 0.5),
    ]
    history = (
        changes.history(frame(spark, messages, FEED_ARROW_SCHEMA))
        .toArrow()
        .sort_by("message_id")
    )
    assert history["valid_to"].to_pylist() == [START_TIME + timedelta(minutes=15), None]
