"""Test every built-in query on typical, edge-case and empty tables against a SQL or brute-force reference."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from statpanel.queries import sql
from statpanel.queries.dimensions import BUILD_CATALOGUE_SQL
from statpanel.queries.index import QUERIES, get_equivalent_sql
from statpanel.queries.indicators import CODES_PER_RELEASE_SQL, MIGRATED_ROWS_SQL
from statpanel.queries.modelling import (
    FILED_INDICATORS_SQL,
    IMPUTATION_TARGETS_SQL,
    LATEST_CROSS_SECTIONS_SQL,
    POSITIVE_REGIONAL_CELLS_SQL,
)
from statpanel.queries.processing import CODEC_CONTENTS_SQL
from statpanel.queries.profiling import EXACT_SECTION_DISTINCTS_SQL, SORTED_VALUES_SQL
from statpanel.queries.samples import SAMPLE_QUOTAS_SQL
from statpanel.queries.validation import (
    RUN_CHECKS_SQL,
    STRICT_SAMPLE_VERDICTS_SQL,
    SUBMITTED_CHECKS_SQL,
)
from tests import brute_force
from tests.comparing import assert_same_table


@pytest.mark.parametrize("name", [name for name in QUERIES if get_equivalent_sql(name)])
def test_query_matches_equivalent_sql(tables, name):
    assert_same_table(tables.result(name), tables.sql(get_equivalent_sql(name)))


def test_scan_captures_file_row_number(tables):
    scan = f"read_parquet('{tables.data_dir}/raw_observations.parquet', file_row_number = true)"
    expected = tables.sql(
        f"SELECT file_row_number AS file_order, * EXCLUDE (file_row_number) FROM {scan}"
    )
    assert_same_table(tables.result("scan_parquet"), expected)


def test_inventory_matches_processing_outputs(tables):
    output_shapes = {
        row["output"]: (row["row_count"], row["column_count"])
        for row in tables.rows("process_release")
    }
    inventory = {row.pop("label"): row for row in tables.rows("table_inventory")}
    assert inventory.pop("Sample") == {
        "present": False,
        "row_count": None,
        "column_count": None,
        "size_mib": None,
    }
    assert set(inventory) == {"Full dataset", "Catalogue", "Objects", "Sections"}
    for label, row in inventory.items():
        assert row["present"] and row["size_mib"] > 0
        assert (row["row_count"], row["column_count"]) == output_shapes[
            label.split()[0].lower()
        ]


def test_all_codecs_store_identical_rows(tables):
    expected = tables.sql(CODEC_CONTENTS_SQL)
    assert_same_table(
        tables.result("export_parquet_codecs").drop_columns("size_bytes"), expected
    )
    assert all(row["size_bytes"] > 0 for row in tables.rows("export_parquet_codecs"))


@pytest.mark.parametrize(
    ("name", "checks"),
    [
        ("validate_release", RUN_CHECKS_SQL),
        ("validate_submitted_table", SUBMITTED_CHECKS_SQL),
    ],
    ids=["release", "submitted"],
)
def test_validation_reports_all_check_results(tables, name, checks):
    expected = tables.sql(
        f"SELECT *, bool_and(status <> 'fail') OVER () AS passed FROM ({checks})"
    )
    assert_same_table(tables.result(name).drop_columns("detail"), expected)
    assert all(row["detail"] for row in tables.rows(name))


def test_strict_sample_validation_matches_sql(tables):
    sample = tables.result("stratified_sample").drop_columns("position")
    expected = tables.sql(STRICT_SAMPLE_VERDICTS_SQL, stored_sample=sample)
    assert_same_table(tables.result("validate_sample_strict"), expected)


def test_stratum_row_counts_match_quotas(tables):
    quotas = {
        (section, level): quota
        for section, level, _, quota in tables.fetch(SAMPLE_QUOTAS_SQL)
    }
    strata_rows = tables.rows("union_strata")
    sample_ids = {row["row_id"] for row in tables.rows("stratified_sample")}
    assert (
        Counter((row["section"], row["object_level"]) for row in strata_rows) == quotas
    )
    assert sample_ids <= {row["row_id"] for row in strata_rows}
    assert len(sample_ids) == min(1000, len(strata_rows))


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stratified_sample", sql.labelled_subquery()),
        ("sample_exact_n", "raw_observations"),
    ],
    ids=["stratified", "uniform"],
)
def test_sampled_rows_are_unchanged_and_numbered_from_one(tables, name, source):
    sample = tables.result(name)
    assert sorted(sample["position"].to_pylist()) == list(range(1, sample.num_rows + 1))
    expected = tables.sql(f"FROM {source} SEMI JOIN drawn USING (row_id)", drawn=sample)
    assert_same_table(sample.drop_columns("position"), expected)


def test_uniform_sample_has_exact_size_and_is_unbiased(tables):
    percent_ranks = dict(
        tables.fetch(
            "SELECT row_id, percent_rank() OVER (ORDER BY row_id) FROM raw_observations"
        )
    )
    sample = sorted(tables.rows("sample_exact_n"), key=lambda row: row["position"])
    assert len(sample) == min(1000, len(percent_ranks))
    for half in filter(None, [sample[:500], sample[500:]]):
        assert 0.44 < np.mean([percent_ranks[row["row_id"]] for row in half]) < 0.56


def test_stratified_sample_is_unbiased_within_strata(tables):
    percent_ranks = dict(
        tables.fetch("""
        SELECT row_id, (row_number() OVER (stratum ORDER BY row_id) - 0.5) / count(*) OVER stratum
        FROM raw_observations WINDOW stratum AS (PARTITION BY section, object_level)""")
    )
    sampled_ranks = [
        percent_ranks[row["row_id"]] for row in tables.rows("stratified_sample")
    ]
    assert abs(sum(sampled_ranks) - len(sampled_ranks) / 2) <= 0.06 * len(sampled_ranks)


def test_preview_truncates_sample_text_columns(tables):
    expected = tables.sql(
        "SELECT * REPLACE (indicator_name[:60] AS indicator_name, comment[:40] AS comment) FROM drawn",
        drawn=tables.result("stratified_sample"),
    )
    assert_same_table(tables.result("export_preview"), expected)


def test_batch_search_matches_python_regex(tables):
    catalogue = tables.sql(
        f"FROM ({BUILD_CATALOGUE_SQL}) WHERE indicator_code IS NOT NULL"
    )

    def get_expected(field, text):
        if field not in catalogue.column_names:
            return "bad_field", None, None
        try:
            pattern = re.compile(text, re.IGNORECASE)
        except (TypeError, re.error):
            return "bad_pattern", None, None
        non_null_rows = (row for row in catalogue.to_pylist() if row[field] is not None)
        codes = sorted(
            row["indicator_code"] for row in non_null_rows if pattern.search(row[field])
        )
        return "ok", len(codes), ",".join(codes[:3])

    requests = tables.fetch(
        """
        SELECT request_id, coalesce(search_field, 'indicator_name'), search_text FROM search_requests"""
    )
    actual = [tuple(row.values()) for row in tables.rows("catalogue_search_batch")]
    assert sorted(actual) == sorted(
        (request_id, *get_expected(field, text)) for request_id, field, text in requests
    )


def test_approx_distinct_counts_are_within_tolerance(tables):
    exact_counts = tables.fetch(EXACT_SECTION_DISTINCTS_SQL)
    estimates = {row["section"]: row for row in tables.rows("approx_section_distincts")}
    assert tables.result("approx_section_distincts").num_rows == len(exact_counts)
    for section, row_count, series_count, key_count in exact_counts:
        assert estimates[section]["row_count"] == row_count
        assert estimates[section]["series_estimate"] == pytest.approx(
            series_count, rel=0.05, abs=3
        )
        assert estimates[section]["key_estimate"] == pytest.approx(
            key_count, rel=0.05, abs=3
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(tables):
    groups = tables.fetch(SORTED_VALUES_SQL)
    actual = tables.rows("approx_value_quantiles")
    estimates = {(row["indicator_code"], row["indicator_unit"]): row for row in actual}
    assert len(actual) == len(groups)
    for code, unit, values in groups:
        row, count = estimates[code, unit], len(values)
        assert (row["value_count"], row["value_min"], row["value_max"]) == (
            count,
            values[0],
            values[-1],
        )
        for percent in (1, 25, 50, 75, 99):
            ranks = np.flatnonzero(np.array(values) == row[f"p{percent:02}"]) + 1
            assert np.abs(ranks - percent / 100 * count).min() <= 0.005 * count + 1


def test_legacy_name_matches_have_highest_similarity(tables):
    query = "SELECT DISTINCT indicator_code, indicator_name FROM {} WHERE indicator_code || indicator_name IS NOT NULL"
    candidates = tables.fetch(query.format("raw_observations"))
    matches = tables.rows("legacy_name_matches")
    legacy_pairs = [(row["legacy_code"], row["legacy_name"]) for row in matches]
    assert sorted(legacy_pairs) == sorted(
        tables.fetch(query.format("legacy_observations"))
    )
    for row in matches:
        scores = {
            pair: brute_force.trigram_similarity(row["legacy_name"], pair[1])
            for pair in candidates
        }
        if max(scores.values()) < 0.6:
            assert (row["current_code"], row["current_name"], row["similarity"]) == (
                None,
                None,
                None,
            )
        else:
            assert (
                row["similarity"]
                == scores[row["current_code"], row["current_name"]]
                == max(scores.values())
            )


def test_unified_indicators_cover_every_code_consistently(tables):
    unified = tables.rows("unify_indicator_names")
    actual = [
        (row["release"], row["indicator_code"], row["row_count"]) for row in unified
    ]
    assert sorted(actual) == sorted(tables.fetch(CODES_PER_RELEASE_SQL))
    non_legacy_rows = [
        row for row in unified if row["release"] != "legacy_observations"
    ]
    mappings = {
        (row["indicator_code"], row["stable_code"], row["agreed_name"])
        for row in non_legacy_rows
    }
    assert len(mappings) == len({row["indicator_code"] for row in non_legacy_rows})
    assert {row["stable_code"] for row in non_legacy_rows} <= {
        row["indicator_code"] for row in non_legacy_rows
    }


def test_migration_uses_unified_codes(tables):
    expected = tables.sql(
        MIGRATED_ROWS_SQL, unified=tables.result("unify_indicator_names")
    )
    assert_same_table(tables.result("migrate_legacy_release"), expected)


def test_harmonise_units_yields_one_currency_unit_per_indicator(tables):
    from_clause = "FROM converted WHERE indicator_unit IN ('руб.', 'тыс. руб.', 'млн руб.') AND indicator_code IS NOT NULL"
    query = f"SELECT indicator_code {from_clause} GROUP BY 1 HAVING count(DISTINCT unit) > 1"
    assert not tables.fetch(query, converted=tables.result("harmonise_units"))


def test_region_and_year_effects_match_full_regression(tables):
    fitted = tables.result("region_year_effects")
    assert_same_table(
        fitted.drop_columns(["expected_value", "ratio"]),
        tables.sql(POSITIVE_REGIONAL_CELLS_SQL),
    )
    panels = defaultdict(list)
    for row in fitted.to_pylist():
        panels[row["indicator_code"], row["subsection"]].append(row)
    for panel in panels.values():
        cells = [
            (row["object_name"], row["year"], row["indicator_value"]) for row in panel
        ]
        assert [row["expected_value"] for row in panel] == pytest.approx(
            brute_force.fit_two_way_fixed_effects(cells), rel=1e-9
        )
        assert all(
            row["ratio"] == row["indicator_value"] / row["expected_value"]
            for row in panel
        )


def get_latest_cross_sections(tables):
    latest = tables.fetch(LATEST_CROSS_SECTIONS_SQL)
    return {
        (code, subsection): dict(zip(names, values))
        for code, subsection, names, values in latest
    }


def test_similar_indicators_are_near_optimal(tables):
    brute_force.assert_matches_near_optimal(
        tables.rows("similar_indicators"), get_latest_cross_sections(tables)
    )


def test_region_clusters_are_near_optimal(tables):
    brute_force.assert_clusters_near_optimal(
        tables.rows("cluster_regions"), get_latest_cross_sections(tables)
    )


def test_section_classifier_beats_majority_class_baseline(tables):
    predictions = tables.result("classify_indicator_section")
    assert_same_table(
        predictions.drop_columns("predicted_section"), tables.sql(FILED_INDICATORS_SQL)
    )
    labelled_rows = [
        row for row in predictions.to_pylist() if row["section"] is not None
    ]
    train_counts = Counter(
        row["section"] for row in labelled_rows if not row["held_out"]
    )
    assert set(predictions["predicted_section"].to_pylist()) <= set(train_counts)
    holdout_rows = [row for row in labelled_rows if row["held_out"]]
    if len(holdout_rows) >= 20:
        accuracy = np.mean(
            [row["predicted_section"] == row["section"] for row in holdout_rows]
        )
        assert (
            accuracy
            >= np.mean(
                [
                    row["section"] == train_counts.most_common(1)[0][0]
                    for row in holdout_rows
                ]
            )
            + 0.1
        )


def test_imputation_covers_all_targets_and_beats_series_mean_baseline(tables):
    estimates = tables.result("impute_missing_values")
    targets = tables.sql(IMPUTATION_TARGETS_SQL)
    assert_same_table(estimates.drop_columns("estimate"), targets.drop_columns("mean"))
    assert np.isfinite(estimates["estimate"].to_numpy()).all()
    [(holdout_count, model_error, baseline_error)] = tables.fetch(
        """
        SELECT count(*), median(abs(estimate / actual_value - 1)), median(abs(mean / actual_value - 1))
        FROM estimates NATURAL JOIN targets WHERE actual_value <> 0""",
        estimates=estimates,
        targets=targets,
    )
    assert (
        sum(row["held_out_count"] for row in tables.rows("imputation_accuracy"))
        == holdout_count
    )
    # Skip the accuracy check for the edge-case tables: their few values are random noise and cannot be predicted.
    if holdout_count >= 1000:
        assert model_error <= 0.5 * baseline_error
