import pytest
from pyspark.sql.functions import lit

from statpanel.model import HIDDEN_VALUE, LABELLED_COLUMNS, NO_DATA_VALUE
from statpanel.operators import checks
from statpanel.operators.checks import (
    ReleaseExpectations,
    ValidationPolicy,
    SchemaDifference,
)
from tests.building import LABELLED_ARROW_SCHEMA, NAN, columns, frame, row
from tests.comparing import rows


@pytest.fixture
def verdict(spark):
    def run_check(check, observations, **expectations):
        result = checks.run_checks(
            frame(spark, observations, LABELLED_ARROW_SCHEMA),
            ReleaseExpectations(**expectations),
            [check],
        ).first()
        return result.check_name, result.status, result.offenders

    return run_check


@pytest.mark.parametrize(
    ("names", "status"),
    [
        ([*reversed(LABELLED_COLUMNS), "row_id"], "ok"),
        ([*LABELLED_COLUMNS, "note"], "warn"),
        (LABELLED_COLUMNS[1:], "fail"),
        (["Section", *LABELLED_COLUMNS[1:]], "fail"),
    ],
)
def test_schema_comparison_uses_exact_column_names(names, status):
    assert SchemaDifference.of(names).status == status


@pytest.mark.parametrize(
    ("count", "sample_mode", "status"),
    [(2, False, "warn"), (3, False, "ok"), (2, True, "ok")],
)
def test_row_count(verdict, count, sample_mode, status):
    actual = verdict(
        checks.row_count_check, [row()] * count, min_rows=3, sample_mode=sample_mode
    )
    assert actual == ("Row count", status, None)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["ok"] * 79 + ["hidden"] * 21, ("value_status coverage", "warn", 0)),
        (["ok"] * 80 + ["no_data"] * 20, ("value_status coverage", "ok", 0)),
        (["ok", "OK", "", None], ("value_status values", "fail", 3)),
        ([], ("value_status coverage", "fail", 0)),
    ],
)
def test_status_values_and_coverage(verdict, labels, expected):
    assert (
        verdict(checks.status_check, [row(status=label) for label in labels])
        == expected
    )


@pytest.mark.parametrize(
    ("years", "status"),
    [
        ([2001, 2020], "ok"),
        ([2002, 2025], "warn"),
        ([2001, 2019], "warn"),
        ([None], "fail"),
    ],
)
def test_year_range(verdict, years, status):
    assert verdict(checks.year_check, [row(year=year) for year in years]) == (
        "Year range",
        status,
        None,
    )


def test_sentinel_check_flags_only_sentinels_labelled_ok(verdict):
    valid_rows = [row(value=HIDDEN_VALUE, status="no_data"), row(value=None)]
    assert verdict(checks.sentinel_check, valid_rows) == ("Sentinel leakage", "ok", 0)
    assert verdict(checks.sentinel_check, [*valid_rows, row(value=NO_DATA_VALUE)]) == (
        "Sentinel leakage",
        "fail",
        1,
    )


def test_duplicate_check_counts_all_duplicate_rows_and_treats_null_keys_as_equal(
    verdict,
):
    assert verdict(checks.duplicate_check, [row(), row(year=None)]) == (
        "Duplicate primary key",
        "ok",
        0,
    )
    assert verdict(checks.duplicate_check, [row(), *[row(year=None)] * 3]) == (
        "Duplicate primary key",
        "warn",
        3,
    )


def test_only_value_column_is_nullable(verdict):
    assert verdict(checks.null_check, [row(value=None), row(value=NAN, unit="ND")]) == (
        "Null values",
        "ok",
        0,
    )
    assert verdict(checks.null_check, [row(unit=None, status=None)]) == (
        "Null values",
        "warn",
        2,
    )


def test_extra_columns_are_checked_regardless_of_name(spark):
    extra_columns = {"sender.`note`": lit(None).cast("string"), "rows": lit(NAN)}
    results = checks.run_checks(
        frame(spark, [row()], LABELLED_ARROW_SCHEMA).withColumns(extra_columns)
    ).collect()
    assert (results[0].status, results[0].offenders) == ("warn", 2)
    assert results[6].detail == "Nulls in sender.`note` 1; rows 1"


def test_missing_column_fails_only_dependent_checks(spark):
    results = checks.run_checks(
        frame(spark, [row()], LABELLED_ARROW_SCHEMA).drop("year")
    ).collect()
    assert [result.status for result in results] == [
        "fail",
        "warn",
        "ok",
        "fail",
        "ok",
        "fail",
        "ok",
    ]
    assert "year" in results[3].detail


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        (
            ["ok", "warn"],
            [
                ("excused", 1, 0, 1, 0, True),
                ("lenient", 1, 1, 0, 0, True),
                ("strict", 1, 1, 0, 0, False),
            ],
        ),
        (
            ["ok", "fail"],
            [(mode, 1, 0, 0, 1, False) for mode in ("excused", "lenient", "strict")],
        ),
    ],
)
def test_quality_gate_can_ignore_warnings_but_not_failures(spark, statuses, expected):
    policies = {
        "lenient": ValidationPolicy(),
        "strict": ValidationPolicy(strict=True),
        "excused": ValidationPolicy(strict=True, ignore=["b"]),
    }
    assert (
        rows(
            checks.evaluate_quality_gate(
                columns(spark, check_name=["a", "b"], status=statuses), policies
            )
        )
        == expected
    )
