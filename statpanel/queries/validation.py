"""Queries for data quality checks, gates, reports, row quarantine and issue triage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statpanel.jobs.intake import quarantine_rows, write_sender_report
from statpanel.jobs.process import store_labelled, store_sample
from statpanel.jobs.validate import (
    ValidationResult,
    validate,
    validate_path,
    validate_stored,
)
from statpanel.model import LABELLED_COLUMNS
from statpanel.operators import checks
from statpanel.operators.checks import ReleaseExpectations, ValidationPolicy
from statpanel.operators.issues import triage_reports
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.joins import union_all
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.profiling import DATASET_PROFILE_SQL, SECTION_SUMMARY_SQL
from statpanel.queries.tables import (
    CURRENT,
    LEGACY,
    PRIOR,
    SUBMITTED,
    load_labelled,
    release,
    table,
    table_path,
)
from statpanel.sources.layout import Layout

GATE_POLICIES = {
    "default": ValidationPolicy(),
    "strict": ValidationPolicy(strict=True),
    "strict_ignoring": ValidationPolicy(
        strict=True,
        ignore=(
            checks.ROW_COUNT,
            checks.SENTINEL_LEAKAGE,
            checks.DUPLICATE_KEY,
            checks.NULL_VALUES,
        ),
    ),
}

_VERDICT = ("check_name", "status", "offenders")
_UNKNOWN_STATUS = "coalesce(value_status NOT IN ('ok', 'no_data', 'hidden'), true)"
_LEAKS = "value_status = 'ok' AND indicator_value IN (-99999999, -77777777)"


def _schema_sql(rows: str) -> str:
    return f"""
    SELECT [name FOR name IN {list(LABELLED_COLUMNS)} IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN names IF NOT list_contains({["row_id", *LABELLED_COLUMNS]}, name)] AS extra,
           CASE WHEN len(missing) > 0 THEN 'fail' WHEN len(extra) > 0 THEN 'warn' ELSE 'ok' END AS status
    FROM (SELECT list(column_name) AS names FROM (DESCRIBE SELECT * FROM {rows}))"""


def _checks_sql(rows: str) -> str:
    return f"""(
    SELECT 1 AS position, 'Schema' AS check_name, status, len(missing) + len(extra) AS offenders
    FROM ({_schema_sql(rows)})
    UNION ALL
    SELECT 2, 'Row count', if(count(*) < 1900000, 'warn', 'ok'), NULL FROM {rows}
    UNION ALL
    SELECT 3, if(bad > 0, 'value_status values', 'value_status coverage'),
           CASE WHEN bad > 0 OR total = 0 THEN 'fail' WHEN good / total < 0.8 THEN 'warn' ELSE 'ok' END, bad
    FROM (SELECT count(*) FILTER ({_UNKNOWN_STATUS}) AS bad, count(*) FILTER (value_status = 'ok') AS good,
                 count(*) AS total FROM {rows})
    UNION ALL
    SELECT 4, 'Year range', CASE WHEN count(year) = 0 THEN 'fail'
           WHEN min(year) > 2001 OR max(year) < 2020 THEN 'warn' ELSE 'ok' END, NULL FROM {rows}
    UNION ALL
    SELECT 5, 'Sentinel leakage', if(count(*) > 0, 'fail', 'ok'), count(*) FROM {rows} WHERE {_LEAKS}
    UNION ALL
    SELECT 6, 'Duplicate primary key', if(count(*) > 0, 'warn', 'ok'), count(*)
    FROM (FROM {rows} QUALIFY count(*) OVER (PARTITION BY {sql.NATURAL_KEY}) > 1)
    UNION ALL
    SELECT 7, 'Null values', if(sum(n) > 0, 'warn', 'ok'), sum(n)::BIGINT
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, indicator_value))) FROM {rows})
          ON COLUMNS(*) INTO NAME column_name VALUE n))"""


def _one_check_sql(position: int) -> str:
    return f"SELECT check_name, status, offenders FROM {_checks_sql(sql.labelled_subquery())} WHERE position = {position}"


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled release, validate the stored table and write its report."""
    root = scratch_path(spark, "validation")
    store_labelled(load_labelled(spark, data_dir), Layout.under(root))
    return _with_passed_flag(
        validate_stored(spark, Layout.under(root), f"{root}/report.md")
    )


def validate_submitted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a table labelled by external senders and write its report."""
    report_path = f"{scratch_path(spark, 'validation')}/report.md"
    return _with_passed_flag(
        validate_path(spark, table_path(data_dir, SUBMITTED), report_path)
    )


SUBMITTED_CHECKS_SQL = f"SELECT * FROM {_checks_sql(SUBMITTED)}"


def validate_sample_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate only the stored sample as a recurring smoke test, failing on any warning except duplicate keys."""
    root = scratch_path(spark, "validation")
    store_sample(load_labelled(spark, data_dir), Layout.under(root))
    policy = ValidationPolicy(strict=True, ignore=(checks.DUPLICATE_KEY,))
    result = validate_stored(
        spark,
        Layout.under(root),
        f"{root}/report.md",
        ReleaseExpectations(sample_mode=True),
        policy,
    )
    return result.checks.select(
        "position",
        "check_name",
        "status",
        policy.ignores().alias("ignored"),
        result.figures.select("total_rows").scalar().alias("rows_checked"),
        lit(result.passed).alias("passed"),
    )


# Requires a view named stored_sample, since SQL cannot reproduce the random sample.
STRICT_SAMPLE_VERDICTS_SQL = f"""
SELECT position, check_name, status, position = 6 AND status = 'warn' AS ignored,
       (SELECT count(*) FROM stored_sample) AS rows_checked, bool_and(status = 'ok' OR ignored) OVER () AS passed
FROM (SELECT * REPLACE (if(position = 2, 'ok', status) AS status) FROM {_checks_sql("stored_sample")})
"""


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven checks on the labelled release without writing data or a report."""
    return checks.run_checks(load_labelled(spark, data_dir)).drop("detail")


RUN_CHECKS_SQL = f"SELECT * FROM {_checks_sql(sql.labelled_subquery())}"


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each input table's column names with the 15 expected columns."""
    tables = {
        CURRENT: load_labelled(spark, data_dir),
        PRIOR: table(spark, data_dir, PRIOR),
        LEGACY: load_labelled(spark, data_dir, LEGACY),
        SUBMITTED: table(spark, data_dir, SUBMITTED),
    }
    schema_diffs = {
        name: checks.SchemaDifference.of(df.columns) for name, df in tables.items()
    }
    return spark.createDataFrame(
        [
            (name, diff.status, ",".join(diff.missing), ",".join(diff.extra))
            for name, diff in schema_diffs.items()
        ],
        "table_name string, status string, missing_columns string, extra_columns string",
    )


CHECK_SCHEMA_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, status, coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(extra, ','), '') AS extra_columns
    FROM ({_schema_sql(sql.labelled_subquery(name) if name in (CURRENT, LEGACY) else name)})"""
    for name in (CURRENT, PRIOR, LEGACY, SUBMITTED)
)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row count meets the minimum expected of a complete release."""
    return _run_single_check(spark, data_dir, checks.row_count_check)


CHECK_ROW_COUNT_SQL = _one_check_sql(2)


def check_value_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row has an allowed ``value_status`` and that enough rows have valid values."""
    return _run_single_check(spark, data_dir, checks.status_check)


CHECK_VALUE_STATUS_SQL = _one_check_sql(3)


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the release covers the expected year range."""
    return _run_single_check(spark, data_dir, checks.year_check)


CHECK_YEAR_RANGE_SQL = _one_check_sql(4)


def check_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current release and the submitted table for sentinel values labelled ``ok``."""
    tables = {
        CURRENT: load_labelled(spark, data_dir),
        SUBMITTED: table(spark, data_dir, SUBMITTED),
    }
    return union_all(
        checks.run_checks(df, suite=[checks.sentinel_check]).select(
            lit(name).alias("table_name"), *_VERDICT
        )
        for name, df in tables.items()
    )


CHECK_SENTINELS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, check_name, status, offenders FROM {_checks_sql(relation)} WHERE position = 5"
    for name, relation in ((CURRENT, sql.labelled_subquery()), (SUBMITTED, SUBMITTED))
)


def check_duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for rows with a duplicate natural key."""
    return _run_single_check(spark, data_dir, checks.duplicate_check)


CHECK_DUPLICATE_KEY_SQL = _one_check_sql(6)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in columns that should encode missing values as sentinels."""
    return _run_single_check(spark, data_dir, checks.null_check)


CHECK_NULLS_SQL = _one_check_sql(7)


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each invalid ``value_status`` in the submitted table."""
    return checks.count_unknown_statuses(release(spark, data_dir, SUBMITTED))


UNKNOWN_STATUSES_SQL = f"""
SELECT value_status, count(*) AS row_count, min(row_id) AS first_row_id
FROM submitted_observations WHERE {_UNKNOWN_STATUS} GROUP BY value_status
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, excluding missing values encoded as sentinels."""
    return checks.count_nulls_per_column(table(spark, data_dir, CURRENT))


NULL_COUNTS_SQL = """
SELECT column_name, null_count, null_count > 0 AND column_name <> 'indicator_value' AS unexpected
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, indicator_value))),
                      count(*) FILTER (indicator_value IS NULL OR isnan(indicator_value)) AS indicator_value
               FROM raw_observations)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""


def checks_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the content checks per source to identify which senders submitted invalid rows."""
    return checks.run_checks_by_group(table(spark, data_dir, SUBMITTED), ["source"])


CHECKS_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS row_count,
       CASE WHEN bool_or({_UNKNOWN_STATUS}) THEN 'fail'
            WHEN count(*) FILTER (value_status = 'ok') / count(*) < 0.8 THEN 'warn' ELSE 'ok' END AS status_check,
       CASE WHEN count(year) = 0 THEN 'fail'
            WHEN min(year) > 2001 OR max(year) < 2020 THEN 'warn' ELSE 'ok' END AS year_check,
       if(bool_or({_LEAKS}), 'fail', 'ok') AS sentinel_check,
       if(count(DISTINCT ({sql.NATURAL_KEY})) < count(*), 'warn', 'ok') AS duplicate_check,
       if(bool_or(has_null), 'warn', 'ok') AS null_check,
       'fail' NOT IN (status_check, year_check, sentinel_check) AS passed
FROM (SELECT *, row_id NOT IN (SELECT row_id FROM submitted_observations
                               WHERE COLUMNS(* EXCLUDE (indicator_value)) IS NOT NULL) AS has_null
      FROM submitted_observations)
GROUP BY source
"""


def sender_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted table, write a per-sender report of issues to fix, and return the findings."""
    root = scratch_path(spark, "findings")
    findings, _ = run_concurrently(
        spark,
        lambda: write_sender_report(
            release(spark, data_dir, SUBMITTED), f"{root}/senders.md"
        ),
        lambda: validate_path(
            spark, table_path(data_dir, SUBMITTED), f"{root}/report.md"
        ),
    )
    return findings


SENDER_FINDINGS_REPORT_SQL = f"""
WITH offences AS (
    SELECT source, 'unknown_status' AS finding, value_status AS item, 'fail' AS severity, row_id
    FROM submitted_observations WHERE {_UNKNOWN_STATUS}
    UNION ALL
    SELECT source, 'sentinel_leak', indicator_value::BIGINT::TEXT, 'fail', row_id
    FROM submitted_observations WHERE {_LEAKS}
    UNION ALL
    SELECT sender, 'null_column', item, 'warn', row_id
    FROM (UNPIVOT (SELECT row_id, source AS sender, COLUMNS(* EXCLUDE (row_id, indicator_value)) IS NULL
                   FROM submitted_observations)
          ON COLUMNS(* EXCLUDE (row_id, sender)) INTO NAME item VALUE is_null)
    WHERE is_null
    UNION ALL
    SELECT source, 'duplicate_key', indicator_code, 'warn', row_id
    FROM submitted_observations QUALIFY count(*) OVER (PARTITION BY source, {sql.NATURAL_KEY}) > 1
)
SELECT source, finding, item, severity, count(*) AS row_count, min(row_id) AS first_row_id,
       bool_or(severity = 'fail') OVER (PARTITION BY source) AS rejected
FROM offences GROUP BY source, finding, item, severity
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the prior, current and submitted tables can be published under each quality gate policy."""
    tables = {
        PRIOR: load_labelled(spark, data_dir, PRIOR),
        CURRENT: load_labelled(spark, data_dir),
        SUBMITTED: table(spark, data_dir, SUBMITTED),
    }
    return union_all(
        checks.evaluate_quality_gate(checks.run_checks(df), GATE_POLICIES).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


QUALITY_GATE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, mode, count(*) FILTER (status = 'ok')::INT AS n_ok,
           count(*) FILTER (status = 'warn' AND NOT waived)::INT AS n_warn,
           count(*) FILTER (status = 'warn' AND waived)::INT AS n_ignored,
           count(*) FILTER (status = 'fail')::INT AS n_fail,
           n_fail = 0 AND (mode = 'default' OR n_warn = 0) AS passed
    FROM (SELECT *, mode = 'strict_ignoring' AND position IN (2, 5, 6, 7) AS waived
          FROM (SELECT *, unnest(['default', 'strict', 'strict_ignoring']) AS mode
                FROM {_checks_sql(name if name == SUBMITTED else sql.labelled_subquery(name))}))
    GROUP BY mode""" for name in (PRIOR, CURRENT, SUBMITTED))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release's Markdown quality report and return its entries."""
    report_path = f"{scratch_path(spark, 'report')}/report.md"
    return validate(
        load_labelled(spark, data_dir), table_path(data_dir, CURRENT), report_path
    ).entries.drop("cells")


QUALITY_REPORT_SQL = f"""
SELECT 'summary' AS part, unnest(range(1, 13))::INT AS position,
       unnest(['Total rows', 'Indicators', 'Regions', 'Sections', 'Year range', 'Source collections', 'Rows: ok',
               'Rows: no_data', 'Rows: hidden', 'Valid value min', 'Valid value max', 'Valid value mean']) AS label,
       unnest([format('{{:,}}', n) FOR n IN [total_rows, total_indicators, total_regions, total_sections]]
              || [year_min || '–' || year_max, format('{{:,}}', source_count)]
              || [format('{{:,}} ({{:.1f}}%)', n, n / nullif(total_rows, 0) * 100)
                  FOR n IN [rows_ok, rows_no_data, rows_hidden]]
              || [replace(format('{{:,.4f}}', nullif(x, 'NaN')), 'inf', '∞')
                  FOR x IN [valid_value_min, valid_value_max, valid_value_mean]]) AS shown
FROM ({DATASET_PROFILE_SQL})
UNION ALL
SELECT 'checks', position, check_name, status FROM ({RUN_CHECKS_SQL})
UNION ALL
SELECT 'coverage', position, section, format('{{:,}} | {{}} | {{}} | {{}}', row_count, indicators, years, pct_ok)
FROM ({SECTION_SUMMARY_SQL})
"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the submitted table into accepted and quarantined rows, and return each row with its destination."""
    root = scratch_path(spark, "quarantine")
    split = quarantine_rows(
        release(spark, data_dir, SUBMITTED), f"{root}/accepted", f"{root}/quarantine"
    )
    destinations = {"accepted": split.accepted, "quarantine": split.quarantined}
    combined_df = union_all(
        df.withColumn("destination", lit(name)) for name, df in destinations.items()
    )
    return combined_df.select(
        "row_id", "destination", "reason", "source", "indicator_value", "value_status"
    )


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT row_id, if(reason IS NULL, 'accepted', 'quarantine') AS destination, reason, source, indicator_value,
       value_status
FROM (SELECT *, CASE WHEN {_UNKNOWN_STATUS} THEN 'unknown_status' WHEN {_LEAKS} THEN 'sentinel_leak' END AS reason
      FROM submitted_observations)
"""


def triage_issue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check user reports of incorrect values against the current release."""
    return triage_reports(
        table(spark, data_dir, "issue_reports"), table(spark, data_dir, CURRENT)
    )


TRIAGE_ISSUE_REPORTS_SQL = """
WITH claims AS (
    SELECT *, unnest(if(len(list_distinct(indicator_codes)) > 0, list_distinct(indicator_codes), [NULL])) AS code
    FROM issue_reports
)
SELECT issue_id, code AS indicator_code, count(row_id) AS matched_rows,
       CASE WHEN count(row_id) = 0 THEN 'not_found'
            WHEN bool_or(indicator_value = seen_value AND NOT isnan(seen_value)) THEN 'confirmed'
            WHEN bool_or(indicator_value = expected_value AND NOT isnan(expected_value)) THEN 'already_fixed'
            ELSE 'differs' END AS verdict
FROM claims c LEFT JOIN raw_observations o
    ON o.indicator_code = c.code AND o.year = c.year
    AND lower(trim(o.object_name, ' ')) = lower(trim(c.object_name, ' '))
GROUP BY issue_id, code
"""


def _with_passed_flag(result: ValidationResult) -> DataFrame:
    return result.checks.withColumn("passed", lit(result.passed))


def _run_single_check(
    spark: SparkSession, data_dir: str, check: checks.CheckBuilder
) -> DataFrame:
    return checks.run_checks(load_labelled(spark, data_dir), suite=[check]).select(
        *_VERDICT
    )
