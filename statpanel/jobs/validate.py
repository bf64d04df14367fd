"""Run seven data quality checks on a labelled table, write a report and return a pass/fail result."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from statpanel.model import ANY_RELEASE_SCHEMA
from statpanel.operators.checks import (
    DEFAULT_POLICY,
    FULL_RELEASE,
    ReleaseExpectations,
    ValidationPolicy,
    evaluate_quality_gate,
    add_unknown_status_details,
    run_checks,
)
from statpanel.operators.labels import conform_to_schema
from statpanel.operators.profile import (
    compute_summary_metrics,
    format_section_summary,
    preaggregate_observations,
)
from statpanel.operators.report import render_report_markdown, build_report_entries
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.staging import checkpoint
from statpanel.sources import files
from statpanel.sources.layout import FULL, Layout, find_first_current_sample
from statpanel.sources.parquet import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The pass/fail outcome, with the check results, summary metrics and report entries."""

    passed: bool
    checks: DataFrame
    figures: DataFrame
    entries: DataFrame


def validate_stored(
    spark: SparkSession,
    layout: Layout,
    report_path: str,
    expected: ReleaseExpectations = FULL_RELEASE,
    policy: ValidationPolicy = DEFAULT_POLICY,
) -> ValidationResult:
    """Validate the full table of a processed release or, in sample mode, its first sample.

    A missing table raises an error, because falling back to another table would give a misleading result.
    """
    table_name = (
        find_first_current_sample(spark, layout) if expected.sample_mode else FULL
    )
    if table_name is None:
        raise FileNotFoundError(f"No sample in {layout.samples_dir}")
    return validate_path(spark, layout.path(table_name), report_path, expected, policy)


def validate_path(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    expected: ReleaseExpectations = FULL_RELEASE,
    policy: ValidationPolicy = DEFAULT_POLICY,
) -> ValidationResult:
    """Validate the Parquet table at ``input_path`` using its existing columns and labels."""
    return validate(
        read_parquet(spark, input_path), input_path, report_path, expected, policy
    )


def validate(
    df: DataFrame,
    source: str,
    report_path: str,
    expected: ReleaseExpectations = FULL_RELEASE,
    policy: ValidationPolicy = DEFAULT_POLICY,
) -> ValidationResult:
    """Validate and profile a table, and write a report for ``source`` whether it passes or fails."""
    spark = df.sparkSession
    conformed_df = conform_to_schema(df, ANY_RELEASE_SCHEMA, lenient=True)

    def profile_table() -> list[DataFrame]:
        agg_df = checkpoint(preaggregate_observations(conformed_df))
        return run_concurrently(
            spark,
            lambda: checkpoint(compute_summary_metrics(conformed_df, agg_df)),
            lambda: format_section_summary(agg_df),
        )

    def evaluate_checks() -> tuple[DataFrame, Row]:
        results = checkpoint(run_checks(df, expected))
        gate_row = evaluate_quality_gate(results, {"given": policy}).first()
        return (
            add_unknown_status_details(results, df) if gate_row.n_fail else results
        ), gate_row

    (checks, gate_result), (metrics, sections) = run_concurrently(
        spark, evaluate_checks, profile_table
    )
    entries = build_report_entries(metrics, checks, sections)
    lines = render_report_markdown(
        entries, source, datetime.now(UTC), sample_mode=expected.sample_mode
    )
    files.write_lines(spark, report_path, lines)

    counts = (
        gate_result.n_ok,
        gate_result.n_warn,
        gate_result.n_ignored,
        gate_result.n_fail,
    )
    log.info(
        "%s: %d ok, %d warned, %d ignored, %d failed; see %s",
        source,
        *counts,
        report_path,
    )
    return ValidationResult(gate_result.passed, checks, metrics, entries)
