"""Ingest external data, storing accepted rows and quarantining the rest with a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statpanel.model import LABELLED_COLUMNS
from statpanel.operators.checks import rejection_reason
from statpanel.operators.findings import render_findings_markdown, build_sender_findings
from statpanel.operators.records import LOADED, parse_records
from statpanel.plans.concurrency import run_concurrently
from statpanel.sources import files
from statpanel.sources.parquet import write_parquet


@dataclass(frozen=True)
class IngestionResult:
    """DataFrames over the accepted and quarantine tables written during ingestion."""

    accepted: DataFrame
    quarantined: DataFrame


def load_records(
    records: DataFrame, accepted_path: str, quarantine_path: str
) -> IngestionResult:
    """Load CSV records as labelled observations, quarantining the rest with their file name, text and outcome."""
    parsed_df = parse_records(records)
    accepted_df = parsed_df.filter(col("outcome") == LOADED).select(
        "record_id", *LABELLED_COLUMNS
    )
    rejected_df = parsed_df.filter(col("outcome") != LOADED).select(
        *records.columns, "outcome"
    )
    return _write_ingestion_tables(
        accepted_df, accepted_path, rejected_df, quarantine_path
    )


def quarantine_rows(
    submitted_df: DataFrame, accepted_path: str, quarantine_path: str
) -> IngestionResult:
    """Write the publishable rows of a submitted table and quarantine those that would fail validation."""
    reason = rejection_reason()
    rejected_df = submitted_df.filter(reason.isNotNull()).withColumn("reason", reason)
    return _write_ingestion_tables(
        submitted_df.filter(reason.isNull()),
        accepted_path,
        rejected_df,
        quarantine_path,
    )


def write_sender_report(submitted_df: DataFrame, report_path: str) -> DataFrame:
    """Write a Markdown report of data quality issues per sender, and return the underlying findings."""
    findings = build_sender_findings(submitted_df)
    files.write_lines(
        submitted_df.sparkSession, report_path, render_findings_markdown(findings)
    )
    return findings


def _write_ingestion_tables(
    accepted_df: DataFrame,
    accepted_path: str,
    rejected_df: DataFrame,
    quarantine_path: str,
) -> IngestionResult:
    return IngestionResult(
        *run_concurrently(
            accepted_df.sparkSession,
            lambda: write_parquet(accepted_df, accepted_path),
            lambda: write_parquet(rejected_df, quarantine_path),
        )
    )
