"""Validate a new release, compare it with the current one and publish it if validation passes."""

import json
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statpanel.jobs.process import DEFAULT_OPTIONS, ProcessOptions, process
from statpanel.jobs.validate import validate
from statpanel.operators.checks import (
    DEFAULT_POLICY,
    FULL_RELEASE,
    ReleaseExpectations,
    ValidationPolicy,
)
from statpanel.operators.labels import add_value_status
from statpanel.sources import files, stamps
from statpanel.sources.layout import Layout, validate_release_name
from statpanel.sources.parquet import read_parquet
from statpanel.sources.versions import VersionedFolder

_CHANGE_LOG_SCHEMA = (
    "release string, offered_at timestamp, row_count long, year_min long, year_max long, passed boolean, "
    "previous_release string, rows_grew boolean, years_extended boolean, report_path string"
)


@dataclass(frozen=True)
class PublishAttempt:
    """A change log entry. The comparison fields are null if no release was previously published."""

    release: str
    offered_at: str
    row_count: int
    year_min: int | None
    year_max: int | None
    passed: bool
    previous_release: str | None
    rows_grew: bool | None
    years_extended: bool | None
    report_path: str


@dataclass(frozen=True)
class PublishedRelease:
    """The release currently visible to readers."""

    release: str
    layout: Layout


def publish_release(
    spark: SparkSession,
    input_path: str,
    release: str,
    root: str,
    options: ProcessOptions = DEFAULT_OPTIONS,
    expected: ReleaseExpectations = FULL_RELEASE,
    policy: ValidationPolicy = DEFAULT_POLICY,
) -> PublishAttempt:
    """Validate a raw release and publish it to ``root`` if it passes.

    Every attempt writes a report and a change log entry. Validation runs first, so no tables are written for a
    rejected release. An accepted release is staged in a new directory, then a single commit atomically switches all
    outputs and serves as the log entry. Retrying the currently published attempt is a no-op that returns its entry.
    """
    versions = VersionedFolder(spark, root)
    base_version = versions.latest()
    previous_attempt = base_version.notes["offer"] if base_version else {}
    idempotency_key = repr(
        (
            release,
            stamps.compute_fingerprint(spark, input_path),
            options,
            expected,
            policy,
        )
    )
    if base_version and base_version.notes.get("origin") == idempotency_key:
        return PublishAttempt(**previous_attempt)
    attempted_at = datetime.now(UTC)
    entry_name = f"{attempted_at:%Y%m%dT%H%M%S%f}-{validate_release_name(release)}"
    report_path = f"{root}/reports/{entry_name}.md"

    raw_df = read_parquet(spark, input_path)
    labelled = (
        add_value_status(raw_df) if "indicator_value" in raw_df.columns else raw_df
    )
    validation = validate(labelled, input_path, report_path, expected, policy)
    metrics = validation.figures.first()
    attempt = PublishAttempt(
        release=release,
        offered_at=attempted_at.isoformat(),
        row_count=metrics.total_rows,
        year_min=metrics.year_min,
        year_max=metrics.year_max,
        passed=validation.passed,
        previous_release=previous_attempt.get("release"),
        rows_grew=_exceeds(metrics.total_rows, previous_attempt.get("row_count")),
        years_extended=_exceeds(metrics.year_max, previous_attempt.get("year_max")),
        report_path=report_path,
    )
    if attempt.passed:
        folder = versions.new_folder()
        process(spark, input_path, Layout.under(versions.path(folder)), options)
        versions.commit(
            base_version, folder=folder, origin=idempotency_key, offer=asdict(attempt)
        )
    else:
        files.create_text_atomically(
            spark, f"{root}/changelog/{entry_name}.json", json.dumps(asdict(attempt))
        )
    return attempt


def published(spark: SparkSession, root: str) -> PublishedRelease | None:
    """Return the name and layout of the current release in ``root``, or None if nothing has been published."""
    versions = VersionedFolder(spark, root)
    version = versions.latest()
    if version is None:
        return None
    return PublishedRelease(
        version.notes["offer"]["release"],
        Layout.under(versions.path(version.notes["folder"])),
    )


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Return all accepted and rejected publish attempts for ``root``, with one column per ``PublishAttempt`` field."""
    accepted_df = (
        VersionedFolder(spark, root)
        .notes(f"offer struct<{_CHANGE_LOG_SCHEMA}>")
        .select("offer.*")
    )
    return accepted_df.unionByName(
        files.read_json_lines(spark, f"{root}/changelog", _CHANGE_LOG_SCHEMA).filter(
            ~col("passed")
        )
    )


def _exceeds(new: int | None, old: int | None) -> bool | None:
    return None if new is None or old is None else new > old
