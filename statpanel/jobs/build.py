"""Process and validate a release in a single idempotent job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from statpanel.jobs.process import DEFAULT_OPTIONS, Output, ProcessOptions, process
from statpanel.jobs.validate import ValidationResult, validate_stored
from statpanel.operators.checks import (
    DEFAULT_POLICY,
    FULL_RELEASE,
    ReleaseExpectations,
    ValidationPolicy,
)
from statpanel.sources.layout import Layout


@dataclass(frozen=True)
class BuildResult:
    """The outputs written by a build, and its validation result."""

    written: list[Output]
    validation: ValidationResult


def build(
    spark: SparkSession,
    input_path: str,
    layout: Layout,
    report_path: str,
    options: ProcessOptions = DEFAULT_OPTIONS,
    expectations: ReleaseExpectations = FULL_RELEASE,
    policy: ValidationPolicy = DEFAULT_POLICY,
    *,
    after_step: Callable[[str], None] | None = None,
) -> BuildResult:
    """Write any outputs that are missing, incomplete or built from a different input, then always validate."""
    written = process(
        spark, input_path, layout, options, resume=True, after_step=after_step
    ).written
    return BuildResult(
        written, validate_stored(spark, layout, report_path, expectations, policy)
    )
