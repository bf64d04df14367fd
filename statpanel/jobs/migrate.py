"""Migrate a legacy release to the current codes, names and schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statpanel.jobs.validate import ValidationResult, validate
from statpanel.operators.identity import Release, unify_indicators
from statpanel.operators.migration import KEPT, migrate_legacy_release
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.staging import materialise_as_parquet
from statpanel.sources.parquet import write_parquet


@dataclass(frozen=True)
class MigrationResult:
    """DataFrames over the tables written by a migration, and the validation result for the migrated release."""

    release: DataFrame
    origins: DataFrame
    set_aside: DataFrame
    mapping: DataFrame
    validation: ValidationResult


def migrate_release(
    legacy: Release, newer: Sequence[Release], root: str, version_date: str
) -> MigrationResult:
    """Migrate a legacy release to match the ``newer`` releases (oldest first), overwriting any previous migration.

    Writes these outputs under ``root``: ``release`` (labelled, one row per cell), ``origins`` (each row's legacy code),
    ``set_aside`` (excluded rows with the reason), ``mapping`` (legacy to stable codes) and ``report.md``.
    """
    indicators = unify_indicators([legacy, *newer]).filter(
        col("release") == legacy.name
    )
    codes = indicators.select(
        col("indicator_code").alias("legacy_code"),
        "stable_code",
        "agreed_name",
        "basis",
    )
    mapping = write_parquet(codes, f"{root}/mapping.parquet")

    migrated_df = materialise_as_parquet(
        migrate_legacy_release(
            legacy.observations, mapping, newer[-1].observations, version_date
        )
    )
    accepted_df = migrated_df.filter(col("outcome") == KEPT)
    release_path = f"{root}/release.parquet"
    release, origins, excluded = run_concurrently(
        migrated_df.sparkSession,
        lambda: write_parquet(accepted_df.drop("legacy_code", "outcome"), release_path),
        lambda: write_parquet(
            accepted_df.select("row_id", "legacy_code"), f"{root}/origins.parquet"
        ),
        lambda: write_parquet(
            migrated_df.filter(col("outcome") != KEPT), f"{root}/set_aside.parquet"
        ),
    )
    return MigrationResult(
        release,
        origins,
        excluded,
        mapping,
        validate(release, release_path, f"{root}/report.md"),
    )
