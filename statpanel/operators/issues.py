"""Check user reports of incorrect values against a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from statpanel.functions.values import nan_to_null
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint_with_stats

_ISSUE_KEY = ("indicator_code", "territory", "year")


def triage_reports(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return ``matched_rows`` and a ``verdict`` for each report and indicator code it references.

    The verdict is ``not_found`` if no rows match, ``confirmed`` if the release contains the value the user saw,
    ``already_fixed`` if it contains the expected value, and otherwise ``differs``. Territory names are
    trimmed and lowercased before matching because they are user input.

    Observations are pre-aggregated by join key and value, so each lookup matches at most one row regardless of
    how many reports and observations share a key.
    """
    territory = lower(trim("object_name")).alias("territory")
    codes = array_distinct(array_compact("indicator_codes"))
    exploded_reports = reports.select(
        "issue_id",
        explode_outer(codes).alias("indicator_code"),
        territory,
        "year",
        "seen_value",
        "expected_value",
    )
    release_values = observations.select(
        "indicator_code",
        territory,
        "year",
        nan_to_null("indicator_value").alias("value"),
    )
    matched_values = lookup(
        release_values,
        exploded_reports.select(*_ISSUE_KEY).distinct(),
        _ISSUE_KEY,
        "semi",
    )
    value_counts = checkpoint_with_stats(
        matched_values.groupBy(*_ISSUE_KEY, "value").count()
    )

    totals = value_counts.frame.groupBy(*_ISSUE_KEY).agg(
        F.sum("count").alias("matched_rows")
    )
    joined_df = lookup(exploded_reports, totals, _ISSUE_KEY, "left")
    for prefix in ("seen", "expected"):
        counts = value_counts.select(
            *_ISSUE_KEY,
            col("value").alias(f"{prefix}_value"),
            col("count").alias(f"{prefix}_rows"),
        )
        joined_df = lookup(joined_df, counts, [*_ISSUE_KEY, f"{prefix}_value"], "left")
    verdict = (
        when(isnull("matched_rows"), "not_found")
        .when(isnotnull("seen_rows"), "confirmed")
        .when(isnotnull("expected_rows"), "already_fixed")
        .otherwise("differs")
    )
    matched_rows = coalesce("matched_rows", lit(0)).alias("matched_rows")
    return joined_df.select(
        "issue_id", "indicator_code", matched_rows, verdict.alias("verdict")
    )
