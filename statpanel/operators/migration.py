"""Migrate a legacy release to the current schema, codes and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from statpanel.functions.columns import all_not_null
from statpanel.model import ANY_RELEASE_SCHEMA, CELL_KEY, ROW_ID
from statpanel.operators.dedup import keep_latest_edition
from statpanel.operators.labels import add_value_status
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint, materialise_as_parquet

KEPT = "kept"
SUPERSEDED = "superseded"
INCOMPLETE = "incomplete"


def migrate_legacy_release(
    legacy: DataFrame, mapping: DataFrame, current: DataFrame, version_date: str
) -> DataFrame:
    """Return every legacy row, labelled and in the current schema, with its ``legacy_code`` and an ``outcome``.

    ``mapping`` provides the ``stable_code`` and ``agreed_name`` for each ``legacy_code``. Merging codes can produce
    duplicate cell keys across editions: the latest edition's usable value is marked ``kept`` and the other rows
    ``superseded``. Rows with a null in the cell key are marked ``incomplete``.
    """
    mapped_df = lookup(
        legacy.withColumnRenamed("indicator_code", "legacy_code"),
        mapping,
        ["legacy_code"],
        "left",
    )
    updated_df = with_current_territory_names(mapped_df, current).withColumns(
        {
            "indicator_code": col("stable_code"),
            "indicator_name": col("agreed_name"),
            "version_date": lit(version_date),
        }
    )
    migrated_df = materialise_as_parquet(
        add_value_status(updated_df).select(
            ROW_ID, "legacy_code", *ANY_RELEASE_SCHEMA.names
        )
    )

    candidates = migrated_df.filter(all_not_null(CELL_KEY)).select(
        ROW_ID, *CELL_KEY, "indicator_value", "source"
    )
    latest_df = keep_latest_edition(candidates, CELL_KEY).select(
        ROW_ID, lit(KEPT).alias("outcome")
    )
    default_outcome = when(all_not_null(CELL_KEY), SUPERSEDED).otherwise(INCOMPLETE)
    return migrated_df.join(latest_df, ROW_ID, "left").withColumn(
        "outcome", coalesce("outcome", default_outcome)
    )


def with_current_territory_names(
    observations: DataFrame, current: DataFrame, min_percent: int = 90
) -> DataFrame:
    """Replace territory names missing from the current release with the current name for their OKTMO code.

    Territories can share a code, so a name is used only if it covers at least ``min_percent`` of the code's rows.
    """
    name_counts = checkpoint(current.groupBy("object_oktmo", "object_name").count())
    named_row_count = when(col("object_name").isNotNull(), col("count"))
    dominant_names = (
        name_counts.groupBy("object_oktmo")
        .agg(
            max_by("object_name", named_row_count).alias("successor"),
            (100 * F.max(named_row_count) >= min_percent * F.sum("count")).alias(
                "clear"
            ),
        )
        .filter("clear")
    )
    current_names = name_counts.select(
        "object_name", lit(True).alias("in_use")
    ).distinct()
    joined_df = lookup(
        lookup(observations, current_names, ["object_name"], "left"),
        dominant_names,
        ["object_oktmo"],
        "left",
    )
    is_outdated = col("object_name").isNotNull() & col("in_use").isNull()
    renamed_df = joined_df.withColumn(
        "object_name", coalesce(when(is_outdated, col("successor")), "object_name")
    )
    return renamed_df.select(*observations.columns)
