"""Change feed (CDC) processing: revision history, current values and alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    try_divide,
    unix_micros,
    when,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.values import is_usable
from statpanel.model import CELL_KEY, DELETE, UPSERT
from statpanel.operators.dedup import best_per_key
from statpanel.plans.concurrency import get_shuffle_partitions
from statpanel.plans.joins import lookup, lookup_unique
from statpanel.plans.sizing import repartition_by_size, aggregate_by_partition
from statpanel.plans.staging import checkpoint_with_stats

PERIODS_PER_PARTITION = 32

_CURRENT_COLUMNS = (
    *CELL_KEY,
    "indicator_value",
    "indicator_unit",
    "message_id",
    "published_at",
    "deleted",
)


def is_upsert() -> Column:
    """True for messages that insert or update a value."""
    return col("change_kind") == UPSERT


def is_delete() -> Column:
    """True for messages that delete a value."""
    return col("change_kind") == DELETE


def history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per cell version, valid until the value changes or is deleted.

    The feed may be heavily skewed towards one cell, so no window spans all of a cell's messages. Runs of equal state
    are found within the periods from ``build_state_timeline``, and only each period's first and last runs are
    merged across periods.
    """
    period_window = Window.partitionBy(*CELL_KEY, "period").orderBy("valid_from")
    runs = (
        build_state_timeline(feed)
        .withColumn("before", lag("state").over(period_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("valid_from").over(period_window))
    )
    is_boundary = isnull("before") | isnull("valid_to")
    merged_runs = _merge_runs_across_periods(runs.filter(is_boundary))
    versions = (
        runs.filter(~is_boundary).select(*merged_runs.columns).unionByName(merged_runs)
    )
    return versions.filter(~col("state.deleted")).select(
        "message_id",
        *CELL_KEY,
        col("state.value").alias("indicator_value"),
        "valid_from",
        "valid_to",
    )


def build_state_timeline(feed: DataFrame) -> DataFrame:
    """Return each cell's ``state`` at each publication time, bucketed into periods of equal row count.

    Rows are sorted by cell and time and bucketed by position, so even a very short burst of messages is split. There
    are a few dozen periods per shuffle partition, which also bounds the number of runs left to merge for one cell.
    """
    state = struct(
        is_delete().alias("deleted"),
        when(is_upsert(), col("indicator_value")).alias("value"),
    )
    timeline = checkpoint_with_stats(
        feed.filter(
            (is_upsert() | is_delete()) & all_not_null([*CELL_KEY, "published_at"])
        )
        .groupBy(*CELL_KEY, col("published_at").alias("valid_from"))
        .agg(
            F.max("message_id").alias("message_id"),
            max_by(state, "message_id").alias("state"),
        )
        .orderBy(*CELL_KEY, "valid_from")
        .withColumn("serial", monotonically_increasing_id())
    )
    rows_per_period = (
        timeline.rows
        // (PERIODS_PER_PARTITION * get_shuffle_partitions(feed.sparkSession))
        + 1
    )
    return timeline.frame.withColumn(
        "period", expr(f"serial DIV {rows_per_period}")
    ).drop("serial")


def initialise_current_values(cells: DataFrame) -> DataFrame:
    """Build the initial current values table from a release's cells, before any changes are applied."""
    metadata_defaults = {
        "message_id": lit(None).cast("long"),
        "published_at": lit(None).cast("timestamp"),
        "deleted": lit(False),
    }
    return cells.withColumns(metadata_defaults).select(*_CURRENT_COLUMNS)


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the deletes and usable upserts that have a timestamp and a complete key, in the current values schema."""
    is_applicable = is_delete() | (is_upsert() & is_usable(col("indicator_value")))
    valid_changes = feed.filter(
        is_applicable & all_not_null([*CELL_KEY, "published_at"])
    )
    return valid_changes.withColumn("deleted", is_delete()).select(*_CURRENT_COLUMNS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per cell from ``filter_valid_changes``, breaking ties by highest message id."""
    return aggregate_by_partition(changes, CELL_KEY, _latest_per_cell)


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_changes`` into the current values.

    Any message overrides the release value, but not a later message. A delete is kept as a tombstone row marked
    ``deleted``, so a late-arriving older upsert cannot override it. This makes the merge order-independent and
    idempotent. Only the changed cells are compared.
    """
    changed_keys = checkpoint_with_stats(changes.select(*CELL_KEY))
    previous_changes = lookup_unique(
        current.filter(isnotnull("message_id")), changed_keys, CELL_KEY, "semi"
    )
    candidates = repartition_by_size(
        previous_changes.unionByName(changes), 2 * changed_keys.rows, CELL_KEY
    )
    return lookup_unique(current, changed_keys, CELL_KEY, "anti").unionByName(
        _latest_per_cell(candidates)
    )


def get_proposed_values(feed: DataFrame) -> DataFrame:
    """Return the upserts that have a complete key and a usable value, aliased as ``new_value``."""
    proposals = feed.filter(
        is_upsert() & is_usable(col("indicator_value")) & all_not_null(CELL_KEY)
    )
    return proposals.select(
        "message_id", *CELL_KEY, col("indicator_value").alias("new_value")
    )


def find_large_revisions(
    proposals: DataFrame, cells: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``get_proposed_values`` rows whose relative change from the published value exceeds ``tolerance``."""
    published_values = cells.select(
        *CELL_KEY, col("indicator_value").alias("published_value")
    )
    affected_cells = lookup(
        published_values, proposals.select(*CELL_KEY).distinct(), CELL_KEY, "semi"
    )
    delta = col("new_value") - col("published_value")
    magnitude = F.abs("published_value")
    return (
        lookup(proposals, affected_cells, CELL_KEY)
        .filter(F.abs(delta) > tolerance * magnitude)
        .select("message_id", *CELL_KEY, "published_value", "new_value")
        .withColumn("relative_change", try_divide(delta, magnitude))
    )


def _latest_per_cell(changes: DataFrame) -> DataFrame:
    return best_per_key(
        changes, CELL_KEY, [-unix_micros("published_at"), -col("message_id")]
    )


def _merge_runs_across_periods(boundary_runs: DataFrame) -> DataFrame:
    """Merge runs that continue across a period boundary, and set ``valid_to`` on those that end there."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("valid_from")
    is_continuation = isnull("before") & col("state").eqNullSafe(
        lag("state").over(cell_window)
    )
    flagged = boundary_runs.withColumns(
        {
            "opens": ~is_continuation,
            "valid_to": coalesce("valid_to", lead("valid_from").over(cell_window)),
        }
    )
    return (
        flagged.withColumn("run", count_if("opens").over(cell_window))
        .groupBy(*CELL_KEY, "run")
        .agg(
            min_by("message_id", "valid_from").alias("message_id"),
            min_by("state", "valid_from").alias("state"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("run")
    )
