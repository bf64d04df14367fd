"""Streaming queries that maintain the labelled observation log, current values and revision alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from statpanel.model import CELL_KEY, OBSERVATION_COLUMNS, PANEL_KEY
from statpanel.operators import changes
from statpanel.operators.dedup import cells
from statpanel.operators.labels import add_value_status
from statpanel.sources.buckets import BUCKET_ROWS, BucketedTable, write_bucketed
from statpanel.sources.parquet import read_parquet, write_parquet
from statpanel.sources.versions import LayeredTable
from statpanel.streaming.feed import (
    StreamConfig,
    append_to_files,
    for_each_batch,
    deduplicate_messages,
)


def start_labelled_log(
    feed: DataFrame, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Label each upsert and append it to a Parquet table exactly once."""
    upserts_df = feed.filter(changes.is_upsert()).select(
        "message_id", "published_at", *OBSERVATION_COLUMNS
    )
    return append_to_files(
        add_value_status(deduplicate_messages(upserts_df)), table_path, run
    )


def store_starting_values(release: DataFrame, table_path: str) -> None:
    """Initialise the current values table from a release's cells if the table does not already exist."""
    table = _get_values_table(release.sparkSession, table_path)
    if not table.exists():
        table.merge(changes.initialise_current_values(cells(release)))


def start_current_values(
    feed: DataFrame, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch of upserts and deletes into a table created by ``store_starting_values``.

    The merge is idempotent, so the query needs no deduplication state.
    """
    table = _get_values_table(feed.sparkSession, table_path)
    if not table.exists():
        raise FileNotFoundError(f"No starting values in {table_path}")

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(changes.get_latest_changes(batch_df))

    return for_each_batch(changes.filter_valid_changes(feed), merge_batch, run)


def read_current_values(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the value of each non-deleted cell. ``message_id`` is null if the value still comes from the release."""
    active_df = _get_values_table(spark, table_path).read().filter(~col("deleted"))
    return active_df.select(
        *CELL_KEY, "indicator_value", "indicator_unit", "message_id"
    )


def store_published_values(
    release: DataFrame, table_path: str, bucket_rows: int = BUCKET_ROWS
) -> None:
    """Write a release's cells bucketed by panel key if the table does not already exist."""
    values_df = cells(release).select(*CELL_KEY, "indicator_value")
    write_bucketed(values_df, table_path, PANEL_KEY, release.count(), bucket_rows)


def start_revision_alerts(
    feed: DataFrame,
    published_path: str,
    alerts_path: str,
    run: StreamConfig,
    tolerance: float = 0.1,
) -> StreamingQuery:
    """Append an alert for each value whose relative difference from the published value exceeds ``tolerance``.

    ``published_path`` is a table created by ``store_published_values``; each micro-batch reads only the buckets that
    match its messages. Each batch overwrites its own output partition, so replays do not duplicate alerts.
    """
    published_table = BucketedTable(feed.sparkSession, published_path)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = changes.find_large_revisions(
            batch_df, published_table.around(batch_df), tolerance
        )
        write_parquet(alerts_df, f"{alerts_path}/batch={batch_id}")

    return for_each_batch(
        deduplicate_messages(changes.get_proposed_values(feed)), write_alerts, run
    )


def read_revision_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read all revision alerts raised so far."""
    return read_parquet(spark, alerts_path).drop("batch")


def _get_values_table(spark: SparkSession, table_path: str) -> LayeredTable:
    return LayeredTable(spark, table_path, changes.apply_changes)
