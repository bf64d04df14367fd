"""Change feed queries: revision history, and streams that process all available data and then stop."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.operators.changes import history
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.tables import FEED, release, table, table_path
from statpanel.sources.parquet import read_parquet, write_parquet
from statpanel.streaming import monitoring, values
from statpanel.streaming.feed import StreamConfig, read_feed

_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM observation_feed)"
_UPSERTS = f"(FROM {_MESSAGES} WHERE change_kind = 'upsert')"


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cell's revision history (SCD Type 2) for point-in-time lookups."""
    return write_parquet(
        history(table(spark, data_dir, FEED)), scratch_path(spark, "history")
    )


VALUE_HISTORY_SQL = f"""
WITH moments AS (
    SELECT *, if(change_kind = 'upsert', [indicator_value], []) AS state FROM {_MESSAGES}
    WHERE change_kind IN ('upsert', 'delete') AND published_at IS NOT NULL AND {sql.HAS_CELL_KEY}
    QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEY}, published_at ORDER BY message_id DESC) = 1
), turns AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {sql.CELL_KEY} ORDER BY published_at)
)
SELECT message_id, {sql.CELL_KEY}, indicator_value, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY {sql.CELL_KEY} ORDER BY published_at) AS valid_to
FROM turns QUALIFY change_kind = 'upsert'
"""


def stream_label_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming observations and append each exactly once to a Parquet table."""
    root, feed_df, config = _prepare_stream(spark, data_dir)
    values.start_labelled_log(feed_df, f"{root}/labelled", config).awaitTermination()
    return read_parquet(spark, f"{root}/labelled")


STREAM_LABEL_APPEND_SQL = f"SELECT * EXCLUDE (received_at, change_kind) FROM {sql.labelled_subquery(_UPSERTS)}"


def stream_section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update coverage metrics for each section as observations arrive."""
    root, feed_df, config = _prepare_stream(spark, data_dir)
    monitoring.start_section_coverage(
        feed_df, f"{root}/sections", config
    ).awaitTermination()
    return monitoring.read_section_coverage(spark, f"{root}/sections")


STREAM_SECTION_COVERAGE_SQL = f"""
SELECT section, count(*) AS message_count, count(DISTINCT indicator_code) AS indicator_count,
       min(year) AS year_min, max(year) AS year_max, count(*) FILTER ({sql.VALID}) / count(*) AS ok_share
FROM {_UPSERTS} WHERE section IS NOT NULL GROUP BY section
"""


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor missing values and late arrivals per source and publication day."""
    root, feed_df, config = _prepare_stream(spark, data_dir)
    monitoring.start_daily_quality(feed_df, f"{root}/days", config).awaitTermination()
    return monitoring.read_daily_quality(spark, f"{root}/days")


STREAM_DAILY_QUALITY_SQL = f"""
SELECT make_timestamp(epoch_us(published_at))::DATE AS day, source, count(*) AS message_count,
       count(*) FILTER ({sql.VALID}) AS ok_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS late_count,
       CASE WHEN count(indicator_value) < count(*) THEN 'fail' WHEN ok_count / message_count < 0.8 THEN 'warn'
            ELSE 'ok' END AS status
FROM {_UPSERTS} WHERE published_at IS NOT NULL GROUP BY day, source
"""


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes from the change feed to the release's values."""
    root, feed_df, config = _prepare_stream(spark, data_dir)
    values.store_starting_values(release(spark, data_dir), f"{root}/current")
    values.start_current_values(feed_df, f"{root}/current", config).awaitTermination()
    return values.read_current_values(spark, f"{root}/current")


STREAM_APPLY_CHANGES_SQL = f"""
WITH deciding AS (
    FROM observation_feed
    WHERE published_at IS NOT NULL AND {sql.HAS_CELL_KEY}
      AND (change_kind = 'delete' OR change_kind = 'upsert' AND {sql.USABLE})
    QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEY} ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT {sql.CELL_KEY}, indicator_value, indicator_unit, message_id FROM deciding WHERE change_kind = 'upsert'
UNION ALL
SELECT {sql.CELL_KEY}, indicator_value, indicator_unit, NULL
FROM {sql.cells_subquery()} ANTI JOIN deciding USING ({sql.CELL_KEY})
"""


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming value differs from the published value by more than 10%."""
    root, feed_df, config = _prepare_stream(spark, data_dir)
    values.store_published_values(release(spark, data_dir), f"{root}/published")
    values.start_revision_alerts(
        feed_df, f"{root}/published", f"{root}/alerts", config
    ).awaitTermination()
    return values.read_revision_alerts(spark, f"{root}/alerts")


STREAM_REVISION_ALERTS_SQL = f"""
SELECT message_id, {sql.CELL_KEY}, cells.indicator_value AS published_value, sent.indicator_value AS new_value,
       (new_value - published_value) / nullif(abs(published_value), 0) AS relative_change
FROM (FROM {_UPSERTS} WHERE {sql.USABLE}) sent JOIN {sql.cells_subquery()} cells USING ({sql.CELL_KEY})
WHERE abs(new_value - published_value) > 0.1::DOUBLE * abs(published_value)
"""


def _prepare_stream(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame, StreamConfig]:
    root = scratch_path(spark, "stream")
    return (
        root,
        read_feed(spark, table_path(data_dir, FEED)),
        StreamConfig(f"{root}/progress"),
    )
