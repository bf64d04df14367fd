"""Streaming queries that maintain coverage and data quality metrics for incoming observations.

Running totals are kept in the query's state store. Each micro-batch upserts the new totals for updated groups
rather than increments, so writes are idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    pmod,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from statpanel.functions.values import status_of
from statpanel.model import OK
from statpanel.operators.changes import is_upsert
from statpanel.operators.checks import FAIL, FULL_RELEASE, PASS, WARN
from statpanel.plans.joins import union_all, upsert
from statpanel.sources.versions import LayeredTable
from statpanel.streaming.feed import StreamConfig, for_each_batch, deduplicate_messages

_COVERAGE_KEY = ("section",)
_QUALITY_KEY = ("day", "source")
_SALT_BUCKETS = 32
_SECONDS_PER_DAY = 86_400
_MICROSECONDS_PER_HOUR = 3_600_000_000


def start_section_coverage(
    feed: DataFrame, table_path: str, run: StreamConfig
) -> StreamingQuery:
    """Maintain the message count, indicator count, year range and share of valid values for each section.

    Streaming does not support distinct counts, so deduplicated (section, indicator) pairs are unioned with the
    messages and counted. Pairs are first deduplicated with a salt to spread hot keys across tasks.
    """
    upserts_df = feed.filter(is_upsert() & col("section").isNotNull())
    messages_df = deduplicate_messages(
        upserts_df.select("message_id", "section", "year", "indicator_value")
    )
    salt = pmod(xxhash64("message_id"), lit(_SALT_BUCKETS)).alias("salt")
    indicators_df = (
        upserts_df.select("section", "indicator_code", salt)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    coverage_df = (
        union_all([messages_df, indicators_df])
        .groupBy("section")
        .agg(
            count("message_id").alias("message_count"),
            count("indicator_code").alias("indicator_count"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
            try_divide(count_if(_is_valid_value()), count("message_id")).alias(
                "ok_share"
            ),
        )
    )
    table = _open_totals_table(feed.sparkSession, table_path, _COVERAGE_KEY)
    return for_each_batch(coverage_df, lambda batch_df, _: table.merge(batch_df), run)


def read_section_coverage(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the coverage metrics for each section."""
    return _open_totals_table(spark, table_path, _COVERAGE_KEY).read()


def start_daily_quality(
    feed: DataFrame,
    table_path: str,
    run: StreamConfig,
    late_after_hours: int = 24,
    min_ok_share: float = FULL_RELEASE.min_ok_share,
) -> StreamingQuery:
    """Maintain counts and a ``status`` per source and UTC day. Late messages count towards their publication day.

    A day fails if it has any null value, and warns if its share of valid values is below ``min_ok_share``.
    """
    published_at = col("published_at")
    delay_micros = unix_micros("received_at") - unix_micros(published_at)
    messages_df = feed.filter(is_upsert() & published_at.isNotNull()).select(
        "message_id",
        date_from_unix_date(floor(unix_seconds(published_at) / _SECONDS_PER_DAY)).alias(
            "day"
        ),
        "source",
        "indicator_value",
        (delay_micros > late_after_hours * _MICROSECONDS_PER_HOUR).alias("late"),
    )
    status = (
        when(col("null_count") > 0, FAIL)
        .when(col("ok_count") / col("message_count") < min_ok_share, WARN)
        .otherwise(PASS)
    )
    daily_quality_df = (
        deduplicate_messages(messages_df)
        .groupBy(*_QUALITY_KEY)
        .agg(
            count("*").alias("message_count"),
            count_if(_is_valid_value()).alias("ok_count"),
            count_if("late").alias("late_count"),
            count_if(isnull("indicator_value")).alias("null_count"),
        )
        .withColumn("status", status)
        .drop("null_count")
    )
    table = _open_totals_table(feed.sparkSession, table_path, _QUALITY_KEY)
    return for_each_batch(
        daily_quality_df, lambda batch_df, _: table.merge(batch_df), run
    )


def read_daily_quality(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the data quality metrics for each day and source."""
    return _open_totals_table(spark, table_path, _QUALITY_KEY).read()


def _open_totals_table(
    spark: SparkSession, table_path: str, key: Sequence[str]
) -> LayeredTable:
    return LayeredTable(spark, table_path, partial(upsert, key=key))


def _is_valid_value() -> Column:
    return status_of(col("indicator_value")) == OK
