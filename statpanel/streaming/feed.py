"""Helpers for reading the change feed as a stream and starting streaming queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from statpanel.model import FEED_SCHEMA
from statpanel.sources import files

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    checkpoint_path: str
    interval: str | None = None


def read_feed(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a single Parquet file or a directory of incoming Parquet files."""
    files.require_exists(spark, path)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # The file source rejects a single file path but accepts a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else re.sub(r"([^/]+)$", r"{\1}", path)
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, regardless of how late a duplicate arrives."""
    return messages_df.dropDuplicates(["message_id"])


def append_to_files(
    df: DataFrame, table_path: str, config: StreamConfig
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    writer = df.writeStream.format("parquet").options(
        path=table_path, compression="zstd"
    )
    return _start_query(df.sparkSession, writer, config)


def for_each_batch(
    df: DataFrame, write_batch: Callable[[DataFrame, int], None], config: StreamConfig
) -> StreamingQuery:
    """Pass each micro-batch's updated rows and batch ID to ``write_batch``, which must be idempotent."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(write_cached_batch),
        config,
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", config.checkpoint_path)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, without overriding session settings."""
    missing_settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
