"""Streaming output must be identical regardless of batching, arrival order and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from statpanel.queries.index import get_equivalent_sql
from statpanel.queries.tables import CURRENT, FEED, release, table_path
from statpanel.sources.parquet import read_parquet
from statpanel.sources.versions import LayeredTable, VersionedFolder
from statpanel.streaming import monitoring, values
from statpanel.streaming.feed import StreamConfig, read_feed
from tests import building
from tests.building import frame, make_message, row, write
from tests.comparing import assert_same_table, connect, rows


def start_alerts(feed, table, run):
    return values.start_revision_alerts(feed, table, f"{table}-alerts", run)


def read_alerts(spark, table):
    return values.read_revision_alerts(spark, f"{table}-alerts")


STREAMS = {
    "stream_label_append": (values.start_labelled_log, read_parquet),
    "stream_section_coverage": (
        monitoring.start_section_coverage,
        monitoring.read_section_coverage,
    ),
    "stream_daily_quality": (
        monitoring.start_daily_quality,
        monitoring.read_daily_quality,
    ),
    "stream_apply_changes": (values.start_current_values, values.read_current_values),
    "stream_revision_alerts": (start_alerts, read_alerts),
}
INITIAL_TABLE_WRITERS = {
    "stream_apply_changes": values.store_starting_values,
    "stream_revision_alerts": values.store_published_values,
}


def copy_checkpoint_without_last_commit(checkpoint_dir: Path, target_dir: Path) -> Path:
    """Copy a checkpoint without its last commit, simulating a crash after a batch is written but before it commits."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    last_commit_files = {str(last_batch_id), f".{last_batch_id}.crc"}
    return shutil.copytree(
        checkpoint_dir,
        target_dir,
        ignore=lambda directory, _: (
            last_commit_files if directory.endswith("commits") else ()
        ),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_with_small_batches_late_duplicates_and_replay(
    spark, awkward_dir, tmp_path, settings, name
):
    settings("spark.sql.session.timeZone", "Asia/Vladivostok")
    start_stream, read_output = STREAMS[name]
    data_dir = awkward_dir
    table = f"{tmp_path}/table"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    if name in INITIAL_TABLE_WRITERS:
        INITIAL_TABLE_WRITERS[name](release(spark, data_dir, CURRENT), table)
    messages = pq.read_table(table_path(data_dir, FEED))

    def write_batches_and_run(checkpoint_dir, **batches):
        for file_name, batch in batches.items():
            pq.write_table(batch, input_dir / f"{file_name}.parquet")
        start_stream(
            read_feed(spark, str(input_dir), max_bytes_per_batch=1),
            table,
            StreamConfig(str(checkpoint_dir)),
        ).awaitTermination()

    write_batches_and_run(
        tmp_path / "progress", first=messages[600:], second=messages[300:600]
    )
    recovery_checkpoint_dir = copy_checkpoint_without_last_commit(
        tmp_path / "progress", tmp_path / "resumed"
    )
    write_batches_and_run(recovery_checkpoint_dir, rest_and_copies=messages[:700])
    assert_same_table(
        read_output(spark, table).toArrow(),
        connect(data_dir).sql(get_equivalent_sql(name)).to_arrow_table(),
    )


def test_stale_upsert_does_not_restore_deleted_value_after_failed_batch(
    spark, tmp_path, monkeypatch
):
    table = f"{tmp_path}/table"
    input_dir = tmp_path / "inbox"

    def run_stream():
        values.store_starting_values(frame(spark, [row(), row(year=2021)]), table)
        values.start_current_values(
            read_feed(spark, str(input_dir)),
            table,
            StreamConfig(f"{tmp_path}/progress"),
        ).awaitTermination()

    write(
        input_dir / "1.parquet",
        [make_message(1, hour=5, kind="delete")],
        building.FEED_ARROW_SCHEMA,
    )
    run_stream()
    write(
        input_dir / "2.parquet",
        [
            make_message(2, hour=4, value=9.0),
            make_message(3, hour=4, year=2021, value=7.0),
        ],
        building.FEED_ARROW_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedFolder, "commit")
        run_stream()
    output_columns = "year", "indicator_value", "message_id"
    assert rows(values.read_current_values(spark, table), *output_columns) == [
        (2021, 1.0, None)
    ]
    run_stream()
    assert rows(values.read_current_values(spark, table), *output_columns) == [
        (2021, 7.0, 3)
    ]


def test_running_query_uses_rocksdb_state_store_and_preserves_session_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    write(
        tmp_path / "inbox/1.parquet", [make_message(1, 0)], building.FEED_ARROW_SCHEMA
    )
    stream_config = StreamConfig(f"{tmp_path}/progress", interval="100 milliseconds")
    query = values.start_labelled_log(
        read_feed(spark, f"{tmp_path}/inbox"), f"{tmp_path}/table", stream_config
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_batch_emits_only_updated_sections(spark, tmp_path, monkeypatch):
    emitted = []
    monkeypatch.setattr(
        LayeredTable, "merge", lambda _, updates_df: emitted.append(rows(updates_df))
    )
    batches = [
        [make_message(n, 0, section=f"S{n}") for n in range(30)],
        [make_message(30, 1, section="S3", value=None)],
    ]
    for batch_id, batch in enumerate(batches):
        write(tmp_path / f"inbox/{batch_id}.parquet", batch, building.FEED_ARROW_SCHEMA)
        feed = read_feed(spark, f"{tmp_path}/inbox")
        stream_config = StreamConfig(f"{tmp_path}/progress")
        monitoring.start_section_coverage(
            feed, f"{tmp_path}/table", stream_config
        ).awaitTermination()
    assert len(emitted[0]) == 30
    assert emitted[1:] == [[("S3", 2, 1, 2020, 2020, 0.5)]]
