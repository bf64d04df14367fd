import csv
import gzip
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, format_string, repeat, when

from statpanel.plans.joins import upsert
from statpanel.sources import files, stamps
from statpanel.sources.csv import read_csv, write_csv
from statpanel.sources.layout import FULL, Layout, build_inventory, load_observations
from statpanel.sources.parquet import (
    CODECS,
    Compression,
    read_parquet,
    read_release,
    write_parquet,
)
from statpanel.sources.versions import LayeredTable, VersionedFolder
from tests.building import INF, NAN, RAW_ARROW_SCHEMA, columns, row, write
from tests.comparing import rows


def test_read_parquet_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_parquet(spark, f"{tmp_path}/absent.parquet")


def test_read_release_assigns_missing_row_ids_in_file_order(spark, tmp_path):
    for name, codes in [("b", "345"), ("a", "12"), ("c", "6")]:
        write(
            tmp_path / f"{name}.parquet",
            [row(code=code) for code in codes],
            RAW_ARROW_SCHEMA.remove(0),
        )
    row_ids, codes = zip(
        *rows(read_release(spark, str(tmp_path)), "row_id", "indicator_code")
    )
    assert "".join(codes) == "123456"
    assert len(set(row_ids)) == 6


@pytest.mark.parametrize(
    ("codec", "stored"),
    [("zstd", "ZSTD"), ("snappy", "SNAPPY"), ("none", "UNCOMPRESSED")],
)
def test_write_parquet_overwrites_existing_table_with_requested_codec(
    spark, tmp_path, codec, stored
):
    write_parquet(spark.range(5), str(tmp_path))
    assert (
        write_parquet(
            spark.range(3).coalesce(1), str(tmp_path), Compression(codec)
        ).count()
        == 3
    )
    [part_file] = tmp_path.glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == stored


@pytest.mark.parametrize("codec", CODECS)
def test_pyarrow_reads_every_codec_when_long_strings_follow_short_ones(
    spark, tmp_path, codec
):
    comment = repeat(
        format_string("примечание %d ", "id"),
        when(col("id") > 30_000, 400).otherwise(1),
    )
    df = spark.range(0, 30_200, 1, 1).select(comment.alias("comment"))
    stored_df = write_parquet(df, str(tmp_path), Compression(codec))
    assert (
        pq.read_table(tmp_path)["comment"].to_pylist()
        == stored_df.toArrow()["comment"].to_pylist()
    )


def test_compression_level_applies_only_to_zstd(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).select(
        format_string("строка номер %d", col("id") * 7919 % 50_021)
    )

    def measure_output_size(codec, level):
        write_parquet(df.toDF("text"), str(tmp_path), Compression(codec, level))
        return files.total_bytes(spark, str(tmp_path))

    assert measure_output_size("zstd", 19) < measure_output_size("zstd", 1)
    assert measure_output_size("lz4", 19) == measure_output_size("lz4", 1)


@pytest.mark.parametrize("store", [write_parquet, write_csv])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, store):
    store(spark.range(3), str(tmp_path))
    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            store(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_rejects_unknown_codec():
    with pytest.raises(ValueError, match="rar"):
        Compression("rar")


def test_csv_strings_round_trip_with_spark_and_python_readers(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    texts = [
        "01000000",
        "a;b",
        '"',
        'в "кавычках"',
        "  с краю ",
        "раз\nдва",
        "раз\r\nдва",
        "\r",
    ]
    texts += ["конец\\", '\\"', "NULL", "#", "📈"]
    df = columns(spark, row_id=range(len(texts)), first=texts, last=texts).repartition(
        2
    )
    write_csv(df, str(tmp_path), gzip=True)
    assert rows(read_csv(spark, str(tmp_path))) == rows(df, "first", "last")
    records = []
    for part_file in tmp_path.glob("*.csv.gz"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as lines:
            assert next(lines) == "first;last\n"
            records += csv.reader(lines, delimiter=";")
    assert sorted(records) == sorted([text, text] for text in texts)


def test_csv_numbers_round_trip_and_sentinels_use_decimal_notation(spark, tmp_path):
    numbers = [
        -99999999.0,
        1e7,
        0.1 + 0.2,
        12345678.901234567,
        9007199254740992.0,
        1e300,
        5e-324,
        INF,
        -INF,
    ]
    df = columns(spark, text=[""] * 11, number=[*numbers, NAN, None]).coalesce(1)
    write_csv(df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema)) == [
        (None, x) for x in [None, None, *sorted(numbers)]
    ]
    [part_file] = tmp_path.glob("*.csv")
    assert part_file.read_text().startswith("text;number\n;-99999999.0\n;10000000.0\n")


def test_load_observations_prefers_full_table_then_first_sample_by_name(
    spark, tmp_path, caplog
):
    layout = Layout.under(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_observations(spark, layout)
    for name in ("sample_500", "sample_1000"):
        write(Path(layout.path(name)), [row()])
    assert load_observations(spark, layout).name == "sample_1000"
    assert "may be incomplete" in caplog.text
    write(Path(layout.path(FULL)), [row()])
    assert not load_observations(spark, layout).is_sample


def test_corrupt_full_table_does_not_fall_back_to_sample(spark, tmp_path):
    layout = Layout(str(tmp_path), str(tmp_path))
    write(Path(layout.path("sample_10")), [row()])
    # Simulate a corrupt Parquet file.
    Path(layout.path(FULL)).write_text("not Parquet at all")
    with pytest.raises(Py4JJavaError, match="FOOTER"):
        load_observations(spark, layout)


def test_inventory_reports_data_file_sizes_and_missing_tables(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    assert {
        present for (present,) in rows(build_inventory(spark, layout), "present")
    } == {False}
    write_parquet(
        columns(spark, row_id=[1, 2, 3], text=list("abc")), layout.path("sample_3")
    )
    size = sum(
        part_file.stat().st_size
        for part_file in Path(layout.path("sample_3")).glob("part-*")
    )
    assert rows(build_inventory(spark, layout).filter("present")) == [
        ("Sample", True, "sample_3", 3, 1, size / 2**20)
    ]


def test_build_marker_requires_matching_origin_and_intact_files(spark, tmp_path):
    table_dir = str(tmp_path)
    write_parquet(spark.range(0, 10, 1, 2), table_dir)
    assert not stamps.has_valid_build_marker(spark, table_dir, "one")
    stamps.write_build_marker(spark, table_dir, "one")
    assert stamps.has_valid_build_marker(spark, table_dir, "one")
    assert not stamps.has_valid_build_marker(spark, table_dir, "another")
    assert read_parquet(spark, table_dir).count() == 10
    next(tmp_path.glob("part-*")).write_bytes(b"")
    assert not stamps.has_valid_build_marker(spark, table_dir, "one")


def test_conflicting_commit_from_same_base_version_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.commit(None, by="first")
    folder.commit(base_version, by="winner")
    with pytest.raises(FileExistsError):
        folder.commit(base_version, by="loser")
    assert folder.current().notes == {"by": "winner"}


def test_latest_commit_lookup_avoids_linear_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "commits").mkdir()
    folder = VersionedFolder(spark, str(tmp_path))
    original_exists = files.exists
    exists_calls = []
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    for version in range(1, 1001):
        (tmp_path / f"commits/{version:010}.json").write_text("{}")
        if version in (1, 2, 3, 7, 8, 1000):
            exists_calls.clear()
            assert folder.latest().number == version
            assert len(exists_calls) <= 20


def test_small_merges_append_layers_until_compaction(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), partial(upsert, key=["key"]))
    expected = {}

    def merge_and_get_layer_sizes(keys, value):
        table.merge(columns(spark, key=keys, value=[value] * len(keys)))
        expected.update(dict.fromkeys(keys, value))
        assert rows(table.read()) == list(expected.items())
        return [
            layer["rows"]
            for layer in VersionedFolder(spark, str(tmp_path)).current().notes["layers"]
        ]

    assert merge_and_get_layer_sizes([None, *range(99)], "first") == [100]
    assert merge_and_get_layer_sizes([None, *range(90, 100)], "second") == [100, 11]
    assert merge_and_get_layer_sizes([99], "third") == [100, 11, 1]
    assert merge_and_get_layer_sizes([0, 99, 100], "fourth") == [102]
