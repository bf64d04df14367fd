"""Test that writing and validating a release have low per-row overhead and produce exact results."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from statpanel.jobs import process
from statpanel.model import NATURAL_KEY, NO_DATA_VALUE
from statpanel.operators.dedup import find_duplicate_keys
from statpanel.sources.layout import FULL, Layout
from statpanel.sources.parquet import CODECS, Compression
from tests.building import LABELLED_ARROW_SCHEMA, frame, row, write
from tests.comparing import rows


def test_find_duplicate_keys_shuffles_small_fraction_of_input_rows(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    records = [
        row(code=f"K{code}", year=year)
        for code in range(40)
        for year in range(2001, 2026)
    ]
    duplicates_df = find_duplicate_keys(frame(spark, [*records, row()]).coalesce(2))
    assert duplicates_df.collect() == [("K1", "CD", "01000000", 2020, 2)]
    plan_node = duplicates_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert (
        0
        < plan_node.metrics().apply("shuffleRecordsWritten").value()
        < len(records) / 4
    )


@pytest.mark.parametrize(
    ("kind", "bits"), [("smallint", 15), ("int", 31), ("bigint", 63), ("string", 63)]
)
@pytest.mark.parametrize(
    "key", [NATURAL_KEY, ("year",), ("year", "indicator_code"), ("indicator_code",)]
)
def test_duplicate_key_counts_are_exact_for_any_year(spark, kind, bits, key):
    years = [None, -(2**bits), -9, -8, -1, 0, 1, 7, 8, 2015, 2016, 2**bits - 1]
    keys = [
        (code, None, "01000000", year)
        for code in ("K1", "K2", None, "")
        for year in years
    ]
    records = [
        values for i, values in enumerate(keys) for _ in range((2, 1, 300, 0, 3)[i % 5])
    ]
    df = spark.createDataFrame(
        records,
        "indicator_code string, subsection string, object_oktmo string, year long",
    )
    df = df.withColumn("year", col("year").cast(kind))
    duplicates_df = find_duplicate_keys(df, key)
    assert duplicates_df.dtypes == [*df.select(*key).dtypes, ("key_rows", "bigint")]
    assert rows(duplicates_df) == [
        (*values, count)
        for values, count in Counter(rows(df, *key)).items()
        if count > 1
    ]


@pytest.mark.parametrize("codec", CODECS)
def test_description_columns_omit_parquet_stats_and_remain_filterable(
    spark, tmp_path, codec
):
    layout = Layout.under(str(tmp_path))
    df = frame(
        spark,
        [row(name=name) for name in ("Число жителей", None, "Ввод жилья")],
        LABELLED_ARROW_SCHEMA,
    )
    stored_df = process.store_labelled(df.coalesce(1), layout, Compression(codec))
    [part_file] = Path(layout.path(FULL)).glob("part-*")
    row_group = pq.read_metadata(part_file).row_group(0)
    columns_with_stats = {
        name for i, name in enumerate(df.columns) if row_group.column(i).is_stats_set
    }
    assert columns_with_stats >= {
        "row_id",
        "indicator_code",
        "object_oktmo",
        "year",
        "indicator_value",
        "value_status",
    }
    assert not columns_with_stats & {"indicator_name", "comment", "source"}
    assert rows(stored_df) == rows(df)
    for condition in (
        "IS NULL",
        "IS NOT NULL",
        "= 'Ввод жилья'",
        "!= 'Ввод жилья'",
        "> 'Г'",
        "LIKE '%жи%'",
    ):
        predicate = f"indicator_name {condition}"
        assert rows(stored_df.filter(predicate)) == rows(df.filter(predicate)) != []


def test_status_counts_avoid_observe_on_full_table(spark, tmp_path, monkeypatch):
    dataframe_class = type(spark.range(0))
    observed_row_counts = []
    original_observe = dataframe_class.observe

    def spy_observe(df, *args):
        observed_row_counts.append(df.count())
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_class, "observe", spy_observe)
    raw_path = write(
        tmp_path / "raw.parquet",
        [*[row()] * 7, *[row(value=NO_DATA_VALUE)] * 2, row(value=None)],
    )
    result = process.process(
        spark,
        raw_path,
        Layout.under(str(tmp_path)),
        process.ProcessOptions(sample_size=3),
    )
    assert result.summary == process.InputSummary(10, 14, {"ok": 7, "no_data": 2})
    assert max(observed_row_counts) < 10
