"""Test that releases are shuffled by series key, so repeated strings compress well, without affecting results."""

import re

import pytest

from statpanel.jobs import maintain
from statpanel.model import HIDDEN_VALUE, NO_DATA_VALUE, OBSERVATION_KEY, SERIES_KEY
from statpanel.operators import dedup
from statpanel.plans import sizing
from statpanel.queries.index import QUERIES, get_equivalent_sql
from tests.building import INF, NAN, frame, row, write
from tests.comparing import (
    assert_same_table,
    connect,
    largest_task_share,
    get_query_plan,
    rows,
)

TASK_ROWS = 100
VALUES = (None, NAN, 2.0, HIDDEN_VALUE, -3.0, INF, NO_DATA_VALUE, 2.0, -INF)


def make_edge_case_release(years: range) -> list[dict]:
    """Build synthetic rows with null and empty keys and strings, missing values, a hot series and duplicates."""
    series_overrides = [
        *({"place": f"Область {i}"} for i in range(10)),
        *({column: None} for column in OBSERVATION_KEY),
        dict.fromkeys(OBSERVATION_KEY),
        {"place": "", "unit": None, "source": None, "comment": None},
        {"place": "область 1 "},
        *[{"code": "hot"}] * 40,
    ]
    records = [
        row(**{"year": year} | overrides)
        for _ in range(2)
        for overrides in series_overrides
        for year in years
    ]
    numbered = [
        record | {"row_id": n, "indicator_value": VALUES[n % len(VALUES)]}
        for n, record in enumerate(records)
    ]
    return [*reversed(numbered), *numbered[::7]]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write(
        data_dir / "prior_observations.parquet",
        make_edge_case_release(range(2011, 2015)),
    )
    write(
        data_dir / "raw_observations.parquet", make_edge_case_release(range(2012, 2020))
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, no_broadcasts):
    """Force the large-table code paths by lowering the rows per task and disabling broadcast joins."""
    monkeypatch.setattr(sizing, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def long_series(spark):
    return frame(
        spark,
        [
            row(code=f"K{code}", year=year)
            for code in range(40)
            for year in range(2001, 2021)
        ],
    )


def get_shuffle_keys(df) -> list[tuple[str, ...]]:
    """Return the partitioning columns of each Exchange in the physical plan."""
    return [
        tuple(re.findall(r"(\w+)#", node))
        for node in re.findall("Exchange.*", get_query_plan(df, "simple"))
    ]


def test_merge_shuffles_each_side_once_by_series_key(
    long_series, monkeypatch, tmp_path
):
    shuffle_keys = []
    original_write_parquet = maintain.write_parquet

    def spy_write_parquet(df, path):
        shuffle_keys.append(get_shuffle_keys(df))
        return original_write_parquet(df, path)

    monkeypatch.setattr(maintain, "write_parquet", spy_write_parquet)
    for _ in range(2):
        maintain.merge_release(long_series, str(tmp_path))
    assert shuffle_keys == [[SERIES_KEY], [SERIES_KEY, SERIES_KEY]]


def test_merge_restores_session_config_on_success_and_failure(
    spark, long_series, monkeypatch, tmp_path
):
    def fail_write(*_):
        raise InterruptedError("A stop staged by the test")

    original_conf = spark.conf.getAll
    maintain.merge_release(long_series, str(tmp_path))
    assert spark.conf.getAll == original_conf
    monkeypatch.setattr(maintain, "write_parquet", fail_write)
    with pytest.raises(InterruptedError):
        maintain.merge_release(long_series, str(tmp_path))
    assert spark.conf.getAll == original_conf


def test_large_panel_is_partitioned_evenly_with_headroom(spark):
    panel = [
        row(place=f"Область {i}", year=year)
        for i in range(500)
        for year in (2019, 2020)
    ]
    deduplicated_df = dedup.best_in_series(
        frame(spark, panel), OBSERVATION_KEY, ["row_id"]
    )
    assert deduplicated_df.rdd.getNumPartitions() > len(panel) / TASK_ROWS
    assert largest_task_share(deduplicated_df) < 0.2


def test_dedup_supports_year_as_only_key(long_series):
    deduplicated_df = dedup.best_in_series(long_series, ["year"], ["row_id"])
    assert rows(deduplicated_df, "row_id", "year") == [
        (n, 2000 + n) for n in range(1, 21)
    ]


@pytest.mark.parametrize("keep", [dedup.keep_largest, dedup.keep_first])
def test_dedup_shuffles_once_by_series_key(long_series, keep):
    assert get_shuffle_keys(keep(long_series)) == [(*SERIES_KEY, "object_oktmo")]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", ["release_upsert", "dedup_keep_max", "dedup_keep_first"]
)
def test_query_matches_sql_on_edge_case_and_empty_tables(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = connect(data_dir).sql(get_equivalent_sql(name)).to_arrow_table()
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), expected)
