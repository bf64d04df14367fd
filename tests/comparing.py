"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point sums."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from statpanel.queries.index import QUERIES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


class ConcurrentQueryRunner:
    """Run queries and capture their results and plans, concurrently because each mostly waits on Spark."""

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Iterable[str] = QUERIES
    ) -> None:
        self.data_dir = data_dir
        self._duckdb = connect(data_dir)
        self.plans: list[str] = []
        df_class = type(spark.range(0))
        checkpoint = df_class.checkpoint

        def record_plan(df: DataFrame) -> DataFrame:
            self.plans.append(get_query_plan(df))
            return df

        def run_query(name: str) -> pa.Table:
            return record_plan(QUERIES[name](spark, data_dir)).toArrow()

        checkpoint_patch = patch.object(
            df_class, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        with checkpoint_patch, ThreadPoolExecutor(6) as pool:
            self._results = {
                name: pool.submit(inheritable_thread_target(spark)(run_query), name)
                for name in names
            }

    def result(self, name: str) -> pa.Table:
        """Return a query's result, re-raising its exception if it failed."""
        return self._results[name].result()

    def rows(self, name: str) -> list[dict]:
        """Return a query's result as a list of dictionaries."""
        return self.result(name).to_pylist()

    def sql(self, statement: str, **views: pa.Table) -> pa.Table:
        """Run SQL in DuckDB over the tables in ``data_dir`` and any additional views."""
        for name, view in views.items():
            self._duckdb.register(name, view)
        return self._duckdb.sql(statement).to_arrow_table()

    def fetch(self, statement: str, **views: pa.Table) -> list[tuple]:
        """Run SQL and return tuples."""
        return list(
            zip(
                *(column.to_pylist() for column in self.sql(statement, **views).columns)
            )
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same column names, order and types, and the same rows in any order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        is_equal = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            is_equal = is_equal & np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7, equal_nan=True
            )
        else:
            is_equal = is_equal & pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~is_equal)[:3]
        assert (
            is_equal.all()
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    row_counts = [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(row_counts) / sum(row_counts)
