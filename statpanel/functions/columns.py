"""Helpers for building and combining column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, isnan, lit
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true when all the columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in names)


def is_missing(field: StructField) -> Column:
    """Return true for null, and for NaN in a floating-point column."""
    column = named(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return column.isNull() | isnan(column)
    return column.isNull()


def long_array(numbers: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from a single literal, regardless of its length."""
    return from_json(lit(str([int(number) for number in numbers])), "array<bigint>")
