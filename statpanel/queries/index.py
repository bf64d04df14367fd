"""Registry of built-in queries by name, for the CLI and notebooks."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statpanel.queries import (
    dimensions,
    duplicates,
    exploration,
    feed,
    indicators,
    modelling,
    processing,
    profiling,
    releases,
    samples,
    series,
    territories,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    processing,
    dimensions,
    samples,
    validation,
    profiling,
    exploration,
    duplicates,
    releases,
    series,
    territories,
    indicators,
    modelling,
    feed,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of the named query, or None if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
