"""Status labels and validity checks for the value column.

A value is *valid* if it gets the published label ``ok``: anything except null and the two sentinels,
so NaN is valid. A value is *usable* in arithmetic if it is both valid and finite.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, when

from statpanel.model import HIDDEN, HIDDEN_VALUE, NO_DATA, NO_DATA_VALUE, OK, STATUSES


def status_of(value: Column) -> Column:
    """Classify a value as ``no_data``, ``hidden`` or ``ok``. Null gets a null status so that validation flags it."""
    return (
        when(value == NO_DATA_VALUE, NO_DATA)
        .when(value == HIDDEN_VALUE, HIDDEN)
        .when(value.isNotNull(), OK)
    )


def is_sentinel(value: Column) -> Column:
    """Return true for the two sentinel values that encode missing data."""
    return value.isin(NO_DATA_VALUE, HIDDEN_VALUE)


def is_finite(value: Column) -> Column:
    """Return false for null, infinite values and NaN, which Spark orders above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_usable(value: Column) -> Column:
    """Return true for a finite, non-sentinel value. The result is never null."""
    return is_finite(value) & ~is_sentinel(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through max and mean aggregations."""
    return nanvl(value, lit(None).cast("double"))


def is_unknown_status(status: Column) -> Column:
    """Return true if the status is null or not one of the three allowed labels."""
    return status.isNull() | ~status.isin(*STATUSES)


def is_mislabelled_sentinel(status: Column, value: Column) -> Column:
    """Return true if the status is ``ok`` but the value is a sentinel."""
    return (status == OK) & is_sentinel(value)
