"""Unit usage per indicator and conversion of its values to a common unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, when

from statpanel.functions.units import (
    is_known_unit,
    is_placeholder_unit,
    rescale,
    unit_measure,
    unit_power,
)
from statpanel.functions.values import is_sentinel
from statpanel.operators.dimensions import most_frequent
from statpanel.plans.joins import lookup, union_all
from statpanel.plans.staging import checkpoint


def without_placeholder_units(observations: DataFrame) -> DataFrame:
    """Drop rows whose unit is a "no unit" placeholder. Null is not a placeholder, so rows with a null unit are kept."""
    return observations.filter(~is_placeholder_unit(col("indicator_unit")))


def count_units(observations: DataFrame) -> DataFrame:
    """Return the ``row_count`` and year range for each indicator code and known unit."""
    return (
        observations.filter(
            col("indicator_code").isNotNull() & is_known_unit(col("indicator_unit"))
        )
        .groupBy("indicator_code", "indicator_unit")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
        )
    )


def get_primary_units(counts: DataFrame) -> DataFrame:
    """Return each code's most frequent unit from ``count_units`` output, breaking ties by ascending unit name."""
    primary_unit = most_frequent(col("indicator_unit"), col("row_count"))
    return counts.groupBy("indicator_code").agg(primary_unit.alias("primary_unit"))


def with_primary_unit(frame: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's ``primary_unit``, which is null for a code without a known unit."""
    return lookup(frame, get_primary_units(counts), ["indicator_code"], "left")


def summarise_unit_usage(observations: DataFrame) -> DataFrame:
    """Return the ``count_units`` output with an ``is_primary`` flag marking each code's primary unit."""
    counts = checkpoint(count_units(observations))
    is_primary = (col("indicator_unit") == col("primary_unit")).alias("is_primary")
    return with_primary_unit(counts, counts).select(*counts.columns, is_primary)


def with_unit_conversion(observations: DataFrame) -> DataFrame:
    """Add each row's ``value`` converted to its indicator's most frequent ``unit`` for the same measure.

    ``factor`` is the multiplier applied; sentinels, NaN and null are never scaled. The ``outcome`` is

    * ``no_unit`` for a row without a code or a known unit, which is left unchanged and has a null factor;
    * ``incompatible`` if the target unit is not the indicator's ``primary_unit``, e.g. tonnes versus pieces;
    * otherwise ``unchanged``, ``relabelled`` if only the unit label changed, or ``rescaled``.
    """
    value = col("indicator_value")
    target_unit = col("target_unit")
    power = when(value.isNull() | isnan(value) | is_sentinel(value), 0).otherwise(
        col("power")
    )
    outcome = (
        when(target_unit.isNull(), "no_unit")
        .when(target_unit != col("primary_unit"), "incompatible")
        .when(target_unit == col("indicator_unit"), "unchanged")
        .when(power == 0, "relabelled")
        .otherwise("rescaled")
    )
    # Rows without a known unit match a per-code fallback rule holding only the primary unit, so one join is enough.
    stated_unit = when(is_known_unit(col("indicator_unit")), col("indicator_unit"))
    facts = observations.withColumn("stated_unit", stated_unit)
    rules = _build_conversion_table(observations)
    return lookup(
        facts, rules, ["indicator_code", "stated_unit"], "left", nulls_match=True
    ).select(
        *observations.columns,
        "primary_unit",
        coalesce(rescale(value, power), value).alias("value"),
        coalesce(target_unit, "indicator_unit").alias("unit"),
        when(target_unit.isNotNull(), rescale(lit(1.0), power)).alias("factor"),
        outcome.alias("outcome"),
    )


def harmonise(observations: DataFrame) -> DataFrame:
    """Replace each observation's value and unit with those from ``with_unit_conversion``."""
    converted_columns = {"indicator_value": col("value"), "indicator_unit": col("unit")}
    return (
        with_unit_conversion(observations)
        .withColumns(converted_columns)
        .select(*observations.columns)
    )


def _build_conversion_table(observations: DataFrame) -> DataFrame:
    """Map each code and ``stated_unit`` to its ``target_unit`` and the ``power`` of ten to scale by.

    Unit strings are parsed here, once per code rather than once per observation.
    """
    unit = col("indicator_unit")
    counts = checkpoint(
        count_units(observations).withColumn("measure", unit_measure(unit))
    )
    measure_key = ["indicator_code", "measure"]
    target_units = counts.groupBy(*measure_key).agg(
        most_frequent(unit, col("row_count")).alias("target_unit")
    )
    rules = with_primary_unit(lookup(counts, target_units, measure_key), counts).select(
        "indicator_code",
        unit.alias("stated_unit"),
        "primary_unit",
        "target_unit",
        (unit_power(unit) - unit_power(col("target_unit"))).alias("power"),
    )
    return union_all([rules, get_primary_units(counts)])
