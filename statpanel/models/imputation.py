"""Impute missing values from their own series and the year effect shared across territories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.units import is_known_unit, rescale, unit_power
from statpanel.functions.values import is_finite, is_usable
from statpanel.model import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    NO_DATA_VALUE,
    PANEL_KEY,
    ROW_ID,
    SERIES_KEY,
)
from statpanel.operators.dedup import deduplicate_observations

# Minimum number of territories needed to estimate a year factor.
_MIN_WITNESSES = 3
# If the values on either side of a gap differ by more than this factor, one probably has a decimal point error.
_SLIP_FACTOR = 7


def impute(observations: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return an ``estimate`` for each cell key that is marked missing and whose series has a known value.

    Suppressed values are not imputed. Cells for which ``held_out`` is true are hidden from the model, imputed
    as well and returned with their ``actual_value``, so that the imputation error can be measured.

    The year factor is the median deviation of the territories from their own average levels. Each series is
    divided by that factor, interpolated between its nearest known years, and multiplied by it again.
    """
    value = col("indicator_value")
    eligible = observations.filter(
        all_not_null(CELL_KEY) & (is_usable(value) | (value == NO_DATA_VALUE))
    )
    projected = eligible.select(*CELL_KEY, value, "indicator_unit", ROW_ID)
    # Every window below lies within one panel, so they all reuse the partitioning of the deduplication.
    points = deduplicate_observations(
        projected, CELL_KEY, [~is_usable(value), ROW_ID], within=PANEL_KEY
    )
    is_held_out = is_usable(value) & (lit(False) if held_out is None else held_out)
    panels = points.select(
        *CELL_KEY,
        when(is_known_unit(col("indicator_unit")), col("indicator_unit")).alias("unit"),
        is_held_out.alias("held_out"),
        when(is_held_out, value).alias("actual_value"),
        when(is_usable(value) & ~is_held_out, value).alias("known"),
    )

    enriched = (
        panels.transform(_with_fallback_value)
        .transform(_with_gap_mark)
        .transform(_with_year_factor)
    )
    # A task buffers its rows once per sort, so filter to the rows needed for interpolation before the last sort.
    estimated = _with_interpolation(enriched.filter("at_gap"))
    power = coalesce(
        unit_power(col("neighbour.unit")) - unit_power(col("unit")), lit(0)
    )
    candidates = [
        col("interpolated"),
        rescale(col("neighbour.known"), power),
        col("neighbour.known"),
    ]
    estimate = coalesce(
        *(when(is_finite(candidate), candidate) for candidate in candidates)
    )
    return estimated.filter(isnull("known") & isnotnull("neighbour")).select(
        *CELL_KEY, "held_out", "actual_value", estimate.alias("estimate")
    )


def imputation_error(estimates: DataFrame) -> DataFrame:
    """Return the count of non-zero held-out cells and quantiles of their relative error, per indicator."""
    actual = col("actual_value")
    relative_error = F.abs(col("estimate") - actual) / F.abs(actual)
    return (
        estimates.filter(actual != 0)
        .groupBy("indicator_code")
        .agg(
            count("*").alias("held_out_count"),
            percentile_approx(relative_error, 0.5).alias("median_error"),
            percentile_approx(relative_error, 0.9).alias("p90_error"),
        )
    )


def _adjacent_non_null_values(column: str, *key: str) -> list[Column]:
    """Return the column's previous and next non-null values by year. ``IGNORE NULLS`` is only available in SQL."""
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY year"
    return [
        expr(f"{window_fn}({column}) IGNORE NULLS OVER ({window_spec})")
        for window_fn in ("lag", "lead")
    ]


def _with_fallback_value(points: DataFrame) -> DataFrame:
    """Fill missing units from the series, and give each gap an adjacent known value, in any unit, as a fallback."""
    value_with_unit = when(isnotnull("known"), struct("known", "unit"))
    return points.withColumn("figure", value_with_unit).withColumns(
        {
            "neighbour": when(
                isnull("known"),
                coalesce(*_adjacent_non_null_values("figure", *SERIES_KEY)),
            ),
            "unit": coalesce("unit", *_adjacent_non_null_values("unit", *SERIES_KEY)),
        }
    )


def _with_gap_mark(points: DataFrame) -> DataFrame:
    """Flag missing values, and adjacent known values in the same series and unit, as ``at_gap``."""
    series_window = Window.partitionBy(*SERIES_KEY, "unit").orderBy("year")
    is_missing = isnull("known")
    prev_missing, next_missing = (
        window_fn(is_missing, 1, False).over(series_window) for window_fn in (lag, lead)
    )
    return points.withColumn("at_gap", is_missing | prev_missing | next_missing)


def _with_year_factor(points: DataFrame) -> DataFrame:
    """Add the year factor: the typical ratio of a territory's value that year to its own average level."""
    log_value = log("known")
    log_deviation = log_value - avg(log_value).over(
        Window.partitionBy(*SERIES_KEY, "unit")
    )
    year_window = Window.partitionBy(*CROSS_SECTION_KEY, "unit")
    has_enough_territories = count("departure").over(year_window) >= _MIN_WITNESSES
    year_factor = when(
        has_enough_territories, exp(median("departure").over(year_window))
    ).otherwise(1.0)
    return points.withColumn("departure", log_deviation).withColumn(
        "movement", year_factor
    )


def _with_interpolation(points: DataFrame) -> DataFrame:
    """Add an estimate interpolated from known values in the same series and unit, or null if there are none."""
    level = try_divide("known", "movement").alias("level")
    point = when(
        isnotnull("known"),
        struct(col("year").cast("double").alias("year"), level, "departure"),
    )
    prev_point, next_point = _adjacent_non_null_values("point", *SERIES_KEY, "unit")
    with_neighbours = points.withColumn("point", point).withColumns(
        {"before": prev_point, "after": next_point}
    )
    start = col("before.level")
    end = col("after.level")
    fraction = (col("year") - col("before.year")) / (
        col("after.year") - col("before.year")
    )
    has_decimal_error = (least(start, end) > 0) & (
        (start > _SLIP_FACTOR * end) | (end > _SLIP_FACTOR * start)
    )
    inlier_level = when(
        F.abs("before.departure") < F.abs("after.departure"), start
    ).otherwise(end)
    interpolated_level = when(has_decimal_error, inlier_level).otherwise(
        start + (end - start) * fraction
    )
    return with_neighbours.withColumn(
        "interpolated", coalesce(interpolated_level, start, end) * col("movement")
    )
