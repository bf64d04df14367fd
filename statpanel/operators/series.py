"""Time series operations. Inputs are deduplicated cells, so each series has at most one row per year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lag,
    lead,
    lit,
    log,
    median,
    product,
    regr_slope,
    sequence,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from statpanel.model import CELL_KEY, FIRST_YEAR, LAST_YEAR, SERIES_KEY
from statpanel.operators.dedup import best_per_key

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5

# Substring of a unit that marks its values as a percentage of the previous year.
YEAR_ON_YEAR_UNIT = "к прошлому году"


def compute_yearly_change(cells: DataFrame) -> DataFrame:
    """Compute each cell's year-on-year ``change`` and ``growth``. Both are null after a gap or a unit change."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    is_consecutive = lag("year").over(series_window) + 1 == col("year")
    same_unit = (
        lag("indicator_unit").over(series_window).eqNullSafe(col("indicator_unit"))
    )
    with_previous = cells.select(
        *CELL_KEY,
        "indicator_value",
        when(is_consecutive, lag("indicator_value").over(series_window)).alias(
            "previous_value"
        ),
        when(is_consecutive, ~same_unit).alias("unit_changed"),
    )
    change = when(~col("unit_changed"), col("indicator_value") - col("previous_value"))
    return with_previous.withColumns(
        {"change": change, "growth": try_divide(change, F.abs("previous_value"))}
    )


def with_run_id(cells: DataFrame, within: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add a ``run`` ID shared by consecutive years of a series (gaps and islands).

    The window is partitioned by ``within``, which must be the series key or a subset of it.
    """
    sort_order = [name for name in CELL_KEY if name not in within]
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*sort_order))
    return cells.withColumn("run", col("year").cast("long") - row_number)


def chain_indices(
    cells: DataFrame, unit_substring: str = YEAR_ON_YEAR_UNIT
) -> DataFrame:
    """Chain positive year-on-year percentage indices into levels relative to a base year.

    Indices cannot be chained across a gap, so ``base_year`` is the year before each run of consecutive years.
    ``chained_index`` is the level with that year as 100, and ``mean_index`` is the run's cumulative geometric mean.
    """
    value = col("indicator_value")
    run_window = Window.partitionBy(*SERIES_KEY, "run").orderBy("year")
    prior_growth = product(value / 100).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_run_id(
        cells.filter((value > 0) & col("indicator_unit").contains(unit_substring))
    ).select(
        *CELL_KEY,
        value,
        try_subtract(F.min("year").over(run_window), lit(1)).alias("base_year"),
        (value * coalesce(prior_growth, lit(1.0))).alias("chained_index"),
        exp(avg(log(value)).over(run_window)).alias("mean_index"),
    )


def fill_gaps(
    cells: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Fill in missing years between each series' first and last cell, recording the ``origin`` of each ``value``.

    Gaps are linearly ``interpolated``, or left null and marked ``unit_break`` if the unit changes across the gap.
    The year bounds prevent a single mistyped year from generating centuries of rows.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    intervals = cells.filter(col("year").between(first_year, last_year)).select(
        *SERIES_KEY,
        col("year").alias("start"),
        lead("year").over(series_window).alias("end"),
        col("indicator_value").alias("start_value"),
        lead("indicator_value").over(series_window).alias("end_value"),
        lead("indicator_unit")
        .over(series_window)
        .eqNullSafe(col("indicator_unit"))
        .alias("same_unit"),
    )
    start = col("start")
    end = col("end")
    year = col("year")
    fraction = (year - start) / (end - start)
    interpolated = (
        col("start_value") + (col("end_value") - col("start_value")) * fraction
    )
    value = when(year == start, col("start_value")).when(col("same_unit"), interpolated)
    origin = (
        when(year == start, "observed")
        .when(col("same_unit"), "interpolated")
        .otherwise("unit_break")
    )
    exploded = intervals.withColumn(
        "year", explode(sequence(start, coalesce(end - 1, start)))
    )
    return exploded.select(*CELL_KEY, value.alias("value"), origin.alias("origin"))


def detect_outliers(
    cells: DataFrame, threshold: float = OUTLIER_SCORE, min_points: int = 5
) -> DataFrame:
    """Return outliers per series and unit, using a modified z-score based on the median absolute deviation."""
    unit_window = Window.partitionBy(*SERIES_KEY, "indicator_unit")
    deviation = col("indicator_value") - col("series_median")
    return (
        cells.withColumns(
            {
                "points": count("*").over(unit_window),
                "series_median": median("indicator_value").over(unit_window),
            }
        )
        .filter(col("points") >= min_points)
        .withColumn("mad", median(F.abs(deviation)).over(unit_window))
        .withColumn("score", try_divide(MAD_SCALE * deviation, "mad"))
        .filter(F.abs("score") > threshold)
        .select(*CELL_KEY, "indicator_value", "series_median", "mad", "score")
    )


def forecast_linear_trend(cells: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to each series' cells in its latest unit and forecast one year ahead."""
    trends = cells.groupBy(*SERIES_KEY, "indicator_unit").agg(
        count("*").alias("point_count"),
        regr_slope("indicator_value", "year").alias("slope"),
        F.max("year").alias("last_year"),
        avg("year").alias("mean_year"),
        avg("indicator_value").alias("mean_value"),
    )
    latest_trends = best_per_key(trends, SERIES_KEY, [-col("last_year").cast("long")])
    next_year = try_add("last_year", lit(1))
    return latest_trends.filter(col("point_count") >= min_points).select(
        *SERIES_KEY,
        "indicator_unit",
        "point_count",
        "slope",
        next_year.alias("forecast_year"),
        (col("mean_value") + col("slope") * (next_year - col("mean_year"))).alias(
            "forecast"
        ),
    )
