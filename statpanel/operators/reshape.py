"""Reshaping long-format observations into territory-by-year tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, when

from statpanel.functions.columns import all_not_null
from statpanel.functions.formats import round_half_even
from statpanel.functions.values import is_usable
from statpanel.model import ROW_ID
from statpanel.operators.slices import (
    REGIONAL_POPULATION,
    REGIONAL_PRODUCT,
    REGIONAL_WAGES,
    matches_any_slice,
)

# The first year shown in the wage table.
DEFAULT_PIVOT_START_YEAR = 2015

_TERRITORY_YEAR_KEY = ("object_name", "year")


def compute_yearly_means(valid: DataFrame) -> DataFrame:
    """Compute ``value_count`` and the unweighted ``mean_value`` per territory and year."""
    return (
        valid.filter(all_not_null(_TERRITORY_YEAR_KEY))
        .groupBy(*_TERRITORY_YEAR_KEY)
        .agg(
            count("indicator_value").alias("value_count"),
            avg("indicator_value").alias("mean_value"),
        )
    )


def pivot_yearly_means(
    valid: DataFrame,
    years: Iterable[int] | None = None,
    start_year: int = DEFAULT_PIVOT_START_YEAR,
) -> DataFrame:
    """Pivot to one row per territory, with yearly means rounded to whole numbers in ``y2015``, ``y2016``, ...

    If ``years`` is omitted, the columns are the years present from ``start_year`` onwards, which requires an extra
    pass. Years are filtered as columns rather than rows, so a territory with data only in other years is kept
    with null values.
    """
    pivot_years = None if years is None else list(years)
    wide = (
        compute_yearly_means(valid)
        .groupBy("object_name")
        .pivot("year", pivot_years)
        .agg(F.max("mean_value"))
    )
    year_columns = [
        year
        for year in wide.columns[1:]
        if pivot_years is not None or int(year) >= start_year
    ]
    return wide.select(
        "object_name",
        *(round_half_even(wide[year]).alias(f"y{year}") for year in year_columns),
    )


def build_region_year_panel(observations: DataFrame) -> DataFrame:
    """Return the first ``grp``, mean ``wage`` and maximum ``population`` per region and year."""
    value = col("indicator_value")
    in_any_slice = matches_any_slice(
        REGIONAL_PRODUCT, REGIONAL_WAGES, REGIONAL_POPULATION
    )
    return (
        observations.filter(
            in_any_slice & is_usable(value) & all_not_null(_TERRITORY_YEAR_KEY)
        )
        .groupBy(*_TERRITORY_YEAR_KEY)
        .agg(
            min_by(value, when(REGIONAL_PRODUCT.condition(), col(ROW_ID))).alias("grp"),
            avg(when(REGIONAL_WAGES.condition(), value)).alias("wage"),
            F.max(when(REGIONAL_POPULATION.condition(), value)).alias("population"),
        )
    )
