"""Time series queries: year-over-year change, gap filling, outliers and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statpanel.model import PANEL_KEY, REGION
from statpanel.operators import panels, series
from statpanel.operators.dedup import cells
from statpanel.operators.slices import Slice
from statpanel.plans.joins import lookup
from statpanel.queries import sql
from statpanel.queries.tables import release


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and growth rate for each series."""
    return series.compute_yearly_change(cells(release(spark, data_dir)))


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH cells AS {sql.cells_subquery()}
SELECT {sql.CELL_KEY}, cells.indicator_value, earlier.indicator_value AS previous_value,
       CASE WHEN earlier.row_id IS NOT NULL
            THEN cells.indicator_unit IS DISTINCT FROM earlier.indicator_unit END AS unit_changed,
       CASE WHEN NOT unit_changed THEN cells.indicator_value - previous_value END AS change,
       change / nullif(abs(previous_value), 0) AS growth
FROM cells LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM cells) earlier USING ({sql.CELL_KEY})
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps by linear interpolation so that each series has one row per year."""
    return series.fill_gaps(cells(release(spark, data_dir)))


FILL_SERIES_GAPS_SQL = f"""
WITH cells AS (SELECT *, year AS at_year FROM {sql.cells_subquery(where="year BETWEEN 2001 AND 2025")}),
grid AS (
    SELECT {sql.SERIES_KEY}, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM cells GROUP BY {sql.SERIES_KEY}
), flanked AS (
    SELECT {sql.SERIES_KEY}, grid.year, arg_max(cells, at_year) FILTER (at_year <= grid.year) AS a,
           arg_min(cells, at_year) FILTER (at_year >= grid.year) AS b
    FROM grid JOIN cells USING ({sql.SERIES_KEY}) GROUP BY {sql.SERIES_KEY}, grid.year
)
SELECT {sql.CELL_KEY},
       CASE WHEN a.year = b.year THEN a.indicator_value
            WHEN a.indicator_unit IS NOT DISTINCT FROM b.indicator_unit
            THEN (a.indicator_value * (b.year - year) + b.indicator_value * (year - a.year)) / (b.year - a.year)
       END AS value,
       CASE WHEN a.year = b.year THEN 'observed'
            WHEN a.indicator_unit IS NOT DISTINCT FROM b.indicator_unit THEN 'interpolated'
            ELSE 'unit_break' END AS origin
FROM flanked
"""


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series, such as values with a misplaced decimal point."""
    return series.detect_outliers(cells(release(spark, data_dir)))


SERIES_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT *, median(indicator_value) OVER same AS series_median FROM {sql.cells_subquery()}
    WINDOW same AS (PARTITION BY {sql.SERIES_KEY}, indicator_unit) QUALIFY count(*) OVER same >= 5
), scaled AS (
    SELECT *, median(abs(indicator_value - series_median)) OVER (PARTITION BY {sql.SERIES_KEY}, indicator_unit) AS mad
    FROM centred
)
SELECT {sql.CELL_KEY}, indicator_value, series_median, mad, 0.6745 * (indicator_value - series_median) / mad AS score
FROM scaled WHERE mad <> 0 AND abs(score) > 3.5
"""


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and forecast the next year."""
    return series.forecast_linear_trend(cells(release(spark, data_dir)))


SERIES_TREND_FORECAST_SQL = f"""
SELECT {sql.SERIES_KEY}, indicator_unit, count(*) AS point_count, regr_slope(indicator_value, year) AS slope,
       max(year) + 1 AS forecast_year, avg(indicator_value) + slope * (forecast_year - avg(year)) AS forecast
FROM (FROM {sql.cells_subquery()}
      QUALIFY indicator_unit IS NOT DISTINCT FROM
              first(indicator_unit) OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY year DESC))
GROUP BY {sql.SERIES_KEY}, indicator_unit HAVING count(*) >= 3
"""


def chain_linked_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-link indices published as a percentage of the previous year into levels relative to a base year."""
    df = release(spark, data_dir)
    index_codes = (
        df.filter(col("indicator_unit").contains(series.YEAR_ON_YEAR_UNIT))
        .select("indicator_code")
        .distinct()
    )
    return series.chain_indices(
        cells(lookup(df, index_codes, ["indicator_code"], "semi"))
    )


CHAIN_LINKED_INDICES_SQL = f"""
WITH runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY year) AS run
    FROM {sql.cells_subquery()} WHERE indicator_value > 0 AND contains(indicator_unit, 'к прошлому году')
)
SELECT {sql.CELL_KEY}, indicator_value, min(year) OVER so_far - 1 AS base_year,
       100 * product(indicator_value / 100) OVER so_far AS chained_index,
       exp(avg(ln(indicator_value)) OVER so_far) AS mean_index
FROM runs WINDOW so_far AS (PARTITION BY {sql.SERIES_KEY}, run ORDER BY year)
"""


def balanced_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest balanced panel of regions and consecutive years for each indicator and breakdown."""
    return panels.build_largest_balanced_panels(
        cells(Slice(REGION).of(release(spark, data_dir)), within=PANEL_KEY)
    )


BALANCED_PANELS_SQL = f"""
WITH cells AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.SERIES_KEY} ORDER BY year) AS place
    FROM {sql.cells_subquery(where=sql.IS_REGION)}
), complete AS (
    SELECT {sql.SERIES_KEY}, a.year AS year_from, b.year AS year_to,
           count(*) OVER (PARTITION BY indicator_code, subsection, a.year, b.year) AS region_count
    FROM cells a JOIN cells b USING ({sql.SERIES_KEY})
    WHERE b.year > a.year AND b.year::BIGINT - a.year = b.place - a.place
), chosen AS (
    FROM complete WHERE region_count >= 2
    QUALIFY rank() OVER (PARTITION BY indicator_code, subsection
                         ORDER BY (year_to - year_from + 1) * region_count DESC, year_to DESC, year_from) = 1
)
SELECT {sql.CELL_KEY}, indicator_value, indicator_unit, year_from, year_to, region_count
FROM cells JOIN chosen USING ({sql.SERIES_KEY}) WHERE year BETWEEN year_from AND year_to
"""
