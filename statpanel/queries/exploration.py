"""Exploratory queries: catalogue search, observation filters, top-N rankings and pivots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statpanel.jobs.explore import search_catalogue, run_standard_analyses
from statpanel.jobs.process import store_dimension, store_labelled
from statpanel.model import CELL_KEY, LAST_YEAR
from statpanel.operators import rankings, reshape, search, slices
from statpanel.operators.dimensions import catalogue, get_first_descriptions
from statpanel.operators.labels import select_value_columns, filter_valid
from statpanel.plans.joins import union_all
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.dimensions import BUILD_CATALOGUE_SQL
from statpanel.queries.tables import load_labelled, release, table
from statpanel.sources.layout import Layout

# Standard searches as (field, text): two synonyms for wages in indicator_name, and health care in section.
STANDARD_SEARCHES = (
    ("indicator_name", "зарплата"),
    ("indicator_name", "заработная плата"),
    ("section", "здравоохранение"),
)
STANDARD_SLICES = {
    "grp": slices.REGIONAL_PRODUCT,
    "population": slices.REGIONAL_POPULATION,
    "wages_any_order": slices.DISTRICT_WAGES,
    "wages_in_order": slices.DISTRICT_WAGES_IN_ORDER,
}

_PRODUCT = f"(FROM {sql.VALID_ROWS} WHERE {sql.IS_REGION} AND {sql.IS_PRODUCT})"
_POPULATION = f"(FROM {sql.VALID_ROWS} WHERE {sql.IS_REGION} AND {sql.IS_POPULATION})"
_WAGES = f"(FROM {sql.VALID_ROWS} WHERE {sql.IS_DISTRICT} AND {sql.IS_WAGE})"
_WAGES_IN_ORDER = (
    f"(FROM {sql.VALID_ROWS} WHERE {sql.IS_DISTRICT} AND {sql.IS_WAGE_IN_ORDER})"
)
_NARROW = """SELECT row_id, indicator_code, subsection, object_name, object_level, year,
       indicator_value AS value, indicator_unit AS unit"""


def _latest_sql(rows: str) -> str:
    return f"(FROM {rows} QUALIFY year = max(year) OVER ())"


def _dedup_by_territory_sql(rows: str, order: str) -> str:
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY {order}) = 1)"


def _top_sql(rows: str, count: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY indicator_value DESC NULLS LAST, row_id)::INT AS rank,
           object_name, year, indicator_value, indicator_unit
    FROM {rows} QUALIFY rank <= {count}"""


def catalogue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue and run the standard searches on it."""
    layout = Layout.under(scratch_path(spark, "search"))
    store_dimension(load_labelled(spark, data_dir), layout, "catalogue")
    return union_all(
        search_catalogue(spark, layout, text, field).select(
            lit(field).alias("search_field"), lit(text).alias("search_text"), "*"
        )
        for field, text in STANDARD_SEARCHES
    )


CATALOGUE_SEARCH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS search_field, '{text}' AS search_text, *
    FROM ({BUILD_CATALOGUE_SQL}) WHERE regexp_matches({field}, '{text}', 'i')"""
    for field, text in STANDARD_SEARCHES
)


def catalogue_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved search requests in one batch and report the invalid ones."""
    return search.run_search_requests(
        catalogue(release(spark, data_dir)), table(spark, data_dir, "search_requests")
    )


def lookup_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations for indicators whose catalogue name mentions wages."""
    labelled_df = load_labelled(spark, data_dir)
    matched_df = search.get_observations_for_entries(
        labelled_df, search.search(get_first_descriptions(labelled_df), "зарплата")
    )
    detail_columns = (
        "subsection",
        "object_name",
        "year",
        "indicator_value",
        "indicator_unit",
        "value_status",
    )
    return matched_df.select(
        "row_id", "indicator_code", "catalogue_name", *detail_columns
    )


LOOKUP_BY_SEARCH_SQL = f"""
SELECT row_id, indicator_code, entry.indicator_name AS catalogue_name, subsection, object_name, year,
       indicator_value, indicator_unit, value_status
FROM {sql.labelled_subquery()} JOIN ({BUILD_CATALOGUE_SQL}) entry USING (indicator_code)
WHERE regexp_matches(entry.indicator_name, 'зарплата', 'i')
"""


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid observations with only the columns needed for analysis."""
    return select_value_columns(_load_valid(spark, data_dir))


VALID_OBSERVATIONS_SQL = f"{_NARROW} FROM {sql.VALID_ROWS}"


def filter_indicator_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid gross regional product observations, filtered by one name term and territory level."""
    return select_value_columns(
        slices.REGIONAL_PRODUCT.of(_load_valid(spark, data_dir))
    )


FILTER_INDICATOR_LEVEL_SQL = f"{_NARROW} FROM {_PRODUCT}"


def filter_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid district wage observations whose indicator name contains all terms, in any order."""
    return select_value_columns(slices.DISTRICT_WAGES.of(_load_valid(spark, data_dir)))


FILTER_ALL_TERMS_SQL = f"{_NARROW} FROM {_WAGES}"


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid district wage observations using a name regex that requires the terms in order."""
    return select_value_columns(
        slices.DISTRICT_WAGES_IN_ORDER.of(_load_valid(spark, data_dir))
    )


FILTER_REGEX_SQL = f"{_NARROW} FROM {_WAGES_IN_ORDER}"


def filter_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross regional product observations for the latest year with valid data."""
    latest_df = slices.keep_latest_year(
        slices.REGIONAL_PRODUCT.of(_load_valid(spark, data_dir))
    )
    return latest_df.select("row_id", *CELL_KEY, "indicator_value", "indicator_unit")


FILTER_LATEST_YEAR_SQL = f"""
SELECT row_id, {sql.CELL_KEY}, indicator_value, indicator_unit FROM {_latest_sql(_PRODUCT)}
"""


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest year of each standard slice."""
    return slices.summarise_slices(_load_valid(spark, data_dir), STANDARD_SLICES)


MATCH_COUNTS_SQL = f"""
SELECT 'grp' AS slice, count(*) AS row_count, max(year) AS latest_year FROM {_PRODUCT}
UNION ALL SELECT 'population', count(*), max(year) FROM {_POPULATION}
UNION ALL SELECT 'wages_any_order', count(*), max(year) FROM {_WAGES}
UNION ALL SELECT 'wages_in_order', count(*), max(year) FROM {_WAGES_IN_ORDER}
"""


def top_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 regions by gross regional product in the latest year."""
    return rankings.top_by_first_row(
        slices.REGIONAL_PRODUCT.of(_load_valid(spark, data_dir))
    )


TOP_LATEST_FIRST_SQL = _top_sql(
    _dedup_by_territory_sql(_latest_sql(_PRODUCT), "row_id"), 10
)


def top_latest_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 regions by population in the latest year."""
    return rankings.top_by_largest_row(
        slices.REGIONAL_POPULATION.of(_load_valid(spark, data_dir))
    )


TOP_LATEST_MAX_SQL = _top_sql(
    _dedup_by_territory_sql(
        _latest_sql(_POPULATION), "indicator_value DESC NULLS LAST, row_id"
    ),
    15,
)


def top_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gross regional product observations in the latest year."""
    return rankings.top_of_latest_year(
        slices.REGIONAL_PRODUCT.of(_load_valid(spark, data_dir))
    )


TOP_LATEST_ROWS_SQL = _top_sql(_latest_sql(_PRODUCT), 10)


def top_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gross regional product observations across all years."""
    return rankings.top_rows(slices.REGIONAL_PRODUCT.of(_load_valid(spark, data_dir)))


TOP_ALL_YEARS_SQL = _top_sql(_PRODUCT, 10)


def series_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 12 rows of the district wage series, ordered by district and year."""
    return rankings.first_by_territory_and_year(
        slices.DISTRICT_WAGES.of(_load_valid(spark, data_dir))
    )


SERIES_HEAD_SQL = f"""
SELECT row_number() OVER (ORDER BY object_name, year, row_id)::INT AS position,
       object_name, year, indicator_value, indicator_unit
FROM {_WAGES} QUALIFY position <= 12
"""


def mean_by_object_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean monthly wage per federal district and year."""
    return reshape.compute_yearly_means(
        slices.DISTRICT_WAGES_IN_ORDER.of(_load_valid(spark, data_dir))
    )


MEAN_BY_OBJECT_YEAR_SQL = f"""
SELECT object_name, year, count(indicator_value) AS value_count, avg(indicator_value) AS mean_value
FROM {_WAGES_IN_ORDER} WHERE object_name IS NOT NULL AND year IS NOT NULL GROUP BY object_name, year
"""


def pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean monthly wages by federal district into one column per year from 2015."""
    wages_df = slices.DISTRICT_WAGES.of(_load_valid(spark, data_dir))
    return reshape.pivot_yearly_means(
        wages_df, range(reshape.DEFAULT_PIVOT_START_YEAR, LAST_YEAR + 1)
    )


_YEAR_COLUMNS = ", ".join(
    f"round_even(avg(indicator_value) FILTER (year = {year}), 0) AS y{year}"
    for year in range(2015, 2026)
)

PIVOT_BY_YEAR_SQL = f"""
SELECT object_name, {_YEAR_COLUMNS}
FROM {_WAGES} WHERE object_name IS NOT NULL AND year IS NOT NULL GROUP BY object_name
"""


def region_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of gross regional product, wage and population by region and year."""
    return reshape.build_region_year_panel(release(spark, data_dir))


REGION_YEAR_PANEL_SQL = f"""
SELECT object_name, year, arg_min(indicator_value, row_id) FILTER ({sql.IS_PRODUCT}) AS grp,
       avg(indicator_value) FILTER ({sql.IS_WAGE}) AS wage,
       max(indicator_value) FILTER ({sql.IS_POPULATION}) AS population
FROM raw_observations WHERE {sql.USABLE} AND {sql.IS_REGION} AND object_name IS NOT NULL AND year IS NOT NULL
GROUP BY object_name, year HAVING coalesce(grp, wage, population) IS NOT NULL
"""


def top_regions_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 regions for each indicator and subsection in its latest year."""
    return rankings.rank_regions_per_indicator(release(spark, data_dir))


TOP_REGIONS_PER_INDICATOR_SQL = f"""
SELECT indicator_code, subsection, row_number() OVER (panel ORDER BY indicator_value DESC, row_id)::INT AS rank,
       object_name, year, indicator_value, indicator_unit, count(*) OVER panel AS region_count
FROM (FROM {sql.cells_subquery(where=sql.IS_REGION)}
      QUALIFY year = max(year) OVER (PARTITION BY indicator_code, subsection))
WINDOW panel AS (PARTITION BY indicator_code, subsection) QUALIFY rank <= 10
"""


def explore_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table and run the four standard analyses on it."""
    layout = Layout.under(scratch_path(spark, "explore"))
    store_labelled(load_labelled(spark, data_dir), layout)
    return run_standard_analyses(spark, layout)


EXPLORE_EXAMPLES_SQL = f"""
SELECT 'grp' AS analysis, object_name AS label, year, rank, indicator_value AS value, indicator_unit AS unit
FROM ({TOP_LATEST_FIRST_SQL})
UNION ALL
SELECT 'population', object_name, year, rank, indicator_value, indicator_unit FROM ({TOP_LATEST_MAX_SQL})
UNION ALL
SELECT 'wages', object_name, year, NULL, round_even(avg(indicator_value), 0), NULL
FROM {_WAGES} WHERE object_name IS NOT NULL AND year >= 2015 AND indicator_value IS NOT NULL
GROUP BY object_name, year
UNION ALL
SELECT 'sections', section, NULL, NULL, count(*), NULL FROM {sql.VALID_ROWS} WHERE section IS NOT NULL
GROUP BY section
"""


def _load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(load_labelled(spark, data_dir))
