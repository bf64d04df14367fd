"""Queries that build and summarise the indicator, territory and section dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statpanel.jobs.process import store_dimension
from statpanel.operators import dimensions
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.tables import load_labelled, release
from statpanel.sources.layout import Layout


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator catalogue: each code's first name and section, and its primary unit."""
    return _build_and_store_dimension(spark, data_dir, "catalogue")


BUILD_CATALOGUE_SQL = f"""
SELECT indicator_code, indicator_name, section, primary_unit
FROM (FROM raw_observations QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_id) = 1)
LEFT JOIN (
    SELECT indicator_code, indicator_unit AS primary_unit
    FROM raw_observations WHERE {sql.KNOWN_UNIT} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY count(*) DESC, indicator_unit) = 1
) USING (indicator_code)
"""


def build_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the territory dimension: distinct combinations of name, level, OKTMO code and OKATO code."""
    return _build_and_store_dimension(spark, data_dir, "objects")


BUILD_OBJECTS_SQL = """
SELECT DISTINCT object_name, object_level, object_oktmo, object_okato FROM raw_observations
"""


def build_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the section dimension: row and indicator counts, year range and fraction of valid values."""
    return _build_and_store_dimension(spark, data_dir, "sections")


BUILD_SECTIONS_SQL = f"""
SELECT section, count(indicator_code) AS row_count, count(DISTINCT indicator_code) AS indicator_count,
       min(year) AS year_min, max(year) AS year_max,
       round_even(count(*) FILTER ({sql.VALID}) / count(*) * 1e4, 0) / 1e4 AS pct_ok
FROM raw_observations WHERE section IS NOT NULL GROUP BY section
"""


def dimension_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dimension tables, read them back and return a preview of each."""
    layout = Layout.under(scratch_path(spark, "dimensions"))
    store = partial(store_dimension, load_labelled(spark, data_dir), layout)
    run_concurrently(spark, *(partial(store, name) for name in dimensions.DIMENSIONS))
    return dimensions.preview_dimensions(
        {name: layout.read(spark, name) for name in dimensions.DIMENSIONS}
    )


DIMENSION_LISTING_SQL = f"""
SELECT 'catalogue' AS dimension, row_number() OVER (ORDER BY indicator_code)::INT AS position,
       indicator_code AS entry, indicator_name AS detail, NULL::BIGINT AS row_count
FROM ({BUILD_CATALOGUE_SQL}) QUALIFY position <= 10
UNION ALL
SELECT 'objects',
       row_number() OVER (ORDER BY object_level, object_name, object_oktmo, object_okato)::INT AS position,
       object_name, object_level, NULL
FROM ({BUILD_OBJECTS_SQL}) QUALIFY position <= 10
UNION ALL
SELECT 'sections', row_number() OVER (ORDER BY row_count DESC, section)::INT, section, NULL, row_count
FROM ({BUILD_SECTIONS_SQL})
"""


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct names at each level of the territory dimension."""
    return dimensions.count_territories_per_level(
        dimensions.territories(release(spark, data_dir))
    )


LEVEL_COUNTS_SQL = f"""
SELECT object_level, count(*) AS object_count, count(DISTINCT object_name) AS name_count
FROM ({BUILD_OBJECTS_SQL}) WHERE object_level IS NOT NULL GROUP BY object_level
"""


def catalogue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicators and distinct sections in the catalogue."""
    return dimensions.summarise_catalogue(
        dimensions.get_first_descriptions(release(spark, data_dir))
    )


CATALOGUE_STATS_SQL = f"""
SELECT count(*) AS indicator_count, count(DISTINCT section) AS section_count FROM ({BUILD_CATALOGUE_SQL})
"""


def _build_and_store_dimension(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return store_dimension(
        load_labelled(spark, data_dir), Layout.under(scratch_path(spark, name)), name
    )
