"""Data profiling queries for a release."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.operators import profile
from statpanel.operators.labels import filter_valid
from statpanel.queries import sql
from statpanel.queries.tables import load_labelled, release

_ROWS_PER_STATUS = """count(*) FILTER (value_status = 'ok') AS rows_ok,
       count(*) FILTER (value_status = 'no_data') AS rows_no_data,
       count(*) FILTER (value_status = 'hidden') AS rows_hidden"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 summary metrics for the release."""
    return profile.compute_summary_metrics(load_labelled(spark, data_dir))


DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT indicator_code) AS total_indicators,
       count(DISTINCT object_name) FILTER ({sql.IS_REGION}) AS total_regions,
       count(DISTINCT section) AS total_sections, min(year) AS year_min, max(year) AS year_max,
       count(DISTINCT source) AS source_count, {_ROWS_PER_STATUS},
       min(figure) AS valid_value_min, max(figure) AS valid_value_max, avg(figure) AS valid_value_mean
FROM (SELECT *, CASE WHEN value_status = 'ok' AND NOT isnan(indicator_value) THEN indicator_value END AS figure
      FROM {sql.labelled_subquery()})
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the release: row count, share of valid values, year range and column types."""
    return profile.build_overview(load_labelled(spark, data_dir))


DATASET_OVERVIEW_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER ({sql.VALID}) AS valid_rows,
       valid_rows / nullif(total_rows, 0) AS valid_share, min(year) AS year_min, max(year) AS year_max,
       'section: string, indicator_code: string, object_level: string, year: int, value_status: string'
           AS column_types
FROM raw_observations
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and suppressed observations."""
    return profile.count_values(load_labelled(spark, data_dir), "value_status")


STATUS_COUNTS_SQL = f"""
SELECT value_status, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, value_status)::INT AS position
FROM {sql.labelled_subquery()} WHERE value_status IS NOT NULL GROUP BY value_status
"""


def section_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sections by their number of valid observations."""
    return profile.count_values(
        filter_valid(load_labelled(spark, data_dir)), "section", "valid_rows"
    )


SECTION_VALID_COUNTS_SQL = f"""
SELECT section, count(*) AS valid_rows, row_number() OVER (ORDER BY count(*) DESC, section)::INT AS position
FROM {sql.VALID_ROWS} WHERE section IS NOT NULL GROUP BY section
"""


def section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return section coverage, ranked by row count and formatted for the quality report."""
    return profile.format_section_summary(
        profile.preaggregate_observations(load_labelled(spark, data_dir))
    )


SECTION_SUMMARY_SQL = f"""
SELECT section, row_number() OVER (ORDER BY count(indicator_code) DESC, section)::INT AS position,
       count(indicator_code) AS row_count, count(DISTINCT indicator_code) AS indicators,
       min(year) || '–' || max(year) AS years,
       printf('%.1f%%', count(*) FILTER ({sql.VALID}) / count(*) * 100) AS pct_ok
FROM raw_observations WHERE section IS NOT NULL GROUP BY section
"""


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and suppressed rows by section, level and year, with all subtotals."""
    return profile.build_coverage_cube(load_labelled(spark, data_dir))


COVERAGE_CUBE_SQL = f"""
SELECT grouping(section) = 1 AS all_sections, grouping(object_level) = 1 AS all_levels,
       grouping(year) = 1 AS all_years, section, object_level, year, count(*) AS row_count,
       {_ROWS_PER_STATUS}, count(DISTINCT indicator_code) AS indicator_count
FROM {sql.labelled_subquery()} GROUP BY CUBE (section, object_level, year) HAVING count(*) > 0
"""


def approx_section_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of series and natural keys, per section and overall."""
    return profile.estimate_distinct_counts(release(spark, data_dir))


EXACT_SECTION_DISTINCTS_SQL = f"""
SELECT section, count(*) AS row_count, count(DISTINCT ({sql.SERIES_KEY})) AS series_count,
       count(DISTINCT ({sql.NATURAL_KEY})) AS key_count
FROM raw_observations GROUP BY ROLLUP (section) HAVING section IS NOT NULL OR grouping(section) = 1
"""


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per indicator and unit, as a basis for range checks."""
    return profile.estimate_quantiles(release(spark, data_dir))


SORTED_VALUES_SQL = f"""
SELECT indicator_code, indicator_unit, list(indicator_value ORDER BY indicator_value) AS sorted_values
FROM raw_observations WHERE {sql.USABLE} AND indicator_code IS NOT NULL AND indicator_unit IS NOT NULL
GROUP BY indicator_code, indicator_unit
"""
