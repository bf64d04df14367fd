"""Queries that detect, classify and resolve duplicate keys."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.model import NATURAL_KEY, OBSERVATION_KEY, OK
from statpanel.operators import dedup
from statpanel.queries import sql
from statpanel.queries.tables import load_labelled, release


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the first row per key."""
    return dedup.keep_first(release(spark, data_dir))


DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM raw_observations QUALIFY row_number() OVER (PARTITION BY {sql.OBSERVATION_KEY} ORDER BY row_id) = 1
"""


def dedup_keep_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid observations, keeping the largest value per key."""
    observations = load_labelled(spark, data_dir)
    return dedup.keep_largest(
        observations.filter(observations.value_status == OK).drop("value_status")
    )


DEDUP_KEEP_MAX_SQL = f"""
SELECT * FROM raw_observations WHERE {sql.VALID}
QUALIFY row_number() OVER (PARTITION BY {sql.OBSERVATION_KEY}
                           ORDER BY isnan(indicator_value), indicator_value DESC, row_id) = 1
"""


def resolve_latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping publications, preferring usable values and then the latest edition."""
    columns = (
        "row_id",
        *OBSERVATION_KEY,
        "indicator_value",
        "indicator_unit",
        "source",
    )
    return dedup.keep_latest_edition(release(spark, data_dir).select(*columns))


RESOLVE_LATEST_EDITION_SQL = f"""
SELECT row_id, {sql.OBSERVATION_KEY}, indicator_value, indicator_unit, source,
       [digits FOR digits IN regexp_extract_all(source, '[0-9]+') IF len(digits) = 4][-1]::INT AS edition,
       count(*) OVER same_key AS candidates
FROM raw_observations WINDOW same_key AS (PARTITION BY {sql.OBSERVATION_KEY})
QUALIFY row_number() OVER (same_key ORDER BY {sql.USABLE} DESC, edition DESC NULLS LAST, row_id) = 1
"""


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate natural key."""
    return dedup.rows_of_repeated_keys(
        release(spark, data_dir).select("row_id", *NATURAL_KEY, "object_name", "source")
    )


DUPLICATE_KEY_ROWS_SQL = f"""
SELECT row_id, {sql.NATURAL_KEY}, object_name, source, count(*) OVER (PARTITION BY {sql.NATURAL_KEY}) AS key_rows
FROM raw_observations QUALIFY key_rows > 1
"""


def duplicate_key_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate natural key by cause and flag conflicting values."""
    return dedup.classify_duplicate_keys(release(spark, data_dir))


DUPLICATE_KEY_CAUSES_SQL = f"""
SELECT {sql.NATURAL_KEY}, count(*) AS row_count, count(DISTINCT object_name) AS name_count,
       count(DISTINCT source) AS source_count,
       CASE WHEN name_count > 1 THEN 'shared_code' WHEN source_count > 1 THEN 'overlapping_sources'
            ELSE 'repeated' END AS cause,
       max(figures) > 1 AS conflicting
FROM (SELECT *, count(DISTINCT CASE WHEN {sql.USABLE} THEN indicator_value END)
                OVER (PARTITION BY {sql.OBSERVATION_KEY}) AS figures
      FROM raw_observations)
GROUP BY {sql.NATURAL_KEY} HAVING count(*) > 1
"""
