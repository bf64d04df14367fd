"""Queries that compare, publish and store successive releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statpanel.jobs import maintain
from statpanel.jobs.publish import publish_release, published
from statpanel.model import CELL_KEY
from statpanel.operators import releases
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.tables import (
    CURRENT,
    PRIOR,
    RELEASES,
    load_labelled,
    release,
    table_path,
)
from statpanel.sources.layout import FULL

# Values from this year onward are still subject to revision, so a refresh overwrites them.
FIRST_OPEN_YEAR = 2022


def update_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish each release in order to one directory and return the published state after each attempt."""
    root = scratch_path(spark, "published")
    outcomes = []
    for name in RELEASES:
        result = publish_release(spark, table_path(data_dir, name), name, root)
        current = published(spark, root)
        published_state = (
            (current.release, current.layout.read(spark, FULL).count())
            if current
            else (None, 0)
        )
        check_flags = result.passed, result.rows_grew, result.years_extended
        outcomes.append(
            (name, result.row_count, result.year_max, *check_flags, *published_state)
        )
    return spark.createDataFrame(
        outcomes,
        "release string, row_count long, year_max long, passed boolean, rows_grew boolean, "
        "years_extended boolean, published_release string, published_rows long",
    )


_OFFERS = " UNION ALL ".join(f"""
    SELECT {release_index} AS turn, '{name}' AS release, count(*) AS row_count, max(year)::BIGINT AS year_max,
           count(indicator_value) = count(*) AND count(year) > 0
               AND 'version_date' IN (SELECT column_name FROM (DESCRIBE {name})) AS passed
    FROM {name}""" for release_index, name in enumerate(RELEASES))

UPDATE_RELEASE_SQL = f"""
WITH offers AS ({_OFFERS})
SELECT new.release, new.row_count, new.year_max, new.passed, new.row_count > old.row_count AS rows_grew,
       new.year_max > old.year_max AS years_extended, if(new.passed, new.release, old.release) AS published_release,
       if(new.passed, new.row_count, coalesce(old.row_count, 0)) AS published_rows
FROM offers new ASOF LEFT JOIN (FROM offers WHERE passed) old ON new.turn > old.turn
"""


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare release metrics, checking that the row count and latest year increased and no check newly fails."""
    return releases.compare_release_metrics(
        load_labelled(spark, data_dir, PRIOR), load_labelled(spark, data_dir)
    )


def _metrics_sql(name: str) -> str:
    return f"""(
    FROM (SELECT count(*) AS total_rows, count(DISTINCT indicator_code) AS total_indicators,
                 count(DISTINCT object_name) FILTER ({sql.IS_REGION}) AS total_regions,
                 count(DISTINCT section) AS total_sections, count(DISTINCT source) AS source_count,
                 min(year)::BIGINT AS year_min, max(year)::BIGINT AS year_max,
                 count(*) FILTER (value_status = 'ok') AS rows_ok,
                 count(*) FILTER (value_status = 'no_data') AS rows_no_data,
                 count(*) FILTER (value_status = 'hidden') AS rows_hidden,
                 count(value_status) < greatest(count(*), 1) AS status_fails, count(year) = 0 AS years_fail,
                 status_fails::BIGINT + years_fail::BIGINT AS failing_checks
          FROM {sql.labelled_subquery(name)})
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (status_fails, years_fail)))))"""


RELEASE_COMPARISON_SQL = f"""
SELECT metric, old.value AS prior_value, new.value AS current_value, new.value - old.value AS change,
       CASE WHEN metric IN ('total_rows', 'year_max') THEN new.value > old.value
            WHEN metric = 'failing_checks'
            THEN new.status_fails <= old.status_fails AND new.years_fail <= old.years_fail END AS as_expected
FROM {_metrics_sql(PRIOR)} old JOIN {_metrics_sql(CURRENT)} new USING (metric)
"""


def row_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the row count change since the prior release by cause, as any decrease must be explained."""
    return releases.reconcile_row_counts(
        release(spark, data_dir, PRIOR), release(spark, data_dir)
    )


ROW_COUNT_BRIDGE_SQL = """
WITH both_releases AS (
    SELECT indicator_code, subsection, year, -1 AS side FROM prior_observations
    UNION ALL SELECT indicator_code, subsection, year, 1 FROM raw_observations
), explained AS (
    SELECT *, if(side = 1, 'new_', 'withdrawn_') AS kind,
           avg(side) OVER (PARTITION BY indicator_code) AS of_indicator,
           avg(side) OVER (PARTITION BY indicator_code, subsection) AS of_breakdown,
           avg(side) OVER (PARTITION BY indicator_code, subsection, year) AS of_year
    FROM both_releases
)
SELECT CASE WHEN of_indicator = side THEN kind || 'indicator' WHEN of_breakdown = side THEN kind || 'breakdown'
            WHEN of_year = side THEN kind || 'year' WHEN of_year > 0 THEN 'more_rows'
            WHEN of_year < 0 THEN 'fewer_rows' ELSE 'same_rows' END AS cause,
       count(DISTINCT indicator_code) AS indicator_count, count(*) FILTER (side = -1) AS prior_rows,
       count(*) FILTER (side = 1) AS current_rows, sum(side)::BIGINT AS change
FROM explained GROUP BY cause
"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid values added, removed or revised since the prior release."""
    return releases.diff_values(
        release(spark, data_dir, PRIOR), release(spark, data_dir)
    )


RELEASE_DIFF_SQL = f"""
SELECT {sql.CELL_KEY},
       CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old.indicator_value AS old_value, new.indicator_value AS new_value,
       old.indicator_unit AS old_unit, new.indicator_unit AS new_unit
FROM {sql.cells_subquery(PRIOR)} old FULL JOIN {sql.cells_subquery()} new USING ({sql.CELL_KEY})
WHERE old_value IS DISTINCT FROM new_value OR old_unit IS DISTINCT FROM new_unit
"""


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators added, withdrawn, renamed or moved since the prior release."""
    return releases.diff_indicators(
        release(spark, data_dir, PRIOR), release(spark, data_dir)
    )


def _first_rows_sql(name: str) -> str:
    return f"""(
    FROM {name} WHERE indicator_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_id) = 1)"""


CATALOGUE_CHANGES_SQL = f"""
SELECT indicator_code,
       CASE WHEN old.row_id IS NULL THEN 'added' WHEN new.row_id IS NULL THEN 'withdrawn'
            ELSE concat_ws('_and_', if(old.indicator_name IS DISTINCT FROM new.indicator_name, 'renamed', NULL),
                                    if(old.section IS DISTINCT FROM new.section, 'moved', NULL)) END AS change,
       old.indicator_name AS old_name, new.indicator_name AS new_name,
       old.section AS old_section, new.section AS new_section
FROM {_first_rows_sql(PRIOR)} old FULL JOIN {_first_rows_sql(CURRENT)} new USING (indicator_code)
WHERE change <> ''
"""


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior release, upsert the current one into it, and return the merged table."""
    path = scratch_path(spark, "merged")
    for name in (PRIOR, CURRENT):
        maintain.merge_release(release(spark, data_dir, name), path)
    return maintain.read_merged(spark, path)


def _dedup_cells_sql(name: str) -> str:
    return f"""(
    SELECT {sql.CELL_KEY}, {sql.USABLE} AS usable,
           struct_pack(indicator_value, indicator_unit, source, version_date) AS content
    FROM {name} WHERE {sql.HAS_CELL_KEY}
    QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEY} ORDER BY {sql.USABLE} DESC, row_id) = 1)"""


RELEASE_UPSERT_SQL = f"""
SELECT {sql.CELL_KEY}, survivor.*, action
FROM (SELECT {sql.CELL_KEY},
             CASE WHEN old.usable IS NULL THEN 'inserted' WHEN new.usable IS NULL THEN 'untouched'
                  WHEN old.usable AND NOT new.usable THEN 'protected' ELSE 'replaced' END AS action,
             if(action IN ('untouched', 'protected'), old.content, new.content) AS survivor
      FROM {_dedup_cells_sql(PRIOR)} old FULL JOIN {_dedup_cells_sql(CURRENT)} new USING ({sql.CELL_KEY}))
"""


def replace_recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior release partitioned by year, then overwrite only the revisable years from the current one."""
    path = scratch_path(spark, "yearly")
    maintain.write_by_year(release(spark, data_dir, PRIOR), PRIOR, path)
    maintain.refresh_years(
        release(spark, data_dir), CURRENT, path, since=FIRST_OPEN_YEAR
    )
    return maintain.read_by_year(spark, path).select(
        "release", "row_id", *CELL_KEY, "indicator_value", "value_status"
    )


REPLACE_RECENT_YEARS_SQL = f"""
WITH fresh AS (FROM {sql.labelled_subquery()} WHERE year >= 2022)
SELECT '{CURRENT}' AS release, row_id, {sql.CELL_KEY}, indicator_value, value_status FROM fresh
UNION ALL
SELECT '{PRIOR}', row_id, {sql.CELL_KEY}, indicator_value, value_status
FROM {sql.labelled_subquery(PRIOR)} ANTI JOIN fresh USING (year)
"""


def union_release_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all releases to one labelled archive, allowing for schema differences, and read it back."""
    path = scratch_path(spark, "archive")

    def add_to_archive(name: str) -> None:
        maintain.archive_release(release(spark, data_dir, name), name, path)

    run_concurrently(spark, *(partial(add_to_archive, name) for name in RELEASES))
    return maintain.read_archive(spark, path)


UNION_RELEASE_SCHEMAS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS release, * FROM {sql.labelled_subquery(name)}"
    for name in reversed(RELEASES)
)
