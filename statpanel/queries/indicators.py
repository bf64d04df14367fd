"""Indicator queries: unit harmonisation and entity resolution across codes, name variants and releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statpanel.jobs.migrate import migrate_release
from statpanel.model import CELL_KEY
from statpanel.operators import names, units
from statpanel.operators.dedup import cells
from statpanel.operators.identity import Release, unify_indicators
from statpanel.operators.migration import KEPT
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.tables import CURRENT, LEGACY, RELEASES, release, table

# Version assigned during migration, because the legacy release is unversioned.
LEGACY_VERSION = "2023-12-31"

_FIGURE = ("row_id", *CELL_KEY, "indicator_value", "indicator_unit")


def filter_known_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out observations whose unit is a placeholder for a missing unit."""
    return units.without_placeholder_units(release(spark, data_dir)).select(*_FIGURE)


FILTER_KNOWN_UNITS_SQL = f"""
SELECT row_id, {sql.CELL_KEY}, indicator_value, indicator_unit
FROM raw_observations WHERE indicator_unit IS NULL OR {sql.KNOWN_UNIT}
"""


def unit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, year range and primary unit flag per indicator and known unit."""
    return units.summarise_unit_usage(table(spark, data_dir, CURRENT))


UNIT_USAGE_SQL = f"""
SELECT indicator_code, indicator_unit, count(*) AS row_count, min(year) AS year_min, max(year) AS year_max,
       row_number() OVER (PARTITION BY indicator_code ORDER BY count(*) DESC, indicator_unit) = 1 AS is_primary
FROM raw_observations WHERE indicator_code IS NOT NULL AND {sql.KNOWN_UNIT} GROUP BY indicator_code, indicator_unit
"""


def unit_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent known unit for each indicator."""
    return units.get_primary_units(units.count_units(table(spark, data_dir, CURRENT)))


UNIT_MODE_SQL = f"SELECT indicator_code, indicator_unit AS primary_unit FROM ({UNIT_USAGE_SQL}) WHERE is_primary"


def join_primary_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its indicator's primary unit to expose unit mismatches."""
    release_df = release(spark, data_dir)
    return units.with_primary_unit(
        release_df.select(*_FIGURE), units.count_units(release_df)
    )


JOIN_PRIMARY_UNIT_SQL = f"""
SELECT row_id, {sql.CELL_KEY}, indicator_value, indicator_unit, primary_unit
FROM raw_observations LEFT JOIN ({UNIT_MODE_SQL}) USING (indicator_code)
"""


def harmonise_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation to its indicator's primary unit where possible and record the outcome."""
    return units.with_unit_conversion(release(spark, data_dir).select(*_FIGURE))


HARMONISE_UNITS_SQL = f"""
WITH words AS (
    SELECT *, [word FOR word IN split(lower(indicator_unit), ' ') IF word <> ''] AS written,
           if(written[-1] = '(оценка)', written[:-2], written) AS unremarked,
           if(unremarked[1] = 'в', unremarked[2:], unremarked) AS telling
    FROM ({UNIT_USAGE_SQL})
), parsed AS (
    SELECT *, CASE WHEN telling[1] LIKE 'тыс%' THEN 1e3 WHEN telling[1] SIMILAR TO '(млн|миллион).*' THEN 1e6
                   WHEN telling[1] SIMILAR TO '(млрд|миллиард).*' THEN 1e9 ELSE 1 END AS multiplier,
           if(multiplier > 1, telling[2:], telling) AS counted,
           if(counted = ['кг'], ['тонн'], counted) AS measure, multiplier / if(counted = ['кг'], 1000, 1) AS scale
    FROM words
), rules AS (
    SELECT indicator_code, indicator_unit, first(indicator_unit) OVER usual AS target,
           scale / first(scale) OVER usual AS ratio
    FROM parsed WINDOW usual AS (PARTITION BY indicator_code, measure ORDER BY row_count DESC, indicator_unit)
), converted AS (
    SELECT *, CASE WHEN target IS NOT NULL THEN if({sql.VALID} AND NOT isnan(indicator_value), ratio, 1) END AS factor
    FROM ({JOIN_PRIMARY_UNIT_SQL}) LEFT JOIN rules USING (indicator_code, indicator_unit)
)
SELECT row_id, {sql.CELL_KEY}, indicator_value, indicator_unit, primary_unit,
       indicator_value * coalesce(factor, 1) AS value, coalesce(target, indicator_unit) AS unit, factor,
       CASE WHEN target IS NULL THEN 'no_unit' WHEN target <> primary_unit THEN 'incompatible'
            WHEN target = indicator_unit THEN 'unchanged' WHEN factor = 1 THEN 'relabelled' ELSE 'rescaled'
       END AS outcome
FROM converted
"""


def legacy_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy indicator codes to current codes by exact match on normalised name."""
    return names.build_crosswalk(
        table(spark, data_dir, LEGACY), table(spark, data_dir, CURRENT)
    )


LEGACY_CODE_CROSSWALK_SQL = f"""
WITH old AS (
    SELECT row_id, indicator_code AS legacy_code, {sql.normalised_name_expr("indicator_name")} AS name
    FROM legacy_observations WHERE indicator_code IS NOT NULL
), new AS (
    SELECT DISTINCT indicator_code, {sql.normalised_name_expr("indicator_name")} AS name FROM raw_observations WHERE name <> ''
)
SELECT legacy_code, CASE WHEN count(DISTINCT indicator_code) = 1 THEN min(indicator_code) END AS current_code,
       count(DISTINCT indicator_code) AS candidate_count,
       CASE candidate_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
       count(DISTINCT row_id) AS legacy_rows
FROM old LEFT JOIN new USING (name) GROUP BY legacy_code
"""


def legacy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each legacy name to a current indicator, tolerating typos, abbreviations and footnote marks."""
    return names.suggest_successors(
        table(spark, data_dir, LEGACY), table(spark, data_dir, CURRENT)
    )


def unify_indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable code and canonical name to each indicator code in every release."""
    return unify_indicators(_load_releases(spark, data_dir))


CODES_PER_RELEASE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS release, indicator_code, count(*) AS row_count
    FROM {name} WHERE indicator_code IS NOT NULL GROUP BY indicator_code"""
    for name in RELEASES
)


def migrate_legacy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy release with the current codes, names and schema, and return each row's outcome."""
    legacy_release, *newer_releases = _load_releases(spark, data_dir)
    result = migrate_release(
        legacy_release, newer_releases, scratch_path(spark, "migration"), LEGACY_VERSION
    )
    migrated_df = result.release.join(result.origins, "row_id").withColumn(
        "outcome", lit(KEPT)
    )
    return migrated_df.unionByName(result.set_aside).select(*_MIGRATED)


_MIGRATED = (
    "row_id legacy_code indicator_code indicator_name subsection object_name object_oktmo year indicator_value "
    "indicator_unit source version_date value_status outcome"
).split()

# Requires a view named "unified", because the merging of indicator codes cannot be reproduced in SQL.
MIGRATED_ROWS_SQL = f"""
WITH successors AS (
    SELECT object_oktmo, object_name AS successor FROM raw_observations GROUP BY object_oktmo, object_name
    QUALIFY object_name IS NOT NULL AND count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY object_oktmo)
), renewed AS (
    SELECT * REPLACE (stable_code AS indicator_code, agreed_name AS indicator_name,
                      if(object_name NOT IN (SELECT object_name FROM raw_observations WHERE object_name IS NOT NULL),
                         coalesce(successor, object_name), object_name) AS object_name),
           indicator_code AS legacy_code, '{LEGACY_VERSION}' AS version_date,
           [run FOR run IN regexp_extract_all(source, '[0-9]+') IF len(run) = 4][-1] AS edition
    FROM {sql.labelled_subquery(LEGACY)} LEFT JOIN successors USING (object_oktmo)
    LEFT JOIN (SELECT indicator_code, stable_code, agreed_name FROM unified WHERE release = '{LEGACY}')
        USING (indicator_code)
), judged AS (
    SELECT *, CASE WHEN NOT ({sql.HAS_CELL_KEY}) THEN 'incomplete'
                   WHEN row_number() OVER (PARTITION BY {sql.CELL_KEY}
                                           ORDER BY {sql.USABLE} DESC, edition DESC NULLS LAST, row_id) = 1
                   THEN 'kept' ELSE 'superseded' END AS outcome
    FROM renewed
)
SELECT {", ".join(_MIGRATED)} FROM judged
"""


def republished_indicator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indicators that publish the same values under different codes."""
    return names.find_republished_groups(cells(release(spark, data_dir)))


REPUBLISHED_INDICATOR_GROUPS_SQL = f"""
WITH RECURSIVE cells AS {sql.cells_subquery()},
printed AS (
    SELECT indicator_code, year, list((object_name, indicator_value) ORDER BY object_name) AS figures
    FROM cells GROUP BY indicator_code, subsection, year HAVING count(DISTINCT indicator_value) >= 10
), links AS (
    SELECT DISTINCT a.indicator_code AS one, b.indicator_code AS another
    FROM printed a JOIN printed b USING (year, figures)
), reach AS (
    SELECT indicator_code, indicator_code AS other FROM cells
    UNION
    SELECT indicator_code, another FROM reach JOIN links ON one = other
)
SELECT indicator_code, min(other) AS group_code, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY indicator_code
"""


def _load_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    return [
        Release(name, release(spark, data_dir, name), own_codes=name == LEGACY)
        for name in RELEASES
    ]
