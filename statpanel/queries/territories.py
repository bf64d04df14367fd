"""Queries that compare territories with each other and with their parent totals."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.model import REGION
from statpanel.operators import territories
from statpanel.operators.dedup import cells
from statpanel.operators.slices import Slice
from statpanel.plans.joins import union_all
from statpanel.queries import sql
from statpanel.queries.tables import RELEASES, release, table


def reconcile_territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each parent territory's stored value against the values of its children."""
    return territories.reconcile_totals(
        release(spark, data_dir), table(spark, data_dir, "territory_parents")
    )


RECONCILE_TERRITORY_TOTALS_SQL = f"""
WITH cells AS {sql.cells_subquery()},
expected AS (
    SELECT DISTINCT indicator_code, subsection, parent_name, year, indicator_value AS stored_value, p.object_name
    FROM cells JOIN territory_parents p
        ON parent_name = cells.object_name AND year BETWEEN year_from AND coalesce(year_to, year)
)
SELECT indicator_code, subsection, parent_name AS object_name, year, stored_value, count(*) AS children,
       count(row_id) AS children_found, sum(indicator_value) AS children_sum,
       CASE WHEN children_found < children THEN 'incomplete'
            WHEN abs(children_sum - stored_value) <= 0.001 * abs(stored_value) + 1e-6 THEN 'sum'
            WHEN stored_value BETWEEN min(indicator_value) AND max(indicator_value) THEN 'between'
            ELSE 'mismatch' END AS verdict
FROM expected LEFT JOIN cells USING ({sql.CELL_KEY})
GROUP BY indicator_code, subsection, parent_name, year, stored_value
"""


def per_capita_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each value by its territory's population in the same year."""
    return territories.per_capita(release(spark, data_dir))


PER_CAPITA_VALUES_SQL = f"""
SELECT {sql.CELL_KEY}, indicator_value, population, population_unit, indicator_value / population AS per_capita
FROM {sql.cells_subquery()} LEFT JOIN (
    SELECT object_name, year, indicator_value AS population, indicator_unit AS population_unit
    FROM raw_observations WHERE {sql.USABLE} AND indicator_value > 0 AND {sql.IS_POPULATION}
    QUALIFY row_number() OVER (PARTITION BY object_name, year ORDER BY indicator_value DESC, row_id) = 1
) USING (object_name, year)
"""


def regional_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dispersion statistics across regions for each indicator, breakdown and year."""
    return territories.compute_spread(cells(Slice(REGION).of(release(spark, data_dir))))


REGIONAL_SPREAD_SQL = f"""
SELECT * EXCLUDE (figures),
       CASE WHEN value_min >= 0 AND value_max > 0
            THEN list_sum([list_sum([abs(a - b) FOR b IN figures]) FOR a IN figures])
                 / (2 * region_count * list_sum(figures)) END AS gini
FROM (SELECT indicator_code, subsection, year, count(*) AS region_count, min(indicator_value) AS value_min,
             quantile_cont(indicator_value, 0.1) AS p10, quantile_cont(indicator_value, 0.5) AS median,
             quantile_cont(indicator_value, 0.9) AS p90, max(indicator_value) AS value_max,
             list(indicator_value) AS figures
      FROM {sql.cells_subquery(where=sql.IS_REGION)} GROUP BY indicator_code, subsection, year)
"""


def territory_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territory names linked by shared codes across releases to find renames, variants and collisions."""
    return territories.group_names_by_shared_code(
        union_all(table(spark, data_dir, name) for name in RELEASES)
    )


TERRITORY_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT object_name, nullif(object_oktmo, '00000000') AS code
    FROM ({" UNION ALL BY NAME ".join(f"FROM {name}" for name in RELEASES)}) WHERE object_name IS NOT NULL
), reach AS (
    SELECT object_name, object_name AS other FROM uses
    UNION
    SELECT reach.object_name, b.object_name FROM reach JOIN uses a ON a.object_name = other JOIN uses b USING (code)
)
SELECT object_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, code_count
FROM (SELECT object_name, min(other) AS group_name FROM reach GROUP BY object_name)
JOIN (SELECT object_name, count(code) AS code_count FROM uses GROUP BY object_name) USING (object_name)
"""
