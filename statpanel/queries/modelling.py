"""Statistical models fitted to the current release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from statpanel.model import PANEL_KEY, REGION, ROW_ID
from statpanel.models import imputation
from statpanel.models.classification import suggest_sections
from statpanel.models.clustering import region_types
from statpanel.models.effects import estimate_expected_values
from statpanel.models.profiles import build_regional_profiles
from statpanel.models.similarity import find_most_similar
from statpanel.operators.dedup import cells
from statpanel.operators.slices import Slice
from statpanel.queries import sql
from statpanel.queries.dimensions import BUILD_CATALOGUE_SQL
from statpanel.queries.tables import release


def region_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional observation with the value predicted by region and year effects."""
    return estimate_expected_values(
        cells(Slice(REGION).of(release(spark, data_dir)), within=PANEL_KEY)
    )


POSITIVE_REGIONAL_CELLS_SQL = f"""
SELECT {sql.CELL_KEY}, indicator_value FROM {sql.cells_subquery(where=sql.IS_REGION)} WHERE indicator_value > 0
"""


def similar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each indicator and subsection, find the other indicator with the most similar regional profile."""
    return find_most_similar(build_regional_profiles(release(spark, data_dir)))


def cluster_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into five clusters by their relative values across all indicators."""
    return region_types(build_regional_profiles(release(spark, data_dir)))


LATEST_CROSS_SECTIONS_SQL = f"""
SELECT indicator_code, subsection, list(object_name) AS regions, list(indicator_value) AS figures
FROM {sql.cells_subquery(where=sql.IS_REGION)} GROUP BY indicator_code, subsection, year
QUALIFY year = max(year) OVER (PARTITION BY indicator_code, subsection)
"""


def classify_indicator_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each indicator's section from its name. Codes ending in 0 or 5 are held out from training."""
    return suggest_sections(
        release(spark, data_dir),
        held_out=substring("indicator_code", -1, 1).isin("0", "5"),
    )


FILED_INDICATORS_SQL = f"""
SELECT indicator_code, section, indicator_code[-1] IN ('0', '5') AS held_out
FROM ({BUILD_CATALOGUE_SQL}) WHERE indicator_code IS NOT NULL AND indicator_name IS NOT NULL
"""


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, plus a holdout of about 10% of valid values for evaluation."""
    return imputation.impute(release(spark, data_dir), held_out=col(ROW_ID) % 10 == 0)


IMPUTATION_TARGETS_SQL = f"""
WITH cells AS {sql.cells_subquery()}
FROM (SELECT {sql.CELL_KEY}, true AS held_out, indicator_value AS actual_value FROM cells WHERE row_id % 10 = 0
      UNION
      SELECT {sql.CELL_KEY}, false, NULL FROM raw_observations ANTI JOIN cells USING ({sql.CELL_KEY})
      WHERE indicator_value = -99999999 AND year IS NOT NULL)
JOIN (SELECT {sql.SERIES_KEY}, avg(indicator_value) AS mean FROM cells WHERE row_id % 10 <> 0 GROUP BY ALL)
    USING ({sql.SERIES_KEY})
"""


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error per indicator to show where imputed values are reliable."""
    return imputation.imputation_error(impute_missing_values(spark, data_dir))
