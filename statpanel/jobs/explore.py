"""Exploratory analyses and catalogue search for a processed release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from statpanel.functions.formats import round_half_even
from statpanel.operators.labels import filter_valid
from statpanel.operators.profile import count_values
from statpanel.operators.rankings import top_by_first_row, top_by_largest_row
from statpanel.operators.reshape import (
    DEFAULT_PIVOT_START_YEAR,
    compute_yearly_means,
    pivot_yearly_means,
)
from statpanel.operators.search import DEFAULT_FIELD, search
from statpanel.operators.slices import (
    DISTRICT_WAGES,
    REGIONAL_POPULATION,
    REGIONAL_PRODUCT,
)
from statpanel.plans.joins import union_all
from statpanel.sources.layout import Layout, load_observations


def run_standard_analyses(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return top regions by GRP and by population, district wages and section row counts as one long-format table.

    Uses the full table, falling back to a sample with a warning if the full table is missing.
    """
    valid_df = filter_valid(load_observations(spark, layout).frame)
    recent_wages = DISTRICT_WAGES.of(valid_df).filter(
        col("year") >= DEFAULT_PIVOT_START_YEAR
    )
    column_mapping = {
        "object_name": "label",
        "indicator_value": "value",
        "indicator_unit": "unit",
    }
    analyses = {
        "grp": top_by_first_row(REGIONAL_PRODUCT.of(valid_df)).withColumnsRenamed(
            column_mapping
        ),
        "wages": compute_yearly_means(recent_wages)
        .filter(col("value_count") > 0)
        .select(
            col("object_name").alias("label"),
            "year",
            round_half_even(col("mean_value")).alias("value"),
        ),
        "population": top_by_largest_row(
            REGIONAL_POPULATION.of(valid_df)
        ).withColumnsRenamed(column_mapping),
        "sections": valid_df.filter(col("section").isNotNull())
        .groupBy(col("section").alias("label"))
        .agg(count("*").cast("double").alias("value")),
    }
    combined_df = union_all(
        result.withColumn("analysis", lit(name)) for name, result in analyses.items()
    )
    return combined_df.select("analysis", "label", "year", "rank", "value", "unit")


def build_example_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Format the four standard analyses for display, with wages pivoted by year and sections by descending count."""
    valid_df = filter_valid(load_observations(spark, layout).frame)
    return {
        "grp": top_by_first_row(REGIONAL_PRODUCT.of(valid_df)).orderBy("rank"),
        "wages": pivot_yearly_means(DISTRICT_WAGES.of(valid_df)).orderBy("object_name"),
        "population": top_by_largest_row(REGIONAL_POPULATION.of(valid_df)).orderBy(
            "rank"
        ),
        "sections": count_values(valid_df, "section", "valid_rows").orderBy("position"),
    }


def search_catalogue(
    spark: SparkSession,
    layout: Layout,
    query: str,
    field: str = DEFAULT_FIELD,
    *,
    literal: bool = False
) -> DataFrame:
    """Search the stored catalogue. A missing catalogue or unknown field raises an error; an empty result does not."""
    return search(layout.read(spark, "catalogue"), query, field, literal=literal)
