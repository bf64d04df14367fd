"""Cross-territory computations: total reconciliation, per-capita values, inequality and entity resolution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.values import is_usable
from statpanel.model import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    NO_TERRITORY_CODE,
    PANEL_KEY,
    ROW_ID,
)
from statpanel.operators.dedup import cells, keep_largest
from statpanel.operators.slices import POPULATION
from statpanel.plans.components import group_by_shared_links
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint

SPREAD_QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}

_TERRITORY_YEAR_KEY = ("object_name", "year")


def reconcile_totals(
    observations: DataFrame,
    parents: DataFrame,
    rel_tol: float = 1e-3,
    abs_tol: float = 1e-6,
) -> DataFrame:
    """Reconcile each cell of a parent territory against the cells of its direct children.

    The ``verdict`` is ``incomplete`` if a child has no cell, ``sum`` if the children add up to the parent value,
    ``between`` if that value is within their range (as a rate would be), and otherwise ``mismatch``. Each cell joins
    to its own rollup and its parents' rollups, so one aggregation covers both sides and the cells are built once.
    """
    value = col("indicator_value")
    is_child = col("children").isNull()
    child_value = when(is_child, value)
    totals = (
        lookup(
            cells(observations),
            _build_rollup_memberships(observations, parents),
            _TERRITORY_YEAR_KEY,
            costly=True,
        )
        .groupBy(*PANEL_KEY, col("total_name").alias("object_name"), "year")
        .agg(
            F.max(when(~is_child, value)).alias("stored_value"),
            F.max("children").alias("children"),
            count(child_value).alias("children_found"),
            F.sum(child_value).alias("children_sum"),
            F.min(child_value).alias("least"),
            F.max(child_value).alias("greatest"),
        )
    )
    stored_value = col("stored_value")
    verdict = (
        when(col("children_found") < col("children"), "incomplete")
        .when(
            F.abs(col("children_sum") - stored_value)
            <= rel_tol * F.abs(stored_value) + abs_tol,
            "sum",
        )
        .when(stored_value.between(col("least"), col("greatest")), "between")
        .otherwise("mismatch")
    )
    return (
        totals.filter(stored_value.isNotNull())
        .withColumn("verdict", verdict)
        .drop("least", "greatest")
    )


def per_capita(observations: DataFrame) -> DataFrame:
    """Divide each cell by the largest population value for its territory and year, in that value's unit."""
    value = col("indicator_value")
    counts = POPULATION.of(observations).filter(
        is_usable(value) & (value > 0) & all_not_null(_TERRITORY_YEAR_KEY)
    )
    max_counts = keep_largest(
        counts.select(*_TERRITORY_YEAR_KEY, value, "indicator_unit", ROW_ID),
        _TERRITORY_YEAR_KEY,
        few_keys=True,
    )
    population = max_counts.select(
        *_TERRITORY_YEAR_KEY,
        value.alias("population"),
        col("indicator_unit").alias("population_unit"),
    )
    joined = lookup(
        cells(observations).select(*CELL_KEY, value),
        population,
        _TERRITORY_YEAR_KEY,
        "left",
        costly=True,
    )
    return joined.withColumn("per_capita", value / col("population"))


def compute_spread(
    regional_cells: DataFrame, quantiles: Mapping[str, float] = SPREAD_QUANTILES
) -> DataFrame:
    """Compute the minimum, maximum, exact quantiles and Gini coefficient of each cross-section.

    The Gini coefficient is a weighted sum of the sorted values, which avoids comparing regions pairwise. It is null
    if any value is negative or all are zero.
    """
    rank_window = Window.partitionBy(*CROSS_SECTION_KEY).orderBy("indicator_value")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = regional_cells.withColumns(
        {
            "place": row_number().over(rank_window) - 1,
            "last_place": count("*").over(full_window) - 1,
        }
    )
    value = col("indicator_value")
    rank = col("place")
    max_rank = col("last_place")

    def interpolate_quantile(probability: float) -> Column:
        target_rank = probability * max_rank
        lower = F.max(when(rank <= target_rank, value))
        upper = F.min(when(rank >= target_rank, value))
        return lower + (upper - lower) * F.max(target_rank % 1)

    gini = try_divide(
        F.abs(F.sum((2 * rank - max_rank) * value)), count("*") * F.sum(value)
    )
    return ranked.groupBy(*CROSS_SECTION_KEY).agg(
        count("*").alias("region_count"),
        F.min(value).alias("value_min"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(value).alias("value_max"),
        when(F.min(value) >= 0, gini).alias("gini"),
    )


def group_names_by_shared_code(observations: DataFrame) -> DataFrame:
    """Group territory names that share a non-placeholder code, directly or transitively."""
    code = nullif("object_oktmo", lit(NO_TERRITORY_CODE)).alias("code")
    name_codes = checkpoint(
        observations.filter(all_not_null(["object_name"]))
        .select("object_name", code)
        .distinct()
    )
    names = name_codes.groupBy("object_name").agg(count("code").alias("code_count"))
    groups = group_by_shared_links(names, name_codes, "object_name", ["code"])
    return groups.select(
        "object_name", col("group").alias("group_name"), "group_size", "code_count"
    )


def _build_rollup_memberships(observations: DataFrame, parents: DataFrame) -> DataFrame:
    """Map each territory and year to the rollups it belongs to; ``children`` is set only for its own rollup."""
    territory_years = observations.select(
        col("object_name").alias("parent_name"), "year"
    ).distinct()
    year = col("year")
    child_rows = (
        territory_years.join(parents.distinct(), "parent_name")
        .filter((year >= col("year_from")) & (year <= coalesce("year_to", year)))
        .select("object_name", "year", col("parent_name").alias("total_name"))
        .distinct()
    )
    parent_rows = child_rows.groupBy("total_name", "year").agg(
        count("*").alias("children")
    )
    return parent_rows.withColumn("object_name", col("total_name")).unionByName(
        child_rows, allowMissingColumns=True
    )
