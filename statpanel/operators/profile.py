"""Profiling for a labelled release: summary metrics, value counts, coverage and approximate statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.formats import percent, span
from statpanel.functions.values import is_usable, nan_to_null
from statpanel.model import NATURAL_KEY, OK, REGION, SERIES_KEY, STATUSES
from statpanel.operators.dimensions import DIMENSIONS
from statpanel.operators.slices import Slice
from statpanel.plans.numbering import with_row_number
from statpanel.plans.staging import checkpoint

STATUS_COUNT_COLUMNS = tuple(f"rows_{status}" for status in STATUSES)
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

_MAIN_COLUMNS = ("section", "indicator_code", "object_level", "year", "value_status")
_CUBE_AXES = {
    "section": "all_sections",
    "object_level": "all_levels",
    "year": "all_years",
}


def preaggregate_observations(labelled: DataFrame) -> DataFrame:
    """Aggregate row counts, year range and value statistics by section, indicator and source."""
    valid_value = when(col("value_status") == OK, nan_to_null("indicator_value"))
    return labelled.groupBy("section", "indicator_code", "source").agg(
        count("*").alias("row_count"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        *_status_counts(),
        F.min(valid_value).alias("least"),
        F.max(valid_value).alias("greatest"),
        F.sum(valid_value).alias("value_sum"),
        count(valid_value).alias("value_count"),
    )


def compute_summary_metrics(
    labelled: DataFrame, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Return one row with the thirteen summary metrics of a release.

    Multiple exact distinct counts in one aggregation would expand the input, so they run on the output of
    ``preaggregate_observations``. Pass it as ``preaggregated`` if it is already available. Regions are counted
    separately because they depend on two other columns.
    """
    metrics = (
        preaggregate_observations(labelled) if preaggregated is None else preaggregated
    ).agg(
        _sum_or_zero("row_count").alias("total_rows"),
        count_distinct("indicator_code").alias("total_indicators"),
        count_distinct("section").alias("total_sections"),
        F.min("year_min").alias("year_min"),
        F.max("year_max").alias("year_max"),
        count_distinct("source").alias("source_count"),
        *(_sum_or_zero(name).alias(name) for name in STATUS_COUNT_COLUMNS),
        F.min("least").alias("valid_value_min"),
        F.max("greatest").alias("valid_value_max"),
        try_divide(F.sum("value_sum"), F.sum("value_count")).alias("valid_value_mean"),
    )
    region_count = (
        Slice(REGION).of(labelled).select(count_distinct("object_name")).scalar()
    )
    return metrics.select(
        *metrics.columns[:2], region_count.alias("total_regions"), *metrics.columns[2:]
    )


def build_overview(labelled: DataFrame) -> DataFrame:
    """Return one row with row counts, the share of valid rows, the year range and the main column types."""
    column_types = ", ".join(
        f"{name}: {dtype}" for name, dtype in labelled.select(*_MAIN_COLUMNS).dtypes
    )
    valid_rows = count_if(col("value_status") == OK)
    return labelled.agg(
        count("*").alias("total_rows"),
        valid_rows.alias("valid_rows"),
        try_divide(valid_rows, count("*")).alias("valid_share"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
        lit(column_types).alias("column_types"),
    )


def count_values(
    df: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the occurrences of each non-null value and assign ``position`` by descending frequency."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )
    return with_row_number(counts, [desc(count_column), column]).select(
        column, count_column, "position"
    )


def format_section_summary(preaggregated: DataFrame) -> DataFrame:
    """Format section coverage for display from the output of ``preaggregate_observations``.

    Sections are numbered from largest to smallest, and ``years`` and ``pct_ok`` are formatted as strings.
    """
    coverage = (
        preaggregated.filter(col("section").isNotNull())
        .groupBy("section")
        .agg(
            F.sum(
                when(col("indicator_code").isNotNull(), col("row_count")).otherwise(0)
            ).alias("row_count"),
            count_distinct("indicator_code").alias("indicator_count"),
            F.min("year_min").alias("year_min"),
            F.max("year_max").alias("year_max"),
            (F.sum(f"rows_{OK}") / F.sum("row_count")).alias("ok_share"),
        )
    )
    return with_row_number(coverage, DIMENSIONS["sections"].order()).select(
        "section",
        "position",
        "row_count",
        col("indicator_count").alias("indicators"),
        span("year_min", "year_max").alias("years"),
        percent(col("ok_share")).alias("pct_ok"),
    )


def build_coverage_cube(labelled: DataFrame) -> DataFrame:
    """Count rows per status and distinct indicators by section, level and year, including all subtotals.

    The ``all_...`` flags distinguish subtotals from nulls in the data. Rows are pre-aggregated by indicator, so
    the cube's eightfold expansion does not apply to the raw observations.
    """
    counts = labelled.groupBy(*_CUBE_AXES, "indicator_code").agg(
        count("*").alias("row_count"), *_status_counts()
    )
    cube = counts.cube(*_CUBE_AXES).agg(
        *((grouping(axis) == 1).alias(flag) for axis, flag in _CUBE_AXES.items()),
        *(F.sum(name).alias(name) for name in ("row_count", *STATUS_COUNT_COLUMNS)),
        count_distinct("indicator_code").alias("indicator_count"),
    )
    return cube.select(
        *_CUBE_AXES.values(),
        *_CUBE_AXES,
        "row_count",
        *STATUS_COUNT_COLUMNS,
        "indicator_count",
    )


def estimate_distinct_counts(
    observations: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct series and natural keys per section, with the overall total under a null section.

    Only one HyperLogLog sketch per section and task is shuffled. The default precision gives a standard error
    of 0.8% with a 16 KiB sketch.
    """
    estimate_keys = {"series_estimate": SERIES_KEY, "key_estimate": NATURAL_KEY}
    sketch_aggs = [
        hll_sketch_agg(_hash_key(key), precision_bits).alias(name)
        for name, key in estimate_keys.items()
    ]
    sketches = checkpoint(
        observations.groupBy("section").agg(count("*").alias("row_count"), *sketch_aggs)
    )
    per_section = sketches.select(
        "section",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in estimate_keys),
    )
    overall = sketches.agg(
        lit(None).cast("string").alias("section"),
        _sum_or_zero("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in estimate_keys
        ),
    )
    return per_section.filter(col("section").isNotNull()).unionByName(overall)


def estimate_quantiles(
    observations: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of usable values per indicator and unit.

    Each estimate is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """
    group_key = ("indicator_code", "indicator_unit")
    value = col("indicator_value")
    summary = (
        observations.filter(is_usable(value) & all_not_null(group_key))
        .groupBy(*group_key)
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("value_min"),
            percentile_approx(value, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            F.max(value).alias("value_max"),
        )
    )
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select(
        *group_key, "value_count", "value_min", *quantile_columns, "value_max"
    )


def _status_counts() -> list[Column]:
    value_status = col("value_status")
    return [
        count_if(value_status == status).alias(name)
        for status, name in zip(STATUSES, STATUS_COUNT_COLUMNS)
    ]


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _hash_key(key: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different positions.
    return xxhash64(*key, *map(isnull, key))
