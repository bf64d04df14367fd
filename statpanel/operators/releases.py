"""Comparing and merging two releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count_distinct,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.values import is_usable
from statpanel.model import CELL_KEY, CROSS_SECTION_KEY, PANEL_KEY, ROW_ID
from statpanel.operators.checks import FAIL, SchemaDifference
from statpanel.operators.dedup import best_in_series, cells
from statpanel.operators.dimensions import get_first_descriptions
from statpanel.operators.profile import STATUS_COUNT_COLUMNS, compute_summary_metrics
from statpanel.plans.joins import union_all

_COMPARED_METRICS = (
    "total_rows",
    "total_indicators",
    "total_regions",
    "total_sections",
    "year_min",
    "year_max",
    "source_count",
    *STATUS_COUNT_COLUMNS,
)
_EXPECTED_TO_GROW = ("total_rows", "year_max")
_ROW_COUNT_COLUMNS = ("prior_rows", "current_rows")
_MERGED_COLUMNS = ("indicator_value", "indicator_unit", "source", "version_date")


def compare_release_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the summary metrics and failing checks of two releases labelled by ``add_value_status``.

    ``as_expected`` indicates whether the row count grew, whether the latest year advanced and whether there are
    no new check failures. It is null for the other metrics. ``add_value_status`` rules out sentinel leaks, and the
    other failures are derived from the schema and the counts, so the checks need no extra scan.
    """

    def build_metrics(labelled: DataFrame) -> DataFrame:
        total_rows = col("total_rows")
        failure_conditions = {
            "schema": lit(SchemaDifference.of(labelled.columns).status == FAIL),
            "status": (total_rows == 0)
            | (sum(map(col, STATUS_COUNT_COLUMNS)) < total_rows),
            "years": isnull("year_min"),
        }
        failing = array_compact(
            array(
                *(when(failed, check) for check, failed in failure_conditions.items())
            )
        )

        def build_metric_struct(
            name: str, value: Column, checks: Column | None = None
        ) -> Column:
            metric_name = lit(name).alias("metric")
            return struct(
                metric_name,
                value.cast("long").alias("value"),
                lit(checks).alias("failing"),
            )

        summary_metrics = [
            build_metric_struct(name, col(name)) for name in _COMPARED_METRICS
        ]
        failure_metric = build_metric_struct("failing_checks", size(failing), failing)
        return compute_summary_metrics(labelled).select(
            inline(array(*summary_metrics, failure_metric))
        )

    change = col("new.value") - col("old.value")
    no_new_failures = array_size(array_except("new.failing", "old.failing")) == 0
    as_expected = when(col("metric").isin(*_EXPECTED_TO_GROW), change > 0).otherwise(
        no_new_failures
    )
    return _full_outer_join(
        build_metrics(old), build_metrics(new), ["metric"], ["value", "failing"]
    ).select(
        "metric",
        col("old.value").alias("prior_value"),
        col("new.value").alias("current_value"),
        change.alias("change"),
        as_expected.alias("as_expected"),
    )


def reconcile_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Break down the row count difference between two releases by ``cause``. The changes sum to the total difference.

    Rows are attributed to the broadest cause that applies: a new or withdrawn indicator, breakdown or year, or
    otherwise more, fewer or the same number of rows in a cross-section present in both releases.
    """

    def classify_new_or_withdrawn(
        entity: str, old_count: Column, new_count: Column
    ) -> Column:
        return when(old_count == 0, f"new_{entity}").when(
            new_count == 0, f"withdrawn_{entity}"
        )

    def sum_counts_over(*key: str) -> list[Column]:
        return [
            F.sum(name).over(Window.partitionBy(*key)) for name in _ROW_COUNT_COLUMNS
        ]

    old_count, new_count = map(col, _ROW_COUNT_COLUMNS)
    count_aggs = [F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS]
    combined = union_all(
        df.select(*CROSS_SECTION_KEY, lit(1).alias(name))
        for name, df in zip(_ROW_COUNT_COLUMNS, (old, new))
    )
    cause_within_indicator = coalesce(
        classify_new_or_withdrawn("breakdown", *sum_counts_over(*PANEL_KEY)),
        classify_new_or_withdrawn("year", old_count, new_count),
        when(new_count > old_count, "more_rows")
        .when(new_count < old_count, "fewer_rows")
        .otherwise("same_rows"),
    )
    # An indicator can have any number of breakdowns, so aggregate to one row per cause before windowing by indicator.
    return (
        combined.fillna(0, list(_ROW_COUNT_COLUMNS))
        .groupBy(*CROSS_SECTION_KEY)
        .agg(*count_aggs)
        .withColumn("cause", cause_within_indicator)
        .groupBy("indicator_code", "cause")
        .agg(*count_aggs)
        .withColumn(
            "cause",
            coalesce(
                classify_new_or_withdrawn(
                    "indicator", *sum_counts_over("indicator_code")
                ),
                "cause",
            ),
        )
        .groupBy("cause")
        .agg(count_distinct("indicator_code").alias("indicator_count"), *count_aggs)
        .withColumn("change", new_count - old_count)
    )


def diff_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells that were ``added``, ``removed`` or ``revised`` in value or unit."""
    joined = _full_outer_join(
        cells(old), cells(new), CELL_KEY, ["indicator_value", "indicator_unit"]
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("revised")
    )
    diff_columns = [
        col(f"{side}.indicator_{field}").alias(f"{side}_{field}")
        for field in ("value", "unit")
        for side in ("old", "new")
    ]
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *CELL_KEY, change.alias("change"), *diff_columns
    )


def diff_indicators(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the indicators that were added, withdrawn, renamed or moved to another section."""
    before, after = (
        get_first_descriptions(df.filter(all_not_null(["indicator_code"])))
        for df in (old, new)
    )
    joined = _full_outer_join(
        before, after, ["indicator_code"], ["indicator_name", "section"]
    )
    is_renamed = ~col("old.indicator_name").eqNullSafe(col("new.indicator_name"))
    is_moved = ~col("old.section").eqNullSafe(col("new.section"))
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(is_renamed & is_moved, "renamed_and_moved")
        .when(is_renamed, "renamed")
        .when(is_moved, "moved")
    )
    return joined.filter(change.isNotNull()).select(
        "indicator_code",
        change.alias("change"),
        col("old.indicator_name").alias("old_name"),
        col("new.indicator_name").alias("new_name"),
        col("old.section").alias("old_section"),
        col("new.section").alias("new_section"),
    )


def deduplicate_cells(observations: DataFrame) -> DataFrame:
    """Keep the first usable row per cell key, or the first row if none is usable. Keys containing nulls are dropped."""
    candidates = observations.filter(all_not_null(CELL_KEY)).select(
        *CELL_KEY, *_MERGED_COLUMNS, ROW_ID
    )
    return best_in_series(
        candidates, CELL_KEY, [~is_usable(col("indicator_value")), ROW_ID]
    ).drop(ROW_ID)


def merge_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and record each row's ``action``. Both must be unique by cell key.

    The action is ``inserted``, ``replaced`` or ``untouched``, or ``protected`` when a usable existing value is
    kept because the incoming value is unusable.
    """
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .when(
            is_usable(col("old.indicator_value"))
            & ~is_usable(col("new.indicator_value")),
            "protected",
        )
        .otherwise("replaced")
    )
    merged_row = when(
        col("action").isin("untouched", "protected"), col("old")
    ).otherwise(col("new"))
    return (
        _full_outer_join(existing, incoming, CELL_KEY, _MERGED_COLUMNS)
        .withColumn("action", action)
        .withColumn("survivor", merged_row)
        .select(*CELL_KEY, "survivor.*", "action")
    )


def _full_outer_join(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, packing ``columns`` into ``old`` and ``new`` structs.

    Both inputs must be unique by ``key``, so the join has no skew. The struct of a missing side is null.
    """
    left, right = (
        df.select(*key, struct(*columns).alias(name))
        for name, df in (("old", old), ("new", new))
    )
    return left.join(right, list(key), "full")
