"""Rankings by value. Ties are broken by ascending row ID, so every ranking is deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last, row_number

from statpanel.model import PANEL_KEY, REGION, ROW_ID
from statpanel.operators.dedup import keep_first, keep_largest, get_latest_cells
from statpanel.operators.slices import Slice
from statpanel.plans.numbering import top

_OUTPUT_COLUMNS = ("object_name", "year", "indicator_value", "indicator_unit")


def top_rows(valid: DataFrame, count: int = 10) -> DataFrame:
    """Return the top observations by value. A territory can appear more than once."""
    return top(_select_ranking_columns(valid), _value_sort_order(), count, "rank").drop(
        ROW_ID
    )


def top_of_latest_year(valid: DataFrame, count: int = 10) -> DataFrame:
    """Return the top observations by value for the latest year in the input.

    Ranking by year first and then filtering out earlier years avoids an extra scan to find the latest year.
    """
    ranked = top(
        _select_ranking_columns(valid),
        [desc_nulls_last("year"), *_value_sort_order()],
        count,
        "rank",
    )
    max_year = F.max("year").over(Window.partitionBy())
    return (
        ranked.withColumn("latest", max_year)
        .filter(col("year") == col("latest"))
        .select("rank", *_OUTPUT_COLUMNS)
    )


def top_by_first_row(valid: DataFrame, count: int = 10) -> DataFrame:
    """Return the top territories for the latest year, using the first row of each territory."""
    return top_of_latest_year(
        keep_first(
            _select_ranking_columns(valid), ["object_name", "year"], few_keys=True
        ),
        count,
    )


def top_by_largest_row(valid: DataFrame, count: int = 15) -> DataFrame:
    """Return the top territories for the latest year, using the largest value of each territory."""
    return top_of_latest_year(
        keep_largest(
            _select_ranking_columns(valid), ["object_name", "year"], few_keys=True
        ),
        count,
    )


def first_by_territory_and_year(valid: DataFrame, count: int = 12) -> DataFrame:
    """Return the first ``count`` rows, ordered by territory and year."""
    sort_order = [asc_nulls_last("object_name"), asc_nulls_last("year"), ROW_ID]
    return top(_select_ranking_columns(valid), sort_order, count).drop(ROW_ID)


def rank_regions_per_indicator(observations: DataFrame, count: int = 10) -> DataFrame:
    """Return the top regions of each indicator and breakdown in its latest year, with the number of regions ranked."""
    rank_window = Window.partitionBy(*PANEL_KEY).orderBy(*_value_sort_order())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = get_latest_cells(Slice(REGION).of(observations)).select(
        *PANEL_KEY,
        row_number().over(rank_window).alias("rank"),
        *_OUTPUT_COLUMNS,
        F.count("*").over(full_window).alias("region_count"),
    )
    return ranked.filter(col("rank") <= count)


def _select_ranking_columns(valid: DataFrame) -> DataFrame:
    return valid.select(*_OUTPUT_COLUMNS, ROW_ID)


def _value_sort_order() -> list[Column]:
    return [desc_nulls_last("indicator_value"), asc(ROW_ID)]
