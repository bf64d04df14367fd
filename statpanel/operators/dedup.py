"""Deduplicate rows by key and classify duplicate keys.

Deduplication uses aggregates rather than windows: partial aggregation keeps one row per key in each input partition
before the shuffle, so a hot key with billions of duplicates causes no skew. Full releases are counted first so that
the number of tasks scales with the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.text import edition_year
from statpanel.functions.values import is_usable, nan_to_null
from statpanel.model import (
    CELL_KEY,
    CROSS_SECTION_KEY,
    NATURAL_KEY,
    OBSERVATION_KEY,
    PANEL_KEY,
    ROW_ID,
    SERIES_KEY,
)
from statpanel.plans.joins import lookup
from statpanel.plans.sizing import aggregate_by_partition

# Number of consecutive years per bucket when counting keys. Must be a power of two.
_SPAN_YEARS = 8
# Partitioning by series instead of by key grows the largest partition by a few percent. Extra tasks compensate.
_SERIES_HEADROOM = 0.1


def best_per_key(
    frame: DataFrame,
    key: Sequence[str],
    preference: Sequence[Column | str],
    *extra: Column,
) -> DataFrame:
    """Return the first row per key ordered by ``preference``, plus any ``extra`` per-key aggregates.

    Null keys compare equal. ``preference`` sorts ascending and must not produce ties.
    """
    non_key_cols = [name for name in frame.columns if name not in key]
    best_df = frame.groupBy(*key).agg(
        min_by(struct(*non_key_cols), struct(*preference)).alias("_best"), *extra
    )
    output_cols = [name if name in key else f"_best.{name}" for name in frame.columns]
    return best_df.select(*output_cols, *best_df.columns[len(key) + 1 :])


def deduplicate_observations(
    observations: DataFrame,
    key: Sequence[str],
    preference: Sequence[Column | str],
    within: Sequence[str] = (),
    *,
    headroom: float = 0,
) -> DataFrame:
    """Apply ``best_per_key`` to a release-sized table. ``within`` is the subset of the key to partition by."""
    return aggregate_by_partition(
        observations,
        within or key,
        lambda df: best_per_key(df, key, preference),
        headroom=headroom,
    )


def best_in_series(
    observations: DataFrame, key: Sequence[str], preference: Sequence[Column | str]
) -> DataFrame:
    """Apply ``deduplicate_observations``, partitioning by all key columns except the year.

    Rows of a series repeat the same strings, so shuffle data compresses much better when they are co-located.
    """
    series_key = [name for name in key if name != "year"]
    return deduplicate_observations(
        observations, key, preference, series_key, headroom=_SERIES_HEADROOM
    )


def largest_first(column: Column) -> list[Column]:
    """Return sort keys that order a numeric column descending, with nulls last."""
    return [column.isNull(), -column]


def keep_first(
    observations: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    *,
    few_keys: bool = False,
) -> DataFrame:
    """Keep the first row per key in file order. Set ``few_keys`` to aggregate low-cardinality keys in one scan."""
    return (best_per_key if few_keys else best_in_series)(observations, key, [ROW_ID])


def keep_largest(
    observations: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    *,
    few_keys: bool = False,
) -> DataFrame:
    """Keep the row with the largest value per key. NaN ranks below any number; ties are broken by file order.

    Set ``few_keys`` to aggregate low-cardinality keys map-side, in one scan.
    """
    preference = [*largest_first(nan_to_null("indicator_value")), ROW_ID]
    return (best_per_key if few_keys else best_in_series)(observations, key, preference)


def keep_latest_edition(
    observations: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    edition: Column | None = None,
) -> DataFrame:
    """Keep the most recently published usable row per key, falling back to the latest row if none is usable.

    Adds the selected row's ``edition`` (by default, the year in its source title) and ``candidates``, the
    number of rows for the key before deduplication.
    """
    with_edition = observations.withColumn(
        "edition", edition_year("source") if edition is None else edition
    )
    preference = [
        ~is_usable(col("indicator_value")),
        *largest_first(col("edition")),
        ROW_ID,
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        best_df = best_per_key(df, key, preference, F.sum("_rows").alias("_total"))
        return best_df.drop("_rows").withColumnRenamed("_total", "_rows")

    return aggregate_by_partition(
        with_edition.withColumn("_rows", lit(1)), key, deduplicate
    ).withColumnRenamed("_rows", "candidates")


def filter_usable(observations: DataFrame) -> DataFrame:
    """Keep rows with a finite, non-sentinel value and no nulls in the cell key."""
    return observations.filter(
        is_usable(col("indicator_value")) & all_not_null(CELL_KEY)
    )


def cells(observations: DataFrame, within: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the first usable value per indicator, breakdown, territory and year.

    Set ``within`` to the subset of that key that the next step groups by, so it can reuse the partitioning.
    """
    return aggregate_by_partition(
        _select_usable_values(observations), within, _first_value_per_cell
    )


def _select_usable_values(observations: DataFrame) -> DataFrame:
    return filter_usable(observations).select(
        *CELL_KEY, "indicator_value", "indicator_unit", ROW_ID
    )


def _first_value_per_cell(figures: DataFrame) -> DataFrame:
    """Return the first value and unit per cell, as separate aggregates so Spark can prune an unused one."""
    return figures.groupBy(*CELL_KEY).agg(
        min_by("indicator_value", ROW_ID).alias("indicator_value"),
        min_by("indicator_unit", ROW_ID).alias("indicator_unit"),
        F.min(ROW_ID).alias(ROW_ID),
    )


def get_latest_cells(observations: DataFrame) -> DataFrame:
    """Return the cells for the latest year of each indicator and breakdown.

    Filtering to the latest years first leaves only a small part of the table to deduplicate.
    """
    usable_df = _select_usable_values(observations)
    latest_years = usable_df.groupBy(*PANEL_KEY).agg(F.max("year").alias("year"))
    return _first_value_per_cell(
        lookup(usable_df, latest_years, CROSS_SECTION_KEY, "semi")
    )


def find_duplicate_keys(
    observations: DataFrame, key: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``key_rows``."""
    if "year" in key and dict(observations.dtypes).get("year") in ("int", "bigint"):
        counts = _count_keys_by_year_span(observations, key)
    else:
        counts = observations.groupBy(*key).agg(count("*").alias("key_rows"))
    return counts.filter(col("key_rows") > 1)


def _count_keys_by_year_span(observations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact ``key_rows`` count per key, with zero for absent years in the same year bucket.

    Most keys are unique, so grouping by the full key would buffer and shuffle nearly every row. Grouping by year
    bucket, with one counter per year, stores the other key columns once per bucket. Null years get their own bucket.
    """
    year = col("year")
    other_key_cols = [name for name in key if name != "year"]
    offset = coalesce(year.bitwiseAND(_SPAN_YEARS - 1), lit(0))
    counters = array(*(count_if(offset == i) for i in range(_SPAN_YEARS)))
    buckets = observations.groupBy(
        *other_key_cols, year.bitwiseAND(-_SPAN_YEARS).alias("_start")
    ).agg(counters.alias("_counters"))
    year_counts = buckets.select(
        *other_key_cols, "_start", posexplode("_counters").alias("_place", "key_rows")
    )
    return year_counts.withColumn("year", col("_start") + col("_place")).select(
        *key, "key_rows"
    )


def rows_of_repeated_keys(
    observations: DataFrame, key: Sequence[str] = NATURAL_KEY
) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence, and add ``key_rows``."""
    return lookup(
        observations, find_duplicate_keys(observations, key), key, nulls_match=True
    )


def classify_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the ``cause`` of each duplicate natural key and whether its values are ``conflicting``.

    The cause is ``shared_code`` if several territories use the code, else ``overlapping_sources`` if the key
    appears in several publications, else ``repeated``. Values conflict only within one territory.
    """
    value = col("indicator_value")
    values_df = observations.select(
        ROW_ID,
        *NATURAL_KEY,
        "object_name",
        "source",
        when(is_usable(value), value).alias("figure"),
    )
    by_name = [*NATURAL_KEY, "object_name"]
    by_source = [*NATURAL_KEY, "source"]
    group_stats = (
        rows_of_repeated_keys(values_df)
        .groupingSets([by_name, by_source], *by_name, "source")
        .agg(
            F.max("key_rows").alias("key_rows"),
            ((grouping("source") == 1) & (F.min("figure") < F.max("figure"))).alias(
                "disagrees"
            ),
        )
    )
    key_stats = group_stats.groupBy(*NATURAL_KEY).agg(
        F.max("key_rows").alias("row_count"),
        count("object_name").alias("name_count"),
        count("source").alias("source_count"),
        (count_if("disagrees") > 0).alias("conflicting"),
    )
    cause = (
        when(col("name_count") > 1, "shared_code")
        .when(col("source_count") > 1, "overlapping_sources")
        .otherwise("repeated")
    )
    return key_stats.select(
        *NATURAL_KEY,
        "row_count",
        "name_count",
        "source_count",
        cause.alias("cause"),
        "conflicting",
    )
