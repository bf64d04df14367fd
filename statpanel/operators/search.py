"""Indicator catalogue search. Matching is case-insensitive for both Cyrillic and Latin text."""

import re
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from statpanel.functions.patterns import is_valid_pattern, matches
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint, scratch_path

SEARCH_FIELDS = ("indicator_name", "section", "indicator_code", "primary_unit")
DEFAULT_FIELD = "indicator_name"

_SEARCH = ("search_field", "search_text")
_HITS_SCHEMA = "search_field string, search_text string, indicator_code string"


def search(
    catalogue: DataFrame,
    query: str,
    field: str = DEFAULT_FIELD,
    *,
    literal: bool = False,
) -> DataFrame:
    """Return the catalogue entries whose ``field`` contains a match for ``query``.

    The query is a regular expression unless ``literal`` is set. Raises ``ValueError`` for an unknown field or an
    invalid regular expression.
    """
    if field not in SEARCH_FIELDS:
        raise ValueError(
            f"Cannot search {field!r}; choose from {', '.join(SEARCH_FIELDS)}"
        )
    pattern = re.escape(query) if literal else query
    if (
        not catalogue.sparkSession.sql("VALUES (1)")
        .select(is_valid_pattern(pattern))
        .first()[0]
    ):
        raise ValueError(f"{query!r} is not a valid regular expression")
    return catalogue.filter(matches(col(field), pattern, ignore_case=True))


def get_observations_for_entries(
    observations: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return all observations for the given catalogue entries, adding the entry's name as ``catalogue_name``."""
    names = entries.select(
        "indicator_code", col("indicator_name").alias("catalogue_name")
    )
    return lookup(observations, names, ["indicator_code"])


def run_search_requests(
    catalogue: DataFrame,
    requests: DataFrame,
    *,
    max_codes: int = 3,
    searches_per_pass: int = 128,
) -> DataFrame:
    """Run saved searches and return ``outcome``, ``match_count`` and the lowest matching codes as ``first_codes``.

    A request with an unknown field or an invalid pattern gets the outcome ``bad_field`` or ``bad_pattern`` without
    failing the job. Duplicate searches run only once.
    """
    field = coalesce("search_field", lit(DEFAULT_FIELD))
    outcome = (
        when(~field.isin(*SEARCH_FIELDS), "bad_field")
        .when(~is_valid_pattern(col("search_text")), "bad_pattern")
        .otherwise("ok")
    )
    validated = requests.select(
        "request_id",
        field.alias("search_field"),
        "search_text",
        outcome.alias("outcome"),
    )
    validated = checkpoint(validated)
    is_ok = col("outcome") == "ok"
    hits = _search_in_batches(
        catalogue,
        validated.filter(is_ok).select(*_SEARCH).distinct(),
        searches_per_pass,
    )

    # Spark also applies the rank limit within each input partition, so a broad search shuffles few rows.
    rank = row_number().over(Window.partitionBy(*_SEARCH).orderBy("indicator_code"))
    first_codes = (
        hits.withColumn("place", rank)
        .filter(col("place") <= max_codes)
        .groupBy(*_SEARCH)
        .agg(array_join(sort_array(collect_list("indicator_code")), ",").alias("codes"))
    )
    results = hits.groupBy(*_SEARCH).count().join(first_codes, list(_SEARCH), "left")
    return lookup(validated, results, _SEARCH, "left").select(
        "request_id",
        "outcome",
        when(is_ok, coalesce("count", lit(0))).alias("match_count"),
        when(is_ok, coalesce("codes", lit(""))).alias("first_codes"),
    )


def _search_in_batches(
    catalogue: DataFrame, searches: DataFrame, batch_size: int
) -> DataFrame:
    """Return one row per search and matching indicator code.

    Searches are embedded in the query plan as literals, at most ``batch_size`` per catalogue scan, because Spark
    compiles a literal pattern once per task but a pattern from a column once per row.
    """
    spark = catalogue.sparkSession
    entries = checkpoint(catalogue.filter(col("indicator_code").isNotNull()))
    pending_searches = searches.toLocalIterator()
    paths = []
    while batch := list(islice(pending_searches, batch_size)):
        paths.append(scratch_path(spark, "search-hits"))
        _search_batch(entries, batch).write.parquet(paths[-1])
    return spark.read.schema(_HITS_SCHEMA).parquet(*paths)


def _search_batch(entries: DataFrame, searches: Sequence[Row]) -> DataFrame:
    match_exprs = [
        when(matches(col(field), pattern, ignore_case=True), lit([field, pattern]))
        for field, pattern in searches
    ]
    hits = entries.select(
        explode(array_compact(array(*match_exprs))).alias("search"), "indicator_code"
    )
    return hits.select(
        *(col("search")[i].alias(name) for i, name in enumerate(_SEARCH)),
        "indicator_code",
    )
