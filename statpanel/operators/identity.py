"""Entity resolution that assigns each indicator a canonical name and stable code across all releases.

Matching on names alone is unreliable: different indicators can share a name or differ by one word, while a single
indicator can have many spellings. Two codes are therefore merged if either of these rules holds:

* Their names are equal or are the closest match, *and* they report the same values for the same cells.
* Their normalised names and their measures are equal, at most one stable code has that name and measure, and their
  values do not conflict. This covers an old code whose years do not overlap with its successor's.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    format_string,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.text import normalise_name
from statpanel.functions.units import abbreviated, rescale, unit_measure, unit_power
from statpanel.model import CELL_KEY
from statpanel.operators.dedup import filter_usable
from statpanel.operators.dimensions import most_frequent
from statpanel.operators.names import NAME_SIMILARITY
from statpanel.plans.components import find_connected_components
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.joins import lookup, union_all
from statpanel.plans.sizing import aggregate_by_partition
from statpanel.plans.staging import checkpoint, materialise_as_parquet
from statpanel.plans.text_matching import find_best_matches

_CODE = ("scheme", "indicator_code")
_FIGURE = ("block", "subsection", "object_name", "year", "indicator_value")
# Coding scheme for releases that share stable codes. Every other release has its own scheme.
_STABLE_SCHEME = ""


@dataclass(frozen=True)
class Release:
    """A named set of observations. ``own_codes`` indicates that its codes are release-specific."""

    name: str
    observations: DataFrame
    own_codes: bool = False


def unify_indicators(
    releases: Sequence[Release],
    name_similarity: float = NAME_SIMILARITY,
    min_shared_values: int = 3,
    min_overlap_ratio: float = 0.2,
    max_revision: float = 0.1,
) -> DataFrame:
    """Return one row per release and indicator code, with its ``stable_code`` and ``agreed_name``.

    ``releases`` must be ordered from oldest to newest. The canonical code of a merged group is its smallest code
    in the newest release, preferring stable codes. The group takes that code's most frequent name in that release.
    A release-specific canonical code is formatted as ``release:code`` to avoid collisions with stable codes.
    ``basis`` records why a code is in its group: ``code`` for the canonical code, otherwise ``figures`` or
    ``name``. ``code_count`` is the number of codes in the group.

    Two codes match by value if they share at least ``min_shared_values`` distinct values covering at least
    ``min_overlap_ratio`` of the smaller set of observations, which allows for revisions and partial overlap. They
    conflict if, after rescaling to a common unit, the relative difference exceeds ``max_revision`` in most of
    their shared cells.
    """
    rows = union_all(
        release.observations.filter(all_not_null(["indicator_code"])).select(
            lit(release.name).alias("release"),
            lit(age).alias("age"),
            lit(release.name if release.own_codes else _STABLE_SCHEME).alias("scheme"),
            *CELL_KEY,
            "indicator_name",
            "indicator_value",
            "indicator_unit",
        )
        for age, release in enumerate(reversed(releases))
    )
    release_codes = checkpoint(_summarise_release_codes(rows))
    codes = checkpoint(_build_code_nodes(release_codes))
    value_edges, name_edges = run_concurrently(
        rows.sparkSession,
        lambda: checkpoint(
            _link_by_shared_values(
                rows,
                _build_candidate_blocks(codes, name_similarity),
                min_shared_values,
                min_overlap_ratio,
            )
        ),
        lambda: checkpoint(_link_by_name(rows, codes, max_revision)),
    )
    components = find_connected_components(
        codes, value_edges.unionByName(name_edges), "node"
    )

    stable_code = concat_ws(
        ":", nullif("scheme", lit(_STABLE_SCHEME)), "indicator_code"
    )
    canonical_codes = codes.select("node", stable_code, "name").toDF(
        "group", "stable_code", "agreed_name"
    )
    value_matched_nodes = value_edges.select(
        explode(array("node", "other")).alias("node"), lit("figures").alias("proof")
    )
    basis = when(col("node") == col("group"), "code").otherwise(
        coalesce("proof", lit("name"))
    )
    code_mapping = (
        lookup(components, canonical_codes, ["group"])
        .join(value_matched_nodes.distinct(), "node", "left")
        .select(
            *_CODE,
            "stable_code",
            "agreed_name",
            basis.alias("basis"),
            col("group_size").alias("code_count"),
        )
    )
    return release_codes.join(code_mapping, list(_CODE)).select(
        "release",
        "indicator_code",
        "indicator_name",
        "row_count",
        "stable_code",
        "agreed_name",
        "basis",
        "code_count",
    )


def _summarise_release_codes(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` and the most frequent name and ``measure`` for each release and code."""
    group_keys = ["release", "age", *_CODE]
    variant_counts = checkpoint(
        rows.groupBy(*group_keys, "indicator_name", "indicator_unit").count()
    )

    def compute_mode(column: Column, alias: str, *extra_aggs: Column) -> DataFrame:
        counts = variant_counts.groupBy(*group_keys, column.alias(alias)).agg(
            F.sum("count").alias("count")
        )
        return counts.groupBy(*group_keys).agg(
            most_frequent(col(alias), col("count")).alias(alias), *extra_aggs
        )

    names = compute_mode(
        col("indicator_name"), "indicator_name", F.sum("count").alias("row_count")
    )
    return names.join(
        compute_mode(abbreviated(unit_measure(col("indicator_unit"))), "measure"),
        group_keys,
    )


def _build_code_nodes(release_codes: DataFrame) -> DataFrame:
    """Return each code's latest name and measure, with a ``node`` ID that sorts preferred canonical codes first."""

    def get_latest_non_null(col_name: str) -> Column:
        return min_by(col_name, when(isnotnull(col_name), col("age")))

    is_stable = col("scheme") == _STABLE_SCHEME
    node_id = format_string(
        "%d/%06d/%s", (~is_stable).cast("int"), F.min("age"), "indicator_code"
    )
    return (
        release_codes.groupBy(*_CODE)
        .agg(
            node_id.alias("node"),
            get_latest_non_null("indicator_name").alias("name"),
            get_latest_non_null("measure").alias("measure"),
        )
        .withColumns(
            {"text": nullif(normalise_name("name"), lit("")), "is_stable": is_stable}
        )
    )


def _link_by_name(rows: DataFrame, codes: DataFrame, max_revision: float) -> DataFrame:
    """Link codes with the same name and measure to their canonical code, provided at most one of them is stable.

    A code that conflicts with another in its group is linked only if its values agree with the canonical code's.
    """
    named_codes = codes.filter(all_not_null(["text"]))
    name_groups = (
        named_codes.groupBy("text", "measure")
        .agg(
            F.min("node").alias("other"),
            count("*").alias("codes"),
            count_if("is_stable").alias("stable"),
        )
        .filter((col("codes") > 1) & (col("stable") <= 1))
    )
    name_matches = checkpoint(
        lookup(named_codes, name_groups, ["text", "measure"], nulls_match=True)
    )
    candidates = name_matches.select(*_CODE, "node", col("other").alias("leader"))
    agreement = checkpoint(_compute_value_agreement(rows, candidates, max_revision))
    conflicting_nodes = agreement.filter(~col("agrees")).select(
        explode(array("node", "other")).alias("node")
    )
    confirmed_nodes = agreement.filter(
        col("agrees") & (col("other") == col("leader"))
    ).select("node")
    return name_matches.join(
        conflicting_nodes.distinct().subtract(confirmed_nodes), "node", "anti"
    ).select("node", "other")


def _compute_value_agreement(
    rows: DataFrame, candidates: DataFrame, max_revision: float
) -> DataFrame:
    """Compute whether a ``node`` agrees with an ``other`` code under the same ``leader`` in most shared cells.

    Each code is compared only with the lowest node ID in the cell, so the cost is linear in the observation count.
    The window receives one value per code and reuses the partitioning of the aggregation that selected it.
    """
    cell_keys = ["leader", "subsection", "object_name", "year"]
    usable_rows = filter_usable(rows).select(
        "scheme", *CELL_KEY, "indicator_value", "indicator_unit", "age"
    )
    candidate_rows = materialise_as_parquet(
        lookup(usable_rows, candidates, _CODE).drop(*_CODE)
    )
    unit = col("indicator_unit")
    unit_powers = (
        candidate_rows.select(unit).distinct().withColumn("power", unit_power(unit))
    )
    amount = rescale(col("indicator_value"), coalesce("power", lit(0))).alias("amount")
    amounts = lookup(candidate_rows, unit_powers, ["indicator_unit"], "left").select(
        *cell_keys, "node", "age", amount
    )
    latest_aggs = F.min("age").alias("age"), min_by(
        "amount", struct("age", "amount")
    ).alias("amount")
    latest_amounts = aggregate_by_partition(
        amounts, cell_keys, lambda df: df.groupBy(*cell_keys, "node").agg(*latest_aggs)
    )
    cell_window = Window.partitionBy(*cell_keys).orderBy("node")
    node_amount = col("amount")
    other_amount = col("other_amount")
    is_close = F.abs(node_amount - other_amount) <= max_revision * greatest(
        F.abs(node_amount), F.abs(other_amount)
    )
    return (
        latest_amounts.withColumns(
            {
                "other": first("node").over(cell_window),
                "other_amount": first("amount").over(cell_window),
            }
        )
        .filter(
            (col("node") != col("other")) & ((node_amount != 0) | (other_amount != 0))
        )
        .groupBy("leader", "node", "other")
        .agg((2 * count_if(is_close) >= count("*")).alias("agrees"))
    )


def _build_candidate_blocks(codes: DataFrame, threshold: float) -> DataFrame:
    """Group codes into candidate blocks for value comparison, using the normalised name as the blocking key.

    Every code belongs to the ``block`` for its own name. A release-specific code is also added to the blocks for
    the most similar stable name and the most similar release-specific name other than its own.
    """
    named_codes = codes.filter(all_not_null(["text"])).select(
        *_CODE, "node", "text", "is_stable"
    )
    stable_codes = named_codes.filter("is_stable")
    release_specific_codes = named_codes.filter(~col("is_stable"))
    best_matches = run_concurrently(
        codes.sparkSession,
        lambda: find_best_matches(release_specific_codes, stable_codes, threshold),
        lambda: find_best_matches(
            release_specific_codes, release_specific_codes, threshold, others_only=True
        ),
    )
    fuzzy_members = lookup(
        release_specific_codes, union_all(best_matches), ["text"]
    ).select(*_CODE, "node", col("match").alias("block"))
    members = (
        named_codes.select(*_CODE, "node", col("text").alias("block"))
        .unionByName(fuzzy_members)
        .distinct()
    )
    multi_code_blocks = (
        members.groupBy("block").count().filter(col("count") > 1).select("block")
    )
    return lookup(members, multi_code_blocks, ["block"], "semi").withColumn(
        "block", xxhash64("block")
    )


def _link_by_shared_values(
    rows: DataFrame, blocks: DataFrame, min_shared_values: int, min_overlap_ratio: float
) -> DataFrame:
    """Link codes within a block that report the same values.

    Each shared observation counts as a match with the lowest node ID that reports it, so the cost is linear in
    the observation count regardless of block size. Observations are deduplicated per code before the window.
    """
    usable_rows = (
        filter_usable(rows)
        .filter(col("indicator_value") != 0)
        .select("scheme", *CELL_KEY, "indicator_value")
    )
    candidate_rows = materialise_as_parquet(
        lookup(usable_rows, blocks, _CODE).select(*_FIGURE, "node")
    )
    distinct_rows = aggregate_by_partition(
        candidate_rows, _FIGURE, lambda df: df.distinct()
    )
    nodes_differ = col("node") != col("other")
    shared_value_count = count_distinct(when(nodes_differ, col("indicator_value")))
    pair_counts = materialise_as_parquet(
        distinct_rows.withColumn(
            "other", F.min("node").over(Window.partitionBy(*_FIGURE))
        )
        .groupBy("node", "other")
        .agg(count("*").alias("votes"), shared_value_count.alias("values"))
    )
    candidate_edges = pair_counts.filter(nodes_differ)
    node_totals = checkpoint(
        pair_counts.groupBy("node").agg(F.sum("votes").alias("count"))
    )
    edges_with_totals = lookup(
        candidate_edges.join(node_totals, "node"),
        node_totals.toDF("other", "other_count"),
        ["other"],
    )
    meets_thresholds = (col("values") >= min_shared_values) & (
        col("votes") >= min_overlap_ratio * least("count", "other_count")
    )
    return edges_with_totals.filter(meets_thresholds).select("node", "other")
