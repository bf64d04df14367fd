"""Match indicators across different codes and name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_distinct,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from statpanel.functions.columns import all_not_null
from statpanel.functions.text import normalise_name
from statpanel.model import CROSS_SECTION_KEY
from statpanel.operators.dedup import best_per_key
from statpanel.plans.components import group_by_shared_links
from statpanel.plans.joins import lookup, union_all
from statpanel.plans.staging import checkpoint, checkpoint_with_stats
from statpanel.plans.text_matching import find_best_matches

# Minimum similarity for two names to be considered a match.
NAME_SIMILARITY = 0.6
# Names with at most this many codes on one side are joined directly, as their join fan-out is bounded.
_FEW_CODES = 8


def build_crosswalk(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Match each legacy code to the current codes that share a normalised name with it.

    The ``outcome`` is ``unmatched``, ``matched`` or ``ambiguous``; only matched rows have a ``current_code``.
    """
    legacy_names = _count_name_variants(legacy).withColumnRenamed(
        "indicator_code", "legacy_code"
    )
    current_names = (
        _count_name_variants(current)
        .filter(col("text") != "")
        .select("text", "indicator_code")
        .distinct()
    )
    totals = legacy_names.groupBy("legacy_code").agg(
        F.sum("row_count").alias("legacy_rows")
    )
    candidates = _count_candidates(
        legacy_names.select("legacy_code", "text").distinct(), current_names
    )
    count = coalesce("candidates", lit(0))
    return totals.join(candidates, "legacy_code", "left").select(
        "legacy_code",
        when(count == 1, col("some_code")).alias("current_code"),
        count.alias("candidate_count"),
        when(count == 0, "unmatched")
        .when(count == 1, "matched")
        .otherwise("ambiguous")
        .alias("outcome"),
        "legacy_rows",
    )


def suggest_successors(
    legacy: DataFrame, current: DataFrame, threshold: float = NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match each legacy code and name to the most similarly named current code, if any meets ``threshold``."""
    legacy_names, current_names = (
        _count_name_variants(df.filter(all_not_null(["indicator_name"])))
        for df in (legacy, current)
    )
    representatives = best_per_key(
        current_names, ["text"], [-col("row_count"), "indicator_code", "indicator_name"]
    ).select(
        col("text").alias("match"),
        col("indicator_code").alias("current_code"),
        col("indicator_name").alias("current_name"),
    )
    suggestions = lookup(
        find_best_matches(legacy_names, current_names, threshold),
        representatives,
        ["match"],
    )
    return lookup(legacy_names, suggestions, ["text"], "left").select(
        col("indicator_code").alias("legacy_code"),
        col("indicator_name").alias("legacy_name"),
        "current_code",
        "current_name",
        "similarity",
    )


def find_republished_groups(
    cells: DataFrame, min_distinct_values: int = 10
) -> DataFrame:
    """Group indicator codes linked, directly or transitively, by an identical cross-section in the same year.

    Cross-sections are compared by an order-independent 128-bit digest. Those with few distinct values,
    such as all zeros, are excluded because they can match by coincidence.
    """
    digest = {
        name: bit_xor(xxhash64(lit(name), "object_name", "indicator_value"))
        for name in ("upper", "lower")
    }
    digests_df = checkpoint(
        cells.repartition(*CROSS_SECTION_KEY)
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            *(expr.alias(name) for name, expr in digest.items()),
            count_distinct("indicator_value").alias("values")
        )
    )
    eligible_df = digests_df.filter(col("values") >= min_distinct_values)
    groups = group_by_shared_links(
        digests_df.select("indicator_code").distinct(),
        eligible_df,
        "indicator_code",
        ["year", *digest],
    )
    return groups.withColumnRenamed("group", "group_code")


def _count_name_variants(observations: DataFrame) -> DataFrame:
    """Return each distinct code and name with its ``row_count`` and normalised ``text``.

    Without the checkpoint, a filter on ``text`` would be pushed down to the scan and normalise every observation.
    """
    return checkpoint(
        observations.filter(all_not_null(["indicator_code"]))
        .groupBy("indicator_code", "indicator_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("text", normalise_name("indicator_name"))
    )


def _count_candidates(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Count the current codes that share a name with each legacy code, and return the smallest as ``some_code``.

    A common name such as "total" can have many codes on both sides. To avoid a many-to-many join explosion, codes
    with the same set of common names are grouped into a family; only families are joined, and their sizes are summed.
    Rare names produce few code pairs, so they are joined directly, excluding pairs already counted by family.
    """
    legacy_counts, current_counts = (
        df.groupBy("text").count() for df in (legacy, current)
    )
    name_counts = legacy_counts.join(
        current_counts.withColumnRenamed("count", "new_count"), "text"
    )
    shared_names = checkpoint_with_stats(
        name_counts.select(
            "text", (least("count", "new_count") > _FEW_CODES).alias("common")
        )
    )
    legacy = _with_common_names_digest(
        lookup(legacy, shared_names, ["text"]), "legacy_code", "old_family"
    )
    current = _with_common_names_digest(
        lookup(current, shared_names, ["text"]), "indicator_code", "new_family"
    )

    def get_common_names(df: DataFrame, family: str) -> DataFrame:
        return checkpoint(df.filter("common").select("text", family).distinct())

    family_cols = ["old_family", "new_family"]
    family_matches = lookup(
        get_common_names(legacy, "old_family"),
        get_common_names(current, "new_family"),
        ["text"],
    )
    family_pairs = checkpoint_with_stats(family_matches.select(*family_cols).distinct())
    family_sizes = current.groupBy("new_family").agg(
        count_distinct("indicator_code").alias("candidates"),
        F.min("indicator_code").alias("some_code"),
    )
    candidate_aggs = F.sum("candidates").alias("candidates"), F.min("some_code").alias(
        "some_code"
    )
    family_totals = (
        lookup(family_pairs.frame, family_sizes, ["new_family"])
        .groupBy("old_family")
        .agg(*candidate_aggs)
    )
    common_name_matches = lookup(
        legacy.select("legacy_code", "old_family").distinct(),
        family_totals,
        ["old_family"],
    )

    code_pairs = lookup(
        legacy.filter(~col("common")),
        current.filter(~col("common")).drop("common"),
        ["text"],
    )
    uncounted_pairs = lookup(code_pairs, family_pairs, family_cols, "anti")
    rare_name_matches = uncounted_pairs.select(
        "legacy_code", col("indicator_code").alias("some_code")
    ).distinct()
    all_matches = union_all(
        [common_name_matches, rare_name_matches.withColumn("candidates", lit(1))]
    )
    return all_matches.groupBy("legacy_code").agg(*candidate_aggs)


def _with_common_names_digest(names: DataFrame, code: str, family: str) -> DataFrame:
    """Add a 128-bit digest of each code's common names, or null if the code has none."""
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), "text")).alias(half)
            for half in ("upper", "lower")
        )
    )
    names = checkpoint(names)
    return checkpoint(
        lookup(
            names,
            names.filter("common").groupBy(code).agg(digest.alias(family)),
            [code],
            "left",
        )
    )
