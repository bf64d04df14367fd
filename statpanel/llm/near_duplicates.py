"""Near-duplicate detection: generate candidates with tensored MinHash, then verify them on full shingle sets.

Every pair of documents in the same bucket is connected, compared, or proven dissimilar. Buckets are never capped,
candidate pairs are never materialised, and a task holds at most about two blocks of texts:

1. Documents with identical shingle sets are deduplicated, so only one representative is bucketed.
2. Each candidate is assigned an anchor (``home``), a small id reached through shared buckets, and is compared with
   the anchor's other candidates. Large anchor groups are hashed into overlapping cells, which connects a large
   cluster of near duplicates in linear work.
3. A hub's neighbourhood is unresolved if its members are neither all connected nor were all compared in one cell. A
   lossless filter prunes members that cannot have another link, and the rest are compared in pairs of blocks.

Only the last step can be quadratic, in the number of blocks of texts just below the similarity threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from statpanel.functions.columns import named
from statpanel.llm.frames import join_on_computed_keys, hash_bucket, hash_join
from statpanel.llm.linking import find_connected_components
from statpanel.llm.minhash import (
    SimilarityConfig,
    find_candidate_neighbourhoods,
    minhash_signature,
)
from statpanel.llm.overlap import confirm_links, find_cross_component_candidates
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet, checkpoint_with_stats


@dataclass(frozen=True)
class BlockSize:
    """Size of a comparison block, in documents or bytes of text. Affects memory use, not which links are found."""

    documents: int = 256
    text_bytes: int = 1 << 21

    def share(self, text: Column) -> Column:
        """Return the fraction of a block that the text occupies."""
        return least(
            greatest(octet_length(text) / self.text_bytes, lit(1 / self.documents)),
            lit(1.0),
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.
    Null texts and texts without words are never linked. Rows with the same id are treated as one document with the
    links of all their texts. Rows with a null id cannot be linked: they get a null component and are kept. Empty
    input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures = materialise_as_parquet(
        texts.select(
            "doc_id", minhash_signature("text", similarity).alias("signed")
        ).select("doc_id", "signed.*")
    )
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    components = _find_components(texts, valid_signatures, similarity, block)
    return _with_component(
        signatures.select("doc_id", "n_shingles"), components
    ).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep one row per group found by ``near_duplicate_groups``, preserving all columns.

    If multiple rows have the retained id, the first in value order is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, similarity, block).filter(
        col("doc_id").isNotNull()
    )
    duplicate_ids = materialise_as_parquet(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    join_key = {"doc_id": col("doc_id").cast("long")}
    unique_docs = join_on_computed_keys(
        docs, duplicate_ids.select("doc_id"), join_key, "anti", hash_join
    )
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    return (
        unique_docs
        if repeated_kept_ids.isEmpty()
        else unique_docs.union(
            _deduplicate_by_id(
                join_on_computed_keys(docs, repeated_kept_ids, join_key, "semi")
            )
        )
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by values as strings with nulls last. Pre-aggregates before the shuffle."""
    columns = [named(name) for name in docs.columns]
    sort_key = array(
        *(
            struct(column.isNull().alias("last"), column.cast("string").alias("value"))
            for column in columns
        )
    )
    return (
        docs.groupBy("doc_id")
        .agg(min_by(struct(*columns), sort_key).alias("row"))
        .select("row.*")
    )


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block: BlockSize,
) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` that is linked to another document."""
    representatives = materialise_as_parquet(
        signatures.groupBy("fingerprint", "half_keys").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicate_fingerprints = representatives.filter(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("partner")
    )
    exact_links = lookup(
        signatures.select("doc_id", "fingerprint"),
        duplicate_fingerprints,
        ["fingerprint"],
    ).drop("fingerprint")

    neighbours = find_candidate_neighbourhoods(representatives)
    candidates = hash_join(texts, _assign_anchors(neighbours), ["doc_id"]).distinct()
    candidates = materialise_as_parquet(
        candidates.withColumn("share", block.share(col("text")))
    )
    oversized_anchors = (
        candidates.groupBy("home")
        .agg(ceil(F.sum("share")).alias("cells"))
        .filter(col("cells") > 2)
    )
    with_cell_counts = lookup(candidates, oversized_anchors, ["home"], "left").fillna(
        {"cells": 1}
    )
    components = materialise_as_parquet(
        find_connected_components(
            confirm_links(_assign_anchor_cells(with_cell_counts), similarity).union(
                exact_links
            )
        )
    )

    members = materialise_as_parquet(
        _with_component(with_cell_counts.drop("text"), components)
    )
    unresolved_neighbours = materialise_as_parquet(
        _find_unresolved_neighbourhoods(neighbours, members)
    )
    if unresolved_neighbours.isEmpty():
        return components
    unresolved_docs = materialise_as_parquet(
        candidates.join(
            unresolved_neighbours.select("doc_id", "component").distinct(), "doc_id"
        )
    )
    members_to_compare = materialise_as_parquet(
        members.join(
            find_cross_component_candidates(unresolved_docs, similarity),
            "doc_id",
            "semi",
        )
    )
    cells = _build_block_pairs(
        unresolved_neighbours,
        _assign_blocks(members_to_compare),
        unresolved_docs.select("doc_id", "text"),
    )
    return find_connected_components(confirm_links(cells, similarity).union(components))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _assign_anchors(neighbours: DataFrame) -> DataFrame:
    """Assign each candidate an anchor (``home``) by taking two hops, each to the smallest id in a shared bucket."""
    min_hubs = checkpoint_with_stats(
        neighbours.groupBy("doc_id").agg(F.min("hub").alias("hub"))
    )
    hub_anchors = min_hubs.select(col("doc_id").alias("hub"), col("hub").alias("home"))
    return lookup(min_hubs.frame, hub_anchors, ["hub"]).select("doc_id", "home")


def _assign_anchor_cells(candidates: DataFrame) -> DataFrame:
    """Hash each candidate into up to two of its anchor's cells, so the overlapping cells form an expander-like graph."""
    buckets = [hash_bucket(col("cells"), "doc_id", lit(salt)) for salt in range(2)]
    cells = array_distinct(array(*(xxhash64("home", bucket) for bucket in buckets)))
    return candidates.withColumn("cell", explode(cells))


def _find_unresolved_neighbourhoods(
    neighbours: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members of neighbourhoods that may contain an undetected link between two components."""
    hub_members = materialise_as_parquet(
        neighbours.join(members.drop("share"), "doc_id")
    )
    spans_components = F.min("component") != F.max("component")
    spans_cells = (F.min("home") != F.max("home")) | (F.max("cells") > 1)
    unresolved_hubs = (
        hub_members.groupBy("hub")
        .agg((spans_components & spans_cells).alias("open"))
        .filter("open")
        .select("hub")
    )
    return lookup(
        hub_members.select("hub", "doc_id", "component"),
        unresolved_hubs,
        ["hub"],
        "semi",
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``side`` (its anchor's largest component, or the rest) and a ``block`` within that side."""
    component_sizes = members.groupBy("home", "component").agg(
        F.sum("share").alias("share")
    )
    anchor_stats = component_sizes.groupBy("home").agg(
        F.max(struct("share", "component")).alias("core"), F.sum("share").alias("all")
    )
    in_largest_component = col("component") == col("core.component")
    side_size = when(in_largest_component, col("core.share")).otherwise(
        col("all") - col("core.share")
    )
    n_blocks = greatest(ceil(side_size), lit(1))
    side = struct(
        "home", in_largest_component.alias("connected"), n_blocks.alias("blocks")
    )
    block = hash_bucket(n_blocks, "doc_id")
    return lookup(members, anchor_stats, ["home"]).select(
        "doc_id", side.alias("side"), block.alias("block")
    )


def _build_block_pairs(
    neighbours: DataFrame, blocks: DataFrame, texts: DataFrame
) -> DataFrame:
    """Replicate each text to one comparison cell per block of every side that it shares a hub with.

    An already connected side is not paired with itself, which avoids all comparisons within a large duplicate cluster.
    """
    hub_members = materialise_as_parquet(
        neighbours.select("hub", "doc_id").join(blocks, "doc_id")
    )
    hub_sides = hub_members.select("hub", col("side").alias("other")).distinct()
    needs_comparison = (col("side") != col("other")) | ~col("side.connected")
    comparisons = (
        lookup(hub_members, hub_sides, ["hub"])
        .filter(needs_comparison)
        .drop("hub")
        .distinct()
    )
    block_key = xxhash64("side", "block")
    other_block_key = xxhash64("other", "other_block")
    return (
        comparisons.join(texts, "doc_id")
        .withColumn("other_block", explode(sequence(lit(0), col("other.blocks") - 1)))
        .withColumn(
            "cell",
            xxhash64(
                least(block_key, other_block_key), greatest(block_key, other_block_key)
            ),
        )
    )
