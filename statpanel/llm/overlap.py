"""Exact shingle set comparison: prune candidates and verify links within cells of bounded size."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from statpanel.llm.frames import count_slots
from statpanel.llm.linking import find_component_roots
from statpanel.llm.minhash import SimilarityConfig, shingle_sets
from statpanel.llm.words import (
    iter_text_chunks,
    list_array,
    make_text_udf,
    positions_within_groups,
    struct_array,
)
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet

# Maximum number of document-by-shingle matrix entries held in memory at once.
_CHUNK_ENTRIES = 1 << 22
# Number of hash slots used to estimate shingle frequencies.
_FREQUENCY_SLOTS = 1 << 20


def confirm_links(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link the texts in each ``cell`` by the exact Jaccard similarity of their shingle sets.

    Maps each linked ``doc_id`` to its ``partner``, the smallest id in its connected component within the cell. The
    output therefore has fewer rows than the cell, regardless of how many pairs are similar.
    """
    numerator, denominator = similarity.ratio

    def find_cell_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        shingle_chunks = [
            shingle_sets(texts, similarity.shingle_words)
            for texts in iter_text_chunks(cell["text"])
        ]
        set_sizes = np.concatenate([np.diff(bounds) for _, bounds in shingle_chunks])
        shared_counts = _count_shared_shingles(
            np.concatenate([shingles for shingles, _ in shingle_chunks]), set_sizes
        )
        doc_ids = cell["doc_id"].to_numpy()
        is_similar = denominator * shared_counts >= numerator * (
            set_sizes[:, None] + set_sizes - shared_counts
        )
        root_ids = doc_ids[find_component_roots(len(doc_ids), *np.nonzero(is_similar))]
        return pa.table({"doc_id": doc_ids, "partner": root_ids}).filter(
            doc_ids != root_ids
        )

    return (
        cells.select("cell", "doc_id", "text")
        .groupBy("cell")
        .applyInArrow(find_cell_links, "doc_id long, partner long")
    )


def find_cross_component_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of texts that may be similar to a text in another ``component``, with no false negatives.

    Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). With shingles sorted by ascending frequency, two sets can only overlap from their first shared
    shingle onwards. Each position therefore has a ``reach``: the maximum size of a similar set whose first match is at
    that position. Texts that share a template but have enough unique words are pruned without being compared.

    The filter is lossless under any ordering, so approximate frequencies from a fixed-size hash table are sufficient.
    Only the prefix shingles of each text are shuffled.
    """
    numerator, denominator = similarity.ratio

    def to_slots(shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (_FREQUENCY_SLOTS - 1)

    counts = count_slots(
        texts,
        lambda chunk: to_slots(shingle_sets(chunk, similarity.shingle_words)[0]),
        _FREQUENCY_SLOTS,
    )
    frequencies = counts.astype(np.min_scalar_type(counts.max()))

    def extract_prefixes(chunk: list[bytes]) -> pa.ListArray:
        shingles, bounds = shingle_sets(chunk, similarity.shingle_words)
        set_sizes = np.diff(bounds)
        text_idx = np.repeat(np.arange(len(chunk)), set_sizes)
        shingles = shingles[np.lexsort((frequencies[to_slots(shingles)], text_idx))]
        set_size = set_sizes[text_idx]
        max_overlap = set_size - positions_within_groups(set_sizes)
        prefix_idx = np.flatnonzero(
            (denominator * max_overlap >= numerator * set_size)
            & (frequencies[to_slots(shingles)] > 1)
        )
        max_match_size = (
            max_overlap[prefix_idx] * (numerator + denominator) // numerator
            - set_size[prefix_idx]
        )
        entries = struct_array(
            shingle=shingles[prefix_idx].view(np.int64),
            size=set_size[prefix_idx],
            reach=max_match_size,
        )
        return list_array(np.searchsorted(prefix_idx, bounds), entries)

    prefix_udf = make_text_udf(
        extract_prefixes, "array<struct<shingle: long, size: long, reach: long>>"
    )
    prefixes = materialise_as_parquet(
        texts.select("doc_id", "component", inline(prefix_udf("text")))
    )
    cross_component_shingles = (
        prefixes.groupBy("shingle")
        .agg(
            (F.min("component") != F.max("component")).alias("mixed"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter("mixed")
    )
    within_size_bounds = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    return (
        lookup(prefixes, cross_component_shingles, ["shingle"])
        .filter(within_size_bounds)
        .select("doc_id")
        .distinct()
    )


def _count_shared_shingles(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over the shingles that occur more than once."""
    order = np.argsort(shingles)
    row_idx = np.repeat(np.arange(len(set_sizes)), set_sizes)[order]
    doc_freqs = np.unique(shingles[order], return_counts=True)[1]
    row_idx = row_idx[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    col_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    chunk_width = max(min(_CHUNK_ENTRIES // len(set_sizes), len(doc_freqs)), 1)
    shared_counts = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for start, end in pairwise(
        np.searchsorted(
            col_idx, np.arange(0, len(doc_freqs) + chunk_width, chunk_width)
        )
    ):
        matrix_chunk = np.zeros((len(set_sizes), chunk_width), np.float32)
        matrix_chunk[row_idx[start:end], col_idx[start:end] % chunk_width] = 1
        shared_counts += (matrix_chunk @ matrix_chunk.T).astype(np.int64)
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts
