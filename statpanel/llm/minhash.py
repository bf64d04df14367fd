"""Shingling and MinHash LSH with tensored banding for finding near-duplicate candidates.

Standard banding computes ``k * L`` minhashes for ``L`` tables with keys of length ``k``. Here each set gets ``m`` half
keys of ``k / 2`` minhashes, and every pair of half keys forms the key of one table. ``L = m (m - 1) / 2`` tables then
cost about ``k * sqrt(L / 2)`` minhashes (Andoni and Indyk, 2006; Christiani, "Fast Locality-Sensitive Hashing
Frameworks", 2019).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    explode,
    posexplode,
    size,
    xxhash64,
)

from statpanel.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    hash_ngrams,
    list_array,
    make_text_udf,
    mix64,
    split_words,
    struct_array,
)
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. ``miss_chance`` is the probability that a pair exactly at the threshold shares no table key.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes_per_half: int = 4
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the chance of a miss in (0, 1)"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def half_keys(self) -> int:
        """The minimum number of half keys that keeps the false negative rate at the threshold within ``miss_chance``.

        A pair is detected when at least two of its half keys match.
        """
        p_match = self.threshold**self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.miss_chance
        )


def shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the offsets that delimit the texts.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words yields one shingle of them all.
    """
    words = split_words([text.lower() for text in texts])
    remaining = words.remaining
    is_full = remaining >= np.repeat(
        np.minimum(words.counts, shingle_words), words.counts
    )
    shingles = mix64(hash_ngrams(words.hashes, remaining, shingle_words)[is_full])
    text_idx = words.owner[is_full]
    for start, end in pairwise(np.searchsorted(text_idx, np.arange(len(texts) + 1))):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return shingles[is_first], np.searchsorted(
        text_idx[is_first], np.arange(len(texts) + 1)
    )


def minhash_signature(text: Column | str, similarity: SimilarityConfig) -> Column:
    """Return a struct with the size of the text's shingle set, a 128-bit fingerprint of the set, and its half keys."""
    schema = "n_shingles long, fingerprint binary, half_keys array<long>"
    return make_text_udf(partial(_compute_signatures, similarity=similarity), schema)(
        text
    )


def find_candidate_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return the distinct (``hub``, ``doc_id``) pairs of all LSH buckets that contain multiple documents.

    ``hub`` is the smallest id in a bucket, so documents that share a bucket also share a hub. Near duplicates may
    collide in a hundred buckets, but these collapse to only a few hubs.

    A table key can only match if both of its half keys do. Half keys are therefore matched first, so the many
    documents with no similar document are never exploded into table keys.
    """
    shared_halves = _filter_shared_buckets(
        signatures.select("doc_id", explode("half_keys").alias("key"))
    )
    halves_by_doc = shared_halves.groupBy("doc_id").agg(
        array_sort(collect_set("key")).alias("halves")
    )
    table_keys = (
        materialise_as_parquet(halves_by_doc.filter(size("halves") > 1))
        .select("*", posexplode("halves").alias("place", "first"))
        .select(
            "doc_id",
            "first",
            explode(F.slice("halves", col("place") + 2, size("halves"))).alias(
                "second"
            ),
        )
        .select("doc_id", xxhash64("first", "second").alias("key"))
    )
    return materialise_as_parquet(
        _filter_shared_buckets(table_keys).select("hub", "doc_id").distinct()
    )


def _filter_shared_buckets(doc_keys: DataFrame) -> DataFrame:
    id_ranges = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return lookup(
        doc_keys, id_ranges.filter(col("hub") != col("last")).drop("last"), ["key"]
    )


def _compute_signatures(
    texts: list[bytes], similarity: SimilarityConfig
) -> pa.StructArray:
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_idx]

    fingerprints = np.zeros((len(texts), 2), np.uint64)
    fingerprints[nonempty_idx, 0] = np.add.reduceat(shingles, starts)
    fingerprints[nonempty_idx, 1] = np.add.reduceat(mix64(shingles), starts)

    # The shingle hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    shape = (similarity.half_keys, similarity.hashes_per_half)
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        | 1
    )
    shingles32 = shingles.astype(np.uint32)
    permuted = np.empty_like(shingles32)
    half_keys = np.zeros((len(texts), len(multipliers)), np.uint64)
    for half_idx, half_multipliers in enumerate(multipliers):
        key = mix64(np.full(len(nonempty_idx), half_idx + 1))
        for multiplier in half_multipliers:
            key = key * ROLLING_HASH_MULTIPLIER + np.minimum.reduceat(
                np.multiply(shingles32, multiplier, out=permuted), starts
            )
        half_keys[nonempty_idx, half_idx] = key

    return struct_array(
        n_shingles=np.diff(offsets),
        fingerprint=pa.array([pair.tobytes() for pair in fingerprints], pa.binary()),
        half_keys=list_array(
            np.arange(len(texts) + 1) * len(multipliers),
            half_keys.ravel().view(np.int64),
        ),
    )
