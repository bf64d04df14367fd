"""Exact top-1 text similarity join on the Jaccard index of trigram sets, without comparing all pairs.

With trigrams sorted by ascending frequency, two texts with a similarity of at least ``t`` share a trigram within
the first ``1 - t`` of both lists, and the positions of the first shared trigram bound their similarity (prefix
and positional filtering; Xiao et al., "Top-k Set Similarity Joins", ICDE 2009).

An inverted index holds one *posting list* of candidates per trigram, set size and position (``_SHELF``), so one upper
bound applies to a whole list. Each query text is first scored against a sample candidate from its best-bounded lists.
It then scans only the lists that could beat its current best match, high bounds first. One sample can therefore prune
the lists for trigrams common to a large cluster of near-duplicates. A 128-bit parity signature filters out most
remaining pairs before they are shuffled (Sandes et al., "Bitmap Filter", Information Systems 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statpanel.functions.text import jaccard, trigrams
from statpanel.plans.concurrency import get_shuffle_partitions
from statpanel.plans.joins import lookup, union_all
from statpanel.plans.staging import Staged, checkpoint, checkpoint_with_stats

# Posting lists with an upper bound below this are scanned only for texts with no match at least this similar.
_CLOSE_MATCH = 0.9
# Tolerance that prevents floating-point error from shortening a prefix.
_SLACK = 1e-9

_SHELF = ("gram", "other_size", "other_place")
_BEST_SO_FAR = ("similarity", "match_id")
_SIGNATURE_WORDS = 2


def find_best_matches(
    texts: DataFrame,
    candidates: DataFrame,
    threshold: float,
    *,
    others_only: bool = False,
) -> DataFrame:
    """Return ``text``, its best ``match`` and their ``similarity`` for each text with a match reaching ``threshold``.

    Both inputs need a ``text`` column. An identical candidate is preferred unless ``others_only`` excludes it. Other
    ties are broken by code point order, so a match never depends on unrelated texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    corpus = checkpoint_with_stats(
        _with_trigrams_by_frequency(_distinct_texts(texts, candidates))
    )
    index = _Index(corpus, threshold)
    is_self_match = col("offers") & lit(not others_only)
    queries = corpus.frame.filter("asks").select(
        "id",
        "text",
        "grams",
        "signature",
        when(is_self_match, col("text")).alias("match"),
        when(is_self_match, col("id")).alias("match_id"),
        when(is_self_match, 1.0).otherwise(0.0).alias("similarity"),
    )
    similarity = col("similarity")
    cutoff = max(_CLOSE_MATCH, threshold)
    first_pass = index.search(
        index.sample(checkpoint_with_stats(queries.filter(similarity < 1)), cutoff),
        cutoff,
    ).frame
    second_pass = index.search(
        index.sample(
            checkpoint_with_stats(first_pass.filter(similarity < cutoff)), threshold
        ),
        threshold,
    ).frame
    results = [
        queries.filter(similarity == 1),
        first_pass.filter(similarity >= cutoff),
        second_pass,
    ]
    return (
        union_all(results)
        .filter(similarity >= threshold)
        .select("text", "match", "similarity")
    )


class _Index:
    """Inverted index of candidate prefixes. Its methods take query texts and improve their current best matches."""

    def __init__(self, corpus: Staged, threshold: float) -> None:
        self._known = corpus
        prefixes = _extract_trigram_prefixes(
            corpus.frame.filter("offers"), lit(threshold)
        )
        candidate_aliases = {
            name: f"other_{name}" for name in ("id", "signature", "size", "place")
        }
        self._shelved = prefixes.withColumnsRenamed(candidate_aliases)
        # The smallest ID in a posting list wins ties. The largest is a fallback when the smallest is the query itself.
        min_max_ids = F.min("other_id").alias("other_id"), F.max("other_id").alias(
            "last_id"
        )
        self._shelves = checkpoint_with_stats(
            self._shelved.groupBy(*_SHELF).agg(*min_max_ids)
        )

    def sample(self, queries: Staged, level: float) -> Staged:
        """Score one candidate per query prefix trigram, taken from the posting list with the highest upper bound."""
        sample_id = coalesce(nullif("other_id", "id"), nullif("last_id", "id"))
        priority = when(sample_id.isNotNull(), struct("bound", -sample_id))
        pairs = (
            self._promising(queries, level)
            .groupBy("id", "gram")
            .agg(max_by(sample_id, priority).alias("other_id"))
        )
        return self._compare(queries, pairs)

    def search(self, queries: Staged, level: float) -> Staged:
        """Search all candidates that could reach similarity ``level``, so any match at or above it is optimal."""
        probes = self._promising(queries, level).select(
            "id", "signature", "size", *_BEST_SO_FAR, *_SHELF
        )
        query_sig = col("signature")
        candidate_sig = col("other_signature")
        hamming_distance = sum(
            bit_count(query_sig[i].bitwiseXOR(candidate_sig[i]))
            for i in range(_SIGNATURE_WORDS)
        )
        max_overlap = floor((col("size") + col("other_size") - hamming_distance) / 2)
        return self._compare(
            queries,
            _prune_candidate_pairs(
                lookup(self._shelved, probes, _SHELF), max_overlap, level
            ),
        )

    def _promising(self, queries: Staged, level: float) -> DataFrame:
        probes = _extract_trigram_prefixes(
            queries.frame, greatest("similarity", lit(level)), *_BEST_SO_FAR
        )
        max_overlap = least(
            col("size") - col("place"), col("other_size") - col("other_place")
        )
        return _prune_candidate_pairs(
            lookup(probes, self._shelves, ["gram"]), max_overlap, level
        )

    def _compare(self, queries: Staged, pairs: DataFrame) -> Staged:
        distinct_pairs = checkpoint(
            pairs.select("id", "other_id")
            .filter(col("id") != col("other_id"))
            .distinct()
        )
        candidates = self._known.select(
            col("id").alias("other_id"),
            col("text").alias("match"),
            col("grams").alias("other_grams"),
        )
        best = (
            lookup(
                lookup(distinct_pairs, candidates, ["other_id"]),
                queries.select("id", "grams"),
                ["id"],
            )
            .withColumn("similarity", jaccard(col("grams"), col("other_grams")))
            .select("id", "match", "similarity", col("other_id").alias("match_id"))
            .unionByName(queries.frame.select("id", "match", *_BEST_SO_FAR))
            .groupBy("id")
            .agg(
                min_by(
                    struct("match", *_BEST_SO_FAR),
                    struct(-col("similarity"), "match_id"),
                ).alias("best")
            )
        )
        return checkpoint_with_stats(
            queries.frame.drop("match", *_BEST_SO_FAR).join(
                best.select("id", "best.*"), "id"
            )
        )


def _distinct_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate texts, assign each an ``id`` in sort order, and flag queries (``asks``) and candidates (``offers``)."""
    combined = union_all(
        frame.select("text", lit(is_query).alias("asks"))
        for frame, is_query in ((texts, True), (candidates, False))
    )
    deduplicated = combined.groupBy("text").agg(
        F.max("asks").alias("asks"), (~F.min("asks")).alias("offers")
    )
    return checkpoint(
        deduplicated.orderBy("text").withColumn("id", monotonically_increasing_id())
    )


def _with_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Add ``grams``, the trigram hashes sorted by ascending candidate frequency, and drop texts without trigrams.

    Each trigram flips one ``signature`` bit, so Hamming distance is a lower bound on the number of differing trigrams.
    """
    # Each short text explodes into many trigrams, so the partition count must not be derived from input bytes.
    repartitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")
    grams = repartitioned.select(
        "id", "offers", explode(trigrams("text")).alias("gram")
    )
    hashed = grams.withColumn("gram", xxhash64("gram"))
    frequencies = hashed.groupBy("gram").agg(count_if("offers").alias("frequency"))
    sorted_grams = sort_array(collect_list(struct("frequency", "gram")))["gram"]
    word_index = pmod(shiftright("gram", 6), lit(_SIGNATURE_WORDS))
    mask = expr("shiftleft(1L, pmod(gram, 64))")
    signature = array(
        *(
            bit_xor(when(word_index == i, mask).otherwise(0))
            for i in range(_SIGNATURE_WORDS)
        )
    )
    per_text = lookup(hashed, frequencies, ["gram"]).groupBy("id")
    return texts.join(
        per_text.agg(sorted_grams.alias("grams"), signature.alias("signature")), "id"
    )


def _extract_trigram_prefixes(
    texts: DataFrame, similarity: Column, *extra_cols: Column | str
) -> DataFrame:
    """Explode each text's prefix trigrams with their positions. Any match reaching ``similarity`` must share one."""
    size = F.size("grams")
    prefix_length = size - ceil(similarity * size - _SLACK).cast("int") + 1
    prefix = posexplode(F.slice("grams", 1, prefix_length)).alias("place", "gram")
    return texts.select("id", "signature", size.alias("size"), *extra_cols, prefix)


def _prune_candidate_pairs(
    pairs: DataFrame, max_overlap: Column, level: float
) -> DataFrame:
    """Keep pairs whose similarity upper ``bound`` reaches ``level`` and could beat the current best match."""
    bound = col("bound")
    best_similarity = col("similarity")
    wins_tie = (bound == best_similarity) & (col("other_id") < col("match_id"))
    bounded = pairs.withColumn(
        "bound", max_overlap / (col("size") + col("other_size") - max_overlap)
    )
    return bounded.filter((bound >= level) & ((bound > best_similarity) | wins_tie))
