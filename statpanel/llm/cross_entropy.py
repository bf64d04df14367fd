"""Score documents by cross-entropy difference (Moore and Lewis, "Intelligent Selection of Language Model Training
Data", 2010): the per-token loss under a model of the target documents minus that under a model of the whole corpus.

The n-gram counts are exact, cover the whole corpus and are never collected or broadcast. Documents are hash-partitioned
into blocks. Each block pre-aggregates its n-gram counts and sends them to the owning shards, which sum them and return
the global totals. An n-gram that occurs in every document therefore costs only one entry per block.

Words and n-grams are identified by 64-bit hashes, so no vocabulary table is needed. An earlier exchange of the same
kind computes word counts and sends each block the list of its out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from statpanel.llm.frames import hash_bucket
from statpanel.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    iter_text_chunks,
    list_array,
    make_text_udf,
    mix64,
    split_words,
)
from statpanel.plans.joins import union_all
from statpanel.plans.staging import materialise_as_parquet

# Special token IDs; all other tokens are word hashes. 0 is reserved for the empty n-gram.
_BOUNDARY, _UNKNOWN = 1, 2
_NO_BLOCK = -1

_WORD_PACKET_SCHEMA = "shard long, packet binary"
_RARE_WORDS_SCHEMA = "block long, rare array<long>, known_words long"
_PACKET_SCHEMA = "shard long, block long, packet binary"
_SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double"


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background models, which differ only in their counts.

    The vocabulary contains every word that occurs at least ``min_count`` times in the corpus; all others map to the
    unknown token. Each order is smoothed towards the next lower one with a Dirichlet prior of strength ``smoothing``.
    ``block_tokens`` controls memory use per task and has no effect on the scores.
    """

    order: int = 2
    min_count: int = 2
    smoothing: float = 500.0
    block_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 1:
            raise ValueError("The order must be at least 1")


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Score each row against the target (in-domain) documents, listed by ``doc_id`` in ``target_ids``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus an end token), ``target_entropy`` and
    ``background_entropy`` in bits per token, and their difference ``score``. Lower scores are closer to the target.
    Scoring is leave-one-out: a row's own counts are excluded from both models, so it gains nothing from being in the
    training data. Background counts are scaled to the target size, so that both models are smoothed equally.

    Null or empty text is scored on its end token alone. Duplicate rows are counted and scored separately, and rows with
    a null ID are never in the target. If the target is empty, all scores are 0. Empty input gives an empty result.
    """
    lengths = make_text_udf(
        lambda texts: pa.array(split_words(texts).counts + 1), "long"
    )("text")
    n_tokens = docs.select(lengths.alias("length")).agg(F.sum("length")).first()[0] or 1
    n_blocks = math.ceil(n_tokens / config.block_tokens)
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        hash_bucket(n_blocks, coalesce(doc_id, xxhash64("text"))).alias("block"),
        doc_id,
        "text",
    )
    rare_words_df, vocab_size = _find_rare_words(
        texts, config.min_count, shards=n_blocks
    )
    exchange = _NgramCountExchange(
        config, vocab_size, shards=n_blocks * max(config.order - 1, 1)
    )

    # Union in the target IDs and rare words as rows with null tokens to avoid joining them to the documents.
    target_df = (
        target_ids.select(doc_id)
        .dropna()
        .distinct()
        .select(hash_bucket(n_blocks, "doc_id").alias("block"), "doc_id")
    )
    tokens = make_text_udf(_tokenise, "array<long>")("text")
    rows = union_all(
        [
            texts.select("block", "doc_id", tokens.alias("tokens")),
            target_df,
            rare_words_df,
        ]
    )

    requests = rows.groupBy("block").applyInArrow(
        lambda block: exchange.request(block), _PACKET_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _answer_count_requests, _PACKET_SCHEMA
    )
    cogrouped = rows.groupBy("block").cogroup(responses.groupBy("block"))
    scores_df = cogrouped.applyInArrow(
        lambda block, totals: exchange.score(block, totals), _SCORES_SCHEMA
    )
    return scores_df.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )


def _find_rare_words(
    texts: DataFrame, min_count: int, shards: int
) -> tuple[DataFrame, int]:
    """Return the ``rare`` word lists for each ``block`` and the vocabulary size, which excludes rare words."""

    def aggregate_word_counts(requests: pa.Table) -> pa.Table:
        (words, counts, block_ids), _ = _unpack(requests["packet"], columns=3)
        _, word_indices = np.unique(words, return_inverse=True)
        in_vocab = np.bincount(word_indices, counts) >= min_count
        rare_indices = np.flatnonzero(~in_vocab[word_indices])
        rare_indices = rare_indices[np.argsort(block_ids[rare_indices])]
        dest_blocks, starts = np.unique(block_ids[rare_indices], return_index=True)
        # The first row uses the _NO_BLOCK sentinel and holds this shard's vocabulary size.
        rare_lists = list_array([0, *starts, len(rare_indices)], words[rare_indices])
        vocab_sizes = np.append(in_vocab.sum(), np.zeros_like(dest_blocks))
        return pa.table(
            [np.append(_NO_BLOCK, dest_blocks), rare_lists, vocab_sizes],
            ["block", "rare", "known_words"],
        )

    counts_df = texts.select("block", "text").mapInArrow(
        partial(_count_words, min_count, shards), _WORD_PACKET_SCHEMA
    )
    agg_df = materialise_as_parquet(
        counts_df.groupBy("shard").applyInArrow(
            aggregate_word_counts, _RARE_WORDS_SCHEMA
        )
    )
    vocab_size = agg_df.agg(F.sum("known_words")).first()[0] or 0
    return agg_df.filter(col("block") != _NO_BLOCK).select("block", "rare"), vocab_size


class _TokenBlock:
    """A block of documents as a flat token array, with rare words replaced by the unknown token."""

    def __init__(self, rows: pa.Table) -> None:
        is_document = rows["tokens"].is_valid()
        documents = rows.filter(is_document)
        self.ids = documents["doc_id"]
        target_ids = rows["doc_id"].filter(pc.invert(is_document)).drop_null()
        self.in_target = pc.is_in(self.ids, target_ids.combine_chunks()).to_numpy()
        self.lengths = (
            pc.list_value_length(documents["tokens"]).to_numpy().astype(np.int64)
        )
        tokens = pc.list_flatten(documents["tokens"])
        is_rare = pc.is_in(tokens, pc.list_flatten(rows["rare"]).combine_chunks())
        self.tokens = pc.if_else(is_rare, _UNKNOWN, tokens).to_numpy().view(np.uint64)

    def ngrams(self, config: NgramConfig) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for each n from 0 to the model order.

        Documents are left-padded with boundary tokens as needed.
        """
        hashes = np.zeros(len(self.tokens), np.uint64)
        padding_hash = np.zeros(1, np.uint64)
        yield hashes.view(np.int64)
        for _ in range(config.order):
            hashes = np.roll(hashes, 1)
            hashes[self.starts] = padding_hash
            hashes = mix64(hashes * ROLLING_HASH_MULTIPLIER + self.tokens)
            padding_hash = mix64(
                padding_hash * ROLLING_HASH_MULTIPLIER + np.uint64(_BOUNDARY)
            )
            yield hashes.view(np.int64)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram, given the block-local n-gram indices."""
        doc_ngram_keys = (
            np.repeat(np.arange(len(self.lengths)), self.lengths) * len(ngram_indices)
            + ngram_indices
        )
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.float32)[inverse]


@dataclass(frozen=True)
class _NgramCountExchange:
    """Builds a block's count requests and scores the responses. Both steps order n-grams by shard, then by hash."""

    models: NgramConfig
    known_words: int
    shards: int

    def request(self, rows: pa.Table) -> pa.Table:
        """Build one request row for each shard that owns any of the block's n-grams."""
        block = _TokenBlock(rows)
        in_target = np.repeat(block.in_target, block.lengths)
        counts_by_order = []
        for hashes in block.ngrams(self.models):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            target_hashes, target_counts = np.unique(
                hashes[in_target], return_counts=True
            )
            aligned_target_counts = np.zeros(len(unique_hashes), np.int32)
            aligned_target_counts[np.searchsorted(unique_hashes, target_hashes)] = (
                target_counts
            )
            counts_by_order.append(
                (unique_hashes, aligned_target_counts, counts.astype(np.int32))
            )
        packets = _build_packets(
            self.shards, *map(np.concatenate, zip(*counts_by_order))
        )
        block_ids = np.full(len(packets), rows["block"][0].as_py())
        return pa.table(
            {"shard": packets["shard"], "block": block_ids, "packet": packets["packet"]}
        )

    def score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's target and background cross-entropy from the global n-gram counts."""
        block = _TokenBlock(rows)
        ngrams = np.empty(0, np.int64)
        ngram_indices = []
        doc_counts = []
        for hashes in block.ngrams(self.models):
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            ngram_indices.append(inverse.astype(np.int32) + len(ngrams))
            doc_counts.append(block.own_counts(inverse))
            ngrams = np.concatenate([ngrams, unique_hashes])

        totals = np.empty((2, len(ngrams)), np.float32)
        totals[:, _argsort_by_shard(ngrams, self.shards)] = _unpack(
            responses.sort_by("shard")["packet"], columns=2
        )[0]
        in_target = np.repeat(block.in_target, block.lengths)
        target_counts = [
            totals[0, idx] - held_out * in_target
            for idx, held_out in zip(ngram_indices, doc_counts)
        ]
        background_counts = [
            totals[1, idx] - held_out
            for idx, held_out in zip(ngram_indices, doc_counts)
        ]
        scale = target_counts[0] / np.maximum(background_counts[0], 1)
        for counts in background_counts:
            counts *= scale
        entropies = [
            self._entropy(block, counts)
            for counts in (target_counts, background_counts)
        ]
        column_names = [
            "doc_id",
            "in_target",
            "n_tokens",
            "target_entropy",
            "background_entropy",
        ]
        return pa.table(
            [block.ids, block.in_target, block.lengths, *entropies], column_names
        )

    def _entropy(self, block: _TokenBlock, counts: list[np.ndarray]) -> np.ndarray:
        """Return each document's mean log loss. ``counts[n]`` holds the count of the n-gram ending at each token."""
        starts = block.starts
        prior = self.models.smoothing
        n_docs = counts[1][starts + block.lengths - 1]
        probability = (counts[1].astype(float) + 1) / (
            counts[0] + self.known_words + len((_BOUNDARY, _UNKNOWN))
        )
        for lower_order_counts, ngram_counts in zip(counts[1:], counts[2:]):
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[starts] = n_docs
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )
        return -np.add.reduceat(np.log2(probability), starts) / block.lengths


def _get_shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(shards)).view(np.int64)


def _argsort_by_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return np.argsort(
        _get_shard_ids(hashes, shards).astype(np.min_scalar_type(shards)), kind="stable"
    )


def _build_packets(
    shards: int, hashes: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Partition the hashes and their values by ``shard``, and build one ``packet`` per non-empty shard."""
    entries = np.stack([hashes, *values])[:, _argsort_by_shard(hashes, shards)]
    shard_ids, starts = np.unique(_get_shard_ids(entries[0], shards), return_index=True)
    return pa.record_batch(
        [shard_ids, _pack(entries, np.append(starts, len(hashes)))], ["shard", "packet"]
    )


def _pack(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each slice between consecutive offsets as a packet: an entry count followed by compressed bytes.

    Byte shuffling groups bytes of equal significance, so that a small count compresses to less than one byte.
    """
    byte_planes = (
        np.ascontiguousarray(entries, "<i8")
        .view(np.uint8)
        .reshape(*entries.shape, 8)
        .transpose(0, 2, 1)
    )
    codec = pa.Codec("zstd")
    packets = (
        (end - start).to_bytes(4)
        + codec.compress(byte_planes[:, :, start:end].copy().data, asbytes=True)
        for start, end in pairwise(offsets.tolist())
    )
    return pa.array(packets, pa.binary())


def _unpack(packets: pa.ChunkedArray, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packets into entries and offsets. The inverse of ``_pack``."""
    packets, codec = packets.to_pylist(), pa.Codec("zstd")
    offsets = np.cumsum([0, *(int.from_bytes(packet[:4]) for packet in packets)])
    entries = np.empty((columns, offsets[-1]), "<i8")
    byte_planes = entries.view(np.uint8).reshape(*entries.shape, 8).transpose(0, 2, 1)
    for packet, (start, end) in zip(packets, pairwise(offsets.tolist())):
        decompressed = codec.decompress(
            packet[4:], columns * 8 * (end - start), asbytes=True
        )
        byte_planes[:, :, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            columns, 8, -1
        )
    return entries, offsets


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts and return the totals for each request, preserving its n-gram order."""
    (ngrams, *counts), offsets = _unpack(requests["packet"], columns=3)
    _, inverse = np.unique(ngrams, return_inverse=True)
    totals = np.stack(
        [
            np.bincount(inverse, partial_counts).astype(np.int64)[inverse]
            for partial_counts in counts
        ]
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "packet": _pack(totals, offsets),
        }
    )


def _count_words(
    min_count: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets of word hashes, counts and block IDs. Words rare in a batch keep each occurrence's block ID."""
    for batch in batches:
        chunks = [
            (words.hashes.view(np.int64), words.counts)
            for words in map(split_words, iter_text_chunks(batch["text"]))
        ]
        hashes, lengths = map(np.concatenate, zip(*chunks))
        sort_order = np.argsort(hashes)
        words, counts = np.unique(hashes, return_counts=True)
        is_frequent = counts >= min_count
        rare_indices = sort_order[np.repeat(~is_frequent, counts)]
        block_ids = batch["block"].to_numpy()[
            np.searchsorted(np.cumsum(lengths), rare_indices, side="right")
        ]
        yield _build_packets(
            shards,
            np.append(words[is_frequent], hashes[rare_indices]),
            np.append(counts[is_frequent], np.ones_like(rare_indices)),
            np.append(np.full(is_frequent.sum(), _NO_BLOCK), block_ids),
        )


def _tokenise(texts: list[bytes]) -> pa.ListArray:
    """Tokenise each text into word hashes followed by a boundary token."""
    words = split_words(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _BOUNDARY)
    return list_array(words.bounds + np.arange(len(texts) + 1), tokens)
