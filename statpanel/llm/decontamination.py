"""Detect documents that quote or paraphrase a benchmark item, using latent semantic retrieval.

Texts are split into overlapping passages and weighted by corpus-wide TF-IDF. A randomised SVD defines a latent space
in which every document passage is compared with every benchmark passage by cosine similarity. The text around each
hit is then verified by longest common subsequence (LCS) and answer matching. The search requires no shuffle.

A benchmark has ``item_id`` and ``text`` columns and an optional ``answer`` column. An item without an answer is treated
as a completion task, with its last three terms as the answer. Items over 512 terms are matched section by section.
Sections overlap, so an excerpt that spans a boundary is fully contained in one. Case and punctuation are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from statpanel.llm.alignment import LeakCriteria, Item
from statpanel.llm.frames import join_on_computed_keys, hash_bucket
from statpanel.llm.latent_space import (
    PASSAGE_TERMS,
    BackgroundMatrix,
    Passages,
    TargetVectors,
    randomised_svd,
    term_weights,
)
from statpanel.llm.words import TokenisedTexts, make_text_udf, split_terms
from statpanel.plans.joins import union_all
from statpanel.plans.staging import materialise_as_parquet

_CLOSING_TERMS = 3
_SECTION_TERMS = 512

_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
    }
)
_LEAKS = "array<struct<item_id: long, lcs_share: double, answer_found: boolean, cosine: double>>"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    A ``rank``-dimensional latent space is fitted on the benchmark and all corpus passages, weighting the two equally.
    This takes one corpus scan, plus one for each block and power iteration. A passage is a candidate if its cosine
    similarity is at least ``min_cosine`` times the expected similarity of a verbatim quotation.

    The benchmark is indexed in blocks of about ``block_bytes`` of text. Each block has its own latent space, so a large
    benchmark adds runtime without reducing recall. Each corpus scan searches ``blocks_per_scan`` blocks, which limits
    the data sent to the executors (about 9 MB per block with the defaults) and has no effect on the result.
    """

    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.35
    block_bytes: int = 1 << 17
    blocks_per_scan: int = 8
    seed: int = 0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and the number of matched items (``n_items``).

    ``item_id``, ``lcs_share``, ``answer_found`` and ``cosine`` describe the leak with the highest ``lcs_share``, with
    ties broken by highest item ID, and are null for clean documents. Null and empty texts are clean, as are all
    documents if the benchmark is empty. Rows with the same ID, including null, are reported as one document. Items
    with the same ID are counted once. Empty input gives an empty result.
    """
    leak = col("leak")
    leaks_df = _search_leaks(docs, [col("doc_id")], benchmark, config, evidence)
    combined_df = union_all([docs.select("doc_id"), leaks_df])
    sort_fields = ("lcs_share", "item_id", "answer_found", "cosine")
    top_leak = F.max(
        when(
            leak.isNotNull(), struct(*(leak[name].alias(name) for name in sort_fields))
        )
    )
    matched_items = collect_set(when(leak.isNotNull(), struct(leak["item_id"])))
    return combined_df.groupBy("doc_id").agg(
        top_leak.isNotNull().alias("contaminated"),
        size(matched_items).alias("n_items"),
        *(top_leak[field.name].alias(field.name) for field in _LEAK),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
    evidence: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop rows that leak a benchmark item, keeping all columns. IDs are ignored, so they may be null or duplicated."""
    join_keys = {"text_hash": xxhash64("text"), "text_bytes": octet_length("text")}
    leaks_df = _search_leaks(
        docs,
        [key.alias(name) for name, key in join_keys.items()],
        benchmark,
        config,
        evidence,
    )
    return join_on_computed_keys(
        docs, leaks_df.select(*join_keys).distinct(), join_keys, "anti"
    )


def _search_leaks(
    docs: DataFrame,
    keys: Sequence[Column],
    benchmark: DataFrame,
    config: RetrievalConfig,
    evidence: LeakCriteria,
) -> DataFrame:
    """Return each confirmed ``leak`` with its row's ``keys``. Each scan is materialised before the next is prepared."""

    def explode_leaks(leaks: Column) -> DataFrame:
        return docs.select(*keys, explode(leaks).alias("leak"))

    scan_results = [
        materialise_as_parquet(
            explode_leaks(
                make_text_udf(partial(_find_text_leaks, indexes=indexes), _LEAKS)(
                    "text"
                )
            )
        )
        for indexes in _iter_index_batches(docs, benchmark, config, evidence)
    ]
    return union_all(scan_results or [explode_leaks(array().cast(_LEAKS))])


def _iter_index_batches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: RetrievalConfig,
    evidence: LeakCriteria,
) -> Iterator[list["_Index"]]:
    """Yield benchmark block indexes in batches of at most ``blocks_per_scan``, skipping blocks with no terms."""
    items = materialise_as_parquet(
        _split_benchmark_items(
            benchmark, overlap=max(evidence.excerpt_terms - 1, 0)
        ).distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")))
    ).first()[0]
    if not total_bytes:
        return
    weights, n_passages = term_weights(docs.select("text").union(items.select("text")))
    corpus = BackgroundMatrix(docs, weights, n_passages)
    block_ids = range(math.ceil(total_bytes / config.block_bytes))
    block_col = hash_bucket(len(block_ids), "item_id", "text")
    for batch_start in block_ids[:: config.blocks_per_scan]:
        indexes = (
            _Index(
                items.filter(block_col == block_id), corpus, weights, config, evidence
            )
            for block_id in block_ids[
                batch_start : batch_start + config.blocks_per_scan
            ]
        )
        if non_empty_indexes := [index for index in indexes if index.passages]:
            yield non_empty_indexes


def _find_text_leaks(texts: list[bytes], indexes: list["_Index"]) -> pa.ListArray:
    """Return the confirmed leaks for each text. Texts are tokenised once and reused across indexes."""
    terms = split_terms(texts)
    passages = Passages.of(terms)
    leaks_by_text = [[] for _ in texts]
    for index in indexes:
        for text_idx, leak in index.leaks(terms, passages):
            leaks_by_text[text_idx].append(leak)
    return pa.array(leaks_by_text, pa.list_(_LEAK))


def _split_benchmark_items(benchmark: DataFrame, overlap: int) -> DataFrame:
    """Drop items with null or empty text, and split long items into sections that overlap by ``overlap`` terms."""
    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    sections = make_text_udf(
        partial(_split_into_sections, overlap=overlap), "array<string>"
    )(regexp_replace("text", r"\s+", " "))
    items = benchmark.filter(length("text") > 0)
    return items.select(
        col("item_id").cast("long"),
        explode(sections).alias("text"),
        answer.alias("answer"),
    )


def _split_into_sections(texts: list[bytes], overlap: int) -> pa.ListArray:
    """Split each text into sections. Length is measured in terms, because a word may contain several terms or none."""
    terms = split_terms(texts)
    sections = [[text] for text in texts]
    for text_idx in np.flatnonzero(terms.counts > max(_SECTION_TERMS, overlap)):
        start, end = terms.bounds[text_idx : text_idx + 2]
        step = math.ceil((end - start) / math.ceil((end - start) / _SECTION_TERMS))
        sections[text_idx] = [
            terms.data[
                terms.starts[offset] : terms.ends[min(offset + step + overlap, end) - 1]
            ].tobytes()
            for offset in range(start, end - overlap, step)
        ]
    return pa.array(
        [[text.decode(errors="replace") for text in parts] for parts in sections],
        pa.list_(pa.string()),
    )


class _Index:
    """A latent semantic index over one block of the benchmark."""

    def __init__(
        self,
        block: DataFrame,
        corpus: BackgroundMatrix,
        weights: np.ndarray,
        config: RetrievalConfig,
        evidence: LeakCriteria,
    ) -> None:
        rows = block.collect()
        terms = split_terms([row.text.encode() for row in rows])
        answers = split_terms([(row.answer or "").encode() for row in rows])
        self.ids = [row.item_id for row in rows]
        self.items = [
            Item(item_terms, answer_terms or item_terms[-_CLOSING_TERMS:], evidence)
            for item_terms, answer_terms in zip(
                _to_term_lists(terms), _to_term_lists(answers)
            )
        ]
        self.passages = Passages.of(terms)
        self.weights = weights
        if not self.passages:
            return

        passage_weight = lit(1 / len(self.passages)).alias("mass")
        weighted_df = block.select(lit(0).alias("part"), "text", passage_weight)
        self.basis, _ = randomised_svd(
            weighted_df,
            weights,
            config.rank,
            config.power_iterations,
            config.seed,
            corpus,
        )
        embeddings = np.vstack(
            [batch for _, batch in self.passages.project(weights, self.basis)]
        )
        norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-12)
        # Scale the thresholds: projection loss and the text around a short item both lower a quotation's similarity.
        fill_ratio = (
            np.minimum(
                terms.counts[self.passages.owner] - self.passages.start, PASSAGE_TERMS
            )
            / PASSAGE_TERMS
        )
        thresholds = (config.min_cosine * norms * np.sqrt(fill_ratio)).astype(
            np.float32
        )
        self.targets = TargetVectors(embeddings / norms[:, None], thresholds)

    def leaks(
        self, terms: TokenisedTexts, passages: Passages
    ) -> Iterator[tuple[int, tuple]]:
        """Yield a ``(text index, leak)`` pair for each confirmed leak."""
        for (text_idx, item_idx), hits in self._candidates(passages).items():
            item = self.items[item_idx]
            text_terms = terms.hashes[
                terms.bounds[text_idx] : terms.bounds[text_idx + 1]
            ]
            for start, end, cosine in _merge_hit_spans(
                sorted(hits), item.window + len(item.answer)
            ):
                if match := item.confirm(text_terms[start:end].tolist()):
                    yield text_idx, (self.ids[item_idx], *match, round(cosine, 4))

    def _candidates(
        self, passages: Passages
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Return the start offset and cosine similarity of each candidate passage, grouped by text and item index.

        Similarity is measured between the text passage and the low-rank reconstruction of the item passage.
        """
        hits = defaultdict(list)
        for batch_start, embeddings in passages.project(self.weights, self.basis):
            for row_idx, target_idx, cosine in self.targets.reached_by(embeddings):
                pair = (
                    passages.owner[batch_start + row_idx],
                    self.passages.owner[target_idx],
                )
                hits[pair].append((int(passages.start[batch_start + row_idx]), cosine))
        return hits


def _to_term_lists(terms: TokenisedTexts) -> list[list[int]]:
    return [
        text_terms.tolist()
        for text_terms in np.split(terms.hashes, terms.bounds[1:])[:-1]
    ]


def _merge_hit_spans(
    hits: list[tuple[int, float]], margin: int
) -> Iterator[tuple[int, int, float]]:
    """Pad each matched passage by ``margin`` terms and merge overlapping spans. ``hits`` must be sorted by offset."""
    start = end = max_cosine = None
    for offset, cosine in hits:
        if end is not None and offset - margin > end:
            yield start, end, max_cosine
            end = None
        if end is None:
            start = max(offset - margin, 0)
            max_cosine = cosine
        end = offset + PASSAGE_TERMS + margin
        max_cosine = max(max_cosine, cosine)
    yield start, end, max_cosine
