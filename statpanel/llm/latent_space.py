"""TF-IDF vectors for overlapping passages, and a latent space fitted to them by distributed randomised SVD."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from statpanel.llm.frames import count_slots, sum_over_parts, sum_over_partitions
from statpanel.llm.words import (
    TokenisedTexts,
    iter_text_chunks,
    positions_within_groups,
    split_terms,
)

# Passages are sliding windows of two halves, each of this many terms, with a stride of one half.
HALF_TERMS = 16
PASSAGE_TERMS = 2 * HALF_TERMS

# Terms are hashed into slots for frequency counting. Slots map to matrix columns by signed feature hashing.
_SLOTS = 1 << 18
_COLUMNS = 1 << 14
# Zero-weight slot that pads the unused positions of a short passage.
_PADDING = _SLOTS

_SLAB_PASSAGES = 1024
_SLAB_HALVES = 256
_SLAB_COLUMNS = 128
# Matrix rows are gathered for this many terms at a time, so they are still in the CPU cache when summed.
_SLAB_TERMS = 1024
# Number of text chunks accumulated in float32, which is faster, before being flushed to the float64 total.
_CHUNKS_PER_SUBTOTAL = 32
_OVERSAMPLING = 8
# Each task's product takes megabytes regardless of its input size, so small partitions are coalesced.
_TASK_PASSAGES = 1 << 20

_BAND_TARGETS = 64
# Norms are inflated by this factor so that rounding error cannot prune a vector that meets a threshold.
_LENGTH_SLACK = 1.001


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    For each passage, ``owner`` is the index of its text and ``start`` is its term offset within that text. Its term
    slots are in rows ``first_half`` and ``first_half + 1`` of ``halves``. Terms are deduplicated within each half, so
    a heavily repeated word cannot dominate the vector.
    """

    halves: np.ndarray
    first_half: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, terms: TokenisedTexts) -> "Passages":
        """Build passages that cover every term. A short text yields one, and a text without terms yields none."""
        term_counts = terms.counts
        n_halves = np.where(
            term_counts > 0, np.maximum(-(-term_counts // HALF_TERMS), 2), 0
        )
        half_offsets = np.cumsum(n_halves) - n_halves
        slots = np.full(n_halves.sum() * HALF_TERMS, _PADDING, np.int32)
        shift = np.repeat(half_offsets * HALF_TERMS - terms.bounds[:-1], term_counts)
        slots[np.arange(len(shift)) + shift] = terms.hashes & np.uint64(_SLOTS - 1)
        halves = np.sort(slots.reshape(-1, HALF_TERMS), axis=1)
        halves[~_run_starts(halves)] = _PADDING
        n_passages = np.maximum(n_halves - 1, 0)
        text_idx = np.repeat(np.arange(len(term_counts)), n_passages)
        positions = positions_within_groups(n_passages)
        return cls(
            halves, half_offsets[text_idx] + positions, text_idx, positions * HALF_TERMS
        )

    def __len__(self) -> int:
        return len(self.owner)

    def sorted_slots(self) -> np.ndarray:
        """Return one row of slots per passage, sorted so that duplicates are adjacent."""
        slots = np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )
        slots.sort(axis=1)
        return slots

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        slots = self.sorted_slots()
        squares = np.square(weights.take(slots), dtype=float)
        # A slot present in both halves has twice the weight, so it contributes four times the square in total.
        squares.ravel()[np.flatnonzero(~_run_starts(slots))] *= 3
        return np.sqrt(squares @ np.ones(PASSAGE_TERMS)).astype(np.float32)

    def project(
        self, weights: np.ndarray, basis: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Project the unit TF-IDF vectors onto ``basis`` in blocks, yielding (first passage index, block) pairs."""
        norms = self.norms(weights)
        for offset in range(0, len(self), _SLAB_PASSAGES):
            half_idx = self.first_half[offset : offset + _SLAB_PASSAGES]
            block = self.pair_products(
                weights, basis, half_idx[0], half_idx[-1] + 1
            ).take(half_idx - half_idx[0], axis=0)
            block /= norms[offset : offset + len(half_idx), None]
            yield offset, block

    def pair_products(
        self, weights: np.ndarray, basis: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Project the combined TF-IDF vector of each half in ``[start, end)`` and its successor onto ``basis``."""
        slots = self.halves[start : end + 1].astype(np.intp)
        sums = _weighted_sums(basis, slots & (_COLUMNS - 1), weights.take(slots))
        return sums[:-1] + sums[1:]


class TargetVectors:
    """Target vectors with a norm of at most 1, each with a dot product threshold for a match.

    A query vector's dot product with a target cannot exceed the query's norm. Targets are therefore grouped into bands
    of similar thresholds, and each query skips the bands that its norm rules out. This pruning loses no matches.
    """

    def __init__(self, directions: np.ndarray, thresholds: np.ndarray) -> None:
        order = np.argsort(thresholds, kind="stable")
        bands = (
            order[offset : offset + _BAND_TARGETS]
            for offset in range(0, len(order), _BAND_TARGETS)
        )
        self._bands = [
            (band, np.ascontiguousarray(directions[band].T), thresholds[band])
            for band in bands
        ]

    def reached_by(self, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (vector index, target index, dot product) for each pair that meets the target's threshold."""
        norms = _LENGTH_SLACK * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        order = np.argsort(norms)
        vectors = vectors.take(order, axis=0)
        norms = norms[order]
        for band, directions, thresholds in self._bands:
            n_pruned = np.searchsorted(norms, thresholds[0])
            products = vectors[n_pruned:] @ directions
            rows, columns = np.divmod(np.flatnonzero(products >= thresholds), len(band))
            yield from zip(
                order[n_pruned + rows].tolist(),
                band[columns].tolist(),
                products[rows, columns].tolist(),
            )


def term_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each slot's signed IDF weight, computed over all passages in ``texts``, and the passage count."""

    def extract_slots(chunk: list[bytes]) -> np.ndarray:
        """Return each passage's distinct slots, plus one padding slot per passage to serve as a passage counter."""
        slots = Passages.of(split_terms(chunk)).sorted_slots()
        return np.append(
            slots[_run_starts(slots) & (slots != _PADDING)],
            np.full(len(slots), _PADDING),
        )

    passage_counts = count_slots(texts, extract_slots, _SLOTS + 1)
    n_passages = int(passage_counts[_PADDING])
    signs = np.where(np.arange(_SLOTS + 1) & _COLUMNS, -1, 1)
    weights = signs * (1 + np.log((1 + n_passages) / (1 + passage_counts)))
    weights[_PADDING] = 0
    return weights.astype(np.float32), n_passages


class BackgroundMatrix:
    """A matrix with one row per corpus passage. The row weights (``mass``) sum to 1 over ``n_passages`` rows."""

    def __init__(self, texts: DataFrame, weights: np.ndarray, n_passages: int) -> None:
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_passages = max(n_passages, 1)
        n_partitions = n_cores * math.ceil(n_passages / (n_cores * _TASK_PASSAGES))
        self._rows = texts.select("text", lit(1 / n_passages).alias("mass")).coalesce(
            n_partitions
        )
        self._weights = weights
        self._first_products: dict[tuple[int, int], np.ndarray] = {}

    def product(self, rank: int, seed: int, found: np.ndarray | None) -> np.ndarray:
        """Multiply ``A'A`` by the test matrix in one scan. The first pass is cached, as every fit repeats it."""
        if found is not None:
            return self._scan(rank, seed, found)
        if (rank, seed) not in self._first_products:
            self._first_products[rank, seed] = self._scan(rank, seed, None)
        return self._first_products[rank, seed]

    def _scan(self, rank: int, seed: int, found: np.ndarray | None) -> np.ndarray:
        weights = self._weights
        test_matrix_fn = partial(_get_test_matrix, rank, seed, found)
        return sum_over_partitions(
            self._rows,
            lambda rows: _gram_product(rows, weights, test_matrix_fn()),
            test_matrix_fn().shape,
        )


def randomised_svd(
    df: DataFrame,
    weights: np.ndarray,
    rank: int,
    power_iterations: int,
    seed: int,
    background: BackgroundMatrix | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading right singular vectors (as columns) and singular values of a passage matrix.

    ``df`` has the columns ``part``, ``text`` and ``mass``. The matrix ``A`` has one row per passage: its unit TF-IDF
    vector scaled by the square root of its text's mass. Each pass multiplies ``A'A`` by a test matrix, one part per
    task. The range finder of Halko, Martinsson and Tropp (2011) needs only this product, so ``A`` is never materialised
    (Yu et al., "Single-Pass PCA of Large High-Dimensional Data", 2017). Fewer vectors are returned if the rank of ``A``
    is below ``rank``. If ``background`` is given, its passages are appended to the rows of ``A``.
    """
    vectors = None
    for _ in range(power_iterations + 1):
        test_matrix_fn = partial(_get_test_matrix, rank, seed, vectors)
        test_matrix, sort_keys = test_matrix_fn(), [
            ("text", "ascending"),
            ("mass", "ascending"),
        ]
        product = sum_over_parts(
            df,
            lambda rows: _gram_product(
                [rows.sort_by(sort_keys)], weights, test_matrix_fn()
            ),
            test_matrix.shape,
        ).astype(float)
        if background:
            product += background.product(rank, seed, vectors)
        vectors, singular_values = _decompose(product, test_matrix)
    return np.ascontiguousarray(vectors[:, :rank]), singular_values[:rank]


def _get_test_matrix(rank: int, seed: int, found: np.ndarray | None) -> np.ndarray:
    shape = (_COLUMNS, rank + _OVERSAMPLING)
    return (
        np.random.default_rng(seed).standard_normal(shape, np.float32)
        if found is None
        else found
    )


def _gram_product(
    batches: Iterable[pa.Table | pa.RecordBatch],
    weights: np.ndarray,
    test_matrix: np.ndarray,
) -> np.ndarray:
    product = np.zeros(test_matrix.shape)
    subtotal = np.zeros(test_matrix.shape, np.float32)
    for n_chunks, (passages, masses) in enumerate(
        _iter_weighted_passages(batches), start=1
    ):
        _add_halves(
            subtotal,
            passages.halves,
            _sketch_by_half(passages, masses, weights, test_matrix),
            weights,
        )
        if n_chunks % _CHUNKS_PER_SUBTOTAL == 0:
            product += subtotal
            subtotal.fill(0)
    return product + subtotal


def _iter_weighted_passages(
    batches: Iterable[pa.Table | pa.RecordBatch],
) -> Iterator[tuple[Passages, np.ndarray]]:
    for batch in batches:
        masses = batch["mass"].to_numpy()
        for texts in iter_text_chunks(batch["text"]):
            if passages := Passages.of(split_terms(texts)):
                yield passages, masses[passages.owner]
            masses = masses[len(texts) :]


def _sketch_by_half(
    passages: Passages, masses: np.ndarray, weights: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    """Compute each half's contribution to the Gram product per unit of term weight.

    The two passages that share a half are summed here, so each term is visited only once. Adjacent halves from
    different texts do not form a passage and get a scale of 0.
    """
    scales = np.zeros((len(passages.halves) - 1, 1), np.float32)
    scales[passages.first_half, 0] = masses / np.square(
        passages.norms(weights), dtype=float
    )
    half_sketches = np.empty((len(passages.halves), test_matrix.shape[1]), np.float32)
    half_sketches[0] = 0
    for start in range(0, len(scales), _SLAB_HALVES):
        end = min(start + _SLAB_HALVES, len(scales))
        projections = passages.pair_products(weights, test_matrix, start, end)
        projections *= scales[start:end]
        half_sketches[start + 1 : end + 1] = projections
        half_sketches[start:end] += projections
    return half_sketches


def _add_halves(
    product: np.ndarray,
    halves: np.ndarray,
    half_sketches: np.ndarray,
    weights: np.ndarray,
) -> None:
    """For each term, add its half's sketch times the term weight to ``product`` at its feature index, in place."""
    positions = np.flatnonzero(halves != _PADDING)
    slots = halves.take(positions)
    columns, counts, order = _group_terms_by_column(slots)
    slot_weights = weights.take(slots).take(order)
    half_idx = (positions // HALF_TERMS).take(order)
    widths, group_starts = np.unique(counts, return_index=True)
    start = 0
    for width, column_group in zip(
        widths.tolist(), np.split(columns, group_starts[1:])
    ):
        for offset in range(0, len(column_group), _SLAB_COLUMNS):
            block = column_group[offset : offset + _SLAB_COLUMNS]
            terms = slice(start, start + width * len(block))
            sums = _weighted_sums(
                half_sketches,
                half_idx[terms].reshape(-1, width),
                slot_weights[terms].reshape(-1, width),
            )
            sums += product.take(block, axis=0)
            product[block] = sums
            start = terms.stop


def _group_terms_by_column(
    slots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the used columns by ascending term count, those counts, and the indices that sort ``slots`` to match.

    Columns with equal term counts become contiguous, so one matrix product can sum them all without padding.
    """
    columns = (slots & (_COLUMNS - 1)).astype(np.intp)
    counts = np.bincount(columns, minlength=_COLUMNS)
    used_columns = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    ranks = np.zeros(_COLUMNS, np.uint16)
    ranks[used_columns] = np.arange(len(used_columns))
    return (
        used_columns,
        counts[used_columns],
        np.argsort(ranks.take(columns), kind="stable"),
    )


def _weighted_sums(
    matrix: np.ndarray, rows: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """For each index vector in ``rows``, sum the selected rows of ``matrix``, weighted by ``factors``."""
    sums = np.empty((len(rows), 1, matrix.shape[1]), np.float32)
    block_size = max(_SLAB_TERMS // rows.shape[1], 1)
    for offset in range(0, len(rows), block_size):
        block = slice(offset, offset + block_size)
        np.matmul(
            factors[block, None], matrix.take(rows[block], axis=0), out=sums[block]
        )
    return sums[:, 0]


def _decompose(
    product: np.ndarray, test_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors and singular values of ``Q'A``.

    ``Q`` is an orthonormal basis of ``A @ test_matrix``.
    """
    eigenvalues, eigenvectors = _leading_eigenpairs(test_matrix.T @ product)
    reduced = product @ (eigenvectors / np.sqrt(eigenvalues))
    sigma_squared, rotation = _leading_eigenpairs(reduced.T @ reduced)
    return (reduced @ (rotation / np.sqrt(sigma_squared))).astype(np.float32), np.sqrt(
        sigma_squared
    )


def _leading_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs above the float32 noise floor, by descending eigenvalue."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    significant_idx = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[
        ::-1
    ]
    return eigenvalues[significant_idx], eigenvectors[:, significant_idx]


def _run_starts(slots: np.ndarray) -> np.ndarray:
    is_start = np.ones(slots.shape, bool)
    is_start[:, 1:] = slots[:, 1:] != slots[:, :-1]
    return is_start
