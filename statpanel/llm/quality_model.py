"""Text quality scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

The features are hashed words, structural text statistics, and metadata. Each has a linear weight and a latent vector,
and pairwise interactions are modelled as dot products of the latent vectors. The identity
``sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2`` keeps scoring time linear in
the text length. Training uses iterative parameter averaging across tasks (McDonald, Hall and Mann, 2010).
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from statpanel.functions.columns import named
from statpanel.llm.frames import (
    bounded_sample,
    hash_bucket,
    sum_over_parts,
    uniform_hash,
)
from statpanel.llm.words import (
    TokenisedTexts,
    iter_text_chunks,
    hash_ngrams,
    mix64,
    split_words,
)
from statpanel.plans.staging import checkpoint, materialise_as_parquet

# Thermometer encoding: a statistic between 0 and 1 activates one feature for each threshold it exceeds.
_BIN_THRESHOLDS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9])
_BIN_FEATURE_VALUE = 0.25

# The first slots are reserved for the bias and the statistics; words and metadata are hashed into the rest.
_RESERVED_SLOTS = 256

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_`{|}~",
    bytes(range(128, 256)),
)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size and training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id and split into partitions
    of about ``part_examples``. In each of the ``passes``, every partition runs ``steps`` AdaGrad steps starting from
    the shared model.
    """

    slots: int = 1 << 15
    factors: int = 8
    max_examples: int = 20_000
    part_examples: int = 2_500
    passes: int = 3
    steps: int = 80
    learning_rate: float = 0.2
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    texts: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per matrix entry, by row."""
        return np.bincount(self.row, values, self.texts)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine. Row 0 of ``parameters`` holds the linear weights, the rest the latent factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on ``labels``, a table of ``doc_id`` and ``label`` where 1 is good and 0 is bad.

    ``metadata`` lists the columns of ``docs`` to use as features alongside the text. Other label values and null ids
    are ignored, multiple labels for one id are averaged, and rows are deduplicated. With no training examples, the
    model scores every text 0.5. The result does not depend on how the inputs are partitioned.
    """
    sample_hash = uniform_hash("doc_id", lit(training.seed))
    valid_labels = materialise_as_parquet(
        labels.filter(col("label").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = checkpoint(
        bounded_sample(
            valid_labels, valid_labels.count(), training.max_examples, sample_hash
        )
    )
    texts = docs.select(
        "doc_id", "text", _metadata_hashes(docs, metadata).alias("metadata")
    )
    examples = materialise_as_parquet(
        texts.join(broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("draw", sample_hash)
    )
    n_partitions = math.ceil(examples.count() / training.part_examples)

    parameters = np.zeros(
        (1 + training.factors, _RESERVED_SLOTS + training.slots), np.float32
    )
    if n_partitions:
        partitioned = examples.withColumn("part", hash_bucket(n_partitions, "doc_id"))
        n_nonempty_partitions = partitioned.select("part").distinct().count()
        parameters[1:] = np.random.default_rng(training.seed).normal(
            0, 0.01, parameters[1:].shape
        )
        for _ in range(training.passes):
            train_partition = partial(
                _run_gradient_descent, start=parameters, training=training
            )
            parameters = (
                sum_over_parts(partitioned, train_partition, parameters.shape)
                / n_nonempty_partitions
            )
    return QualityModel(parameters, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1.

    Every row is scored, including those with null or empty text or null metadata. Identical rows get identical scores.
    """
    parameters = model.parameters

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        hashes, scores = _as_matrix(metadata), []
        for chunk in iter_text_chunks(texts):
            features = extract_text_features(
                chunk, hashes[: len(chunk)], parameters.shape[1]
            )
            scores.append(_sigmoid(predict(parameters, features)[0]))
            hashes = hashes[len(chunk) :]
        return pa.array(np.concatenate(scores))

    return docs.withColumn(
        "score",
        arrow_udf(score, "double")("text", _metadata_hashes(docs, model.metadata)),
    )


def predict(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and its weighted sum of latent vectors, which is reused to compute the gradient."""
    logits = features.row_sums(parameters[0].take(features.slot) * features.value)
    factor_sums = []
    sum_of_squares = np.zeros(len(features.slot))
    for factor in parameters[1:]:
        terms = factor.take(features.slot) * features.value
        factor_sums.append(features.row_sums(terms))
        sum_of_squares += terms * terms
    return logits + (
        np.square(factor_sums).sum(axis=0) - features.row_sums(sum_of_squares)
    ) / 2, np.array(factor_sums)


def extract_text_features(
    texts: list[bytes], metadata: np.ndarray, n_slots: int
) -> SparseFeatures:
    """Build sparse features from texts and their hashed metadata. Each text's word features have unit L2 norm."""
    words = split_words(texts)
    n_hash_slots = n_slots - _RESERVED_SLOTS
    word_slots = (words.hashes % np.uint64(n_hash_slots)).view(np.int64)
    flat_idx, counts = np.unique(
        words.owner * n_hash_slots + word_slots, return_counts=True
    )
    word_row, word_slot = np.divmod(flat_idx, n_hash_slots)
    bin_row, bin_idx = np.nonzero(
        np.hstack(
            [
                statistic[:, None] > _BIN_THRESHOLDS
                for statistic in _compute_text_statistics(words)
            ]
        )
    )
    all_rows = np.arange(len(texts))
    blocks = [
        (all_rows, np.zeros_like(all_rows), 1.0),
        (bin_row, 1 + bin_idx, _BIN_FEATURE_VALUE),
        (
            np.repeat(all_rows, metadata.shape[1]),
            _RESERVED_SLOTS + metadata.ravel() % n_hash_slots,
            _BIN_FEATURE_VALUE,
        ),
        (
            word_row,
            _RESERVED_SLOTS + word_slot,
            np.sqrt(counts / words.counts[word_row]),
        ),
    ]
    return SparseFeatures(
        len(texts),
        *map(np.concatenate, zip(*(np.broadcast_arrays(*block) for block in blocks))),
    )


def _compute_text_statistics(words: TokenisedTexts) -> list[np.ndarray]:
    """Compute structural statistics for each text, scaled to between 0 and about 1."""
    n_bytes = np.diff(words.offsets)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    return [
        *(words.count_bytes(char_class) / n_bytes for char_class in _CHARACTER_CLASSES),
        words.count_bytes(b"\n") / n_words,
        words.total(words.owner, word_lengths) / n_words / 10,
        words.total(words.owner[word_lengths == 1]) / n_words,
        words.total(words.owner[(word_lengths > 1) & (word_lengths < 5)]) / n_words,
        _repeated_ngram_fraction(words, 1),
        _repeated_ngram_fraction(words, 3),
        1 / np.sqrt(n_words),
    ]


def _repeated_ngram_fraction(words: TokenisedTexts, length: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier n-gram in the same text."""
    ngrams = mix64(hash_ngrams(words.hashes, words.remaining, length)) >> np.uint64(24)
    keys = np.sort(words.owner << 40 | ngrams.view(np.int64))
    return words.total(keys[1:][keys[1:] == keys[:-1]] >> 40) / np.maximum(
        words.counts, 1
    )


def _run_gradient_descent(
    examples: pa.Table, start: np.ndarray, training: QualityTrainingConfig
) -> np.ndarray:
    """Minimise the logistic loss on one partition with mini-batch AdaGrad, using every example at least once."""
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    texts = examples["text"].cast(pa.large_binary()).fill_null(b"")
    hashes = _as_matrix(examples["metadata"].combine_chunks())
    labels = examples["label"].to_numpy()
    batch_size = min(max(math.ceil(len(labels) / training.steps), 16), len(labels))
    parameters = start.astype(float)
    squared_grad_sum = np.ones(start.shape)
    for step in range(training.steps):
        batch_idx = np.arange(step * batch_size, (step + 1) * batch_size) % len(labels)
        features = extract_text_features(
            texts.take(batch_idx).to_pylist(), hashes[batch_idx], start.shape[1]
        )
        logits, factor_sums = predict(parameters, features)
        linear_grad = (_sigmoid(logits) - labels[batch_idx])[
            features.row
        ] * features.value
        other_factor_sums = (
            factor_sums[:, features.row]
            - parameters[1:, features.slot] * features.value
        )
        active_slots, inverse_idx = np.unique(features.slot, return_inverse=True)
        gradient = np.array(
            [
                np.bincount(inverse_idx, entry_grads)
                for entry_grads in (linear_grad, *(linear_grad * other_factor_sums))
            ]
        )
        gradient += training.penalty * parameters[:, active_slots]
        squared_grad_sum[:, active_slots] += gradient * gradient
        parameters[:, active_slots] -= (
            training.learning_rate
            * gradient
            / np.sqrt(squared_grad_sum[:, active_slots])
        )
    return parameters


def _metadata_hashes(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return one hash per metadata column. Numbers are binned on a log scale; other values are hashed as strings."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return named(name).cast("string")
        number = named(name).cast("double")
        return signum(number) * rint(log2(1 + F.abs(number)))

    return array(*(xxhash64(lit(name), to_category(name)) for name in metadata)).cast(
        "array<long>"
    )


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
