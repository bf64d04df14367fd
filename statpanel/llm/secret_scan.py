"""Detect leaked credentials: broad patterns generate candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings and is applied during the scan, without a shuffle.
"""

import warnings
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    floor,
    least,
    left,
    length,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statpanel.functions.columns import named
from statpanel.llm.frames import bounded_sample, most_frequent_words, uniform_hash
from statpanel.llm.secret_candidates import (
    CONTEXT_CHARS,
    MAX_WORD_LENGTH,
    extract_candidate_features,
    find_candidate_spans,
)
from statpanel.llm.words import iter_text_chunks
from statpanel.plans.staging import checkpoint, scratch_path, materialise_as_parquet

_EVIDENCE_COLUMNS = ("value", "before", "after", "path")
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end"], pa.int64())
    | dict.fromkeys(_EVIDENCE_COLUMNS, pa.string())
)

# Common words in placeholders and identifiers. Always included in the dictionary, even if absent from the corpus.
_CODE_WORDS = frozenset(
    "access account admin api auth change client config data default dummy enter env example fake file get handler "
    "here insert key manager name none password path placeholder private redacted replace request sample secret "
    "server service set string test the todo token user value with your".split()
)
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Random forest hyperparameters and size limits for the dictionary and the hash-based training sample."""

    trees: int = 40
    depth: int = 10
    dictionary_words: int = 30_000
    max_examples: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class SecretClassifier:
    """A fitted random forest (None if training lacked either class) and the dictionary for its coverage feature."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]


def find_secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return all potential credentials in the format used for labelling findings.

    Each row has ``doc_id``, the zero-based character offsets ``start`` and ``end`` (exclusive), the ``value``, the
    context ``before`` and ``after`` it, and the document ``path``, read from the column named by ``path`` if given.
    """
    return _select_texts(docs, path).mapInArrow(
        _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )


def train_secret_classifier(
    findings: DataFrame,
    docs: DataFrame,
    training: SecretTrainingConfig = SecretTrainingConfig(),
) -> SecretClassifier:
    """Train on ``findings`` (candidates with a boolean ``is_secret``), using a dictionary built from ``docs``.

    Unlabelled findings and duplicates are dropped, and null evidence is treated as an empty string. If either class
    is missing, no forest is fitted: every candidate scores 0.5, so a scan at the default threshold reports them all.
    """
    word_counts = docs.select("text").mapInArrow(
        _count_plain_words, "word string, count long"
    )
    dictionary = _CODE_WORDS.union(
        most_frequent_words(word_counts, training.dictionary_words, min_count=2)[
            0
        ].to_pylist()
    )

    labelled = findings.select(
        *_EVIDENCE_COLUMNS,
        col("is_secret").cast("boolean").cast("double").alias("label"),
    )
    deduplicated = materialise_as_parquet(labelled.dropna(subset="label").distinct())
    hashed = deduplicated.withColumn(
        "draw", uniform_hash(*deduplicated.columns, lit(training.seed))
    )
    sample = bounded_sample(
        hashed, deduplicated.count(), training.max_examples, col("draw")
    )
    # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
    ordered = sample.repartition(_TRAINING_PARTITIONS, "draw").sortWithinPartitions(
        "draw"
    )
    examples = checkpoint(
        ordered.select("label", _features_column(dictionary).alias("features"))
    )
    if examples.select("label").distinct().count() < 2:
        warnings.warn(
            "The findings lack secrets or false alarms, so no candidate will be filtered out",
            stacklevel=2,
        )
        return SecretClassifier(None, dictionary)
    forest = RandomForestClassifier(
        numTrees=training.trees,
        maxDepth=training.depth,
        featureSubsetStrategy="0.25",
        seed=training.seed,
    )
    # Save and reload: a newly fitted model references the session via its summary and cannot be serialised for tasks.
    model_path = scratch_path(docs.sparkSession, "forest")
    forest.fit(examples).save(model_path)
    return SecretClassifier(
        RandomForestClassificationModel.load(model_path), dictionary
    )


def score_candidates(candidates: DataFrame, model: SecretClassifier) -> DataFrame:
    """Return each candidate's evidence columns and the predicted ``probability`` that it is a real credential."""
    return _predict_probability(
        candidates.select(
            *_EVIDENCE_COLUMNS, _features_column(model.dictionary).alias("features")
        ),
        model,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate whose ``probability`` is at least ``threshold``.

    Each row has ``doc_id`` and the zero-based character offsets ``start`` and ``end`` (exclusive). To avoid leaking
    secrets in the report, the value is redacted to a ``hint``: its first tenth, up to four characters.

    Null texts, empty texts and empty input produce no findings. Rows with a null or duplicate ID or a null path
    are scanned normally.
    """
    dictionary = model.dictionary
    features_field = pa.field("features", pa.list_(pa.float64()))

    # Find candidates and extract features in a single pass, so each task needs only one Python worker.
    def find_and_featurise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _find_candidates(batches):
            yield batch.append_column(
                features_field,
                _compute_feature_lists(
                    dictionary, *(batch[name] for name in _EVIDENCE_COLUMNS)
                ),
            )

    featurised = _select_texts(docs, path).mapInArrow(
        find_and_featurise, from_arrow_schema(_CANDIDATE_SCHEMA.append(features_field))
    )
    scored = _predict_probability(
        featurised.withColumn("features", array_to_vector("features")), model
    )
    hint_length = least(floor(length("value") / 10), lit(4)).cast("int")
    hint = concat(left("value", hint_length), lit("…"))
    findings = scored.where(col("probability") >= threshold)
    return findings.select("doc_id", "start", "end", hint.alias("hint"), "probability")


def _predict_probability(featurised: DataFrame, model: SecretClassifier) -> DataFrame:
    if model.forest is None:
        return featurised.drop("features").withColumn("probability", lit(0.5))
    secret_probability = vector_to_array("probability")[1].alias("probability")
    return model.forest.transform(featurised).select(
        *featurised.drop("features").columns, secret_probability
    )


def _select_texts(docs: DataFrame, path: str | None) -> DataFrame:
    path_col = (named(path) if path else lit(None)).cast("string")
    return docs.select(col("doc_id").cast("long"), "text", path_col.alias("path"))


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_metadata = zip(batch["doc_id"].to_pylist(), batch["path"].to_pylist())
        for texts in iter_text_chunks(batch["text"]):
            candidates = [
                (doc_id, start, end, *_extract_with_context(text, start, end), path)
                for text, (doc_id, path) in zip(
                    (encoded.decode(errors="replace") for encoded in texts),
                    doc_metadata,
                )
                for start, end in find_candidate_spans(text)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(candidates, pa.struct(_CANDIDATE_SCHEMA))
            )


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[start:end],
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[end : end + CONTEXT_CHARS],
    )


def _features_column(dictionary: frozenset[str]) -> Column:
    def compute_features(
        value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        return _compute_feature_lists(dictionary, value, before, after, path)

    return array_to_vector(
        arrow_udf(compute_features, "array<double>")(*_EVIDENCE_COLUMNS)
    )


def _compute_feature_lists(
    dictionary: frozenset[str], *evidence: pa.Array
) -> pa.ListArray:
    rows = zip(*(column.fill_null("").to_pylist() for column in evidence))
    return pa.array(
        [np.array(extract_candidate_features(*row, dictionary), float) for row in rows],
        pa.list_(pa.float64()),
    )


def _count_plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of lowercased words made up of 3 to ``MAX_WORD_LENGTH`` ASCII letters."""
    for batch in batches:
        counts = Counter()
        for texts in iter_text_chunks(batch["text"]):
            counts.update(filter(bytes.isalpha, b" ".join(texts).lower().split()))
        words = [word for word in counts if 3 <= len(word) <= MAX_WORD_LENGTH]
        yield pa.record_batch(
            {
                "word": pa.array(words, pa.string()),
                "count": pa.array(map(counts.get, words), "i8"),
            }
        )
