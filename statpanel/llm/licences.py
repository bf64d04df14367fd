"""Licence detection with a trained paragraph classifier.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family, ``unknown`` (any
other licence) or no licence. It is trained on augmented notices from each family, mixed with corpus paragraphs.
Each prediction is then compared with the notices of its family. The scan itself requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, lit, octet_length, pmod, size, split
from pyspark.sql.types import StructType

from statpanel.llm.frames import bounded_sample, uniform_hash
from statpanel.llm.licence_notices import (
    NOTICES,
    NON_NOTICE_TEMPLATES,
    OTHER_NOTICES,
    POSTSCRIPTS,
    PREAMBLES,
)
from statpanel.llm.words import hash_ngrams, make_text_udf, split_terms

UNKNOWN = "unknown"
_NO_LICENCE, _OTHER_LICENCE = 0, 1

# A paragraph ends at a blank line, or at a line break unless the line looks hard-wrapped (short and mid-sentence).
_PARAGRAPH_BREAK = re.compile(
    rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n)|(?<=[^\n]{100}\n))\s*"
)
# Paragraphs matching these keywords may state a licence, so they are not used as negative examples.
_LICENCE_CUES = r"(?i)licen[cs]|copyright|©|rights reserved|public domain|permi(ssion|tted)|prohibited|gpl|cc0"
_EXAMPLE_CHARS = 600
_MIN_EXCERPT_LENGTH = 10

_FINDING_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_overlap": pa.float64(),
    }
)
_FINDINGS_SPARK_TYPE = "array<struct<start: long, end: long, family: string, probability: double, template_overlap: double>>"


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training and calibration settings for the licence classifier.

    The examples include ``variations`` augmented notices per family and one paragraph from each of at most
    ``max_plain_examples`` documents. A quarter of them are held out to calibrate the softmax temperature and the
    confidence threshold below which a family is reported as unknown. That threshold is 0.5, raised if necessary so
    that at most ``misnamed_share`` of the other licences are misclassified as a known family.
    """

    max_plain_examples: int = 2_000
    variations: int = 160
    penalty: float = 1e-4
    misnamed_share: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier. ``weights`` has a row for each of the hashed ``ngrams`` and a column for each class."""

    classes: tuple[str, ...]
    ngrams: pd.Index
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Mapping[str, list[frozenset[int]]]
    min_confidence: float = 0.0

    def logits(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Return the class logits for each paragraph."""
        row_idx, feature_idx = _extract_features(paragraphs, self.ngrams)
        logits = np.tile(self.intercepts, (len(paragraphs), 1))
        starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
        logits[row_idx[starts]] += np.add.reduceat(
            self.weights.take(feature_idx, axis=0), starts
        )
        return logits

    def findings(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's findings: the paragraphs whose probability of stating a licence exceeds 0.5."""
        spans = [
            (text_idx, *span)
            for text_idx, text in enumerate(texts)
            for span in _paragraph_spans(text)
        ]
        paragraphs = [texts[text_idx][start:end] for text_idx, start, end in spans]
        probabilities = _softmax(self.logits(paragraphs))
        results = [[] for _ in texts]
        offsets = [(0, 0)] * len(texts)
        for i in np.flatnonzero(probabilities[:, _NO_LICENCE] < 0.5):
            text_idx, start, end = spans[i]
            byte_offset, char_offset = offsets[text_idx]
            char_start = char_offset + _count_chars(texts[text_idx][byte_offset:start])
            offsets[text_idx] = end, char_start + _count_chars(paragraphs[i])
            results[text_idx].append(
                (
                    char_start,
                    offsets[text_idx][1],
                    *self._verdict(paragraphs[i], probabilities[i]),
                )
            )
        return pa.array(results, pa.list_(_FINDING_ARROW_TYPE))

    def _verdict(
        self, paragraph: bytes, probabilities: np.ndarray
    ) -> tuple[str, float, float]:
        top_class = _OTHER_LICENCE + probabilities[_OTHER_LICENCE:].argmax()
        if (
            top_class == _OTHER_LICENCE
            or probabilities[top_class] < self.min_confidence
        ):
            return UNKNOWN, 1 - probabilities[_NO_LICENCE], 0.0
        ngrams = _ngram_set(paragraph)
        overlap = max(
            len(template & ngrams) / len(template)
            for template in self.templates[self.classes[top_class]]
        )
        return self.classes[top_class], probabilities[top_class], overlap


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    training: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Train a classifier for the families in ``notices``. ``docs`` supplies negative examples and may be empty."""
    classes = ("none", UNKNOWN, *notices)
    examples = list(
        _generate_examples(notices, _sample_plain_paragraphs(docs, training), training)
    )
    Random(training.seed).shuffle(examples)
    holdout_set = examples[: len(examples) // 4]
    train_set = examples[len(examples) // 4 :]

    spellings = [
        variant
        for text in _list_notice_texts(notices)
        for variant in (text, _to_british_spelling(text))
    ]
    fragments = [fragment for text in spellings for fragment in text.split("{}")]
    ngrams = pd.Index(
        np.unique(_extract_ngrams([fragment.encode() for fragment in fragments])[1])
    )
    templates = {
        family: [_ngram_set(text.encode()) for text in texts]
        for family, texts in notices.items()
    }
    fitted_params = _fit_classifier(
        docs.sparkSession, train_set, ngrams, training.penalty
    )
    return _calibrate(
        LicenceModel(classes, ngrams, *fitted_params, templates),
        holdout_set,
        training.misnamed_share,
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_overlap: float = 0.6
) -> DataFrame:
    """Return one row per paragraph that states a licence.

    Each row has the ``doc_id``, the zero-based character offsets ``start`` and ``end`` (exclusive), the ``family`` and
    its ``probability``, and ``template_overlap``: the fraction of a notice's n-grams found in the paragraph, maximised
    over the family's notices. A finding is ``confirmed`` if its family is known and the overlap is at least
    ``min_overlap``.

    Null texts, empty texts and an empty DataFrame produce no findings. Rows with a null or duplicate id are
    scanned like any other.
    """
    findings = docs.select(
        "doc_id", inline(make_text_udf(model.findings, _FINDINGS_SPARK_TYPE)("text"))
    )
    return findings.withColumn(
        "confirmed",
        (col("family") != UNKNOWN) & (col("template_overlap") >= min_overlap),
    )


def _list_notice_texts(notices: Mapping[str, Sequence[str]]) -> list[str]:
    return [
        *(notice for family in notices.values() for notice in family),
        *OTHER_NOTICES,
        *PREAMBLES,
        *POSTSCRIPTS,
    ]


def _sample_plain_paragraphs(
    docs: DataFrame, training: LicenceTrainingConfig
) -> list[str]:
    """Return a bounded sample of short paragraphs without licence keywords, at most one per document."""
    lines = split("text", "\n")
    line = get(lines, pmod(octet_length("text"), size(lines)))
    short_lines = docs.select("doc_id", line.alias("line")).where(
        F.length("line").between(1, _EXAMPLE_CHARS)
    )
    sample_key = uniform_hash("doc_id", lit(training.seed))
    sampled_lines = bounded_sample(
        short_lines, docs.count(), training.max_plain_examples, sample_key
    )
    return sorted(
        {
            row.line
            for row in sampled_lines.collect()
            if not re.search(_LICENCE_CUES, row.line)
        }
    )


def _generate_examples(
    notices: Mapping[str, Sequence[str]],
    plain_paragraphs: list[str],
    training: LicenceTrainingConfig,
) -> Iterator[tuple[bytes, int]]:
    """Yield (paragraph, label) pairs: negative examples, and augmented notices embedded in plain text."""
    rng = Random(training.seed)
    plain_paragraphs = plain_paragraphs or [""]
    notice_words = " ".join(_list_notice_texts(notices)).split()

    def add_context(text: str) -> bytes:
        prefix, suffix = (
            rng.choice(plain_paragraphs) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return f"{prefix} {text} {suffix}".encode()

    def augment_notice(notice: str) -> bytes:
        words = (_to_british_spelling(notice) if rng.random() < 0.2 else notice).split()
        if len(words) > 4:
            # Randomly truncate the notice after the licence name, and mask some of its uncapitalised words.
            licence_idx = max(
                (i for i, word in enumerate(words) if word.startswith("Licen")),
                default=0,
            )
            length = rng.randint(
                min(max(licence_idx + 1, _MIN_EXCERPT_LENGTH), len(words)), len(words)
            )
            words = [
                word if word[0].isupper() or rng.random() > 0.1 else "x"
                for word in words[:length]
            ]
        return add_context(
            " ".join([rng.choice(PREAMBLES), *words, rng.choice(POSTSCRIPTS)])
        )

    for paragraph in plain_paragraphs:
        yield paragraph.encode(), _NO_LICENCE
    # Hard negatives: ordinary text also contains licence vocabulary, but in a different order.
    for _ in range(4 * training.variations):
        yield add_context(
            " x ".join(rng.choices(notice_words, k=rng.randint(1, 40)))
        ), _NO_LICENCE
    for _ in range(2 * training.variations):
        yield add_context(
            f"{rng.choice(NON_NOTICE_TEMPLATES)} x {rng.choice(POSTSCRIPTS)}".format(
                "x"
            )
        ), _NO_LICENCE
        yield augment_notice(rng.choice(OTHER_NOTICES).format("x")), _OTHER_LICENCE
    for label, family in enumerate(notices.values(), _OTHER_LICENCE + 1):
        for notice in rng.choices(
            family, [len(notice) for notice in family], k=training.variations
        ):
            yield augment_notice(notice), label


def _fit_classifier(
    spark: SparkSession,
    examples: list[tuple[bytes, int]],
    ngrams: pd.Index,
    reg_param: float,
) -> tuple[np.ndarray, np.ndarray]:
    paragraphs, labels = zip(*examples)
    row_idx, feature_idx = _extract_features(paragraphs, ngrams)
    row_features = np.split(
        feature_idx, np.searchsorted(row_idx, np.arange(1, len(labels)))
    )
    rows = [
        (float(label), SparseVector(len(ngrams), idx, np.ones(len(idx))))
        for label, idx in zip(labels, row_features)
    ]
    train_df = spark.createDataFrame(
        rows, StructType().add("label", "double").add("features", VectorUDT())
    ).coalesce(2)
    model = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=60
    ).fit(train_df)
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray().T, np.float32),
        model.interceptVector.toArray(),
    )


def _calibrate(
    model: LicenceModel, holdout_set: list[tuple[bytes, int]], max_error_rate: float
) -> LicenceModel:
    """Fit temperature scaling (Guo et al., 2017) and the confidence threshold on the holdout set."""
    paragraphs, labels = zip(*holdout_set)
    logits, labels = model.logits(paragraphs), np.array(labels)

    def log_likelihood(temperature: float) -> float:
        return np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels]
        ).sum()

    temperature = max(np.geomspace(0.5, 4, 31).tolist(), key=log_likelihood)
    known_probs = _softmax(logits[labels == _OTHER_LICENCE] / temperature)[
        :, _OTHER_LICENCE + 1 :
    ].max(axis=1)
    min_confidence = max(
        np.quantile(known_probs, 1 - max_error_rate, method="higher"), 0.5
    )
    weights = model.weights / temperature
    intercepts = model.intercepts / temperature
    return replace(
        model,
        weights=weights,
        intercepts=intercepts,
        min_confidence=float(min_confidence),
    )


def _extract_ngrams(paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every unigram and bigram."""
    terms = split_terms(paragraphs)
    return np.tile(terms.owner, 2), np.concatenate(
        [terms.hashes, hash_ngrams(terms.hashes, terms.remaining, 2)]
    )


def _ngram_set(paragraph: bytes) -> frozenset[int]:
    return frozenset(
        _extract_ngrams([re.sub(rb"(?i)licence", b"license", paragraph)])[1].tolist()
    )


def _extract_features(
    paragraphs: Sequence[bytes], ngrams: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (paragraph index, feature index) pairs as two arrays.

    Out-of-vocabulary n-grams are ignored, so unrelated words do not dilute a notice's score.
    """
    row_idx, hashes = _extract_ngrams(paragraphs)
    feature_idx = ngrams.get_indexer(hashes)
    flat_idx = np.sort((row_idx * len(ngrams) + feature_idx)[feature_idx >= 0])
    return np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(ngrams))


def _paragraph_spans(text: bytes) -> Iterator[tuple[int, int]]:
    breaks = [
        (0, 0),
        *(match.span() for match in _PARAGRAPH_BREAK.finditer(text)),
        (len(text), len(text)),
    ]
    return ((start, end) for (_, start), (end, _) in pairwise(breaks) if end > start)


def _count_chars(text: bytes) -> int:
    return len(text.decode(errors="replace"))


def _to_british_spelling(text: str) -> str:
    return re.sub(r"icense\b", "icence", text)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
