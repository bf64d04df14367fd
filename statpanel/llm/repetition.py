"""Repetition-based quality rules: the fraction of a text covered by duplicate word n-grams and lines.

Each text is measured independently, so the rules need one scan and no shuffle. Words are delimited by ASCII
whitespace and are case-sensitive.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from statpanel.functions.columns import all_of
from statpanel.llm.words import (
    ROLLING_HASH_MULTIPLIER,
    TokenisedTexts,
    hash_spans,
    make_text_udf,
    mix64,
    split_words,
    struct_array,
)

_SYMBOL_CHARS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Thresholds by n-gram length, from Rae et al., "Scaling Language Models" (2021), table A1.
_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text.

    The first two fields are the basic rules. The others limit the fraction of a text's word characters that fall in
    lines, or n-grams of the given length, that already occurred earlier in the text.
    """

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=_NGRAM_LIMITS.copy)


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and pass/fail flags for every row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in five-word windows that occur
    more than once, including the first occurrence. ``base_failed`` is true if the row fails the basic rules, and
    ``kept`` is true if it passes all rules. The remaining columns hold the fractions that the rules check.

    Null or empty texts get zero for every metric and are rejected. Rows with a null or duplicate id are measured like
    any other, and empty input gives empty output.
    """
    metrics = col("measures")
    return docs.select("doc_id", _metrics_column(rules).alias("measures")).select(
        "doc_id",
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_basic_rules(metrics, rules).alias("base_failed"),
        _passes_all_rules(metrics, rules).alias("kept"),
        *(metrics[name].alias(name) for name in _share_limits(rules)),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that ``measure_repetition`` marks as ``kept``, preserving all columns."""
    return docs.filter(_passes_all_rules(_metrics_column(rules), rules))


def _share_limits(rules: RepetitionRules) -> dict[str, float]:
    ngram_limits = {
        f"dup_{length}gram_share": limit
        for length, limit in sorted(rules.max_ngram_shares.items())
    }
    return {"dup_line_share": rules.max_line_share, **ngram_limits}


def _fails_basic_rules(metrics: Column, rules: RepetitionRules) -> Column:
    n_words = metrics["n_words"]
    return (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * n_words
    )


def _passes_all_rules(metrics: Column, rules: RepetitionRules) -> Column:
    within_limits = all_of(
        metrics[name] <= limit for name, limit in _share_limits(rules).items()
    )
    return ~_fails_basic_rules(metrics, rules) & within_limits


def _metrics_column(rules: RepetitionRules) -> Column:
    schema_fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _share_limits(rules)),
    ]
    return make_text_udf(
        partial(_compute_metrics, lengths=set(rules.max_ngram_shares)),
        ", ".join(schema_fields),
    )("text")


def _compute_metrics(texts: list[bytes], lengths: set[int]) -> pa.StructArray:
    words = split_words(texts)
    cumulative_chars = _cumulative_char_counts(words)
    word_chars = np.diff(cumulative_chars[words.bounds])

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.total(
            words.owner[starts], cumulative_chars[ends] - cumulative_chars[starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_repeated_lines(words)
    shares = {"dup_line_share": compute_char_share(line_starts, line_ends)}
    for length, all_starts, repeat_starts in _find_repeated_ngrams(
        words, lengths | {_WINDOW_WORDS}
    ):
        if length in lengths:
            shares[f"dup_{length}gram_share"] = compute_char_share(
                repeat_starts, _disjoint_ends(repeat_starts, length)
            )
        if length == _WINDOW_WORDS:
            n_repeat_words = words.total(
                words.owner[all_starts], _disjoint_ends(all_starts, length) - all_starts
            )
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=words.count_bytes(_SYMBOL_CHARS),
        n_dup_lines=words.total(words.owner[line_starts]),
        n_repeat_words=n_repeat_words,
        **shares,
    )


def _cumulative_char_counts(words: TokenisedTexts) -> np.ndarray:
    """Return prefix sums of word lengths in code points, starting at 0 and ending with the total."""
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_bytes, "right"),
        minlength=len(words.ends),
    )
    return np.concatenate(
        [[0], np.cumsum(words.ends - words.starts - continuation_counts)]
    )


def _find_repeated_lines(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    bounds = np.searchsorted(words.starts, newlines)
    lines = np.flatnonzero(np.diff(bounds))
    line_hashes = (
        hash_spans(words.data, newlines[lines] + 1, newlines[lines + 1])
        + _text_salts(words)[bounds[lines]]
    )
    duplicate_lines = np.delete(lines, np.unique(line_hashes, return_index=True)[1])
    return bounds[duplicate_lines], bounds[duplicate_lines + 1]


def _find_repeated_ngrams(
    words: TokenisedTexts, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length and the start indices of n-grams repeated within a text, with and without first occurrences.

    An n-gram can only repeat if its prefix does, so only rolling hashes that still have duplicates are extended.
    """
    starts = np.arange(len(words.hashes))
    remaining = words.remaining
    rolling_hashes = _text_salts(words)
    for length in range(1, max(lengths) + 1):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_HASH_MULTIPLIER
            + words.hashes[starts + length - 1]
        )
        if length in lengths:
            _, ngram_idx, counts = np.unique(
                rolling_hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[ngram_idx] > 1
            starts = starts[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]
            yield length, starts, np.delete(
                starts, np.unique(rolling_hashes, return_index=True)[1]
            )


def _text_salts(words: TokenisedTexts) -> np.ndarray:
    """Return a per-text salt for each word, so the same content hashes differently in different texts."""
    return np.repeat(mix64(np.arange(len(words.counts))), words.counts)


def _disjoint_ends(starts: np.ndarray, length: int) -> np.ndarray:
    """Return window end indices, each clipped to the start of the next window so that no word is counted twice."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
