"""Find candidate credentials and extract the features that the forest classifier uses to reject false positives."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise

import numpy as np

CONTEXT_CHARS = 48
MAX_WORD_LENGTH = 16

_LONG_TOKEN = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9_-]{8,}+)*+={0,2}"
)
_ASSIGNMENT = re.compile(r":=|[:=]>?")
# A value ends at the next delimiter. A quoted value that starts with a delimiter ends at its closing quote.
_ASSIGNED_VALUE = re.compile(
    r"""[ \t]*+(?:["']?([^\s"',;]++)|"([^"\n]++)"|'([^'\n]++)')"""
)
_QUERY_NAME = re.compile(r"[?&][\w.-]++$")
_QUERY_VALUE = re.compile(r"""([^\s"',;&]++)""")
_CREDENTIAL_NAME = re.compile(
    r"""(?i)(pass(word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)["']?[ \t]*$"""
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")

_LETTERS = re.compile(r"[a-z]{3,}")
# Character classes: 0 = lowercase, 1 = uppercase, 2 = digit, 3 = other.
_BYTE_TO_CHAR_CLASS = bytes(
    0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
    for char in (bytes([byte]) for byte in range(256))
)
_NUM_CHAR_CLASSES = 4
_WORD_BUCKETS = 32


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield sorted, non-overlapping ``(start, end)`` spans of candidate credentials.

    A candidate is a run of twenty or more token characters, a value assigned to a name such as ``password``, or the
    password in a URL. The last two can have any non-zero length. Matching deliberately favours recall; the classifier
    filters out false positives.
    """
    spans = [match.span() for match in _LONG_TOKEN.finditer(text)]
    if "=" in text or ":" in text:
        url_password_spans = dict(
            match.span(1) for match in _URL_PASSWORD.finditer(text)
        )
        spans += [
            *url_password_spans.items(),
            *_find_assigned_value_spans(text, url_password_spans),
        ]
    prev_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > prev_end:
            yield max(start, prev_end), end
            prev_end = end


def extract_candidate_features(
    value: str,
    left_context: str,
    right_context: str,
    path: str,
    dictionary: frozenset[str],
) -> list[float]:
    """Extract length, entropy, character class, transition, dictionary coverage, and hashed path and context features."""
    char_classes = value.encode().translate(_BYTE_TO_CHAR_CLASS)
    n_bytes = max(len(char_classes), 1)
    n_transitions = max(len(char_classes) - 1, 1)
    transitions = Counter(pairwise(char_classes))
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    preceding_words = _LETTERS.findall(left_context.lower())
    return [
        len(value),
        entropy,
        entropy / math.log2(max(len(value), 2)),
        sum(abs(ord(second) - ord(first)) <= 1 for first, second in pairwise(value))
        / n_transitions,
        sum(count for (first, second), count in transitions.items() if first != second)
        / n_transitions,
        dictionary_coverage(value, dictionary),
        left_context.rstrip("\"' \t").endswith(("=", ":", "=>")),
        _CREDENTIAL_NAME.search(left_context.rstrip("\"' \t=:>")) is not None,
        *(
            char_classes.count(char_class) / n_bytes
            for char_class in range(_NUM_CHAR_CLASSES)
        ),
        *(
            transitions[first, second] / n_transitions
            for first in range(_NUM_CHAR_CLASSES)
            for second in range(_NUM_CHAR_CLASSES)
        ),
        *_hashed_word_counts(_LETTERS.findall(path.lower())),
        *_hashed_word_counts(preceding_words[-1:]),
        *_hashed_word_counts(preceding_words[-2:-1]),
        *_hashed_word_counts(_LETTERS.findall(right_context.lower())[:1]),
    ]


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words of three or more letters (greedy longest match)."""
    covered_chars = 0
    for letter_run in _LETTERS.findall(value.lower()):
        pos = 0
        while pos < len(letter_run):
            lengths = range(min(MAX_WORD_LENGTH, len(letter_run) - pos), 2, -1)
            match_length = next(
                (
                    length
                    for length in lengths
                    if letter_run[pos : pos + length] in dictionary
                ),
                0,
            )
            covered_chars += match_length
            pos += match_length or 1
    return covered_chars / max(len(value), 1)


def _find_assigned_value_spans(
    text: str, excluded_starts: Container[int]
) -> Iterator[tuple[int, int]]:
    """Yield the span of each value assigned to a credential name, unless its start is in ``excluded_starts``."""
    pos = 0
    while operator_match := _ASSIGNMENT.search(text, pos):
        pos = operator_match.end()
        left_context = text[
            max(operator_match.start() - CONTEXT_CHARS, 0) : operator_match.start()
        ]
        if pos in excluded_starts or not _CREDENTIAL_NAME.search(left_context):
            continue
        if value_match := (
            _QUERY_NAME.search(left_context) and _QUERY_VALUE.match(text, pos)
        ) or _ASSIGNED_VALUE.match(text, pos):
            yield value_match.span(value_match.lastindex)
            # Rescan the last two characters, since the value may end with another assignment operator.
            pos = max(pos, value_match.end() - 2)


def _hashed_word_counts(words: list[str]) -> list[int]:
    buckets = np.array(
        [zlib.crc32(word.encode()) % _WORD_BUCKETS for word in words], int
    )
    return np.bincount(buckets, minlength=_WORD_BUCKETS).tolist()
