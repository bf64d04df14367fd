"""Vectorised tokenisation and word hashing for batches of texts, avoiding per-word Python loops in tasks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multiplier used by all rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Process texts in chunks of about this size to bound memory use and keep the arrays in the CPU cache.
_CHUNK_BYTES = 1 << 19

_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of tokenised texts, concatenated in ``data`` with a newline before and after each text.

    Text ``t`` starts at byte ``offsets[t]`` and contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    ``starts``, ``ends``, ``hashes`` and ``owner`` (the text index) have one entry per word.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def total(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum integer ``weights`` per text, or count occurrences in ``text_indices`` if no weights are given."""
        return np.bincount(text_indices, weights, len(self.bounds) - 1).astype(np.int64)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that are in ``byte_values``. Each text includes its trailing newline separator."""
        mask = self.data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), self.offsets)
        )


def split_words(texts: Sequence[bytes]) -> TokenisedTexts:
    """Tokenise texts on ASCII whitespace, without normalisation."""
    return _tokenise(texts, _NOT_WHITESPACE)


def split_terms(texts: Sequence[bytes]) -> TokenisedTexts:
    """Tokenise texts into case-folded alphanumeric terms, for matching that ignores case and punctuation."""
    return _tokenise(
        [text.lower() if text.isascii() else _normalise_text(text) for text in texts],
        _LETTER_OR_DIGIT,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads 64-bit values evenly over their range."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. ``data`` needs at least seven bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * ROLLING_HASH_MULTIPLIER
        )

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * (positions_within_groups(extra_blocks) + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_block(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        ),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, remaining: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of the ``length``-word n-gram starting at each word, truncated to ``remaining`` words."""
    ngram_hashes = hashes.copy()
    for offset in range(1, length):
        np.copyto(
            ngram_hashes[:-offset],
            ngram_hashes[:-offset] * ROLLING_HASH_MULTIPLIER + hashes[offset:],
            where=remaining[:-offset] > offset,
        )
    return ngram_hashes


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield small chunks of UTF-8 encoded texts. Texts are never split across chunks, and nulls become empty bytes."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    chunk_ids = np.cumsum(pc.binary_length(encoded).to_numpy() + 1) // _CHUNK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(encoded)]
    ):
        yield encoded[start:end].to_pylist()


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column. ``func`` must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, result_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _tokenise(texts: Sequence[bytes], word_byte_table: bytes) -> TokenisedTexts:
    joined = b"\n".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenisedTexts(
        data,
        offsets,
        bounds,
        starts,
        ends,
        hash_spans(data, starts, ends),
        text_indices,
    )


def _normalise_text(text: bytes) -> bytes:
    """Case-fold the text and replace Latin-1 symbols, general punctuation and CJK punctuation with spaces."""
    casefolded = text.decode(errors="replace").casefold().encode()
    if 0xC2 not in casefolded and 0xE2 not in casefolded and 0xE3 not in casefolded:
        return casefolded
    data = np.frombuffer(bytearray(casefolded), np.uint8)
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >> 1 == 0xE2 >> 1))
    latin_offsets = lead_offsets[data[lead_offsets] == 0xC2]
    punct_offsets = lead_offsets[
        (data[lead_offsets] != 0xC2) & (data[lead_offsets + 1] == 0x80)
    ]
    data[
        np.concatenate(
            [
                latin_offsets,
                latin_offsets + 1,
                punct_offsets,
                punct_offsets + 1,
                punct_offsets + 2,
            ]
        )
    ] = ord(" ")
    return data.tobytes()
