import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from statpanel.llm.frames import most_frequent_words, sum_over_parts
from statpanel.llm.words import iter_text_chunks, split_terms, split_words
from tests.building import columns


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x00é𝛽 \n\t\x0b\x1c\xa0", max_size=40).map(str.encode), max_size=6
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    actual = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert actual.counts.tolist() == [len(text.split()) for text in texts]
    assert [
        actual.data[start:end].tobytes()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert (
        len(set(expected))
        == len(set(actual.hashes))
        == len(set(zip(expected, actual.hashes)))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = [
        b"a" * position + b"b" + b"a" * (99 - position) for position in range(100)
    ]
    assert len(set(split_words(variants).hashes)) == 100


def test_terms_ignore_unicode_case_and_punctuation():
    terms = split_terms(
        ["«STRASSE»—Été,\xa0ДОМ。x".encode(), "straße été дом x".encode(), b"\xff\xe2"]
    )
    assert terms.hashes[:4].tolist() == terms.hashes[4:8].tolist()
    assert terms.counts.tolist() == [4, 4, 1]


def test_chunking_preserves_order_and_never_splits_texts():
    texts = ["a" * 400_000, None, "b" * 2_000_000, "c"]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 1
    assert [text.decode() for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


def test_most_frequent_words_respects_limit_without_splitting_ties(spark):
    counts = columns(spark, word=list("aabcde"), count=[3, 3, 4, 2, 2, 1])
    assert [
        most_frequent_words(counts, limit, 2)[0].to_pylist() for limit in (3, 9)
    ] == [["a", "b"], ["a", "b", "c", "d"]]


def test_sum_over_parts_adds_arrays_elementwise(spark):
    parts = columns(spark, part=[0, 0, 5], amount=[1.0, 2.0, 4.0])
    total = sum_over_parts(
        parts, lambda rows: np.arange(6.0) * sum(rows["amount"].to_pylist()), (2, 3)
    )
    assert total.tolist() == [[0, 7, 14], [21, 28, 35]]
