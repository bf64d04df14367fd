"""Synthetic text and small corpora for the tests."""

import re
from itertools import accumulate, product
from random import Random

from pyspark.sql.functions import col, create_map, lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé".split()
_VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 8) for rank in range(len(_VOCABULARY))))

# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = "count key rate copy place order before size share home cell block day path domain part _row row_id _salt"


def generate_text(seed, length: int) -> str:
    """Generate ``length`` random words with Zipf-distributed frequencies."""
    return " ".join(
        Random(seed).choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)
    )


def replace_random_words(text: str, n_edits: int, seed) -> str:
    """Replace ``n_edits`` random words with uniformly sampled, and therefore mostly rare, words."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_VOCABULARY)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark, rows):
    """Create a documents DataFrame from texts or ``(doc_id, text[, source])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, text and "xx", (*rest, "web")[0], len(text) if text else None)
        for doc_id, text, *rest in tuples
    ]
    return spark.createDataFrame(records, SCHEMA).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a very long text and word, and duplicates."""
    return [
        (901, None, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (None, generate_text("no id", 40)),
        (None, None, None),
        (904, generate_text("long", 150_000)),
        (905, "ж" * 300_000),
        (906, generate_text("twice", 40), None),
        (906, generate_text("twice", 40), None),
        (-907, "\x00 𝛽\N{NO-BREAK SPACE}β — İ"),
    ]


def with_colliding_columns(docs):
    """Add columns that collide with internal column names, plus a column with a dotted name and a map column."""
    extra_columns = {name: lit(f"my {name}") for name in COLLIDING_COLUMNS.split()}
    return docs.withColumns(
        {**extra_columns, "a.b": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )


def assert_columns_preserved(result, docs) -> None:
    """Assert that the result starts with the input columns and that the colliding columns keep their values."""
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    actual = result.select(
        *COLLIDING_COLUMNS.split(), "`a.b`", col("tags")["k"]
    ).collect()
    assert set(map(tuple, actual)) == {
        (*(f"my {name}" for name in COLLIDING_COLUMNS.split()), 1, "v")
    }
