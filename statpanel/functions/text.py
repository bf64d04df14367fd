"""Normalisation and similarity functions for Russian free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    translate,
    trim,
)


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name, replace ``ё`` with ``е``, collapse non-alphanumeric runs to single spaces, and trim."""
    folded = translate(lower(name), "ё", "е")
    return trim(regexp_replace(folded, r"[^\p{L}\p{Nd}]+", " "))


def distinct_words(normalised: Column | str) -> Column:
    """Return the distinct words of a normalised name."""
    return array_remove(array_distinct(split(normalised, " ")), "")


def trigrams(normalised: Column | str) -> Column:
    """Return the distinct character trigrams of a normalised name, without padding."""
    return array_distinct(regexp_extract_all(normalised, lit("(?=(.{3}))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )


def edition_year(source: Column | str) -> Column:
    """Extract the last run of exactly four digits from a publication title, or null if there is none."""
    return regexp_extract(source, r"(?s)\A.*(?<![0-9])([0-9]{4})(?![0-9])", 1).try_cast(
        "int"
    )
