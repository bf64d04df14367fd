"""Rounding and display formats. Rounding is half-to-even, and nulls propagate."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, rint


def round_half_even(number: Column, decimals: int = 0) -> Column:
    """Round half to even in binary floating point, as NumPy does. ``bround`` works in decimal and can differ."""
    scale = 10.0**decimals
    return rint(number * scale) / scale


def grouped(number: Column | str, decimals: int = 0) -> Column:
    """Format a number with thousands separators: ``12,345``."""
    return format_number(number, decimals)


def percent(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal place: ``92.4%``."""
    return concat(format_number(share * 100, 1), lit("%"))


def span(start_year: Column | str, end_year: Column | str) -> Column:
    """Format a year range with an en dash: ``2001–2025``."""
    return concat(start_year, lit("–"), end_year)


def text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any column is null."""
    return concat(*(lit(part) if isinstance(part, str) else part for part in parts))


def quote_value(value: Column | str) -> Column:
    """Wrap a value in double quotes to make extra whitespace visible. Null is rendered as an unquoted ``null``."""
    return coalesce(concat(lit('"'), value, lit('"')), lit("null"))
