"""Parse units of measurement into a multiplier and a base unit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from statpanel.model import PLACEHOLDER_UNITS

# Prefixes of the Russian words for thousand, million and billion, mapped to their base-10 exponents.
_MULTIPLIER_EXPONENTS = {"тыс": 3, "млн|миллион": 6, "млрд|миллиард": 9}

# Kilograms are converted to tonnes.
_KILOGRAMS = "кг"
_TONNES = "тонн"
_KILOGRAM_POWER = -3

# Matches a leading "in" or a trailing "(estimate)" in Russian. Neither affects the unit.
_FILLER_PATTERN = r"\Aв |(?<![^ ])\(оценка\) \z"

# Patterns for full unit names, mapped to their standard abbreviations.
_ABBREVIATIONS = {
    r"рубл(?:ь|я|и|ей)": "руб",
    r"человека?": "чел",
    r"единиц[аы]?": "ед",
    r"штук[аи]?": "шт",
    r"тонн[аы]?": "т",
    r"процент(?:а|ы|ов)?": "%",
}


def is_placeholder_unit(unit: Column) -> Column:
    """Return true for placeholder strings that indicate a missing unit, and false for null."""
    return unit.isNotNull() & unit.isin(*PLACEHOLDER_UNITS)


def is_known_unit(unit: Column) -> Column:
    """Return whether the unit is neither null nor a placeholder."""
    return unit.isNotNull() & ~unit.isin(*PLACEHOLDER_UNITS)


def unit_power(unit: Column) -> Column:
    """Return the base-10 exponent: 6 for ``млн руб.``, 0 for ``руб.``, -3 for ``кг``, null for a missing unit."""
    exponents = [
        when(_normalise_unit_text(unit).rlike(rf"\A(?:{prefix})"), exponent)
        for prefix, exponent in _MULTIPLIER_EXPONENTS.items()
    ]
    measure_exponent = when(
        _strip_multiplier(unit) == _KILOGRAMS, _KILOGRAM_POWER
    ).otherwise(0)
    return when(is_known_unit(unit), coalesce(*exponents, lit(0)) + measure_exponent)


def unit_measure(unit: Column) -> Column:
    """Return the base unit: ``руб.`` for ``в млн руб.``, ``тонн`` for ``кг``, null for a missing unit."""
    return when(
        is_known_unit(unit),
        regexp_replace(_strip_multiplier(unit), rf"\A{_KILOGRAMS}\z", _TONNES),
    )


def abbreviated(measure: Column) -> Column:
    """Return a unit's canonical abbreviation across publications: ``руб`` for ``руб.`` and ``рублей``."""
    normalised = trim(regexp_replace(measure, r"(?U)[.\s]+", " "))
    for pattern, abbreviation in _ABBREVIATIONS.items():
        normalised = regexp_replace(normalised, rf"(?U)\b{pattern}\b", abbreviation)
    return normalised


def rescale(value: Column, exponent: Column) -> Column:
    """Scale ``value`` by ``10**exponent``. Negative exponents use division to avoid inexact factors such as 0.001."""
    factor = F.pow(10.0, F.abs(exponent))
    return when(exponent < 0, value / factor).otherwise(value * factor)


def _normalise_unit_text(unit: Column) -> Column:
    """Lowercase the unit and remove filler words, leaving one space after each remaining word."""
    normalised = regexp_replace(concat(ltrim(lower(unit)), lit(" ")), " +", " ")
    return regexp_replace(normalised, _FILLER_PATTERN, "")


def _strip_multiplier(unit: Column) -> Column:
    return rtrim(
        regexp_replace(
            _normalise_unit_text(unit),
            rf"\A(?:{'|'.join(_MULTIPLIER_EXPONENTS)})[^ ]* ",
            "",
        )
    )
