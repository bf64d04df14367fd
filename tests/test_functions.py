import numpy as np
import pytest
from pyspark.sql.functions import col

from statpanel.functions import formats, patterns, text, units, values
from tests.building import INF, NAN, columns

# Maps each pattern to [matching string, non-matching string].
PERL_REGEX_CASES = {
    "(?P<w>зарплата)": ["Зарплата", "плата"],
    "(?P<моё_имя>.)(?P=моё_имя)": ["тонн", "тон"],
    "{итог}": ["{ИТОГ}", "итог"],
    "зарплата(?#c)": ["зарплата", "c"],
    "[[]1": ["[1]", "1"],
    "[[:alpha:]]": ["ё", ":1"],
    "^[^][:digit:][:^word:]]$": ["я", "]"],
    "[а&&б]": ["&", "в"],
    r"^а{,2}б{2}\p{L}\{": ["аббв{", "аааббв{"],
}


@pytest.fixture
def apply(spark):
    def apply_column_function(function, inputs):
        result_df = columns(spark, place=range(len(inputs)), x=list(inputs)).select(
            "place", function(col("x"))
        )
        return [result for _, result in sorted(result_df.collect())]

    return apply_column_function


def test_only_exact_sentinels_are_missing_and_null_has_no_status(apply):
    inputs = [5.0, -5.0, -99999999.0, -77777777.0, -99999998.9, NAN, INF, None]
    assert apply(values.status_of, inputs) == [
        "ok",
        "ok",
        "no_data",
        "hidden",
        "ok",
        "ok",
        "ok",
        None,
    ]
    assert apply(values.is_usable, inputs) == [
        True,
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_rounding_matches_numpy_and_python(apply):
    fractions = [
        numerator / denominator
        for denominator in (16, 160, 800, 2000)
        for numerator in range(denominator + 1)
    ]
    assert apply(lambda x: formats.round_half_even(x, 4), fractions) == list(
        np.round(fractions, 4)
    )
    assert apply(formats.percent, fractions) == [
        f"{fraction:.1%}" for fraction in fractions
    ]


def test_formats_numbers_with_thousands_separators(apply):
    assert apply(formats.grouped, [0, 12345, None]) == ["0", "12,345", None]
    assert apply(lambda x: formats.grouped(x, 4), [-1530.25, 0.03125]) == [
        "-1,530.2500",
        "0.0312",
    ]


def test_normalises_name_case_punctuation_and_whitespace(apply):
    names = {
        " ОБЪЁМ\N{NO-BREAK SPACE} работ_2, («всего») ": "объем работ 2 всего",
        "…": "",
        None: None,
    }
    assert apply(text.normalise_name, names) == list(names.values())


def test_trigrams_count_code_points(apply):
    assert apply(text.trigrams, ["аб", "абаба", "𝛽аб𝛽"]) == [
        [],
        ["аба", "баб"],
        ["𝛽аб", "аб𝛽"],
    ]


def test_edition_year_extracts_last_four_digit_number(apply):
    titles = {
        "За 2001–2020 годы,\n2024 г.": 2024,
        "2023, № 12345": 2023,
        "без даты": None,
        "２０２４": None,
        None: None,
    }
    assert apply(text.edition_year, titles) == list(titles.values())


def test_regex_treats_only_line_feed_as_line_terminator(apply):
    assert apply(lambda x: patterns.matches(x, "а.*б"), ["а\rб", "а\nб", "А б"]) == [
        True,
        False,
        False,
    ]


def test_detects_invalid_patterns_without_raising(apply):
    assert apply(patterns.is_valid_pattern, ["а|б", "", *PERL_REGEX_CASES]) == [
        True
    ] * (2 + len(PERL_REGEX_CASES))
    assert (
        apply(
            patterns.is_valid_pattern,
            ["(а", "[а-", "*", "[[:colour:]]", "(?#", "(?P=x)", None],
        )
        == [False] * 7
    )


@pytest.mark.parametrize("pattern", PERL_REGEX_CASES)
def test_regex_follows_perl_syntax_where_java_differs(apply, pattern):
    assert apply(
        lambda x: patterns.matches(x, pattern, ignore_case=True),
        PERL_REGEX_CASES[pattern],
    ) == [True, False]


def test_units_split_into_power_and_measure(apply):
    expected = {
        "руб.": (0, "руб."),
        "млн руб.": (6, "руб."),
        "Тысяч рублей": (3, "рублей"),
        " В  тыс.  тонн (оценка) ": (3, "тонн"),
        "кг": (-3, "тонн"),
        "миллиардов кг": (6, "тонн"),
        "тыс. кв. м": (3, "кв. м"),
        "тыс.": (3, ""),
        "в (оценка)": (0, ""),
        "на 10 тыс. человек": (0, "на 10 тыс. человек"),
        "руб.(оценка)": (0, "руб.(оценка)"),
        "ND": (None, None),
        None: (None, None),
    }
    assert list(
        zip(apply(units.unit_power, expected), apply(units.unit_measure, expected))
    ) == list(expected.values())


def test_measures_normalise_to_canonical_abbreviations(apply):
    measures = ["рублей", "руб.", "на 10 тыс. человек", "кв.\N{NO-BREAK SPACE}м"]
    assert apply(units.abbreviated, measures) == ["руб", "руб", "на 10 тыс чел", "кв м"]
