import pytest

from statpanel.operators import identity
from statpanel.operators.identity import Release, unify_indicators
from statpanel.plans.joins import lookup
from tests.building import frame, row

BRIDGES = "Объём ремонта мостов в малых городах"
SCHOOLS = "Число вечерних школ на конец года"
FERRIES = "Выручка речных паромов частной собственности"


def make_indicator_rows(code, name, start, year=2020, **overrides):
    return [
        row(
            code=code,
            name=name,
            place=f"Область {n}",
            year=year,
            value=start + n,
            **overrides,
        )
        for n in range(8)
    ]


@pytest.fixture(scope="module")
def unified(spark):
    # Synthetic names with deliberate typos, abbreviations and footnote markers.
    old = [
        *make_indicator_rows("typo", "ОБЪЕМ РЕМОНТА МОСТОВ В МАЛ. ГОРОДАХ 1)", 100.0),
        *make_indicator_rows(
            "lookalike", "Объём ремонта мостов в новых городах", 900.0
        ),
        *make_indicator_rows("earlier", BRIDGES, 50.0, year=2005, unit="тыс. человек"),
        *make_indicator_rows("other measure", BRIDGES, 70.0, year=2005, unit="тонн"),
        *make_indicator_rows("namesake", SCHOOLS, 300.0),
        *make_indicator_rows("undecidable", SCHOOLS, 1.0, year=2005),
        *make_indicator_rows("edition 1", FERRIES, 500.0),
        *make_indicator_rows("edition 2", FERRIES.replace("частной", "часной"), 500.0),
        *make_indicator_rows("K1", "Совсем другое", 100.0),
        *make_indicator_rows("small total", "Всего", 100.0),
        *make_indicator_rows("large total", "Всего", 9000.0),
        *make_indicator_rows("total in thousands", "Всего", 500.0, unit="тыс. чел."),
        *make_indicator_rows("one rest", "Прочие", 100.0),
        *make_indicator_rows("another rest", "Прочие", 9000.0),
        *make_indicator_rows("one claimant", "Итого", 100.0, year=2005),
        *make_indicator_rows("another claimant", "Итого", 9000.0, year=2005),
    ]
    prior = [
        *make_indicator_rows("K1", f"{BRIDGES}, прежняя методика", 100.0),
        *make_indicator_rows("A0", SCHOOLS, 200.0),
    ]
    current = [
        row(code="K1", name=BRIDGES.upper()),
        *make_indicator_rows("K1", BRIDGES, 100.0),
        *make_indicator_rows("K2", SCHOOLS, 200.0),
        *make_indicator_rows("K3", SCHOOLS, 300.0),
        *make_indicator_rows("K4", None, 100.0),
        *make_indicator_rows("K5", "Всего", 500_000.0),
        *make_indicator_rows("K6", "Итого", 700.0),
    ]
    releases = [
        Release("old", frame(spark, old), own_codes=True),
        Release("prior", frame(spark, prior)),
        Release("current", frame(spark, current)),
    ]
    return {
        (record.release, record.indicator_code): record
        for record in unify_indicators(releases).collect()
    }


@pytest.mark.parametrize(
    ("release", "code", "stable_code", "basis"),
    [
        ("prior", "K1", "K1", "code"),
        ("old", "typo", "K1", "figures"),
        ("old", "earlier", "K1", "name"),
        ("old", "total in thousands", "K5", "name"),
        ("old", "namesake", "K3", "figures"),
        ("prior", "A0", "K2", "figures"),
        ("old", "edition 2", "old:edition 1", "figures"),
    ],
)
def test_merges_codes_of_same_indicator(unified, release, code, stable_code, basis):
    assert (unified[release, code].stable_code, unified[release, code].basis) == (
        stable_code,
        basis,
    )


@pytest.mark.parametrize("code", ["lookalike", "other measure", "undecidable", "K1"])
def test_does_not_merge_on_name_values_or_code_alone(unified, code):
    assert (unified["old", code].stable_code, unified["old", code].code_count) == (
        f"old:{code}",
        1,
    )


@pytest.mark.parametrize(
    "code",
    [
        "small total",
        "large total",
        "one rest",
        "another rest",
        "one claimant",
        "another claimant",
    ],
)
def test_does_not_merge_same_name_with_conflicting_values_regardless_of_current_code(
    unified, code
):
    assert (unified["old", code].stable_code, unified["old", code].code_count) == (
        f"old:{code}",
        1,
    )


def test_does_not_merge_current_codes_with_different_values_or_null_names(unified):
    assert [unified["current", code].stable_code for code in ("K2", "K3", "K4")] == [
        "K2",
        "K3",
        "K4",
    ]


def test_canonical_name_is_most_frequent_name_in_latest_release(unified):
    assert {
        record.agreed_name for record in unified.values() if record.stable_code == "K1"
    } == {BRIDGES}


def test_fact_table_is_never_used_as_lookup_table(spark, monkeypatch):
    lookup_sizes = []

    def lookup_spy(facts_df, lookup_df, *args, **kwargs):
        lookup_sizes.append(lookup_df.count())
        return lookup(facts_df, lookup_df, *args, **kwargs)

    def make_release_df(code):
        return frame(
            spark,
            [
                record
                for year in range(2001, 2021)
                for record in make_indicator_rows(code, BRIDGES, 100.0, year)
            ],
        )

    monkeypatch.setattr(identity, "lookup", lookup_spy)
    merged_df = unify_indicators(
        [
            Release("old", make_release_df("1.1"), own_codes=True),
            Release("current", make_release_df("K1")),
        ]
    )
    assert sorted(merged_df.select("stable_code", "basis").collect()) == [
        ("K1", "code"),
        ("K1", "figures"),
    ]
    assert max(lookup_sizes) <= 2
