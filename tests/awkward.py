"""Small, deliberately dirty synthetic test data for all input tables.

Covers nulls in every column, NaN, infinities, signed zeros, ties, edge-case strings, shared codes, chains of
republished values, and a hot key with a third of the rows. The files are not in ``row_id`` order.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statpanel.model import (
    COUNTRY,
    DISTRICT,
    HIDDEN_VALUE,
    NO_DATA_VALUE,
    OBSERVATION_COLUMNS,
    REGION,
)
from tests.building import (
    FEED_ARROW_SCHEMA,
    INF,
    LABELLED_ARROW_SCHEMA,
    NAN,
    RAW_ARROW_SCHEMA,
    START_TIME,
    make_arrow_table,
    make_message,
    row,
)

_NAMES = [
    "Валовой региональный продукт",
    "Численность населения на начало года",
    "Среднемесячная номинальная заработная плата",
    "Среднемесячная\nзаработная плата",
    "Реальная заработная плата. Среднемесячная",
    "Невыплаченная ЗАРПЛАТА",
    "Объём ремонта мостов; оценка",
    'Площадь складов категории "А"',
    "Всего",
    "Всего",
    "…",
]
_SECTIONS = [
    "Здравоохранение",
    "здравоохранение ",
    "Труд | кадры",
    "",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "📈",
]
_TEXTS = [
    "",
    " ",
    "NULL",
    "a;b",
    '"',
    'в "кавычках"',
    "две\nстроки",
    "две\r\nстроки",
    "конец\\",
    "#1",
    "📈" * 70,
]
_EDGE_CASE_VALUES = [
    NO_DATA_VALUE,
    NO_DATA_VALUE,
    HIDDEN_VALUE,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -5.0,
    7.0,
    NO_DATA_VALUE + 0.5,
]
_PLACES = [
    *(
        (f"Область {number}", REGION, f"{number - number % 5 // 4:02}100000")
        for number in range(16)
    ),
    ("Западный округ", DISTRICT, "00000000"),
    ("Восточный округ", DISTRICT, "00000000"),
    ("Вся страна", COUNTRY, "00000000"),
]
_YEARS = [2000, 2014, 2016, 2017, 2021, 2022, 2023, 2025]


def write_edge_case_tables(
    output_dir: Path, *, empty: bool = False, seed: int = 7
) -> str:
    """Write all input tables to ``output_dir`` and return its path. With ``empty``, the tables have no rows."""
    rng = random.Random(seed)
    clean_rows = _generate_clean_rows(rng)
    current_rows = _generate_dirty_rows(clean_rows, rng)
    older_rows = [
        record
        for record in clean_rows
        if record["year"] < 2025 and record["indicator_code"] != "K3"
    ]
    revised_rows = [
        record
        | {"indicator_value": rng.choice([record["indicator_value"]] * 4 + [3.0])}
        for record in older_rows
    ]
    prior_rows = [
        record
        for record in _generate_dirty_rows([*revised_rows, row(code="K99")], rng)
        if record["indicator_value"] is not None
    ]
    legacy_schema = RAW_ARROW_SCHEMA.remove(
        RAW_ARROW_SCHEMA.get_field_index("version_date")
    ).set(9, pa.field("year", pa.int64()))
    tables = {
        "raw_observations": make_arrow_table(current_rows),
        "prior_observations": make_arrow_table(prior_rows),
        "legacy_observations": make_arrow_table(
            _generate_dirty_rows(_build_legacy_rows(older_rows), rng), legacy_schema
        ),
        "submitted_observations": _build_submissions_table(current_rows, rng),
        "observation_feed": _build_feed_table(current_rows, rng),
        "csv_records": _build_records_table(current_rows, rng),
        "issue_reports": _build_reports_table(current_rows, rng),
        "territory_parents": _build_parents_table(),
        "search_requests": _build_requests_table(),
    }
    for name, table in tables.items():
        row_indices = [] if empty else rng.sample(range(table.num_rows), table.num_rows)
        pq.write_table(
            table.take(pa.array(row_indices, pa.int64())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_clean_rows(rng):
    def generate_value(code, year, place):
        # Each code above 5 duplicates the previous code's values for one year.
        is_duplicate = code > 5 and year == _YEARS[code - 6]
        return round(
            random.Random(f"{code - is_duplicate}/{year}/{place}").uniform(10, 1e4), 1
        )

    return [
        row(
            code=f"K{code}",
            name=name,
            section=_SECTIONS[code % len(_SECTIONS)],
            place=place,
            level=level,
            oktmo=oktmo,
            year=year,
            value=generate_value(code, year, place),
            unit="млн руб." if code % 3 == 0 and year > 2020 else "тыс. руб.",
            source=rng.choice(
                [
                    "Свод за 2001–2020 годы, 2024 г.",
                    "Свод 2025, № 12345",
                    "Свод без даты",
                ]
            ),
        )
        for code, name in enumerate(_NAMES)
        for place, level, oktmo in _PLACES
        for year in _YEARS
    ]


def _generate_dirty_rows(clean_rows, rng):
    def corrupt(record):
        corrupted = dict(record, comment=rng.choice(_TEXTS))
        for column in OBSERVATION_COLUMNS:
            if rng.random() < 0.05:
                corrupted[column] = None
            elif rng.random() < 0.02 and isinstance(corrupted[column], str):
                corrupted[column] = rng.choice(
                    [corrupted[column].upper(), f" {corrupted[column]}", "ND", ""]
                )
        if rng.random() < 0.5:
            corrupted["indicator_value"] = rng.choice(_EDGE_CASE_VALUES)
        return corrupted

    dirty_codes = {"K0", "K1", "K2", "K3", "K4"}
    base_rows = [
        (
            corrupt(record)
            if record["indicator_code"] in dirty_codes and rng.random() < 0.2
            else record
        )
        for record in clean_rows
    ]
    duplicate_rows = [
        corrupt(record) for record in rng.choices(clean_rows, k=len(clean_rows) // 4)
    ]
    hot_key_rows = [corrupt(clean_rows[5]) for _ in range(len(clean_rows) * 3 // 4)]
    return [*base_rows, *duplicate_rows, *hot_key_rows, dict.fromkeys(clean_rows[0])]


def _build_legacy_rows(rows):
    name_transforms = [
        str.upper,
        lambda name: f"{name} 1)",
        lambda name: name.replace("ё", "е"),
        lambda name: name[1:],
    ]

    def to_legacy_row(record):
        number = int(record["indicator_code"][1:])
        edition = record["year"] % 2
        transform = name_transforms[(number + edition) % len(name_transforms)]
        return record | {
            "indicator_code": f"{number}.{edition}",
            "indicator_name": transform(record["indicator_name"]),
        }

    shared_code_rows = [row(code="many", name=name) for name in _NAMES[5:]]
    return [
        *(to_legacy_row(record) for record in rows if record["year"] > 2021),
        *shared_code_rows,
    ]


def _build_submissions_table(rows, rng):
    labels = ["ok"] * 30 + ["no_data", "hidden", "OK", " ok", "", None]
    dirty_rows = [
        record | {"value_status": rng.choice(labels), "batch_tag": "b"}
        for record in rng.sample(rows, 300)
    ]
    valid_rows = [
        row(source="Аккуратный", year=year, batch_tag="a") for year in (2001, 2020)
    ]
    sparse_rows = [
        row(source="Скупой", status="hidden", value=HIDDEN_VALUE),
        row(source="Без лет", year=None),
    ]
    return make_arrow_table(
        [*dirty_rows, *valid_rows, *sparse_rows],
        LABELLED_ARROW_SCHEMA.append(pa.field("batch_tag", pa.string())),
    )


def _build_feed_table(rows, rng):
    base_rows = [*rng.sample(rows, 60), row(code="K77")]
    messages = [
        make_message(
            number,
            rng.choice([None, *(quarter / 4 for quarter in range(12)), 23.99, 24, 200]),
            rng.choice(["upsert"] * 8 + ["delete", "delete", "UPSERT", None]),
            rng.choice([0, 0, 24, 24.01, 400]),
            **rng.choice(base_rows)
            | {
                "indicator_value": rng.choice([*_EDGE_CASE_VALUES, None, 5e3, 5e3, 5e3])
            },
        )
        for number in range(900)
    ]
    return make_arrow_table(
        [*messages, *rng.choices(messages, k=60)], FEED_ARROW_SCHEMA
    )


def _build_records_table(rows, rng):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if {";", '"'} & set(text) or rng.random() < 0.1
            else text
        )

    def format_record(record):
        return ";".join(format_field(record[column]) for column in OBSERVATION_COLUMNS)

    header = ";".join(OBSERVATION_COLUMNS)
    valid_line = format_record(row())
    lines = [
        *map(format_record, rng.sample(rows, 120)),
        *(
            format_record(row(year=year))
            for year in ["20", "2020\n", "0999", "２０２０", " 2020"]
        ),
        *(
            format_record(row(value=value))
            for value in [
                "1,5",
                "-",
                "1.",
                ".5",
                "+1",
                "1e3",
                "-2.5E-3",
                "1d",
                "1e999",
                "1\n",
            ]
        ),
        format_record(row(comment='"' * 20_000 + "я" * 50_000)),
        *[
            None,
            "",
            " ",
            ";" * 13,
            header,
            "\N{ZERO WIDTH NO-BREAK SPACE}" + header,
            header.upper(),
        ],
        *[
            valid_line + ";",
            valid_line[:30],
            '"' + valid_line,
            valid_line + '"',
            'a"b"' + valid_line,
            '"a"b' + ";" * 13,
        ],
    ]
    return pa.table(
        {
            "record_id": range(len(lines)),
            "file_name": ["a.csv"] * len(lines),
            "record_text": lines,
        }
    )


def _build_reports_table(rows, rng):
    def make_report(issue_id, record):
        code = record["indicator_code"]
        place = record["object_name"] or ""
        values = [record["indicator_value"], 7.0, 0.0, NAN, None, 123.0]
        return {
            "issue_id": issue_id,
            "reported_at": START_TIME,
            "indicator_codes": rng.choice(
                [[code], [code], [code, code, None, "K404"], [None], [], None]
            ),
            "object_name": rng.choice(
                [place, f" {place.upper()} ", f"{place}\N{NO-BREAK SPACE}", None]
            ),
            "year": record["year"],
            "seen_value": rng.choice(values),
            "expected_value": rng.choice(values),
        }

    table = pa.Table.from_pylist(
        [make_report(*indexed_row) for indexed_row in enumerate(rng.sample(rows, 200))]
    )
    return table.set_column(4, "year", table["year"].cast(pa.int32()))


def _build_parents_table():
    edges = [
        *(
            (f"Область {number}", "Западный округ", 2001, None)
            for number in (1, 2, 3, 3)
        ),
        ("Область 4", "Западный округ", 2001, 2016),
        ("Область 4", "Восточный округ", 2016, None),
        ("Область 4", "Восточный округ", 2010, 2022),
        ("Область 0", "Область 1", 2001, None),
        ("Область 7", "Область 7", 2001, None),
        *(
            (district, "Вся страна", 2001, None)
            for district in ("Западный округ", "Восточный округ")
        ),
        ("Исчезнувший округ", "Вся страна", 2001, 2014),
    ]
    schema = pa.schema(
        {
            "object_name": "string",
            "parent_name": "string",
            "year_from": "int32",
            "year_to": "int32",
        }
    )
    return pa.table(list(zip(*edges)), schema=schema)


def _build_requests_table():
    searches = [
        *(
            (None, text)
            for text in [
                "зарплата",
                "зарплата",
                "",
                None,
                "(",
                "[а-",
                r"^\w+ региональный",
                "плата$",
            ]
        ),
        ("indicator_name", "среднемесячная.*плата"),
        ("indicator_name", "объем"),
        ("section", "ЗДРАВО"),
        ("Section", "("),
        ("comment", "CD"),
        ("indicator_code", r"^k\d$"),
        ("primary_unit", ""),
    ]
    fields, texts = zip(*searches)
    return pa.table(
        {
            "request_id": range(len(searches)),
            "search_field": fields,
            "search_text": texts,
        }
    )
