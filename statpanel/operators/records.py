"""Validation and parsing of raw CSV records.

Spark's CSV reader repairs stray quotes and accepts non-standard numbers such as ``1d``, which would let malformed
records through. These patterns accept only the published CSV dialect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from statpanel.model import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from statpanel.operators.labels import add_value_status

LOADED = "loaded"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or delimiters. Possessive
# quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_YEAR_PATTERN = r"\A(?:[0-9]{4})?\z"
_NUMBER_PATTERN = r"\A(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)?\z"

_HEADER = ";".join(OBSERVATION_COLUMNS)
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record_text``, adding its ``outcome`` and, if ``loaded``, its typed fields and value status.

    The other outcomes are ``blank``, ``header``, ``bad_shape``, ``bad_year`` and ``bad_value``. Empty fields
    become null, and whitespace is not trimmed.
    """
    record = col("record_text")
    fields = {
        name: get("_fields", index) for index, name in enumerate(OBSERVATION_COLUMNS)
    }
    outcome = (
        when(record.isNull() | (record == ""), "blank")
        .when(record.isin(_HEADER, _BYTE_ORDER_MARK + _HEADER), "header")
        .when(~array_size("_fields").eqNullSafe(len(fields)), "bad_shape")
        .when(~fields["year"].rlike(_YEAR_PATTERN), "bad_year")
        .when(~fields["indicator_value"].rlike(_NUMBER_PATTERN), "bad_value")
        .otherwise(LOADED)
    )
    is_loaded = col("outcome") == LOADED
    typed_columns = [
        when(is_loaded & (fields[field.name] != ""), fields[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in OBSERVATION_SCHEMA
    ]
    # Wrap the split in a generator so it runs once per record; a plain column would be inlined into every filter.
    tokenized = records.withColumn("_fields", explode(array(_split_fields(record))))
    return add_value_status(
        tokenized.withColumn("outcome", outcome).select(
            *records.columns, "outcome", *typed_columns
        )
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when(~record.contains('"'), split(record, ";")).when(
        record.rlike(_RECORD_PATTERN), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
