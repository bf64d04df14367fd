"""The data model: schemas, keys and coded values of a long-format statistical panel.

An *observation* is one published value: indicator x breakdown x territory x year x publication.
Observations can have any number of duplicates, so group sizes are unbounded. Analyses therefore first reduce them
to *cells*, one valid value per ``CELL_KEY``. After that a *series* has at most one row per year, a
*cross-section* at most one per territory and a *panel* at most one per territory and year, regardless of
table size. These are the only groups that the library processes in a single task.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

OBSERVATION_SCHEMA = StructType(
    [
        StructField("section", StringType()),
        StructField("indicator_code", StringType()),
        StructField("indicator_name", StringType()),
        StructField("subsection", StringType()),
        StructField("object_name", StringType()),
        StructField("object_level", StringType()),
        StructField("object_oktmo", StringType()),
        StructField("object_okato", StringType()),
        StructField("year", IntegerType()),
        StructField("indicator_value", DoubleType()),
        StructField("indicator_unit", StringType()),
        StructField("comment", StringType()),
        StructField("source", StringType()),
        StructField("version_date", StringType()),
    ]
)
LABELLED_SCHEMA = StructType(
    [*OBSERVATION_SCHEMA.fields, StructField("value_status", StringType())]
)

# Schema compatible with every release: older releases store the year as a 64-bit integer.
ANY_RELEASE_SCHEMA = StructType(
    [
        StructField("year", LongType()) if field.name == "year" else field
        for field in LABELLED_SCHEMA
    ]
)

# Change feed message schema and its two change types.
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("change_kind", StringType()),
        *OBSERVATION_SCHEMA.fields,
    ]
)
UPSERT = "upsert"
DELETE = "delete"

OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA.names)
LABELLED_COLUMNS = tuple(LABELLED_SCHEMA.names)

# A row's unique position in the source files. Defines row order and acts as the final tie-breaker.
ROW_ID = "row_id"

# The publisher's key. It is not unique: territories share codes and publications overlap.
NATURAL_KEY = ("indicator_code", "subsection", "object_oktmo", "year")
# The natural key plus the territory name, which distinguishes districts that share a code.
OBSERVATION_KEY = (
    "indicator_code",
    "subsection",
    "object_name",
    "object_oktmo",
    "year",
)
PANEL_KEY = ("indicator_code", "subsection")
SERIES_KEY = (*PANEL_KEY, "object_name")
CROSS_SECTION_KEY = (*PANEL_KEY, "year")
CELL_KEY = (*SERIES_KEY, "year")

# Value statuses, and the sentinels that mark missing and suppressed data in the value column.
OK = "ok"
NO_DATA = "no_data"
HIDDEN = "hidden"
STATUSES = (OK, NO_DATA, HIDDEN)
NO_DATA_VALUE = -99999999.0
HIDDEN_VALUE = -77777777.0

# Placeholders used in the unit column when there is no unit.
PLACEHOLDER_UNITS = ("ND", "CD")

# Territory levels, and the placeholder code for territories without their own.
REGION = "Регион"
DISTRICT = "Федеральный округ"
COUNTRY = "Страна"
NO_TERRITORY_CODE = "00000000"

# Year range covered by the dataset.
FIRST_YEAR = 2001
LAST_YEAR = 2025
