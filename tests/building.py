"""Test data builders with defaults, so that a test specifies only the relevant columns."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from statpanel.model import FEED_SCHEMA, LABELLED_SCHEMA, OBSERVATION_SCHEMA, REGION

NAN = float("nan")
INF = float("inf")
START_TIME = datetime(2026, 3, 1, tzinfo=UTC)

RAW_ARROW_SCHEMA = to_arrow_schema(OBSERVATION_SCHEMA).insert(
    0, pa.field("row_id", pa.int64())
)
LABELLED_ARROW_SCHEMA = to_arrow_schema(LABELLED_SCHEMA).insert(
    0, pa.field("row_id", pa.int64())
)
FEED_ARROW_SCHEMA = to_arrow_schema(FEED_SCHEMA)

# Default values for a synthetic observation.
_ROW_DEFAULTS = {
    "section": "Население",
    "indicator_code": "K1",
    "indicator_name": "Число жителей",
    "subsection": "CD",
    "object_name": "Северная область",
    "object_level": REGION,
    "object_oktmo": "01000000",
    "object_okato": "01000000",
    "year": 2020,
    "indicator_value": 1.0,
    "indicator_unit": "чел.",
    "comment": "CD",
    "source": "Сборник, 2024",
    "version_date": "2026-01-01",
    "value_status": "ok",
}
_COLUMN_ALIASES = {
    "code": "indicator_code",
    "name": "indicator_name",
    "place": "object_name",
    "level": "object_level",
    "oktmo": "object_oktmo",
    "value": "indicator_value",
    "unit": "indicator_unit",
    "status": "value_status",
}


def row(**overrides) -> dict:
    """Build an observation from the defaults, overriding columns by name or alias."""
    return _ROW_DEFAULTS | {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }


def make_message(
    message_id: int,
    hour: float | None,
    kind: str | None = "upsert",
    delay: float = 0,
    **overrides
) -> dict:
    """Build a feed message published ``hour`` hours after ``START_TIME`` and received ``delay`` hours later."""
    return row(**overrides) | {
        "message_id": message_id,
        "published_at": None if hour is None else START_TIME + timedelta(hours=hour),
        "received_at": START_TIME + timedelta(hours=(hour or 0) + delay),
        "change_kind": kind,
    }


def make_arrow_table(rows, schema: pa.Schema = RAW_ARROW_SCHEMA) -> pa.Table:
    """Build an Arrow table, defaulting ``row_id`` to the 1-based row position."""
    return pa.Table.from_pylist(
        [{"row_id": row_id} | record for row_id, record in enumerate(rows, start=1)],
        schema,
    )


def frame(spark, rows, schema: pa.Schema = RAW_ARROW_SCHEMA):
    """Create a DataFrame from the rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def columns(spark, **values):
    """Create a DataFrame from a list of values per column."""
    return spark.createDataFrame(pa.table(values))


def write(path, rows, schema: pa.Schema = RAW_ARROW_SCHEMA) -> str:
    """Write the rows as one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)
