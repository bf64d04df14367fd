"""Read and write the published CSV dialect: UTF-8, semicolons, a header per file, doubled quotes, LF line endings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DoubleType, StructType

from statpanel.functions.columns import named
from statpanel.functions.values import nan_to_null
from statpanel.model import ROW_ID
from statpanel.sources import files

SEPARATOR = ";"

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Export is the slowest processing step. Level 3 takes a third less time than the default, but files are a third larger.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(frame: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write a directory of CSV files without ``row_id``. Nulls, NaNs and empty strings become empty fields."""
    files.require_replaceable(frame.sparkSession, path)
    double_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, DoubleType)
    ]
    (
        frame.drop(ROW_ID)
        .withColumns({name: _format_number(named(name)) for name in double_columns})
        .write.mode("overwrite")
        .options(emptyValue="", **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {}))
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files written by ``write_csv``. All columns are strings unless a schema is given.

    The schema is never inferred, since that would strip leading zeros from territory codes.
    """
    files.require_exists(spark, path)
    return spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS).csv(
        path, schema=schema
    )


def _format_number(number: Column) -> Column:
    """Format a double as its shortest exact string, avoiding scientific notation for sentinels (``-9.9999999E7``)."""
    fixed_point = regexp_replace(
        number.cast("decimal(28,12)").cast("string"), r"(?<!\.)0+$", ""
    )
    needs_fixed_point = (F.abs(number) >= 1e7) & (F.abs(number) < 1e16)
    return when(needs_fixed_point, fixed_point).otherwise(
        nan_to_null(number).cast("string")
    )
