"""Label sentinel-coded values and derive views from the labelled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from statpanel.functions.values import nan_to_null, status_of
from statpanel.model import OK, ROW_ID


def add_value_status(observations: DataFrame) -> DataFrame:
    """Add a ``value_status`` column, leaving sentinels in ``indicator_value`` unchanged."""
    return observations.withColumn("value_status", status_of(col("indicator_value")))


def filter_valid(labelled: DataFrame) -> DataFrame:
    """Keep rows labelled ``ok``, replacing NaN with null so that it ranks last and is excluded from means."""
    valid_df = labelled.filter(col("value_status") == OK)
    return valid_df.withColumn("indicator_value", nan_to_null("indicator_value"))


def select_value_columns(observations: DataFrame) -> DataFrame:
    """Select the identifying columns of each observation, plus its ``value`` and ``unit``."""
    return observations.select(
        ROW_ID,
        "indicator_code",
        "subsection",
        "object_name",
        "object_level",
        "year",
        col("indicator_value").alias("value"),
        col("indicator_unit").alias("unit"),
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *, lenient: bool = False
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types, filling missing columns with null.

    With ``lenient``, values that cannot be cast also become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        if source_types.get(field.name) == field.dataType:
            return col(field.name)
        column = col(field.name) if field.name in source_types else lit(None)
        return (column.try_cast if lenient else column.cast)(field.dataType).alias(
            field.name
        )

    return df.select(*map(conform_column, schema))
