"""Names and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.operators.labels import add_value_status
from statpanel.sources.parquet import read_parquet, read_release

CURRENT = "raw_observations"
PRIOR = "prior_observations"
LEGACY = "legacy_observations"
SUBMITTED = "submitted_observations"
FEED = "observation_feed"

# Ordered from oldest to newest.
RELEASES = (LEGACY, PRIOR, CURRENT)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transformations."""
    return read_parquet(spark, table_path(data_dir, name))


def release(spark: SparkSession, data_dir: str, name: str = CURRENT) -> DataFrame:
    """Read an observations table with its row order recorded in ``row_id``."""
    return read_release(spark, table_path(data_dir, name))


def load_labelled(spark: SparkSession, data_dir: str, name: str = CURRENT) -> DataFrame:
    """Read a release and add the ``value_status`` column."""
    return add_value_status(release(spark, data_dir, name))
