"""Queries that draw samples with a target size of 1,000 observations."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.jobs.process import store_sample
from statpanel.operators import sampling
from statpanel.plans.staging import scratch_path
from statpanel.queries.tables import load_labelled, release
from statpanel.sources.layout import Layout


def sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample quota for each section and territory level."""
    return sampling.quotas(release(spark, data_dir))


SAMPLE_QUOTAS_SQL = """
SELECT section, object_level, count(*) AS stratum_rows,
       least(greatest(round_even(1000 * count(*) / (SELECT count(*) FROM raw_observations), 0), 1),
             count(*))::BIGINT AS quota
FROM raw_observations WHERE section IS NOT NULL AND object_level IS NOT NULL GROUP BY section, object_level
"""


def union_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the full quota from every stratum. Unlike the trimmed sample, this never drops a stratum."""
    return sampling.draw_stratified_sample(load_labelled(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw and write a proportional sample stratified by section and territory level."""
    return store_sample(
        load_labelled(spark, data_dir), Layout.under(scratch_path(spark, "sample"))
    )


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample and its lightweight CSV preview, and return the preview rows."""
    return sampling.preview(stratified_sample(spark, data_dir))


def sample_exact_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of exactly 1,000 rows in random order."""
    return sampling.uniform_sample(release(spark, data_dir))
