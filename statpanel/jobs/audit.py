"""Check that the stored dimension tables and sample are consistent with the stored full table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from statpanel.model import ROW_ID
from statpanel.operators.dimensions import DIMENSIONS
from statpanel.plans.joins import lookup, union_all
from statpanel.plans.staging import checkpoint
from statpanel.sources import files
from statpanel.sources.layout import FULL, Layout, list_stored_samples
from statpanel.sources.parquet import write_parquet

SAMPLE = "sample"
STALE, MISSING = "stale", "missing"


@dataclass(frozen=True)
class AuditResult:
    """The overall consistency flag, one row of counts per output, and a DataFrame over the written findings."""

    consistent: bool
    summary: DataFrame
    findings: DataFrame


def audit(spark: SparkSession, layout: Layout, findings_path: str) -> AuditResult:
    """Reconcile the dimension tables and the first sample against the full table, comparing content only.

    A row is ``stale`` if it cannot be derived from the full table, and ``missing`` if it is expected but not stored;
    sample rows can only be stale. Findings are written to ``findings_path`` with each row encoded as JSON.
    A missing output raises an error.
    """
    if any(
        files.is_subpath(spark, findings_path, folder)
        for folder in (layout.processed_dir, layout.samples_dir)
    ):
        raise ValueError(
            f"The findings must not be written among the audited outputs, as {findings_path} is"
        )
    samples = list_stored_samples(spark, layout)
    if not samples:
        raise FileNotFoundError(f"No sample in {layout.samples_dir}")
    full_df = layout.read(spark, FULL)
    stored = {name: layout.read(spark, name) for name in DIMENSIONS} | {
        SAMPLE: layout.read(spark, samples[0])
    }
    expected = {
        name: dimension.build(full_df) for name, dimension in DIMENSIONS.items()
    }
    expected[SAMPLE] = lookup(full_df, stored[SAMPLE].select(ROW_ID), [ROW_ID], "semi")

    differences = union_all(
        _diff_tables(name, stored[name], expected[name]) for name in stored
    )
    is_sample = col("output") == SAMPLE
    is_stale = col("problem") == STALE
    findings = write_parquet(differences.filter(is_stale | ~is_sample), findings_path)

    row_counts = [
        df.agg(lit(name).alias("output"), count("*").alias("stored_rows"))
        for name, df in stored.items()
    ]
    summary = checkpoint(
        union_all([*row_counts, findings])
        .groupBy("output")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum(when(is_stale, col("rows")).otherwise(0)).alias("stale_rows"),
            when(~is_sample, F.sum(when(~is_stale, col("rows")).otherwise(0))).alias(
                "missing_rows"
            ),
            (count("problem") == 0).alias("consistent"),
        )
    )
    return AuditResult(summary.filter(~col("consistent")).isEmpty(), summary, findings)


def _diff_tables(output_name: str, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the two tables. Grouping treats null as equal to null, and NaN to NaN."""
    combined_df = union_all(
        [stored.withColumn("surplus", lit(1)), expected.withColumn("surplus", lit(-1))]
    )
    columns = combined_df.drop("surplus").columns
    count_diff = col("surplus")
    diff_df = combined_df.groupBy(*columns).agg(F.sum(count_diff).alias("surplus"))
    return diff_df.filter(count_diff != 0).select(
        lit(output_name).alias("output"),
        when(count_diff > 0, STALE).otherwise(MISSING).alias("problem"),
        F.abs(count_diff).alias("rows"),
        to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("entry"),
    )
