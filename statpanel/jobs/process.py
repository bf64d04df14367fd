"""Process a raw release into the published tables.

The labelled table is written first. The gzip export, the three dimension tables and the sample are then derived
from it concurrently, each reading only the columns it needs.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from statpanel.model import ROW_ID, STATUSES
from statpanel.operators import sampling
from statpanel.operators.dimensions import DIMENSIONS
from statpanel.operators.labels import add_value_status
from statpanel.plans.concurrency import repartition_for_write, run_concurrently
from statpanel.plans.staging import checkpoint
from statpanel.sources import files, stamps
from statpanel.sources.csv import write_csv
from statpanel.sources.layout import FULL, Layout, preview_name, sample_name
from statpanel.sources.parquet import (
    DEFAULT_COMPRESSION,
    Compression,
    read_release,
    write_observations,
    write_parquet,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProcessOptions:
    """Sampling and output options for processing a release."""

    sample_size: int = sampling.DEFAULT_SIZE
    seed: int = sampling.DEFAULT_SEED
    compression: Compression = DEFAULT_COMPRESSION
    gzip_csv: bool = True


DEFAULT_OPTIONS = ProcessOptions()


@dataclass(frozen=True)
class Output:
    """The role, table name and file format of an output directory."""

    role: str
    table: str
    file_format: str


@dataclass(frozen=True)
class InputSummary:
    """A raw release's row count, column count (excluding ``row_id``) and row counts by status, in descending order."""

    rows: int
    columns: int
    statuses: dict[str, int]


@dataclass(frozen=True)
class ProcessResult:
    """The written outputs and an input summary, which is None if the labelled table was already up to date."""

    written: list[Output]
    summary: InputSummary | None


@dataclass(frozen=True)
class _Step:
    """A step that writes ``outputs`` from the labelled table. Outputs depend only on the input and ``settings``."""

    name: str
    outputs: list[Output]
    settings: tuple
    write: Callable[[DataFrame], object]


def process(
    spark: SparkSession,
    input_path: str,
    layout: Layout,
    options: ProcessOptions = DEFAULT_OPTIONS,
    *,
    resume: bool = False,
    after_step: Callable[[str], None] | None = None,
) -> ProcessResult:
    """Write the published tables, overwriting existing outputs.

    With ``resume``, complete outputs built from the same input and options are skipped.
    ``after_step`` is called with the name of each step as it finishes.

    The input fingerprint is recorded in the processed and samples directories and in every output, so a stale output
    that these options do not overwrite is never mistaken for part of the new release.
    """
    labelled_step, *derived_steps = steps = _build_steps(layout, options)
    step_paths = {
        step.name: [layout.path(out.table, out.file_format) for out in step.outputs]
        for step in steps
    }
    output_paths = {path for paths in step_paths.values() for path in paths}
    if any(files.is_subpath(spark, input_path, path) for path in output_paths):
        raise ValueError(f"The outputs would overwrite the input {input_path}")
    # Fingerprint the input before reading it, so that a change mid-run forces a full rebuild on the next run.
    fingerprint = stamps.compute_fingerprint(spark, input_path)

    def run_step(step: _Step, df: DataFrame) -> list[Output]:
        build_key = repr((fingerprint, step.settings))
        if resume and all(
            stamps.has_valid_build_marker(spark, path, build_key)
            for path in step_paths[step.name]
        ):
            log.info("%s is up to date", step.name)
            return []
        step.write(df)
        for path in step_paths[step.name]:
            stamps.write_input_fingerprint(spark, path, fingerprint)
            stamps.write_build_marker(spark, path, build_key)
            log.info("Wrote %s", path)
        if after_step:
            after_step(step.name)
        return step.outputs

    raw_df = read_release(spark, input_path)
    labelled = add_value_status(raw_df)
    for folder in (layout.processed_dir, layout.samples_dir):
        if stamps.read_input_fingerprint(spark, folder) != fingerprint:
            stamps.write_input_fingerprint(spark, folder, fingerprint)
    written = run_step(labelled_step, labelled)
    if written and (stale := layout.stored_paths(spark) - output_paths):
        log.warning(
            "These options do not rewrite %s, which may hold an earlier release",
            ", ".join(sorted(stale)),
        )
    stored_df = layout.read(spark, FULL)
    results = run_concurrently(
        spark, *(partial(run_step, step, stored_df) for step in derived_steps)
    )
    summary = _summarise_input(raw_df, stored_df) if written else None
    return ProcessResult(
        [*written, *(output for result in results for output in result)], summary
    )


def store_labelled(
    labelled: DataFrame, layout: Layout, compression: Compression = DEFAULT_COMPRESSION
) -> DataFrame:
    """Write the full labelled table and return a DataFrame backed by the written files."""
    return write_observations(
        repartition_for_write(labelled), layout.path(FULL), compression
    )


def export_labelled(labelled: DataFrame, layout: Layout) -> None:
    """Write the full labelled table as gzip CSV."""
    write_csv(repartition_for_write(labelled), layout.path(FULL, "csv_gz"), gzip=True)


def store_dimension(
    labelled: DataFrame,
    layout: Layout,
    name: str,
    compression: Compression = DEFAULT_COMPRESSION,
) -> DataFrame:
    """Write a sorted dimension table as Parquet and CSV, and return a DataFrame backed by the Parquet files."""
    dimension = DIMENSIONS[name]
    sorted_df = checkpoint(dimension.build(labelled).orderBy(*dimension.order()))
    stored_df, _ = run_concurrently(
        labelled.sparkSession,
        lambda: write_parquet(sorted_df, layout.path(name), compression),
        lambda: write_csv(sorted_df, layout.path(name, "csv")),
    )
    return stored_df


def store_sample(
    labelled: DataFrame, layout: Layout, options: ProcessOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the stratified sample as Parquet, CSV and a CSV preview, and return it with its ``position`` column."""
    size = options.sample_size
    sample_df = checkpoint(sampling.stratified_sample(labelled, size, options.seed))
    output_df = sample_df.drop("position")
    run_concurrently(
        labelled.sparkSession,
        lambda: write_parquet(
            output_df, layout.path(sample_name(size)), options.compression
        ),
        lambda: write_csv(output_df, layout.path(sample_name(size), "csv")),
        lambda: write_csv(
            sampling.preview(output_df), layout.path(preview_name(size), "csv")
        ),
    )
    return sample_df


def _summarise_input(raw_df: DataFrame, stored_df: DataFrame) -> InputSummary:
    """Summarise the input. Reading back ``value_status`` is cheaper than counting full rows during the write."""
    status_aggs = (
        count_if(col("value_status") == status).alias(status) for status in STATUSES
    )
    counts = stored_df.agg(count("*").alias("rows"), *status_aggs).first()
    statuses = sorted(
        (status for status in STATUSES if counts[status]),
        key=lambda status: (-counts[status], status),
    )
    return InputSummary(
        counts["rows"],
        len(raw_df.drop(ROW_ID).columns),
        {status: counts[status] for status in statuses},
    )


def _build_steps(layout: Layout, options: ProcessOptions) -> list[_Step]:
    compression = options.compression
    size = options.sample_size

    def build_outputs(role: str, table: str) -> list[Output]:
        return [Output(role, table, "parquet"), Output(role, table, "csv")]

    write_full = partial(store_labelled, layout=layout, compression=compression)
    steps = [_Step(FULL, [Output(FULL, FULL, "parquet")], (compression,), write_full)]
    if options.gzip_csv:
        write_export = partial(export_labelled, layout=layout)
        steps.append(_Step("export", [Output(FULL, FULL, "csv_gz")], (), write_export))
    for name in DIMENSIONS:
        write_dimension = partial(
            store_dimension, layout=layout, name=name, compression=compression
        )
        steps.append(
            _Step(name, build_outputs(name, name), (compression,), write_dimension)
        )
    sample_outputs = [
        *build_outputs("sample", sample_name(size)),
        Output("preview", preview_name(size), "csv"),
    ]
    write_sample = partial(store_sample, layout=layout, options=options)
    return [
        *steps,
        _Step("sample", sample_outputs, (compression, options.seed), write_sample),
    ]
