"""Release processing queries: ingestion, labelling, export and reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from statpanel.jobs.explore import build_example_tables
from statpanel.jobs.intake import load_records
from statpanel.jobs.process import (
    Output,
    export_labelled,
    process,
    store_dimension,
    store_labelled,
)
from statpanel.model import LABELLED_COLUMNS, LABELLED_SCHEMA, OBSERVATION_COLUMNS, OK
from statpanel.operators.dimensions import DIMENSIONS, catalogue
from statpanel.operators.records import LOADED
from statpanel.plans.concurrency import run_concurrently
from statpanel.plans.joins import union_all
from statpanel.plans.numbering import with_row_number
from statpanel.plans.staging import scratch_path
from statpanel.queries import sql
from statpanel.queries.dimensions import BUILD_CATALOGUE_SQL, BUILD_OBJECTS_SQL
from statpanel.queries.profiling import SECTION_VALID_COUNTS_SQL, STATUS_COUNTS_SQL
from statpanel.queries.samples import SAMPLE_QUOTAS_SQL
from statpanel.queries.tables import CURRENT, load_labelled, table, table_path
from statpanel.sources import files
from statpanel.sources.csv import read_csv, write_csv
from statpanel.sources.layout import FULL, Layout, build_inventory, shape
from statpanel.sources.parquet import (
    CODECS,
    Compression,
    with_file_order,
    write_parquet,
)

_STORED_SHAPES = f"""(
    SELECT 'full' AS output, count(*) AS row_count, 15 AS column_count FROM raw_observations
    UNION ALL SELECT 'catalogue', count(*), 4 FROM ({BUILD_CATALOGUE_SQL})
    UNION ALL SELECT 'objects', count(*), 4 FROM ({BUILD_OBJECTS_SQL})
    UNION ALL SELECT 'sections', count(DISTINCT section), 6 FROM raw_observations)"""


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw release and add ``file_order``, each row's position in the source files."""
    return with_file_order(table(spark, data_dir, CURRENT), "file_order")


def label_value_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation as valid, missing or suppressed."""
    return load_labelled(spark, data_dir)


LABEL_VALUE_STATUS_SQL = f"SELECT * FROM {sql.labelled_subquery()}"


def process_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all release outputs, then read each back to report its row and column counts."""
    layout = Layout.under(scratch_path(spark, "release"))

    def read_output_shape(output: Output) -> DataFrame:
        id_columns = lit(output.role).alias("output"), lit(output.file_format).alias(
            "format"
        )
        return shape(layout.read(spark, output.table, output.file_format)).select(
            *id_columns, "*"
        )

    outputs = process(spark, table_path(data_dir, CURRENT), layout).written
    return union_all(
        run_concurrently(
            spark, *(partial(read_output_shape, output) for output in outputs)
        )
    )


PROCESS_RELEASE_SQL = f"""
SELECT output,
       unnest(CASE output WHEN 'full' THEN ['parquet', 'csv_gz'] WHEN 'preview' THEN ['csv']
              ELSE ['parquet', 'csv'] END) AS format,
       row_count, column_count
FROM (FROM {_STORED_SHAPES}
      UNION ALL
      SELECT unnest(['sample', 'preview']), least(coalesce(sum(quota), 0), 1000)::BIGINT, 15
      FROM ({SAMPLE_QUOTAS_SQL}))
"""


def quick_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the release and return the metrics printed by the ``process``, ``info`` and ``examples`` commands."""
    layout = Layout.under(scratch_path(spark, "quick-start"))
    summary = process(spark, table_path(data_dir, CURRENT), layout).summary
    inventory_df, examples = run_concurrently(
        spark,
        lambda: build_inventory(spark, layout),
        lambda: build_example_tables(spark, layout),
    )

    def build_metrics_df(metrics: dict[str, int]) -> DataFrame:
        rows = [
            (position, *metric)
            for position, metric in enumerate(metrics.items(), start=1)
        ]
        return spark.createDataFrame(rows, "position int, label string, value long")

    wages_df = with_row_number(examples["wages"], ["object_name"]).withColumnRenamed(
        "object_name", "label"
    )
    year_columns = {
        int(name.removeprefix("y")): col(name) for name in wages_df.columns[2:]
    }
    yearly_means = array(
        *(struct(lit(year), mean.alias("value")) for year, mean in year_columns.items())
    )
    sample_size_df = inventory_df.filter(col("label") == "Sample").select(
        lit(1), "name", "row_count"
    )
    parts = {
        "wages": wages_df.select(
            "position",
            "label",
            inline(yearly_means.cast("array<struct<year: int, value: double>>")),
        ),
        "input": build_metrics_df({"rows": summary.rows, "columns": summary.columns}),
        "status": build_metrics_df(summary.statuses),
        "sample": sample_size_df.toDF("position", "label", "value"),
        "sections": examples["sections"].withColumnsRenamed(
            {"section": "label", "valid_rows": "value"}
        ),
    }
    return union_all(
        df.select(lit(part).alias("part"), "*") for part, df in parts.items()
    )


QUICK_START_REPORT_SQL = f"""
WITH wages AS (
    FROM {sql.VALID_ROWS} WHERE {sql.IS_DISTRICT} AND {sql.IS_WAGE} AND object_name IS NOT NULL AND year IS NOT NULL
), grid AS (
    SELECT object_name, row_number() OVER (ORDER BY object_name)::INT AS position,
           unnest((SELECT list(DISTINCT year) FROM wages WHERE year >= 2015)) AS year
    FROM (SELECT DISTINCT object_name FROM wages)
)
SELECT 'wages' AS part, position, object_name AS label, year, round_even(avg(indicator_value), 0) AS value
FROM grid LEFT JOIN wages USING (object_name, year) GROUP BY ALL
UNION ALL SELECT 'input', 1, 'rows', NULL, count(*) FROM raw_observations
UNION ALL SELECT 'input', 2, 'columns', NULL, count(*) FROM (DESCRIBE raw_observations) WHERE column_name <> 'row_id'
UNION ALL SELECT 'status', position, value_status, NULL, row_count FROM ({STATUS_COUNTS_SQL})
UNION ALL SELECT 'sample', 1, 'sample_1000', NULL, least(coalesce(sum(quota), 0), 1000) FROM ({SAMPLE_QUOTAS_SQL})
UNION ALL SELECT 'sections', position, section, NULL, valid_rows FROM ({SECTION_VALID_COUNTS_SQL})
"""


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a release without its sample, then report which output tables exist and their sizes."""
    layout = Layout.under(scratch_path(spark, "inventory"))
    write_dimension = partial(
        store_dimension, store_labelled(load_labelled(spark, data_dir), layout), layout
    )
    run_concurrently(spark, *(partial(write_dimension, name) for name in DIMENSIONS))
    return build_inventory(spark, layout).drop("name")


def export_parquet_codecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table with each compression codec and report content metrics and size on disk."""
    root = scratch_path(spark, "codecs")
    labelled_df = load_labelled(spark, data_dir)

    def write_and_profile(codec: str) -> DataFrame:
        path = f"{root}/{codec}.parquet"
        written_df = write_parquet(labelled_df, path, Compression(codec))
        metrics_df = written_df.agg(
            lit(codec).alias("codec"),
            count("*").alias("row_count"),
            count_if(col("value_status") == OK).alias("ok_rows"),
            count_distinct("indicator_code").alias("indicator_count"),
            coalesce(F.sum(length("comment")), lit(0)).alias("comment_chars"),
        )
        return metrics_df.withColumn(
            "size_bytes",
            files.list_data_files(spark, path).select(F.sum("length")).scalar(),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(write_and_profile, codec) for codec in CODECS)
        )
    )


CODEC_CONTENTS_SQL = f"""
SELECT unnest(['zstd', 'snappy', 'lz4', 'none']) AS codec, count(*) AS row_count,
       count(*) FILTER ({sql.VALID}) AS ok_rows, count(DISTINCT indicator_code) AS indicator_count,
       coalesce(sum(length(comment)), 0)::BIGINT AS comment_chars
FROM raw_observations
"""


def export_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full labelled table as gzip CSV and read it back with an explicit schema."""
    layout = Layout.under(scratch_path(spark, "export"))
    export_labelled(
        load_labelled(spark, data_dir).select("row_id", *LABELLED_COLUMNS), layout
    )
    return read_csv(spark, layout.path(FULL, "csv_gz"), LABELLED_SCHEMA)


EXPORT_CSV_GZIP_SQL = f"""
SELECT nullif(COLUMNS('^(section|indicator_code|indicator_name|subsection|object_.*)$'), ''), year,
       CASE WHEN NOT isnan(indicator_value) THEN indicator_value END AS indicator_value,
       nullif(COLUMNS('^(indicator_unit|comment|source|version_date)$'), ''), value_status
FROM {sql.labelled_subquery()}
"""


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as plain CSV and read it back without a schema, as a downstream user would."""
    path = Layout.under(scratch_path(spark, "export")).path("catalogue", "csv")
    write_csv(catalogue(load_labelled(spark, data_dir)), path)
    return read_csv(spark, path)


SINK_CSV_SQL = f"SELECT nullif(COLUMNS(*), '') FROM ({BUILD_CATALOGUE_SQL})"


def ingest_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV records into a typed table, quarantine rejected ones, and return every record's outcome."""
    root = scratch_path(spark, "ingest")
    result = load_records(
        table(spark, data_dir, "csv_records"), f"{root}/loaded", f"{root}/quarantine"
    )
    outcomes_df = union_all(
        [result.accepted.withColumn("outcome", lit(LOADED)), result.quarantined]
    )
    return outcomes_df.select("record_id", "outcome", *LABELLED_COLUMNS)


_FIELD = '("(?:[^"]|"")*"|[^;"]*)'
_HEADER = ";".join(OBSERVATION_COLUMNS)
_FIELD_TYPES = {"year": "INT", "indicator_value": "DOUBLE"}
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN outcome = 'loaded' THEN nullif(fields[{position}], '')::{_FIELD_TYPES.get(name, 'TEXT')} END AS {name}"
    for position, name in enumerate(OBSERVATION_COLUMNS, start=1)
)

INGEST_CSV_RECORDS_SQL = f"""
WITH split AS (
    SELECT *, [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(record_text || ';', '{_FIELD};', 1)] AS fields
    FROM csv_records
), checked AS (
    SELECT *, CASE
        WHEN coalesce(record_text, '') = '' THEN 'blank'
        WHEN record_text IN ('{_HEADER}', chr(65279) || '{_HEADER}') THEN 'header'
        WHEN NOT regexp_full_match(record_text, '{_FIELD}(;{_FIELD}){{13}}') THEN 'bad_shape'
        WHEN NOT regexp_full_match(fields[9], '([0-9]{{4}})?') THEN 'bad_year'
        WHEN NOT regexp_full_match(fields[10], '(-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)?') THEN 'bad_value'
        ELSE 'loaded' END AS outcome
    FROM split
)
SELECT * FROM {sql.labelled_subquery(f"(SELECT record_id, outcome, {_TYPED_FIELDS} FROM checked)")}
"""
