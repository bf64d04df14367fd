"""Report data quality findings for each sender of a submitted table."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from statpanel.functions.columns import is_missing
from statpanel.functions.formats import grouped, quote_value
from statpanel.functions.values import is_unknown_status, is_mislabelled_sentinel
from statpanel.model import ROW_ID
from statpanel.operators.checks import FAIL, FULL_RELEASE, WARN, ReleaseExpectations
from statpanel.operators.report import format_table_row
from statpanel.plans.joins import lookup
from statpanel.plans.staging import checkpoint

_FAILURE_FINDINGS = ("unknown_status", "sentinel_leak")
_TABLE_HEADERS = ("Severity", "Finding", "Item", "Rows", "First row")


def build_sender_findings(
    submitted: DataFrame, expectations: ReleaseExpectations = FULL_RELEASE
) -> DataFrame:
    """Return one row per ``source``, ``finding`` and ``item``, with the affected row count and first row ID.

    ``item`` is the label for ``unknown_status`` and the sentinel for ``sentinel_leak``; both have ``severity`` fail
    and mark the sender ``rejected``. It is the column name for ``null_column`` and the indicator code for
    ``duplicate_key``; both are only warnings.
    """
    status = col("value_status")
    value = col("indicator_value")

    def build_violation(finding: str, condition: Column, item: Column) -> Column:
        return when(
            condition,
            struct(lit(finding).alias("finding"), item.cast("string").alias("item")),
        )

    required_fields = [
        field
        for field in submitted.schema
        if field.name not in (*expectations.nullable, ROW_ID)
    ]
    violations = array(
        build_violation("unknown_status", is_unknown_status(status), status),
        build_violation(
            "sentinel_leak",
            is_mislabelled_sentinel(status, value),
            value.try_cast("long"),
        ),
        *(
            build_violation("null_column", is_missing(field), lit(field.name))
            for field in required_fields
        ),
    )
    row_violations = submitted.select(
        "source", inline(array_compact(violations)), lit(1).alias("rows"), ROW_ID
    )
    key_violations = (
        submitted.groupBy("source", *expectations.key)
        .agg(count("*").alias("rows"), F.min(ROW_ID).alias(ROW_ID))
        .filter(col("rows") > 1)
        .select("source", lit("duplicate_key"), "indicator_code", "rows", ROW_ID)
    )
    is_failure = col("finding").isin(*_FAILURE_FINDINGS)
    findings = checkpoint(
        row_violations.union(key_violations)
        .groupBy(
            "source",
            "finding",
            "item",
            when(is_failure, FAIL).otherwise(WARN).alias("severity"),
        )
        .agg(F.sum("rows").alias("row_count"), F.min(ROW_ID).alias("first_row_id"))
    )
    sender_status = findings.groupBy("source").agg(
        bool_or(is_failure).alias("rejected")
    )
    return lookup(findings, sender_status, ["source"], nulls_match=True)


def render_findings_markdown(findings: DataFrame) -> Iterator[str]:
    """Yield the output of ``build_sender_findings`` as Markdown lines, with rejected senders and failures first.

    Rows are streamed to the driver one partition at a time.
    """
    yield "# Findings by sender"
    sorted_df = findings.orderBy(
        desc("rejected"), "source", "severity", "finding", desc("row_count"), "item"
    )
    cells = array(
        "severity",
        "finding",
        quote_value("item"),
        grouped("row_count"),
        col("first_row_id").cast("string"),
    )
    current_sender = None
    for sender, rejected, row in sorted_df.select(
        quote_value("source"), "rejected", cells
    ).toLocalIterator():
        if sender != current_sender:
            current_sender = sender
            title = f"## {' '.join(sender.splitlines())}: {'rejected' if rejected else 'accepted with warnings'}"
            yield from (
                "",
                title,
                "",
                format_table_row(_TABLE_HEADERS),
                format_table_row(["---"] * len(_TABLE_HEADERS)),
            )
        yield format_table_row(row)
