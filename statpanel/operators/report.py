"""Human-readable data quality report: summary metrics, check results and section coverage."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    create_map,
    lit,
    posexplode,
    try_divide,
)

from statpanel.functions.formats import grouped, percent, span, text
from statpanel.functions.values import nan_to_null
from statpanel.operators.checks import FAIL, PASS, WARN
from statpanel.plans.joins import union_all

# Icon displayed for each check status.
ICONS = {PASS: "✅", WARN: "⚠️", FAIL: "❌"}

# Title and column headers of each report section, in display order.
_REPORT_SECTIONS = {
    "summary": ("Summary", ("Figure", "Value")),
    "checks": ("Checks", ("Verdict", "Check", "Detail")),
    "coverage": (
        "Section coverage",
        ("No.", "Section", "Rows", "Indicators", "Years", "Real values"),
    ),
}


def build_report_entries(
    metrics: DataFrame, check_results: DataFrame, section_summary: DataFrame
) -> DataFrame:
    """Combine the summary metrics, check results and section summary into one row per report entry.

    Each entry has ``part``, ``position``, ``label``, ``shown`` and the ``cells`` of its table row. ``shown`` is
    null if any of its components is undefined.
    """
    summary_columns = _summary_columns()
    pairs = [array(lit(label), value) for label, value in summary_columns.items()]
    summary = metrics.select(posexplode(array(*pairs)).alias("index", "cells")).select(
        lit("summary").alias("part"),
        (col("index") + 1).alias("position"),
        col("cells")[0].alias("label"),
        col("cells")[1].alias("shown"),
        "cells",
    )
    icon = create_map(*(lit(item) for pair in ICONS.items() for item in pair))[
        col("status")
    ]
    checks = check_results.select(
        lit("checks").alias("part"),
        "position",
        col("check_name").alias("label"),
        col("status").alias("shown"),
        array(text(icon, " ", col("status")), "check_name", "detail").alias("cells"),
    )
    row_count = grouped("row_count")
    indicators = col("indicators").cast("string")
    coverage = section_summary.select(
        lit("coverage").alias("part"),
        "position",
        col("section").alias("label"),
        text(
            row_count, " | ", indicators, " | ", col("years"), " | ", col("pct_ok")
        ).alias("shown"),
        array(
            col("position").cast("string"),
            "section",
            row_count,
            indicators,
            "years",
            "pct_ok",
        ).alias("cells"),
    )
    return union_all([summary, checks, coverage])


def render_report_markdown(
    entries: DataFrame, source: str, checked_at: datetime, *, sample_mode: bool
) -> Iterator[str]:
    """Yield the report as Markdown lines, starting with the actual input source and the check timestamp.

    Entries are streamed to the driver one partition at a time.
    """
    yield "# Quality report" + (" (sample mode)" if sample_mode else "")
    yield ""
    yield f"Checked `{source}` at {checked_at.astimezone(UTC):%Y-%m-%d %H:%M} UTC."
    display_order = array_position(lit(list(_REPORT_SECTIONS)), col("part"))
    current_part = None
    for part, cells in (
        entries.orderBy(display_order, "position")
        .select("part", "cells")
        .toLocalIterator()
    ):
        if part != current_part:
            current_part = part
            title, headers = _REPORT_SECTIONS[part]
            yield from (
                "",
                f"## {title}",
                "",
                format_table_row(headers),
                format_table_row(["---"] * len(headers)),
            )
        yield format_table_row(cells)


def _summary_columns() -> dict[str, Column]:
    """Map each summary label to its formatted metric, in display order."""

    def format_with_percent(count_column: str) -> Column:
        return text(
            grouped(count_column),
            " (",
            percent(try_divide(count_column, "total_rows")),
            ")",
        )

    return {
        "Total rows": grouped("total_rows"),
        "Indicators": grouped("total_indicators"),
        "Regions": grouped("total_regions"),
        "Sections": grouped("total_sections"),
        "Year range": span("year_min", "year_max"),
        "Source collections": grouped("source_count"),
        "Rows: ok": format_with_percent("rows_ok"),
        "Rows: no_data": format_with_percent("rows_no_data"),
        "Rows: hidden": format_with_percent("rows_hidden"),
        "Valid value min": grouped("valid_value_min", 4),
        "Valid value max": grouped("valid_value_max", 4),
        "Valid value mean": grouped(nan_to_null("valid_value_mean"), 4),
    }


def format_table_row(cells: Iterable[str | None]) -> str:
    """Format cells as a Markdown table row."""
    escaped_cells = (
        "n/a" if cell is None else " ".join(cell.replace("|", r"\|").splitlines())
        for cell in cells
    )
    return f"| {' | '.join(escaped_cells)} |"
