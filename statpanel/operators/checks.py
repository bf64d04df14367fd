"""Data quality checks for a labelled table, and the quality gate that turns their results into a pass or fail.

Each check declares the aggregates it needs and how to derive its status. ``run_checks`` combines them into one scan
that shuffles only totals; only the duplicate check adds a shuffle, of the key columns. Status labels are never
assumed valid or repaired, and a check that cannot be computed fails instead of raising.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from statpanel.functions.columns import is_missing
from statpanel.functions.formats import grouped, percent, quote_value, span, text
from statpanel.functions.values import is_unknown_status, is_mislabelled_sentinel
from statpanel.model import (
    FIRST_YEAR,
    LABELLED_COLUMNS,
    NATURAL_KEY,
    OK,
    ROW_ID,
    STATUSES,
)
from statpanel.operators.dedup import find_duplicate_keys
from statpanel.plans.joins import union_all

PASS, WARN, FAIL = "ok", "warn", "fail"

# Check names. Validation policies refer to warnings by these names.
SCHEMA = "Schema"
ROW_COUNT = "Row count"
STATUS_VALUES = "value_status values"
STATUS_COVERAGE = "value_status coverage"
YEAR_RANGE = "Year range"
SENTINEL_LEAKAGE = "Sentinel leakage"
DUPLICATE_KEY = "Duplicate primary key"
NULL_VALUES = "Null values"


@dataclass(frozen=True)
class ReleaseExpectations:
    """Expected schema and thresholds for a complete release. ``sample_mode`` disables the minimum row count."""

    columns: tuple[str, ...] = LABELLED_COLUMNS
    key: tuple[str, ...] = NATURAL_KEY
    nullable: tuple[str, ...] = ("indicator_value",)
    min_rows: int = 1_900_000
    min_ok_share: float = 0.8
    starts_by: int = FIRST_YEAR
    reaches: int = 2020
    sample_mode: bool = False


@dataclass(frozen=True)
class ValidationPolicy:
    """Quality gate policy. Failures always reject a table; if ``strict``, so do warnings not listed in ``ignore``."""

    strict: bool = False
    ignore: Collection[str] = ()

    def ignores(self) -> Column:
        """True for the warnings that this policy ignores."""
        return (col("status") == WARN) & col("check_name").isin(list(self.ignore))


FULL_RELEASE = ReleaseExpectations()
DEFAULT_POLICY = ValidationPolicy()


@dataclass(frozen=True)
class Check:
    """A check defined by expressions over its aggregate ``measures`` and ``rows``, which is always available.

    If ``repeated_key`` is set, it can also use ``repeated_rows``, the number of rows with a duplicate key.
    """

    name: Column | str
    status: Column | str
    detail: Column | str
    offenders: Column | int | None = None
    measures: Mapping[str, Column] = field(default_factory=dict)
    repeated_key: Sequence[str] = ()


CheckBuilder = Callable[[StructType, ReleaseExpectations], Check]


@dataclass(frozen=True)
class SchemaDifference:
    """Differences between a table's column names and the expected ones. Types and order are ignored."""

    missing: list[str]
    extra: list[str]

    @classmethod
    def of(
        cls, columns: Sequence[str], expected: Sequence[str] = LABELLED_COLUMNS
    ) -> "SchemaDifference":
        """Compare names exactly, ignoring ``row_id``."""
        return cls(
            missing=[name for name in expected if name not in columns],
            extra=[name for name in columns if name not in (*expected, ROW_ID)],
        )

    @property
    def status(self) -> str:
        """``FAIL`` for missing columns, ``WARN`` for extra columns, otherwise ``PASS``."""
        return FAIL if self.missing else WARN if self.extra else PASS


def schema_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Fail on missing columns and warn on extra ones."""
    difference = SchemaDifference.of(schema.names, expected.columns)
    mismatches = {"lacks": difference.missing, "also has": difference.extra}
    messages = [
        f"{verb} {', '.join(names)}" for verb, names in mismatches.items() if names
    ]
    detail = "The table " + (
        " and ".join(messages) or f"has the {len(expected.columns)} agreed columns"
    )
    return Check(
        SCHEMA,
        difference.status,
        detail,
        len(difference.missing) + len(difference.extra),
    )


def row_count_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Warn if the table has too few rows to be a complete release."""
    if expected.sample_mode:
        return Check(ROW_COUNT, PASS, text("The sample has ", grouped("rows"), " rows"))
    detail = text(
        grouped("rows"), f" rows; a whole release has at least {expected.min_rows:,}"
    )
    return Check(ROW_COUNT, _verdict(col("rows") < expected.min_rows, WARN), detail)


def status_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Fail on a null or unknown status label; otherwise warn if too few rows are labelled ``ok``."""
    if failed_check := _check_required_columns(schema, STATUS_VALUES, ["value_status"]):
        return failed_check
    label = col("value_status").cast("string")
    unknown_count = col("unknown_labels")
    is_empty = col("rows") == 0
    ok_share = try_divide("ok_rows", "rows")
    return Check(
        name=when(unknown_count > 0, STATUS_VALUES).otherwise(STATUS_COVERAGE),
        status=when((unknown_count > 0) | is_empty, FAIL).otherwise(
            _verdict(ok_share < expected.min_ok_share, WARN)
        ),
        detail=when(
            unknown_count > 0,
            text(grouped(unknown_count), f" rows carry none of {', '.join(STATUSES)}"),
        )
        .when(is_empty, "Cannot be computed without rows")
        .otherwise(
            text(
                percent(ok_share),
                f" of rows are real values; {expected.min_ok_share:.0%} is enough",
            )
        ),
        offenders=unknown_count,
        measures={
            "unknown_labels": count_if(is_unknown_status(label)),
            "ok_rows": count_if(label == OK),
        },
    )


def year_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Warn if the year range starts later or ends earlier than expected."""
    if failed_check := _check_required_columns(schema, YEAR_RANGE, ["year"]):
        return failed_check
    year = col("year").try_cast("long")
    first_year = col("first_year")
    last_year = col("last_year")
    is_incomplete = (first_year > expected.starts_by) | (last_year < expected.reaches)
    detail = text(
        span(first_year, last_year),
        f"; a whole release covers at least {expected.starts_by}–{expected.reaches}",
    )
    return Check(
        YEAR_RANGE,
        when(first_year.isNull(), FAIL).otherwise(_verdict(is_incomplete, WARN)),
        coalesce(detail, lit("Cannot be computed without years")),
        measures={"first_year": F.min(year), "last_year": F.max(year)},
    )


def sentinel_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Fail if a row labelled ``ok`` contains a sentinel value."""
    if failed_check := _check_required_columns(
        schema, SENTINEL_LEAKAGE, ["value_status", "indicator_value"]
    ):
        return failed_check
    is_leak = is_mislabelled_sentinel(
        col("value_status").cast("string"), col("indicator_value").try_cast("double")
    )
    leak_count = col("leaks")
    detail = text(grouped(leak_count), " rows labelled ok hold a sentinel")
    return Check(
        SENTINEL_LEAKAGE,
        _verdict(leak_count > 0, FAIL),
        detail,
        leak_count,
        {"leaks": count_if(is_leak)},
    )


def duplicate_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Warns on repeated keys. It never fails, since shared codes and overlapping publications cause them."""
    if failed_check := _check_required_columns(schema, DUPLICATE_KEY, expected.key):
        return failed_check
    duplicate_count = coalesce("repeated_rows", lit(0))
    duplicate_share = percent(duplicate_count / greatest("rows", lit(1)))
    detail = text(
        grouped(duplicate_count),
        " rows (",
        duplicate_share,
        f") are not unique by {', '.join(expected.key)}",
    )
    return Check(
        DUPLICATE_KEY,
        _verdict(duplicate_count > 0, WARN),
        detail,
        duplicate_count,
        repeated_key=expected.key,
    )


def null_check(schema: StructType, expected: ReleaseExpectations) -> Check:
    """Warn on nulls in any column that should encode missing values explicitly, including extra columns."""
    checked_columns = [
        column for column in schema if column.name not in (*expected.nullable, ROW_ID)
    ]
    total = aggregate(
        "nulls", lit(0).cast("long"), lambda acc, entry: acc + entry.null_count
    )
    columns_with_nulls = F.filter("nulls", lambda entry: entry.null_count > 0)
    summaries = transform(
        columns_with_nulls,
        lambda entry: text(entry.column_name, " ", grouped(entry.null_count)),
    )
    detail = when(total > 0, text("Nulls in ", array_join(summaries, "; "))).otherwise(
        "None found"
    )
    return Check(
        NULL_VALUES,
        _verdict(total > 0, WARN),
        detail,
        total,
        {"nulls": _null_counts(checked_columns)},
    )


ALL_CHECKS: tuple[CheckBuilder, ...] = (
    schema_check,
    row_count_check,
    status_check,
    year_check,
    sentinel_check,
    duplicate_check,
    null_check,
)
# Checks that also apply to a subset of rows, keyed by result column name.
CONTENT_CHECKS = {
    "status_check": status_check,
    "year_check": year_check,
    "sentinel_check": sentinel_check,
    "duplicate_check": duplicate_check,
    "null_check": null_check,
}


def run_checks(
    df: DataFrame,
    expected: ReleaseExpectations = FULL_RELEASE,
    suite: Sequence[CheckBuilder] = ALL_CHECKS,
) -> DataFrame:
    """Return one row per check: ``position``, ``check_name``, ``status``, ``offenders`` and ``detail``."""
    checks = [builder(df.schema, expected) for builder in suite]
    results = [
        struct(
            lit(position).alias("position"),
            lit(check.name).alias("check_name"),
            lit(check.status).alias("status"),
            lit(check.offenders).cast("long").alias("offenders"),
            lit(check.detail).alias("detail"),
        )
        for position, check in enumerate(checks, start=1)
    ]
    return _compute_check_metrics(df, checks).select(inline(array(*results)))


def run_checks_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    expected: ReleaseExpectations = FULL_RELEASE,
) -> DataFrame:
    """Run the content checks per group, returning ``row_count``, a status per check, and ``passed``."""
    checks = {
        name: builder(df.schema, expected) for name, builder in CONTENT_CHECKS.items()
    }
    statuses = [lit(check.status).alias(name) for name, check in checks.items()]
    results = _compute_check_metrics(df, list(checks.values()), group_cols).select(
        *group_cols, col("rows").alias("row_count"), *statuses
    )
    return results.withColumn("passed", ~array_contains(array(*checks), FAIL))


def evaluate_quality_gate(
    results: DataFrame, policies: Mapping[str, ValidationPolicy]
) -> DataFrame:
    """Return one row per named policy (``mode``) with its ok, warning, ignored and failure counts, and ``passed``."""
    status = col("status")

    def evaluate_policy(mode: str, policy: ValidationPolicy) -> Column:
        counts = {
            "n_ok": count_if(status == PASS),
            "n_warn": count_if((status == WARN) & ~policy.ignores()),
            "n_ignored": count_if(policy.ignores()),
            "n_fail": count_if(status == FAIL),
        }
        blocking_count = (
            counts["n_fail"] + counts["n_warn"] if policy.strict else counts["n_fail"]
        )
        count_columns = [
            count.cast("int").alias(name) for name, count in counts.items()
        ]
        return struct(
            lit(mode).alias("mode"),
            *count_columns,
            (blocking_count == 0).alias("passed"),
        )

    decisions = array(
        *(evaluate_policy(mode, policy) for mode, policy in policies.items())
    )
    return results.agg(decisions.alias("decisions")).select(inline("decisions"))


def count_unknown_statuses(df: DataFrame) -> DataFrame:
    """Return the row count and first row id for each unknown status label, including null."""
    return (
        df.filter(is_unknown_status(col("value_status")))
        .groupBy("value_status")
        .agg(F.count("*").alias("row_count"), F.min(ROW_ID).alias("first_row_id"))
    )


def add_unknown_status_details(
    results: DataFrame, df: DataFrame, max_labels: int = 20
) -> DataFrame:
    """Append the ``max_labels`` most frequent unknown labels to the detail of a failed status check.

    This costs an extra single-column scan, which runs only if the table has unknown labels.
    """
    is_failed = (col("check_name") == STATUS_VALUES) & (col("offenders") > 0)
    if results.filter(is_failed).isEmpty():
        return results
    label = col("value_status").cast("string")
    counts = (
        df.filter(is_unknown_status(label))
        .groupBy(quote_value(label).alias("label"))
        .count()
    )
    top_labels = counts.orderBy(desc("count"), "label").take(max_labels + 1)
    summaries = [
        f"{name} ({row_count:,})" for name, row_count in top_labels[:max_labels]
    ] + ["…"] * (len(top_labels) > max_labels)
    detail = when(
        is_failed, text(col("detail"), f": {', '.join(summaries)}")
    ).otherwise(col("detail"))
    return results.withColumn("detail", detail)


def count_nulls_per_column(
    df: DataFrame, expected: ReleaseExpectations = FULL_RELEASE
) -> DataFrame:
    """Count nulls and NaNs per column, flagging those in non-nullable columns as ``unexpected``."""
    counts = _null_counts([column for column in df.schema if column.name != ROW_ID])
    is_unexpected = (col("null_count") > 0) & ~col("column_name").isin(
        *expected.nullable
    )
    return (
        df.agg(counts.alias("counts"))
        .select(inline("counts"))
        .withColumn("unexpected", is_unexpected)
    )


def rejection_reason() -> Column:
    """Return why a row fails validation (``unknown_status`` or ``sentinel_leak``), or null if it does not."""
    label = col("value_status")
    return when(is_unknown_status(label), "unknown_status").when(
        is_mislabelled_sentinel(label, col("indicator_value")), "sentinel_leak"
    )


def _compute_check_metrics(
    df: DataFrame, checks: Sequence[Check], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all metrics required by the checks into one row per group, or a single row if ungrouped."""
    metrics = {"rows": F.count("*")}
    for check in checks:
        metrics.update(check.measures)
    totals = df.groupBy(*group_cols).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    key = next((check.repeated_key for check in checks if check.repeated_key), None)
    if key is None:
        return totals
    duplicates = find_duplicate_keys(
        df, list(dict.fromkeys([*group_cols, *key]))
    ).select(*group_cols, "key_rows")
    return (
        union_all([totals, duplicates])
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in metrics),
            F.sum("key_rows").alias("repeated_rows"),
        )
    )


def _null_counts(columns: Sequence[StructField]) -> Column:
    """Return an aggregate expression listing each column's name and missing value count."""
    counts = array(
        *(struct(lit(column.name), count_if(is_missing(column))) for column in columns)
    )
    return counts.cast("array<struct<column_name: string, null_count: bigint>>")


def _verdict(is_violated: Column, severity: str) -> Column:
    return when(is_violated, severity).otherwise(PASS)


def _check_required_columns(
    schema: StructType, name: str, required_columns: Sequence[str]
) -> Check | None:
    missing_columns = [
        column for column in required_columns if column not in schema.names
    ]
    return (
        Check(name, FAIL, f"Cannot be computed without {', '.join(missing_columns)}")
        if missing_columns
        else None
    )
