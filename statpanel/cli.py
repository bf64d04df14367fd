"""The command line. It exits with 1 if a gate or an audit rejects, and with 2 on a bad input or option."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from statpanel.jobs.audit import audit
from statpanel.jobs.build import build
from statpanel.jobs.explore import (
    build_example_tables,
    search_catalogue,
    run_standard_analyses,
)
from statpanel.jobs.intake import write_sender_report
from statpanel.jobs.migrate import migrate_release
from statpanel.jobs.process import DEFAULT_OPTIONS, ProcessOptions, process
from statpanel.jobs.publish import publish_release, published
from statpanel.jobs.validate import ValidationResult, validate_path, validate_stored
from statpanel.operators.checks import (
    FULL_RELEASE,
    ReleaseExpectations,
    ValidationPolicy,
)
from statpanel.operators.dimensions import DIMENSIONS
from statpanel.operators.identity import Release
from statpanel.operators.search import DEFAULT_FIELD, SEARCH_FIELDS
from statpanel.queries.index import QUERIES
from statpanel.session import build_session
from statpanel.sources import files
from statpanel.sources.layout import Layout, build_inventory
from statpanel.sources.parquet import CODECS, Compression, read_release, write_parquet

log = logging.getLogger(__name__)

DONE, REJECTED, BAD_INPUT = 0, 1, 2

_EXAMPLE_TITLES = {
    "grp": "Leading regions by gross regional product",
    "wages": "Mean monthly wages by federal district",
    "population": "Leading regions by population",
    "sections": "Sections by valid rows",
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("statpanel").setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return BAD_INPUT


def _run_process(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn a raw release into the labelled table, its dimensions and a sample."""
    summary = process(
        spark,
        args.input,
        _resolve_layout(spark, args),
        _build_process_options(args),
        resume=args.resume,
    ).summary
    if summary:
        print(f"Read {summary.rows:,} rows of {summary.columns} columns")
        for status, row_count in summary.statuses.items():
            print(f"{status}: {row_count:,}")
    return DONE


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the stored table, its sample or any other table, and write the quality report."""
    rules = ReleaseExpectations(
        min_rows=args.min_rows, sample_mode=args.sample
    ), _build_policy(args)
    if args.table:
        return _verdict(validate_path(spark, args.table, args.report, *rules))
    return _verdict(
        validate_stored(spark, _resolve_layout(spark, args), args.report, *rules)
    )


def _run_build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Process whatever is not up to date, then validate."""
    rules = ReleaseExpectations(min_rows=args.min_rows), _build_policy(args)
    result = build(
        spark,
        args.input,
        _resolve_layout(spark, args),
        args.report,
        _build_process_options(args),
        *rules,
    )
    return _verdict(result.validation)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate a raw release and, if it passes, make it the published one."""
    rules = ReleaseExpectations(min_rows=args.min_rows), _build_policy(args)
    result = publish_release(
        spark, args.input, args.name, args.to, _build_process_options(args), *rules
    )
    log.info("%s", result)
    return DONE if result.passed else REJECTED


def _run_findings(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell each sender of a submitted table what to fix."""
    findings = write_sender_report(read_release(spark, args.table), args.report)
    log.info("See %s", args.report)
    return DONE if findings.filter("rejected").isEmpty() else REJECTED


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the stored dimensions and sample belong to the stored full table."""
    result = audit(spark, _resolve_layout(spark, args), args.findings)
    result.summary.orderBy("output").show(truncate=False)
    return DONE if result.consistent else REJECTED


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring an old release with codes of its own into the form of newer ones."""
    legacy = Release("legacy", read_release(spark, args.input), own_codes=True)
    newer = [
        Release(f"newer-{index}", read_release(spark, path))
        for index, path in enumerate(args.newer)
    ]
    return _verdict(
        migrate_release(legacy, newer, args.to, args.version_date).validation
    )


def _run_examples(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the four standard analyses."""
    if args.output:
        return _output_result(
            run_standard_analyses(spark, _resolve_layout(spark, args)), args
        )
    for name, table in build_example_tables(
        spark, _resolve_layout(spark, args)
    ).items():
        print(_EXAMPLE_TITLES[name])
        table.show(args.show, truncate=False)
    return DONE


def _run_search(spark: SparkSession, args: argparse.Namespace) -> int:
    """Find indicators in the stored catalogue."""
    matches = search_catalogue(
        spark, _resolve_layout(spark, args), args.text, args.field, literal=args.literal
    )
    return _output_result(matches.orderBy(*DIMENSIONS["catalogue"].order()), args)


def _run_info(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tell which tables are stored, and list the sections."""
    layout = _resolve_layout(spark, args)
    build_inventory(spark, layout).orderBy("label").show(truncate=False)
    if not files.exists(spark, layout.path("sections")):
        return DONE
    return _output_result(
        layout.read(spark, "sections").orderBy(*DIMENSIONS["sections"].order()), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on a folder of input tables."""
    return _output_result(QUERIES[args.name](spark, args.data_dir), args)


def _resolve_layout(spark: SparkSession, args: argparse.Namespace) -> Layout:
    if not getattr(args, "published", None):
        return Layout(args.processed_dir, args.samples_dir)
    current_release = published(spark, args.published)
    if current_release is None:
        raise FileNotFoundError(f"Nothing is published in {args.published}")
    return current_release.layout


def _build_process_options(args: argparse.Namespace) -> ProcessOptions:
    return ProcessOptions(
        args.sample_size, args.seed, Compression(args.codec, args.level), args.gzip_csv
    )


def _build_policy(args: argparse.Namespace) -> ValidationPolicy:
    return ValidationPolicy(args.strict, tuple(args.ignore))


def _verdict(validation: ValidationResult) -> int:
    validation.checks.select("check_name", "status", "detail").show(truncate=False)
    return DONE if validation.passed else REJECTED


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output is None:
        result.show(args.show, truncate=False)
    elif files.exists(result.sparkSession, args.output):
        raise FileExistsError(f"{args.output} exists already")
    else:
        write_parquet(result, args.output)
    return DONE


def _build_parser() -> argparse.ArgumentParser:
    dir_options = argparse.ArgumentParser(add_help=False)
    dir_options.add_argument(
        "--processed-dir",
        default="processed",
        help="holds the full table and dimensions",
    )
    dir_options.add_argument(
        "--samples-dir", default="samples", help="holds the samples"
    )

    layout_options = argparse.ArgumentParser(add_help=False, parents=[dir_options])
    layout_options.add_argument(
        "--published", help="read the current release of this published folder instead"
    )

    process_options = argparse.ArgumentParser(add_help=False)
    process_options.add_argument(
        "input", help="the raw release, a Parquet file or folder"
    )
    process_options.add_argument(
        "--sample-size", type=int, default=DEFAULT_OPTIONS.sample_size
    )
    process_options.add_argument("--seed", type=int, default=DEFAULT_OPTIONS.seed)
    process_options.add_argument(
        "--codec", choices=CODECS, default=DEFAULT_OPTIONS.compression.codec
    )
    process_options.add_argument(
        "--level", type=int, default=DEFAULT_OPTIONS.compression.level, help="for zstd"
    )
    process_options.add_argument(
        "--gzip-csv", action=argparse.BooleanOptionalAction, default=True
    )

    validation_options = argparse.ArgumentParser(add_help=False)
    validation_options.add_argument(
        "--strict", action="store_true", help="reject on warnings too"
    )
    validation_options.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="CHECK",
        help="allow this warning",
    )
    validation_options.add_argument(
        "--min-rows",
        type=int,
        default=FULL_RELEASE.min_rows,
        help="warn below this size",
    )

    report_options = argparse.ArgumentParser(
        add_help=False, parents=[validation_options]
    )
    report_options.add_argument(
        "--report", default="quality_report.md", help="where the Markdown report goes"
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_options.add_argument(
        "--show", type=int, default=500, metavar="ROWS", help="or print this many rows"
    )

    parser = argparse.ArgumentParser(prog="statpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    process_parser = add_command("process", _run_process, process_options, dir_options)
    process_parser.add_argument(
        "--resume", action="store_true", help="keep the outputs that are up to date"
    )

    validate_parser = add_command(
        "validate", _run_validate, layout_options, report_options
    )
    validate_parser.add_argument(
        "--sample", action="store_true", help="check a sample, whatever its size"
    )
    validate_parser.add_argument(
        "--table", help="check the labelled table at this path"
    )

    add_command("build", _run_build, process_options, dir_options, report_options)

    publish_parser = add_command(
        "publish", _run_publish, process_options, validation_options
    )
    publish_parser.add_argument(
        "--name", required=True, help="what to call the release"
    )
    publish_parser.add_argument("--to", required=True, help="the published folder")

    findings_parser = add_command("findings", _run_findings)
    findings_parser.add_argument(
        "table", help="the submitted table, with the senders' own labels"
    )
    findings_parser.add_argument(
        "--report", default="sender_findings.md", help="where the Markdown report goes"
    )

    audit_parser = add_command("audit", _run_audit, layout_options)
    audit_parser.add_argument(
        "--findings",
        default="audit_findings.parquet",
        help="where stale and missing entries go",
    )

    migrate_parser = add_command("migrate", _run_migrate)
    migrate_parser.add_argument("input", help="the old release")
    migrate_parser.add_argument(
        "newer", nargs="+", help="the releases with stable codes, the current one last"
    )
    migrate_parser.add_argument(
        "--to", required=True, help="the folder for the outputs"
    )
    migrate_parser.add_argument(
        "--version-date", required=True, help="the version to give the old release"
    )

    add_command("examples", _run_examples, layout_options, output_options)
    add_command("info", _run_info, layout_options, output_options)

    search_parser = add_command("search", _run_search, layout_options, output_options)
    search_parser.add_argument("text", help="a regular expression, in any case")
    search_parser.add_argument("--field", choices=SEARCH_FIELDS, default=DEFAULT_FIELD)
    search_parser.add_argument(
        "--literal", action="store_true", help="take the text as it is"
    )

    query_parser = add_command("query", _run_query, output_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("data_dir", help="the folder of input tables")
    return parser
