"""Run a ready-made corpus query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from statpanel.llm import queries
from statpanel.session import build_session
from statpanel.sources import files

_QUERIES = (
    queries.repetition_report,
    queries.quality_scores,
    queries.cross_entropy_scores,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.licence_findings,
    queries.secret_findings,
    queries.url_verdicts,
    queries.source_mix,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query. Exit with code 2 if an input table is missing or the output path already exists."""
    parser = argparse.ArgumentParser(prog="statpanel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = spark or build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    try:
        args.query(spark, args.data_dir).write.parquet(args.output)
    except FileNotFoundError as exc:
        parser.error(str(exc))


if __name__ == "__main__":
    main()
