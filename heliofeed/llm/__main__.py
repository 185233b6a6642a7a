"""Command-line interface for the corpus operators."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from heliofeed.llm import queries
from heliofeed.llm.warc import read_archive_files, parse_arc, write_warc
from heliofeed.session import build_session, pin

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and function is not queries.toxicity_model
}


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an operator with its default settings on a folder of tables."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of ARC files to WARC files and count the corrupt segments."""
    files_df = read_archive_files(spark, args.arc)
    index_df = pin(parse_arc(files_df, payloads=False))
    write_warc(parse_arc(files_df), args.output, index=index_df)
    index_df.groupBy("problem").count().show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Spark configuration comes from ``spark-submit`` or its defaults."""
    parser = argparse.ArgumentParser(prog="heliofeed.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    command_parsers = {}
    for command in (query, convert):
        command_parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        command_parsers[command].add_argument(
            "--output", required=True, help="a new folder"
        )
        command_parsers[command].set_defaults(run=command)
    command_parsers[query].add_argument("name", choices=QUERIES)
    command_parsers[query].add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    command_parsers[convert].add_argument(
        "--arc", required=True, help="folder of ARC files"
    )
    args = parser.parse_args(argv)
    args.run(build_session("heliofeed-llm"), args)


if __name__ == "__main__":
    main()
