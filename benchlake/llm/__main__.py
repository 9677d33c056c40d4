"""Run a corpus query: `python -m benchlake.llm <query> --data DATA [--output TABLE]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from benchlake.catalog import discover_queries
from benchlake.llm import queries
from benchlake.session import build_session
from benchlake.sources.snapshots import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(
        "benchlake.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query_func in discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query_func.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="data folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", help="table as which the result is published"
        )
        subparser.set_defaults(query=query_func)
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    )
    (publish(result_df, args.output) if args.output else result_df).show(truncate=60)


if __name__ == "__main__":
    main()
