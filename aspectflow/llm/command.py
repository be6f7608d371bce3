"""Command-line interface for running corpus queries."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aspectflow.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def main(
    queries: Sequence[Query],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run one of ``queries`` and write its result to Parquet. If there are several, the first CLI argument selects one."""
    queries_by_name = {query.__name__: query for query in queries}
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        epilog=query_help, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    if len(queries) > 1:
        parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the result"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv, argparse.Namespace(query=queries[0].__name__))
    spark_conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    queries_by_name[args.query](
        spark or build_session(spark_conf), args.data
    ).write.parquet(args.output)
