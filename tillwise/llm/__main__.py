"""Run a corpus query on a folder of tables and store its rows as the table ``result``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import queries
from tillwise.queries.catalog import discover_queries
from tillwise.runtime import build_session
from tillwise.sinks.folder import OutputFolder

QUERIES = discover_queries([queries])


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, or exit with a usage message before Spark starts."""
    query_help = "\n".join(
        f"  {name:27} {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m tillwise.llm",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "--tables",
        metavar="FOLDER",
        required=True,
        help="the folder that holds the Parquet tables",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where the result is written"
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected query, write its result and return the written table."""
    return OutputFolder.at(spark, args.output).write_table(
        "result", QUERIES[args.name](spark, args.tables)
    )


if __name__ == "__main__":
    chosen = parse_args()
    with build_session() as session:
        run(session, chosen).show(truncate=60)
