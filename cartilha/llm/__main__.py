"""Run a text operator on a directory of tables and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartilha.llm import queries
from cartilha.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m cartilha.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("--data", required=True, help="folder of the tables")
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
