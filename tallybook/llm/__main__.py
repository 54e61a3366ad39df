"""CLI that runs one operator on a directory of tables, e.g. ``python -m tallybook.llm backoff_scores ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallybook.llm.queries import QUERIES
from tallybook.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallybook.llm", description="Corpus preparation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.master), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
