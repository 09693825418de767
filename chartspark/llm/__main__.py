"""Run one corpus query: `python -m chartspark.llm QUERY --data-dir DATA --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from chartspark.llm.queries import QUERIES
from chartspark.session import build_session
from chartspark.workspace import own_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chartspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        query_parser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        query_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        query_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with own_intermediates(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
