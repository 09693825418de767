"""Command-line interface to list or run built-in queries, or run SQL on the published views."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from chartspark.plans.catalog import discover_queries
from chartspark.plans.common import read_rules, get_or_create_tables
from chartspark.session import build_session
from chartspark.sites import SITES
from chartspark.warehouse.publishing import publish_views
from chartspark.warehouse.raw import VIEW_NAMESPACE, Warehouse
from chartspark.warehouse.statements import is_raw_table_dml, run_transaction
from chartspark.workspace import new_intermediate_path, release_intermediates

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
# Options forwarded to queries that accept a parameter of the same name.
_QUERY_OPTIONS = {
    "out_dir": {
        "help": "where a job keeps its tables and reports; give it again to resume"
    },
    "as_of": {"help": "the day to take for today", **_DATE_ARG_KWARGS},
    "run_date": {"help": "load only the runs of this date", **_DATE_ARG_KWARGS},
    "start": {"help": "the Sunday on which a backfill starts", **_DATE_ARG_KWARGS},
    "end": {"help": "the Saturday on which a backfill ends", **_DATE_ARG_KWARGS},
    "cutoff": {"help": "the last day that a model learns from", **_DATE_ARG_KWARGS},
    "grains": {"help": "the genie grains to load", "nargs": "+"},
    "on_empty": {
        "help": "what an empty batch does",
        "choices": ["fail", "skip", "clear"],
    },
    "track_link": {
        "help": "the part of an address that marks a track, like host/track/"
    },
    "layout": {
        "help": "how the paths of saved pages are built, like {site}/{run_date}.html"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chartspark").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        result = _run_query(args) if args.command == "run" else _sql(args)
    except ValueError as error:
        parser.error(str(error))
    if args.order_by:
        result = result.orderBy(*args.order_by)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=40)
    release_intermediates(result.sparkSession)


def _run_query(args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.query]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{args.query} does not take {', '.join(map(_format_flag, sorted(unsupported)))}."
        )
    return query(build_session(args.master), args.data_dir, **options)


def _sql(args: argparse.Namespace) -> DataFrame:
    spark = build_session(args.master)
    warehouse = Warehouse(
        spark, args.warehouse or new_intermediate_path(spark, "warehouse")
    )
    if not args.warehouse:
        get_or_create_tables(warehouse, args.data_dir)
    elif not any(warehouse.table(site).exists() for site in SITES):
        raise ValueError(f"There are no raw tables in {args.warehouse}.")
    if len(args.statements) > 1 or is_raw_table_dml(args.statements[0]):
        rows_inserted = run_transaction(warehouse, *args.statements)
        return spark.createDataFrame([(rows_inserted,)], "rows_inserted bigint")
    if warehouse.rules().read().isEmpty():
        warehouse.rules().replace(read_rules(spark, args.data_dir))
    warehouse.register()
    publish_views(warehouse, args.as_of)
    spark.catalog.setCurrentDatabase(VIEW_NAMESPACE)
    return spark.sql(args.statements[0])


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    common_parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="chartspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query or job"
    )
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    for name, settings in _QUERY_OPTIONS.items():
        run_parser.add_argument(_format_flag(name), **settings)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query the raw tables and the views"
    )
    sql_parser.add_argument(
        "statements",
        nargs="+",
        help="a query, or inserts and deletes that take effect together",
    )
    sql_parser.add_argument(
        "--warehouse", help="read the raw tables of this out-dir, not the data folder's"
    )
    sql_parser.add_argument("--as-of", **_QUERY_OPTIONS["as_of"])
    return parser
