"""Shared defaults and helpers for the built-in queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.operators.entries import union_sources
from chartspark.sites import SITES, SPOTIFY, Site
from chartspark.sources.default_rules import default_name_rules
from chartspark.sources.tables import (
    has_table,
    has_only_pages,
    read_entries,
    read_table,
)
from chartspark.warehouse.raw import ChartTable, Warehouse
from chartspark.workspace import new_scratch_path, new_sortable_id, run_concurrently

logger = logging.getLogger(__name__)

# Default as-of date for reports. Pass None to use the current date instead.
REPORT_DATE = date(2025, 6, 11)


def resolve_job_folder(spark: SparkSession, out_dir: str | None) -> str:
    job_dir = out_dir or new_scratch_path(spark, "job")
    logger.info("Tables and reports go to %s", job_dir)
    return job_dir


def new_run_path(base_dir: str, name: str) -> str:
    """Return a unique, chronologically sortable output path so earlier runs are preserved."""
    return f"{base_dir}/{name}/{new_sortable_id()}"


def write_report(job_dir: str, name: str, report: DataFrame) -> None:
    path = new_run_path(f"{job_dir}/reports", name)
    report.write.parquet(path)
    logger.info("Wrote the report %s", path)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name rules, falling back to the defaults if `data_dir` contains only pages."""
    if has_only_pages(spark, data_dir) and not has_table(spark, data_dir, "name_rules"):
        return default_name_rules(spark)
    return read_table(spark, data_dir, "name_rules")


def read_market_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read entries for Spotify, the only site with markets and comma-separated credits."""
    return read_entries(spark, data_dir, [SPOTIFY])


def open_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, resolve_job_folder(spark, out_dir))


def get_or_create_table(warehouse: Warehouse, data_dir: str, site: Site) -> ChartTable:
    """Return the site's writable table, initialized from any history in `data_dir`."""
    if has_only_pages(warehouse.spark, data_dir):
        return warehouse.table(site)
    return warehouse.start_from(site, read_table(warehouse.spark, data_dir, site.table))


def get_or_create_tables(
    warehouse: Warehouse, data_dir: str, sites: Iterable[Site] = SITES
) -> list[ChartTable]:
    return run_concurrently(
        warehouse.spark, lambda s: get_or_create_table(warehouse, data_dir, s), sites
    )


def read_history(spark: SparkSession, data_dir: str) -> dict[Site, DataFrame]:
    return {site: read_table(spark, data_dir, site.table) for site in SITES}


def union_site_tables(
    tables: Iterable[ChartTable],
    read: Callable[[ChartTable], DataFrame] = ChartTable.rows,
) -> DataFrame:
    return union_sources(
        *(read(t).select(F.lit(t.site.name).alias("site"), "*") for t in tables)
    )
