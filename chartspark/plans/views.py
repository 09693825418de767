"""The seven dashboard views and their underlying entries table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartspark.analytics import views
from chartspark.plans.common import (
    REPORT_DATE,
    open_warehouse,
    read_market_entries,
    read_rules,
    get_or_create_tables,
)
from chartspark.sources.tables import read_entries
from chartspark.warehouse import publishing
from chartspark.workspace import materialize


def conform_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four raw tables into one typed table covering all markets and ranks."""
    return read_entries(spark, data_dir)


def integrated_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries from all sites with canonical names and points."""
    return views.integrated_chart(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )


def integrated_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time leaderboard across all sites and weeks."""
    totals = views.reconciled_totals(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )
    return views.integrated_chart_summary(totals)


def all_chart_byperiod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly cross-site chart, ranked by mean points."""
    return views.all_chart_byperiod(read_entries(spark, data_dir))


def rank_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the last six months of top-100 entries with week and rank labels."""
    return views.rank_summary(read_entries(spark, data_dir), as_of)


def top_one_monthly_chart(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the song with the most weekly wins in each month, including ties."""
    return views.top_one_monthly_chart(read_entries(spark, data_dir), as_of)


def top_five_monthly_chart_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often ranked first per site and month, including ties."""
    return views.top_five_monthly_chart_by_site(read_entries(spark, data_dir))


def kpop_in_foreign_chart(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return foreign-market entries that credit an artist from recent home-market charts."""
    return views.kpop_in_foreign_chart(read_market_entries(spark, data_dir), as_of)


def publish_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Publish the seven SQL views and return each view's columns and row counts.

    The views read the raw tables under `out_dir`, so they reflect later loads into those tables.
    """
    warehouse = open_warehouse(spark, out_dir)
    get_or_create_tables(warehouse, data_dir)
    warehouse.rules().replace(read_rules(spark, data_dir))
    warehouse.register()
    publishing.publish_views(warehouse, as_of)
    return materialize(publishing.describe_views(spark), "views")
