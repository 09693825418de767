"""Publish the seven dashboard views to the catalog so that any session can query them by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.operators.entries import union_sources
from chartspark.operators.joins import lookup
from chartspark.session import NO_FILE_CACHE_SETTINGS
from chartspark.sites import SITES, WEEK_KEY
from chartspark.warehouse import stored_views
from chartspark.warehouse.raw import (
    RAW_NAMESPACE,
    RULE_TABLE,
    VIEW_NAMESPACE,
    Warehouse,
    count_by_period,
)

# Dashboards depend on these column names and their order.
VIEW_COLUMNS = {
    "integrated_chart": "basedt music_name music_rank artist_name score site_name",
    "integrated_chart_summary": "music_name artist_name total_score total_rank",
    "all_chart_byperiod": "basedt music_name artist_name avg_score integrated_rank",
    "rank_summary": "data_source basedt base_dt_str music_name artist_name music_rank"
    " music_rank_point music_rank_str",
    "top_one_monthly_chart": "month music_name artist_name top1_count month6 recent_month6",
    "top_five_monthly_chart_by_site": "site month music_name artist_name top1_count",
    "kpop_in_foreign_chart": "basedt country_code music_id music_name music_rank"
    " original_artist_name",
}

# Views that are also exposed as a table function `<view>_between(start_date, end_date)`.
PERIOD_VIEWS = ("integrated_chart", "integrated_chart_summary", "all_chart_byperiod")

# Views that prune week partitions when filtered on `basedt` or `month`.
CALENDAR_VIEWS = (
    "integrated_chart",
    "all_chart_byperiod",
    "top_five_monthly_chart_by_site",
)

# Base views in `raw_data` that the dashboard views are built on.
_BASE_VIEWS = ("chart_entries", "chart_days", "calendar_entries")

# The most informative column to sum as each view's control total.
_CONTROL_TOTAL_COLUMNS = {
    "integrated_chart": "score",
    "integrated_chart_summary": "total_rank",
    "all_chart_byperiod": "integrated_rank",
    "rank_summary": "music_rank",
    "top_one_monthly_chart": "top1_count",
    "top_five_monthly_chart_by_site": "top1_count",
    "kpop_in_foreign_chart": "music_rank",
}


def publish_views(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Create or replace the views in `analytics` over the registered warehouse.

    The views are not materialized, so they reflect later loads and name rules. Without `as_of`,
    they use the current date at query time. The current session can also query the views and raw
    tables by their unqualified names.

    Any date filter on one of `CALENDAR_VIEWS` prunes the week partitions it cannot match. Each of
    `PERIOD_VIEWS` is also published as a table function over a date range, which skips file
    listing for the other weeks too. Both bounds are inclusive, a null or omitted bound is
    open-ended, and undated entries are always excluded.
    """
    spark = warehouse.spark
    today = f"DATE '{as_of}'" if as_of else "current_date()"
    integrated = f"{VIEW_NAMESPACE}.integrated_chart"
    for name in _BASE_VIEWS:
        query = getattr(stored_views, name.upper())
        spark.sql(f"CREATE OR REPLACE VIEW {RAW_NAMESPACE}.{name} AS {query}")
    for name, columns in VIEW_COLUMNS.items():
        qualified_name = f"{VIEW_NAMESPACE}.{name}"
        column_list = ", ".join(columns.split())
        entries = f"{RAW_NAMESPACE}.{'calendar' if name in CALENDAR_VIEWS else 'chart'}_entries"
        query = _definition(name, today=today, entries=entries, integrated=integrated)
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} ({column_list}) AS {query}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {qualified_name}"
        )
    _publish_period_functions(spark)
    for site in SITES:
        table_query = f"SELECT * EXCEPT ({WEEK_KEY}) FROM {RAW_NAMESPACE}.{site.table}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {site.table} AS {table_query}")


def _definition(view_name: str, **template_params: str) -> str:
    return getattr(stored_views, view_name.upper()).format(**template_params)


def _publish_period_functions(spark: SparkSession) -> None:
    entries = f"({stored_views.CHART_ENTRIES_BETWEEN})"
    integrated = f"({_definition('integrated_chart', entries=entries)})"
    for name in PERIOD_VIEWS:
        spark.sql(
            f"""CREATE OR REPLACE FUNCTION {VIEW_NAMESPACE}.{name}_between(
                start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL
            ) RETURNS TABLE RETURN {_definition(name, entries=entries, integrated=integrated)}"""
        )


def create_dashboard_session(spark: SparkSession) -> SparkSession:
    """Create a new session, initialized with the SQL that a dashboard would send on connecting.

    Spark resolves table functions only in the current namespace. Disabling the file cache is
    needed only if the application was started without `session.SETTINGS`.
    """
    session = spark.newSession()
    for name, value in NO_FILE_CACHE_SETTINGS.items():
        session.sql(f"SET {name} = {value}")
    session.sql(f"USE {VIEW_NAMESPACE}")
    return session


def read_period(
    dashboard_session: SparkSession,
    view_name: str,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Query one of `PERIOD_VIEWS` from `start` to `end` inclusive via its SQL table function."""
    return dashboard_session.sql(
        f"SELECT * FROM {view_name}_between(?, ?)", [start, end]
    )


def read_seasonal_hits(
    dashboard_session: SparkSession, month: int, top_n: int = 10
) -> DataFrame:
    """Return per-year chart statistics for songs that reached the top `top_n` in `month`.

    `seasons` is the running count of years in which the song qualified, including the row's year,
    and identifies recurring seasonal hits. Only that month's week partitions are read. Null names
    are treated as equal.
    """
    return dashboard_session.sql(
        f"""SELECT *, count(*) OVER (PARTITION BY music_name, artist_name ORDER BY year) AS seasons
        FROM (
            SELECT year(basedt) AS year, music_name, artist_name, count(*) AS chart_dates,
                min(integrated_rank) AS best_rank, max(avg_score) AS best_score
            FROM {VIEW_NAMESPACE}.all_chart_byperiod
            WHERE month(basedt) = :month AND integrated_rank <= :depth GROUP BY ALL
        )""",
        {"month": month, "depth": top_n},
    )


def compute_dashboard_coverage(spark: SparkSession) -> DataFrame:
    """Return row and chart counts per stored period, with `dashboard_rows` from `rank_summary`."""
    summary = spark.table(f"{VIEW_NAMESPACE}.rank_summary").withColumn(
        "site", F.lower("data_source")
    )
    dashboard_counts = summary.groupBy("site", "basedt").agg(
        F.count("*").alias("dashboard_rows")
    )
    raw_counts = count_by_period(spark.table(f"{RAW_NAMESPACE}.chart_entries"))
    return lookup(raw_counts, dashboard_counts, ["site", "basedt"]).fillna(
        0, ["dashboard_rows"]
    )


def read_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the dashboard views in the catalog, reflecting the current table contents.

    The tables are refreshed first, as a session without `session.SETTINGS` caches file listings.
    """
    for table in (RULE_TABLE, *(site.table for site in SITES)):
        spark.catalog.refreshTable(f"{RAW_NAMESPACE}.{table}")
    views = spark.sql(f"SHOW VIEWS IN {VIEW_NAMESPACE}").collect()
    names = (
        row.viewName
        for row in views
        if not row.isTemporary and row.viewName in VIEW_COLUMNS
    )
    return {name: spark.sql(f"SELECT * FROM {VIEW_NAMESPACE}.{name}") for name in names}


def describe_views(spark: SparkSession) -> DataFrame:
    """Return each published view's column names, row count and distinct row count."""

    def describe(name: str, view: DataFrame) -> DataFrame:
        return (
            view.groupBy(*view.columns)
            .count()
            .agg(
                F.lit(name).alias("view_name"),
                F.lit(",".join(view.columns)).alias("column_names"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                F.count("*").alias("distinct_row_count"),
            )
        )

    return union_sources(*(describe(*item) for item in read_views(spark).items()))


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Return each view's row count, distinct title count and control total to verify a load."""

    def compute_totals(name: str, view: DataFrame) -> DataFrame:
        return view.agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("music_name").alias("titles"),
            F.sum(_CONTROL_TOTAL_COLUMNS[name]).alias("total"),
        )

    return union_sources(*(compute_totals(*item) for item in read_views(spark).items()))
