"""The conformed entries table that all analytics build on, and its common filters."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import (
    format_chart_date,
    is_monday,
    parse_chart_date,
    period_start,
)
from chartspark.functions.points import rank_points
from chartspark.sites import (
    CHART_DEPTH,
    DEFAULT_CHART_ID,
    HOME_MARKET,
    SITES,
    SONG_KEY,
    WEEK_KEY,
    Site,
)


def with_default_chart_id(df: DataFrame, default: int = DEFAULT_CHART_ID) -> DataFrame:
    """Set `chart_id` to `default` where it is null or the column is missing."""
    existing_id = (
        F.col("chart_id") if "chart_id" in map(str.lower, df.columns) else F.lit(None)
    )
    return df.withColumn(
        "chart_id", F.coalesce(existing_id, F.lit(default).cast("long"))
    )


def conform_source(raw_df: DataFrame, site: Site, *extra_cols: Column) -> DataFrame:
    """Project a raw table onto the schema shared by all sites and tag it with its site."""
    market = F.col("country_code") if site.has_markets else F.lit(None).cast("string")
    return with_default_chart_id(raw_df).select(
        F.lit(site.name).alias("site"),
        "chart_id",
        market.alias("country_code"),
        "basedt",
        "music_id",
        "music_name",
        "music_rank",
        "artist_name",
        *extra_cols,
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_entries(raw_tables: Mapping[Site, DataFrame]) -> DataFrame:
    """Return one typed row per raw row, with date columns and points. Invalid dates become null.

    If the tables are partitioned by week, `week_start` is derived from the partition column, so
    filtering on it prunes partitions.
    """
    chart_date = parse_chart_date(F.col("basedt"))
    if all(WEEK_KEY in raw_df.columns for raw_df in raw_tables.values()):
        week_start, partition_cols = parse_chart_date(F.col(WEEK_KEY)), [
            F.col(WEEK_KEY)
        ]
    else:
        week_start, partition_cols = period_start(chart_date, "week"), []
    df = union_sources(
        *(
            conform_source(raw_df, site, *partition_cols)
            for site, raw_df in raw_tables.items()
        )
    )
    return df.select(
        "site",
        "chart_id",
        "country_code",
        "basedt",
        chart_date.alias("chart_date"),
        week_start.alias("week_start"),
        period_start(chart_date, "month").alias("month_start"),
        "music_id",
        "music_name",
        "music_rank",
        "artist_name",
        rank_points(F.col("music_rank")).alias("points"),
    )


def has_markets() -> Column:
    """Return whether an entry's site publishes a separate chart per market."""
    return F.col("site").isin(*(site.name for site in SITES if site.has_markets))


def rank_cutoff(entries: DataFrame, max_rank: int = CHART_DEPTH) -> DataFrame:
    return entries.filter(F.col("music_rank") <= max_rank)


def home_market(entries: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Keep home-market entries and all entries from sites without markets."""
    return entries.filter(~has_markets() | (F.col("country_code") == home))


def foreign_markets(entries: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Keep entries from markets other than `home`, including the worldwide chart."""
    return entries.filter(F.col("country_code") != home)


def drop_undated(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("chart_date").isNotNull())


def date_window(entries: DataFrame, start: Column, end: Column) -> DataFrame:
    """Keep entries dated from `start` through `end`, inclusive.

    Valid date keys sort chronologically, so the filter uses the stored string, enabling predicate
    pushdown and file skipping. The `week_start` filter drops undated rows and prunes partitions.
    """
    in_range = F.col("basedt").between(format_chart_date(start), format_chart_date(end))
    return entries.filter(
        in_range & F.col("week_start").between(period_start(start, "week"), end)
    )


def require_present(
    df: DataFrame, *columns: str, allow_empty: bool = True
) -> DataFrame:
    """Drop rows where any of `columns` is null or, unless `allow_empty`, an empty string."""
    conditions = (
        F.col(name).isNotNull() if allow_empty else F.col(name) != ""
        for name in columns
    )
    return df.filter(reduce(and_, conditions))


def filter_ranked_songs(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null title and artist and a rank of at least 1."""
    return require_present(entries, *SONG_KEY).filter(F.col("music_rank") >= 1)


def filter_weekly_entries(entries: DataFrame) -> DataFrame:
    """Keep ranked songs dated on a Monday, adding that date as `week` for weekly time series."""
    week = F.col("chart_date")
    return filter_ranked_songs(entries).filter(is_monday(week)).withColumn("week", week)
