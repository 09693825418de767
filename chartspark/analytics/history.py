"""Week-over-week song movement within each feed.

A feed's calendar contains only weeks with data, so a missed load causes no exits or re-entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.operators.aggregates import collect_distinct_sites
from chartspark.operators.entries import filter_weekly_entries
from chartspark.operators.names import canonicalize_names
from chartspark.operators.series import (
    value_at_offset,
    explode_weeks,
    feed_week_index,
    running_peak_rank,
    build_song_series,
    with_feed_calendar,
)
from chartspark.sites import FEED_KEY, SONG_KEY


def rank_movement(entries: DataFrame) -> DataFrame:
    """Return each weekly rank with its previous rank, movement, running peak and weeks on chart."""
    rank = F.col("music_rank")
    last_rank = F.col("last_rank")
    movement = (
        F.when(F.col("index") == 0, "new")
        .when(last_rank.isNull(), "re_entry")
        .when(rank < last_rank, "up")
        .when(rank > last_rank, "down")
        .otherwise("same")
    )
    return (
        explode_weeks(with_feed_calendar(build_song_series(entries), entries))
        .withColumn(
            "last_rank",
            F.when(_is_consecutive_week(F.col("index")), value_at_offset("ranks", -1)),
        )
        .select(
            *FEED_KEY,
            "week",
            *SONG_KEY,
            rank,
            last_rank,
            movement.alias("movement"),
            running_peak_rank().alias("peak_rank"),
            (F.col("index") + 1).alias("weeks_on_chart"),
        )
    )


def song_chart_runs(entries: DataFrame) -> DataFrame:
    """Return consecutive-week runs per song and feed, with length, peak and weeks at number one."""
    run_starts = F.filter(
        F.sequence(F.lit(0), F.size("weeks") - 1),
        lambda index: ~_is_consecutive_week(index),
    )
    start = F.col("start")
    end = F.coalesce(F.get("starts", F.col("nth") + 1), F.size("weeks"))
    last_week = F.get("weeks", end - 1)
    return (
        with_feed_calendar(build_song_series(entries), entries)
        .withColumn("starts", run_starts)
        .select("*", F.posexplode_outer("starts").alias("nth", "start"))
        .withColumn("ranks", F.slice("ranks", start + 1, end - start))
        .select(
            *FEED_KEY,
            *SONG_KEY,
            F.get("weeks", start).alias("first_week"),
            last_week.alias("last_week"),
            F.size("ranks").alias("weeks"),
            F.array_min("ranks").alias("peak_rank"),
            (F.size("ranks") - F.size(F.array_remove("ranks", 1))).alias(
                "weeks_at_one"
            ),
            (last_week == F.element_at("feed_weeks", -1)).alias("still_charting"),
        )
    )


def chart_turnover(entries: DataFrame) -> DataFrame:
    """Count the songs that entered, exited and stayed per feed and week.

    `mean_move` is the mean absolute rank change of the songs that stayed.
    """
    abs_rank_change = F.abs(F.col("music_rank") - value_at_offset("ranks", -1))
    stats_by_last_listed = (
        explode_weeks(build_song_series(entries))
        .groupBy(*FEED_KEY, "week", value_at_offset("weeks", -1).alias("last_listed"))
        .agg(F.count("*").alias("songs"), F.sum(abs_rank_change).alias("moves"))
    )
    # Only the group with the latest `last_listed` can have charted in the feed's previous week.
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("week")
    weekly_stats = (
        stats_by_last_listed.groupBy(*FEED_KEY, "week")
        .agg(
            F.sum("songs").alias("size"),
            F.max(F.struct("last_listed", "songs", "moves")).alias("recent"),
        )
        .withColumns(
            {
                "previous_week": F.lag("week").over(feed_window),
                "was": F.lag("size").over(feed_window),
            }
        )
    )
    has_retained_songs = F.col("recent.last_listed") == F.col("previous_week")
    retained_count = F.when(has_retained_songs, F.col("recent.songs")).otherwise(0)
    return weekly_stats.dropna(subset="previous_week").select(
        *FEED_KEY,
        "week",
        "previous_week",
        (F.col("size") - retained_count).alias("entered"),
        (F.col("was") - retained_count).alias("exited"),
        retained_count.alias("stayed"),
        F.when(has_retained_songs, F.col("recent.moves") / F.col("recent.songs")).alias(
            "mean_move"
        ),
    )


def song_career_summary(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize each canonical song's debut, peak, duration and reach across sites and markets."""
    # Grouping sets aggregate each song's distinct weeks, charts and sites in a single pass.
    dimensions = ("week", "chart_id", "site")
    best_ranks = (
        canonicalize_names(filter_weekly_entries(entries), rules)
        .groupingSets(
            [[*SONG_KEY, name] for name in dimensions], *SONG_KEY, *dimensions
        )
        .agg(F.min("music_rank").alias("best"))
    )
    is_week_row = F.col("week").isNotNull()
    return best_ranks.groupBy(*SONG_KEY).agg(
        F.min("week").alias("debut_week"),
        F.max("week").alias("last_week"),
        F.count("week").cast("int").alias("weeks"),
        F.min("best").alias("peak_rank"),
        F.min(F.when(is_week_row, F.struct("best", "week")))["week"].alias("peak_week"),
        F.count_if(is_week_row & (F.col("best") <= 10))
        .cast("int")
        .alias("top10_weeks"),
        F.count("chart_id").alias("charts"),
        F.array_join(collect_distinct_sites(), ",").alias("sites"),
    )


def _is_consecutive_week(index: Column) -> Column:
    """Check whether the series entry at `index` follows an entry in the feed's previous week."""
    week = F.get("weeks", index)
    last_listed = F.get("weeks", index - 1)
    is_next_week = F.datediff(week, last_listed) == 7
    return (index > 0) & (
        is_next_week | (F.get("feed_weeks", feed_week_index(last_listed) + 1) == week)
    )
