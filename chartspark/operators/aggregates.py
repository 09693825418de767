"""Per-song point and win aggregations. All use map-side aggregation, so hit songs cause no skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.points import rounded_mean
from chartspark.operators.entries import filter_weekly_entries
from chartspark.sites import FEED_KEY, SITE_NAMES, SONG_KEY


def mean_points() -> Column:
    """Return the group's mean points as `avg_score`, exact to two decimal places."""
    return rounded_mean(F.sum("points"), F.count("points")).alias("avg_score")


def collect_distinct_sites() -> Column:
    """Collect the group's distinct sites in alphabetical order, avoiding a distinct aggregation."""
    return F.array_compact(
        F.array(
            *(
                F.when(F.bool_or(F.col("site") == name), name)
                for name in sorted(SITE_NAMES)
            )
        )
    )


def total_points(scored_entries: DataFrame) -> DataFrame:
    """Count entries and sum `score` per song. The total is null if all its scores are null."""
    return scored_entries.groupBy(*SONG_KEY).agg(
        F.count("*").alias("entries"), F.sum("score").alias("total_score")
    )


def weekly_mean_points(entries: DataFrame) -> DataFrame:
    """Average points per date and song. Sites that omit the song are not counted as zero."""
    return entries.groupBy("chart_date", *SONG_KEY).agg(mean_points())


def monthly_win_counts(winners: DataFrame, *group_cols: str) -> DataFrame:
    """Return the win count and first win date per song and month."""
    month = F.trunc("chart_date", "month").alias("month_start")
    return winners.groupBy(*group_cols, month, *SONG_KEY).agg(
        F.count("*").alias("top1_count"), F.min("chart_date").alias("first_win")
    )


def weekly_ranks(entries: DataFrame) -> DataFrame:
    """Return the best rank per feed, week and song, which deduplicates repeated loads."""
    return (
        filter_weekly_entries(entries)
        .groupBy(*FEED_KEY, "week", *SONG_KEY)
        .agg(F.min("music_rank").alias("music_rank"))
    )
