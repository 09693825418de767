"""Aggregate each song's history on a feed into one row with a single shuffle.

The arrays hold one element per week, so their size is bounded regardless of song or chart skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import is_monday, parse_chart_date
from chartspark.operators.entries import filter_ranked_songs, filter_weekly_entries
from chartspark.operators.joins import lookup
from chartspark.sites import FEED_KEY, SONG_KEY

_RANK_BITS = 32


def build_song_series(entries: DataFrame) -> DataFrame:
    """Return one row per feed and song, with sorted `weeks` and the best weekly `ranks`."""

    # Pack (week, rank) into one long, which preserves the sort order and reduces shuffle size.
    def unpack_week(value: Column) -> Column:
        return F.date_from_unix_date(F.shiftright(value, _RANK_BITS).cast("int"))

    def unpack_rank(value: Column) -> Column:
        return value.bitwiseAND(2**_RANK_BITS - 1).cast("int")

    def is_first_in_week(value: Column, index: Column) -> Column:
        return ~unpack_week(value).eqNullSafe(unpack_week(F.get("placings", index - 1)))

    packed = F.shiftleft(F.unix_date("week").cast("long"), _RANK_BITS) + F.col(
        "music_rank"
    )
    return (
        filter_weekly_entries(entries)
        .select(*FEED_KEY, *SONG_KEY, packed.alias("placing"))
        .groupBy(*FEED_KEY, *SONG_KEY)
        .agg(F.sort_array(F.collect_set("placing")).alias("placings"))
        .withColumn("placings", F.filter("placings", is_first_in_week))
        .select(
            *FEED_KEY,
            *SONG_KEY,
            F.transform("placings", unpack_week).alias("weeks"),
            F.transform("placings", unpack_rank).alias("ranks"),
        )
    )


def with_feed_calendar(series: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the feed's available weeks (`feed_weeks`) and each week's max rank (`feed_depths`)."""
    week = parse_chart_date(F.col("basedt"))
    snapshot = F.when(is_monday(week), F.struct(week.alias("week"), "depth"))
    snapshots = F.sort_array(F.collect_list(snapshot))
    calendars = (
        filter_ranked_songs(entries)
        .groupBy(*FEED_KEY, "basedt")
        .agg(F.max("music_rank").alias("depth"))
        .groupBy(*FEED_KEY)
        .agg(
            snapshots["week"].alias("feed_weeks"),
            snapshots["depth"].alias("feed_depths"),
        )
    )
    return lookup(series, calendars, FEED_KEY)


def explode_weeks(series: DataFrame) -> DataFrame:
    """Explode each series into one row per `week`, with its `music_rank` and array `index`."""
    # Series are never empty; the outer variant avoids a check that would build the array twice.
    exploded = series.select("*", F.posexplode_outer("weeks").alias("index", "week"))
    return exploded.withColumn("music_rank", value_at_offset("ranks", 0))


def value_at_offset(array_col: str, offset: int) -> Column:
    """Return the element at `index + offset` for an `explode_weeks` row; null if out of bounds."""
    return F.get(array_col, F.col("index") + offset)


def running_peak_rank() -> Column:
    """Return the best rank up to and including the week of an `explode_weeks` row."""
    return F.array_min(F.slice("ranks", 1, F.col("index") + 1))


def feed_week_index(week: Column) -> Column:
    """Return the zero-based index of `week` in `feed_weeks`."""
    return F.array_position("feed_weeks", week).cast("int") - 1
