"""The seven dashboard views. They combine all charts and look similar, but differ in scope:

| View                           | Markets          | Ranks                     | Names      |
| ------------------------------ | ---------------- | ------------------------- | ---------- |
| integrated_chart, its summary  | home             | top 100 if multi-market   | canonical  |
| all_chart_byperiod             | home             | top 100                   | raw        |
| rank_summary                   | home             | top 100                   | raw        |
| top_one_monthly_chart          | all              | top 100                   | raw        |
| top_five_monthly_chart_by_site | home             | first place               | raw        |
| kpop_in_foreign_chart          | home and foreign | top 200 in home market    | raw        |
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import format_chart_date
from chartspark.functions.labels import rank_label, site_label, week_label
from chartspark.operators import calendar
from chartspark.operators.aggregates import (
    monthly_win_counts,
    total_points,
    weekly_mean_points,
)
from chartspark.operators.artists import (
    build_artist_roster,
    artist_semi_join,
    filter_recent_home_chart,
)
from chartspark.operators.entries import (
    foreign_markets,
    has_markets,
    home_market,
    rank_cutoff,
    require_present,
)
from chartspark.operators.joins import attach_scalar
from chartspark.operators.names import canonicalize_names
from chartspark.operators.ranking import rank_overall, rank_within, top_k_with_ties
from chartspark.sites import CHART_DEPTH, HOME_MARKET, SONG_KEY
from chartspark.workspace import tasks_for


def leaderboard_entries(entries: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Filter to the home market's top 100, plus entries of any rank from sites without markets."""
    return home_market(entries, home).filter(
        ~has_markets() | (F.col("music_rank") <= CHART_DEPTH)
    )


def integrated_chart(
    entries: DataFrame,
    rules: DataFrame,
    home: str = HOME_MARKET,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Combine all sites into one table, with canonical names and ranks converted to points.

    Columns listed in `carried` are passed through unchanged.
    """
    return canonicalize_names(leaderboard_entries(entries, home), rules).select(
        F.col("chart_date").alias("basedt"),
        "music_name",
        "music_rank",
        "artist_name",
        F.col("points").alias("score"),
        F.col("site").alias("site_name"),
        *carried,
    )


def integrated_chart_summary(integrated: DataFrame) -> DataFrame:
    """Build the all-time leaderboard by ranking `integrated_chart` songs by total points."""
    return rank_overall(
        total_points(integrated).drop("entries"), "total_score", "total_rank"
    )


def reconciled_totals(
    entries: DataFrame, rules: DataFrame, home: str = HOME_MARKET
) -> DataFrame:
    """Pre-aggregate `integrated_chart` scores so rules apply once per site and name variant."""
    name_variants = leaderboard_entries(entries, home).groupBy("site", *SONG_KEY)
    return canonicalize_names(name_variants.agg(F.sum("points").alias("score")), rules)


def all_chart_byperiod(entries: DataFrame, home: str = HOME_MARKET) -> DataFrame:
    """Build the weekly cross-site chart by ranking each date's songs by mean points."""
    mean_points = weekly_mean_points(rank_cutoff(home_market(entries, home)))
    ranked = rank_within(mean_points, ["chart_date"], "avg_score", "integrated_rank")
    return ranked.withColumnRenamed("chart_date", "basedt")


def rank_summary(
    entries: DataFrame,
    as_of: date | None = None,
    months: int = 6,
    home: str = HOME_MARKET,
) -> DataFrame:
    """Return the top-100 entries from the last `months` months, with week and rank labels.

    Week numbers come from the date spine, so weeks without data do not shift the numbering.
    """
    spine = calendar.week_of_month(
        calendar.week_spine(entries.sparkSession, as_of, months)
    )
    week_labels = spine.select(
        "basedt",
        week_label(F.col("monday"), F.col("week_of_month")).alias("base_dt_str"),
    )
    recent_entries = calendar.filter_to_spine_range(entries, as_of, months)
    return calendar.calendar_join(
        rank_cutoff(home_market(recent_entries, home)), week_labels
    ).select(
        site_label(F.col("site")).alias("data_source"),
        "basedt",
        "base_dt_str",
        *SONG_KEY,
        "music_rank",
        F.col("points").alias("music_rank_point"),
        rank_label(F.col("music_rank")).alias("music_rank_str"),
    )


def weekly_winners(entries: DataFrame) -> DataFrame:
    """Return each date's top songs by mean points over all markets in `entries`, including ties."""
    mean_points = weekly_mean_points(rank_cutoff(entries))
    return top_k_with_ties(mean_points, ["chart_date"], "avg_score", 1).drop("rank")


def top_one_monthly_chart(
    entries: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Return the songs with the most weekly wins in each month.

    Each row includes its half-year period and the period nearest to `as_of`.
    """
    win_counts = monthly_win_counts(weekly_winners(entries))
    top_songs = top_k_with_ties(win_counts, ["month_start"], "top1_count", 1)

    # Both scalars reuse the shuffle output behind top_songs, so entries is scanned only once.
    active_months = win_counts.select("month_start").distinct()
    anchor = calendar.first_month(active_months)
    periods = calendar.half_year_bucket(active_months, anchor, months)
    nearest_period = calendar.nearest_period(periods, as_of, months)

    labelled = attach_scalar(
        calendar.half_year_bucket(top_songs, anchor, months),
        nearest_period.select(F.col("month6").alias("recent_month6")),
    )
    month = format_chart_date(F.col("month_start"), "year_month").alias("month")
    return calendar.order_by_month(
        labelled.select(month, *SONG_KEY, "top1_count", "month6", "recent_month6")
    )


def top_five_monthly_chart_by_site(
    entries: DataFrame, k: int = 5, home: str = HOME_MARKET
) -> DataFrame:
    """Return the `k` songs most often ranked first per site and month, including ties."""
    win_counts = monthly_win_counts(
        home_market(entries, home).filter(F.col("music_rank") == 1), "site"
    )
    return top_k_with_ties(win_counts, ["site", "month_start"], "top1_count", k).select(
        site_label(F.col("site")).alias("site"),
        format_chart_date(F.col("month_start"), "year_month").alias("month"),
        *SONG_KEY,
        "top1_count",
    )


def kpop_in_foreign_chart(
    entries: DataFrame, as_of: date | None = None, home: str = HOME_MARKET
) -> DataFrame:
    """Return foreign entries that credit an artist seen on the home chart in the last two years.

    Artists are matched once per track. Entries are shuffled once, by track, which avoids skew from
    popular artists and co-locates duplicate rows for deduplication.
    """
    home_artists = build_artist_roster(filter_recent_home_chart(entries, as_of, home))
    candidates = require_present(foreign_markets(entries, home), "music_id")
    track_keys = ["artist_name", "music_id"]
    matched_tracks = artist_semi_join(
        candidates.select(*track_keys).distinct(), home_artists
    )
    return (
        candidates.repartition(tasks_for(entries, weight=2), *track_keys)
        .join(matched_tracks, track_keys)
        .select(
            "basedt",
            "country_code",
            "music_id",
            "music_name",
            "music_rank",
            F.col("artist_name").alias("original_artist_name"),
        )
        .distinct()
    )
