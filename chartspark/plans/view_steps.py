"""Intermediate steps of the views, exposed as standalone queries for debugging dashboard metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.analytics.views import weekly_winners
from chartspark.functions import dates, labels, points, text
from chartspark.operators import (
    aggregates,
    artists,
    calendar,
    entries,
    joins,
    names,
    ranking,
)
from chartspark.plans.common import REPORT_DATE, read_market_entries, read_rules
from chartspark.plans.views import integrated_chart
from chartspark.sites import BUGS, SITES, SONG_KEY, SPOTIFY, Site
from chartspark.sources.tables import read_entries, read_table

_ENTRY = ("site", "chart_id", "country_code", "basedt", "music_rank")


def scan_raw(spark: SparkSession, data_dir: str, site: Site = SPOTIFY) -> DataFrame:
    """Read a site's raw table with its declared schema."""
    return read_table(spark, data_dir, site.table)


def conform_source(spark: SparkSession, data_dir: str, site: Site = BUGS) -> DataFrame:
    """Conform a site's raw table to the common schema."""
    return entries.conform_source(scan_raw(spark, data_dir, site), site)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four conformed raw tables."""
    return entries.union_sources(
        *(conform_source(spark, data_dir, site) for site in SITES)
    )


def rank_points(spark: SparkSession, data_dir: str, depth: int = 100) -> DataFrame:
    """Compute each entry's points on a chart of `depth` ranks."""
    score = points.rank_points(F.col("music_rank"), depth)
    return read_entries(spark, data_dir).select(*_ENTRY, score.alias("points"))


def rank_cutoff(spark: SparkSession, data_dir: str, depth: int = 100) -> DataFrame:
    """Filter to entries with a rank of at most `depth`."""
    return entries.rank_cutoff(union_sources(spark, data_dir), depth)


def market_filter(
    spark: SparkSession, data_dir: str, foreign: bool = False
) -> DataFrame:
    """Filter entries to the home market, or to all other markets if `foreign` is set."""
    filter_fn = entries.foreign_markets if foreign else entries.home_market
    return filter_fn(union_sources(spark, data_dir))


def date_window(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Filter entries to the two years ending on `as_of`."""
    end = dates.today(as_of)
    start = dates.shift_date(end, -artists.ROSTER_YEARS, "year")
    return entries.date_window(read_entries(spark, data_dir), start, end)


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to entries with a non-null (possibly empty) ID and a non-empty artist credit."""
    entries_with_id = entries.require_present(
        union_sources(spark, data_dir), "music_id"
    )
    return entries.require_present(entries_with_id, "artist_name", allow_empty=False)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of site, song ID, title and artist credit."""
    return (
        union_sources(spark, data_dir).select("site", "music_id", *SONG_KEY).distinct()
    )


def canonical_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with only the title rules applied."""
    return names.canonicalize_titles(
        union_sources(spark, data_dir), read_rules(spark, data_dir)
    )


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with only the artist rules applied."""
    return names.canonicalize_artists(
        union_sources(spark, data_dir), read_rules(spark, data_dir)
    )


def replace_text(
    spark: SparkSession, data_dir: str, old: str = "feat", new: str = "Feat"
) -> DataFrame:
    """Preview a substring replacement rule on each entry's title."""
    replaced = text.replace_text(F.col("music_name"), old, new)
    return read_entries(spark, data_dir).select(
        *_ENTRY, "music_name", replaced.alias("replaced")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim titles as extraction does, and normalize artist credits as roster matching does."""
    return read_entries(spark, data_dir).select(
        *_ENTRY,
        text.strip_text(F.col("music_name")).alias("stripped_title"),
        text.normalize_name(F.col("artist_name")).alias("compared_credit"),
    )


def explode_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entry into one row per credited artist."""
    return artists.explode_artists(read_market_entries(spark, data_dir)).select(
        *_ENTRY, "artist"
    )


def artist_semi_join(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return entries from any market that credit an artist on the home-market roster."""
    market_entries = read_market_entries(spark, data_dir)
    roster = artists.build_artist_roster(
        artists.filter_recent_home_chart(market_entries, as_of)
    )
    return artists.artist_semi_join(market_entries, roster).select(*_ENTRY, *SONG_KEY)


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and total points per canonical song, before ranking."""
    return aggregates.total_points(integrated_chart(spark, data_dir))


def rank_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank canonical songs by entry count."""
    return ranking.rank_overall(
        total_points(spark, data_dir).drop("total_score"), "entries"
    )


def weekly_mean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean points per song and date over the top 100 of all markets."""
    return aggregates.weekly_mean_points(
        entries.rank_cutoff(read_entries(spark, data_dir))
    )


def rank_within(spark: SparkSession, data_dir: str, dense: bool = False) -> DataFrame:
    """Rank songs per date by mean points across markets, with gaps after ties unless `dense`."""
    mean_points = weekly_mean_points(spark, data_dir)
    return ranking.rank_within(mean_points, ["chart_date"], "avg_score", dense=dense)


def dense_rank_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs per date by mean points across markets, without gaps after ties."""
    return rank_within(spark, data_dir, dense=True)


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` songs per date across markets, including ties."""
    return ranking.top_k_with_ties(
        weekly_mean_points(spark, data_dir), ["chart_date"], "avg_score", k
    )


def monthly_win_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly wins per song and month, including songs that did not lead the month."""
    return aggregates.monthly_win_counts(weekly_winners(read_entries(spark, data_dir)))


def order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort monthly win counts by month, nulls last."""
    month = dates.format_chart_date(F.col("month_start"), "year_month").alias("month")
    return calendar.order_by_month(
        monthly_win_counts(spark, data_dir).select(month, *SONG_KEY, "top1_count")
    )


def first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest month with a top-100 entry, which anchors the half-year buckets."""
    return calendar.first_month(entries.rank_cutoff(read_entries(spark, data_dir)))


def attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the half-year anchor month to each row of the monthly win counts."""
    return joins.attach_scalar(
        monthly_win_counts(spark, data_dir), first_month(spark, data_dir)
    )


def half_year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each top-100 entry to a half-year bucket."""
    top_entries = entries.rank_cutoff(read_entries(spark, data_dir)).select(
        *_ENTRY, "month_start"
    )
    return calendar.half_year_bucket(top_entries, calendar.first_month(top_entries))


def nearest_period(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the half-year nearest to `as_of`, which is the dashboard's default period."""
    periods = half_year_bucket(spark, data_dir).select("period_start", "month6")
    return calendar.nearest_period(periods, as_of)


def week_spine(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Count entries for each Monday in the dashboard's date spine, including empty weeks."""
    counts = (
        _read_recent_entries(spark, data_dir, as_of)
        .groupBy("basedt")
        .agg(F.count("*").alias("entries"))
    )
    return (
        calendar.week_spine(spark, as_of)
        .join(counts, "basedt", "left")
        .fillna(0, ["entries"])
    )


def week_of_month(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Add the week-of-month number to the date spine's weekly entry counts."""
    return calendar.week_of_month(week_spine(spark, data_dir, as_of))


def calendar_join(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return entries of any rank and market that match the dashboard's date spine."""
    spine = calendar.week_spine(spark, as_of)
    return calendar.calendar_join(_read_recent_entries(spark, data_dir, as_of), spine)


def display_labels(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Build site, week and rank labels for each entry that matches the dashboard's date spine."""
    spine = calendar.week_of_month(calendar.week_spine(spark, as_of))
    return calendar.calendar_join(
        _read_recent_entries(spark, data_dir, as_of), spine
    ).select(
        *_ENTRY,
        labels.site_label(F.col("site")).alias("site_label"),
        labels.week_label(F.col("monday"), F.col("week_of_month")).alias("week_label"),
        labels.rank_label(F.col("music_rank")).alias("rank_label"),
    )


def parse_chart_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored period's `basedt` into `chart_date`, which is null for an invalid key."""
    periods = (
        union_sources(spark, data_dir).select("site", "chart_id", "basedt").distinct()
    )
    return periods.withColumn("chart_date", dates.parse_chart_date(F.col("basedt")))


def format_chart_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each stored period's date in every format used by URLs and labels."""
    chart_date = F.col("chart_date")
    formatted = {
        style: dates.format_chart_date(chart_date, style)
        for style in dates.DATE_FORMATS
    }
    return parse_chart_date(spark, data_dir).withColumns(formatted)


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each stored period's date to the start of its week, month, quarter and year."""
    chart_date = F.col("chart_date")
    units = ("week", "month", "quarter", "year")
    start_cols = {
        f"{unit}_start": dates.period_start(chart_date, unit) for unit in units
    }
    return parse_chart_date(spark, data_dir).withColumns(start_cols)


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next chart date and the views' lookback start dates to each stored period."""
    chart_date = F.col("chart_date")
    return parse_chart_date(spark, data_dir).withColumns(
        {
            "next_week": dates.shift_date(chart_date, 1, "week"),
            "six_months_back": dates.shift_date(chart_date, -6, "month"),
            "two_years_back": dates.shift_date(chart_date, -2, "year"),
        }
    )


def date_distance(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Compute each stored period's age in days and in months."""
    chart_date = F.col("chart_date")
    today = dates.today(as_of)
    age_cols = {
        f"{unit}s_old": dates.date_distance(chart_date, today, unit)
        for unit in ("day", "month")
    }
    return parse_chart_date(spark, data_dir).withColumns(age_cols)


def _read_recent_entries(
    spark: SparkSession, data_dir: str, as_of: date | None
) -> DataFrame:
    recent_entries = calendar.filter_to_spine_range(
        read_entries(spark, data_dir), as_of
    )
    return recent_entries.drop("chart_date", "week_start", "month_start", "points")
