"""Rankings, song histories and comparisons across the four sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartspark.analytics import agreement, history, leaderboards, sketches, strength
from chartspark.plans.common import resolve_job_folder, read_rules, new_run_path
from chartspark.sources.tables import read_entries
from chartspark.workspace import save


def period_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 songs for each month, quarter and year."""
    return leaderboards.period_leaderboard(read_entries(spark, data_dir))


def canonical_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each chart's weekly cross-site ranking after applying the name rules."""
    entries = read_entries(spark, data_dir)
    return leaderboards.canonical_weekly_chart(entries, read_rules(spark, data_dir))


def half_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs with the most weeks at number one per chart and half-year."""
    return leaderboards.half_year_leaders(canonical_weekly_chart(spark, data_dir))


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's songs by point gain: the last four weeks versus the previous four."""
    return leaderboards.trending_songs(read_entries(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals for every combination of site, market and month."""
    return leaderboards.dashboard_rollup(read_entries(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's previous rank, movement, running peak and weeks on the chart."""
    return history.rank_movement(read_entries(spark, data_dir))


def song_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's runs of consecutive weeks on a chart."""
    return history.song_chart_runs(read_entries(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chart's week-over-week turnover."""
    return history.chart_turnover(read_entries(spark, data_dir))


def song_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each song's debut, peak, longevity and reach."""
    return history.song_career_summary(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )


def site_rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each song's weekly rank into one column per site."""
    entries = read_entries(spark, data_dir)
    return agreement.site_rank_comparison(entries, read_rules(spark, data_dir))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly song overlap and rank agreement between sites and markets."""
    return agreement.feed_agreement(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )


def consensus_song_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs from pairwise rank comparisons across sites and markets."""
    return strength.consensus_song_strength(read_entries(spark, data_dir))


def approx_catalog_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate distinct songs per month and trailing two years."""
    monthly_sketches = sketches.monthly_catalog_sketches(read_entries(spark, data_dir))
    path = new_run_path(
        resolve_job_folder(spark, out_dir), "analytics/catalog_sketches"
    )
    return sketches.catalog_reach(save(monthly_sketches, path))


def approx_longevity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weeks on the chart by site, market and peak rank."""
    return sketches.longevity_quantiles(read_entries(spark, data_dir))
