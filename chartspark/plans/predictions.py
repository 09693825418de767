"""Jobs that train and apply a model in a single run. Each reports metrics on held-out data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartspark.models import (
    breakout,
    forecasts,
    matching,
    rule_suggestions,
    trajectories,
)
from chartspark.plans.common import (
    resolve_job_folder,
    read_market_entries,
    read_rules,
    new_run_path,
    write_report,
)
from chartspark.sources.tables import read_entries, read_table

# Default training cutoff dates (inclusive).
WEEKLY_CUTOFF = date(2025, 4, 7)
BREAKOUT_CUTOFF = date(2025, 1, 6)


def song_match_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model that matches listings of the same song, and score all pairs."""
    folder = resolve_job_folder(spark, out_dir)
    pairs = read_table(spark, data_dir, "song_pairs")
    predictions, metrics = matching.song_match_model(
        pairs, new_run_path(folder, "models/song_matcher")
    )
    write_report(folder, "song_match_quality", metrics)
    return predictions


def suggest_name_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose title and artist rules from listings whose names and histories match across sites."""
    return rule_suggestions.suggest_name_rules(
        read_entries(spark, data_dir),
        read_rules(spark, data_dir),
        read_table(spark, data_dir, "song_pairs"),
    )


def next_week_rank_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = WEEKLY_CUTOFF,
) -> DataFrame:
    """Forecast next week's rank for every charting song in every market."""
    predictions, metrics = forecasts.next_week_rank_forecast(
        read_market_entries(spark, data_dir), cutoff
    )
    write_report(resolve_job_folder(spark, out_dir), "rank_forecast_quality", metrics)
    return predictions


def chart_exit_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = WEEKLY_CUTOFF,
) -> DataFrame:
    """Predict each charting song's probability of leaving the chart next week."""
    predictions, metrics = forecasts.chart_exit_prediction(
        read_market_entries(spark, data_dir), cutoff
    )
    write_report(resolve_job_folder(spark, out_dir), "chart_exit_quality", metrics)
    return predictions


def foreign_breakout_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = BREAKOUT_CUTOFF,
) -> DataFrame:
    """At a track's home-market debut, predict its probability of charting abroad within 8 weeks."""
    entries = read_market_entries(spark, data_dir)
    predictions, metrics = breakout.foreign_breakout_prediction(entries, cutoff)
    write_report(resolve_job_folder(spark, out_dir), "breakout_quality", metrics)
    return predictions


def trajectory_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster songs by trajectory over their first twelve weeks, and report each cluster's mean."""
    songs, clusters = trajectories.cluster_trajectories(
        read_market_entries(spark, data_dir)
    )
    write_report(resolve_job_folder(spark, out_dir), "trajectory_shapes", clusters)
    return songs
