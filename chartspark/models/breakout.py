"""Predict the probability that a track charts abroad soon after its home-market debut."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartspark.functions.text import credit_artists
from chartspark.models import training
from chartspark.models.training import Features, Prediction
from chartspark.operators.artists import explode_artists
from chartspark.operators.entries import drop_undated, require_present
from chartspark.operators.joins import attach_scalar, lookup
from chartspark.sites import HOME_MARKET
from chartspark.workspace import materialize


def foreign_breakout_prediction(
    entries: DataFrame, cutoff: date, horizon_days: int = 56
) -> Prediction:
    """Score tracks that debut in the home market first, on or after `cutoff`.

    Features cover the track's debut and its lead artist's foreign chart history as of that day.
    Training uses only debuts whose `horizon_days` label window had closed by the cutoff.
    """
    tracks = drop_undated(require_present(entries, "music_id", allow_empty=False))
    horizon_end = F.date_add("home_debut", horizon_days)
    went_abroad = F.when(
        horizon_end <= F.col("latest_date"),
        F.coalesce(F.col("foreign_debut") <= horizon_end, F.lit(False)),
    )
    enriched_debuts = lookup(
        _get_home_debuts(tracks),
        _cumulative_artist_counts(tracks),
        ["artist", "home_debut"],
    )
    debuts = materialize(
        attach_scalar(
            enriched_debuts, tracks.agg(F.max("chart_date").alias("latest_date"))
        ).withColumn("went_abroad", went_abroad),
        "debuts",
    )

    train_df = debuts.filter((horizon_end <= cutoff) & F.col("went_abroad").isNotNull())
    model = training.fit_logistic_regression(
        train_df, _build_features(), F.col("went_abroad")
    )
    test_df = debuts.filter(F.col("home_debut") >= cutoff)
    probability = training.predict_probability(model, _build_features()).alias(
        "breakout_chance"
    )
    predictions = test_df.select("music_id", "home_debut", "went_abroad", probability)
    return Prediction(
        predictions,
        training.evaluate_classifier(
            predictions, "breakout_chance", F.col("went_abroad")
        ),
    )


def _get_home_debuts(tracks: DataFrame) -> DataFrame:
    """Return one row of debut-day statistics per track that charted in the home market first."""
    is_home_market = F.col("country_code") == HOME_MARKET
    candidates = (
        tracks.groupBy("music_id")
        .agg(
            F.min(F.when(is_home_market, F.col("chart_date"))).alias("home_debut"),
            F.min(F.when(~is_home_market, F.col("chart_date"))).alias("foreign_debut"),
        )
        .dropna(subset="home_debut")
        .filter(
            F.isnull("foreign_debut") | (F.col("foreign_debut") > F.col("home_debut"))
        )
    )
    home_entries = tracks.filter(is_home_market).withColumnRenamed(
        "chart_date", "home_debut"
    )
    chart_depths = home_entries.groupBy("chart_id", "home_debut").agg(
        F.max("music_rank").alias("depth")
    )
    debut_entries = lookup(
        home_entries, candidates, ["music_id", "home_debut"], "inner"
    )
    rank, depth = (F.greatest(name, F.lit(1)) for name in ("music_rank", "depth"))
    artists = credit_artists(F.col("artist_name"))
    return (
        lookup(debut_entries, chart_depths, ["chart_id", "home_debut"])
        .groupBy("music_id", "home_debut", "foreign_debut")
        .agg(
            F.min(rank).alias("best_rank"),
            F.min(rank / depth).alias("best_position"),
            F.max(depth).alias("depth"),
            F.count("*").alias("charts"),
            F.min(F.get(artists, 0)).alias("artist"),
            F.bool_or(F.size(artists) > 1).alias("joint"),
        )
    )


def _cumulative_artist_counts(tracks: DataFrame) -> DataFrame:
    """Return running counts of total and foreign entries per artist, inclusive of each date."""
    count_columns = ("entries", "foreign_entries")
    cumulative_window = Window.partitionBy("artist").orderBy("home_debut")
    daily_counts = tracks.groupBy(
        "artist_name", F.col("chart_date").alias("home_debut")
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("country_code") != HOME_MARKET).alias("foreign_entries"),
    )
    return (
        explode_artists(daily_counts)
        .groupBy("artist", "home_debut")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_columns}
        )
    )


def _build_features() -> Features:
    return {
        "log_rank": F.log("best_rank"),
        "position": F.col("best_position"),
        "log_depth": F.log("depth"),
        "log_charts": F.log("charts"),
        "joint_credit": F.col("joint"),
        "artist_entries": F.log1p("entries"),
        "artist_foreign_entries": F.log1p("foreign_entries"),
        "artist_foreign_share": F.col("foreign_entries") / F.col("entries"),
    }
