"""Forecast a song's rank next week if it stays on the chart, and its probability of exiting.

Features use only a placing's own week and earlier weeks. Models are trained on placings whose
following week ends by the cutoff, and evaluated on placings on or after the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.models import training
from chartspark.models.training import Features, Prediction
from chartspark.operators.series import (
    value_at_offset,
    explode_weeks,
    feed_week_index,
    running_peak_rank,
    build_song_series,
    with_feed_calendar,
)
from chartspark.sites import SONG_KEY
from chartspark.workspace import materialize

_PLACING_COLUMNS = ("chart_id", "country_code", *SONG_KEY, "week", "music_rank")
_LAG_WEEKS = (1, 2, 3)


def next_week_rank_forecast(entries: DataFrame, cutoff: date) -> Prediction:
    """Forecast each placing's rank seven days ahead and compare with an unchanged-rank baseline."""
    placings = _placings_with_history(entries)
    rank = F.col("music_rank")
    next_rank = F.col("next_rank")
    train_df = placings.filter(_is_label_available(cutoff) & next_rank.isNotNull())
    # Rank changes are multiplicative, but error is measured in positions, so placings further
    # down the chart get more weight.
    model = training.fit_linear_regression(
        train_df, _build_features(), F.log(next_rank / rank), weight=rank
    )

    rank_ratio = F.exp(training.predict_value(model, _build_features()))
    predicted_rank = F.greatest(F.least(rank * rank_ratio, F.col("depth")), F.lit(1.0))
    test_df = placings.filter(F.col("week") >= cutoff)
    predictions = test_df.select(
        *_PLACING_COLUMNS, next_rank, predicted_rank.alias("predicted_rank")
    )
    metrics = predictions.agg(
        F.count(next_rank).alias("cases"),
        F.avg(F.abs(F.col("predicted_rank") - next_rank)).alias("mean_error"),
        F.avg(F.abs(rank - next_rank)).alias("mean_error_if_unchanged"),
    )
    return Prediction(predictions, metrics)


def chart_exit_prediction(entries: DataFrame, cutoff: date) -> Prediction:
    """Predict each placing's probability of exiting next week. A missed load is not an exit."""
    exited = F.when(F.col("next_week_loaded"), F.col("next_rank").isNull())
    placings = _placings_with_history(entries).withColumn("exited", exited)
    train_df = placings.filter(_is_label_available(cutoff) & F.col("next_week_loaded"))
    model = training.fit_logistic_regression(
        train_df, _build_features(), F.col("exited")
    )

    test_df = placings.filter(F.col("week") >= cutoff)
    probability = training.predict_probability(model, _build_features()).alias(
        "exit_chance"
    )
    predictions = materialize(
        test_df.select(*_PLACING_COLUMNS, "exited", probability), "exit-chances"
    )
    return Prediction(
        predictions,
        training.evaluate_classifier(predictions, "exit_chance", F.col("exited")),
    )


def _is_label_available(cutoff: date) -> Column:
    return F.date_add("week", 7) <= cutoff


def _placings_with_history(entries: DataFrame) -> DataFrame:
    next_week = F.date_add("week", 7)
    week_index = feed_week_index(F.col("week"))
    placings = explode_weeks(
        with_feed_calendar(build_song_series(entries), entries)
    ).select(
        *_PLACING_COLUMNS,
        *(value_at_offset("ranks", -lag).alias(f"rank_{lag}") for lag in _LAG_WEEKS),
        (F.col("index") + 1).alias("weeks"),
        running_peak_rank().alias("peak"),
        (F.datediff("week", value_at_offset("weeks", -1)) > 7).alias("returned"),
        F.get("feed_depths", week_index).alias("depth"),
        F.when(
            value_at_offset("weeks", 1) == next_week, value_at_offset("ranks", 1)
        ).alias("next_rank"),
        (F.get("feed_weeks", week_index + 1) == next_week).alias("next_week_loaded"),
    )
    return materialize(placings, "placings")


def _build_features() -> Features:
    rank, age = F.col("music_rank"), F.log("weeks")
    position = rank / F.col("depth")
    is_debut = (F.col("weeks") == 1).cast("int")
    ranks = [rank, *(F.col(f"rank_{lag}") for lag in _LAG_WEEKS)]
    rank_changes = {
        f"move_{lag}": F.log(ranks[lag - 1] / ranks[lag]) for lag in _LAG_WEEKS
    }
    return {
        "log_rank": F.log(rank),
        "position": position,
        "position_squared": position * position,
        **rank_changes,
        "move_by_position": rank_changes["move_1"] * position,
        "debut": is_debut,
        "debut_by_position": is_debut * position,
        "second_week": F.col("weeks") == 2,
        "age": age,
        "age_by_position": age * position,
        "below_peak": F.log(rank / F.col("peak")),
        "returned": F.col("returned"),
    }
