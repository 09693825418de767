"""Match song listings across sites with a classifier trained on hand-labelled pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions import spelling
from chartspark.models import training
from chartspark.models.training import Features, Prediction
from chartspark.workspace import materialize, spread

MATCH_THRESHOLD = 0.5
_HOLDOUT_MODULUS = 5


def listing_profile(title: Column, credit: Column) -> Column:
    """Build a struct of listing attributes for matching. Treat null names as empty strings."""
    title, credit = (F.coalesce(name, F.lit("")) for name in (title, credit))
    return F.struct(
        spelling.title_key(title).alias("title"),
        spelling.recording_tags(title).alias("tags"),
        spelling.artist_keys(credit).alias("artists"),
        spelling.has_hangul(title).alias("hangul_title"),
        spelling.has_hangul(credit).alias("hangul_credit"),
    )


def with_listing_profiles(pairs: DataFrame) -> DataFrame:
    """Build the `left` and `right` profiles for each pair and assign its `split`.

    Every fifth labelled pair, by id, is held out as `test`; pairs without a label are `unlabelled`.
    """
    is_labelled = F.col("same_song").isin(0, 1)
    is_holdout = F.col("pair_id") % _HOLDOUT_MODULUS == 0
    split = (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    profiles = (
        listing_profile(F.col(f"{side}_title"), F.col(f"{side}_artist")).alias(side)
        for side in ("left", "right")
    )
    profiled_pairs = spread(pairs, "pair_id").select(
        "pair_id", split.alias("split"), "same_song", *profiles
    )
    return materialize(profiled_pairs, "pairs")


def train_matcher(profiled_pairs: DataFrame) -> LogisticRegressionModel:
    """Fit the matcher on the training split only."""
    train_df = profiled_pairs.filter(F.col("split") == "train")
    return training.fit_logistic_regression(
        train_df, _pair_features(), F.col("same_song")
    )


def with_match_score(
    profiled_pairs: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add `score`, the probability that the `left` and `right` profiles are the same song."""
    return profiled_pairs.withColumn(
        "score", training.predict_probability(model, _pair_features())
    )


def song_match_model(pairs: DataFrame, model_path: str) -> Prediction:
    """Train the matcher, save it to a new path, and score every pair with the saved model."""
    profiled_pairs = with_listing_profiles(pairs)
    train_matcher(profiled_pairs).save(model_path)
    scored_pairs = with_match_score(
        profiled_pairs, LogisticRegressionModel.load(model_path)
    )
    is_match = (F.col("score") >= MATCH_THRESHOLD).alias("is_match")
    test_df = scored_pairs.filter(F.col("split") == "test")
    return Prediction(
        scored_pairs.select("pair_id", "split", "score", is_match),
        training.evaluate_classifier(test_df, "score", F.col("same_song")),
    )


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return 1 - F.levenshtein(left, right) / max_length


def _pair_features() -> Features:
    """Build the pair features. All are symmetric, so swapping sides does not change the score."""
    left, right = F.col("left"), F.col("right")
    same_title = left["title"] == right["title"]
    same_recording = left["tags"] == right["tags"]
    shared_artist = F.arrays_overlap(left["artists"], right["artists"])
    return {
        "same_title": same_title,
        "title_likeness": _levenshtein_similarity(left["title"], right["title"]),
        "same_recording": same_recording,
        "shared_artist": shared_artist,
        "artist_overlap": spelling.jaccard(left["artists"], right["artists"]),
        "lead_likeness": _levenshtein_similarity(
            F.get(left["artists"], 0), F.get(right["artists"], 0)
        ),
        "all_agree": same_title & same_recording & shared_artist,
        "other_title_script": ~same_title
        & (left["hangul_title"] != right["hangul_title"]),
        "other_credit_script": ~shared_artist
        & (left["hangul_credit"] != right["hangul_credit"]),
        "title_missing": F.least(F.length(left["title"]), F.length(right["title"]))
        == 0,
        "credit_missing": F.least(F.size(left["artists"]), F.size(right["artists"]))
        == 0,
    }
