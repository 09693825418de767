"""Clustering of songs by early chart trajectory, e.g. brief spikes, slow climbers, steady hits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.operators.series import build_song_series, with_feed_calendar
from chartspark.sites import FEED_KEY, SONG_KEY
from chartspark.workspace import materialize


class Trajectories(NamedTuple):
    songs: DataFrame
    clusters: DataFrame


def build_song_trajectories(entries: DataFrame, num_weeks: int = 12) -> DataFrame:
    """Build each song's trajectory over its first `num_weeks` Mondays on a feed.

    Each value is the song's peak rank in that window divided by that week's rank, or 0 if it did
    not chart. Songs are excluded if the feed ends before the window does.
    """
    debut_week = F.col("debut_week")

    def rank_at_offset(week_offset: Column) -> Column:
        return F.get(
            "ranks",
            F.array_position("weeks", F.date_add(debut_week, 7 * week_offset)).cast(
                "int"
            )
            - 1,
        )

    def normalize_rank(rank: Column) -> Column:
        return F.coalesce(F.col("peak_rank") / rank, F.lit(0.0))

    return (
        with_feed_calendar(build_song_series(entries), entries)
        .withColumn("debut_week", F.get("weeks", 0))
        .filter(
            F.datediff(F.array_max("feed_weeks"), debut_week) >= 7 * (num_weeks - 1)
        )
        .withColumn(
            "opening",
            F.transform(F.sequence(F.lit(0), F.lit(num_weeks - 1)), rank_at_offset),
        )
        .withColumn("peak_rank", F.array_min("opening"))
        .select(
            *FEED_KEY,
            *SONG_KEY,
            debut_week,
            "peak_rank",
            F.transform("opening", normalize_rank).alias("shape"),
        )
    )


def cluster_trajectories(
    entries: DataFrame, k: int = 5, num_weeks: int = 12, seed: int = 1
) -> Trajectories:
    """Run k-means on the trajectories. Return assignments and each cluster's size and centroid."""
    trajectories = materialize(build_song_trajectories(entries, num_weeks), "shapes")
    if trajectories.isEmpty():
        clustered_df = trajectories.withColumn("cluster", F.lit(0))
    else:
        features_df = trajectories.withColumn(
            "features", array_to_vector(F.col("shape"))
        )
        kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster")
        clustered_df = kmeans.fit(features_df).transform(features_df)
    mean_shape = F.array(*(F.avg(F.col("shape")[week]) for week in range(num_weeks)))
    return Trajectories(
        clustered_df.select(
            "chart_id", "country_code", *SONG_KEY, "debut_week", "peak_rank", "cluster"
        ),
        clustered_df.groupBy("cluster").agg(
            F.count("*").alias("songs"), mean_shape.alias("mean_shape")
        ),
    )
