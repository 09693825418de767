"""Analytics on the artist collaboration graph, built from joint credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.functions.text import credit_artists
from chartspark.operators import graph
from chartspark.operators.artists import explode_artists
from chartspark.sites import HOME_MARKET, SONG_KEY
from chartspark.workspace import materialize


def artist_collaborations(entries: DataFrame) -> DataFrame:
    """Aggregate joint chart statistics for each pair of artists who share a credit."""
    song_stats = (
        _filter_joint_credits(entries)
        .groupBy(*SONG_KEY, "country_code")
        .agg(F.count("*").alias("entries"), F.min("music_rank").alias("best_rank"))
    )
    return (
        _generate_artist_pairs(song_stats)
        .groupBy(F.col("src").alias("artist_a"), F.col("dst").alias("artist_b"))
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("music_name").alias("titles"),
            F.count_distinct("country_code").cast("int").alias("markets"),
            F.min("best_rank").alias("best_rank"),
        )
    )


def artist_influence(entries: DataFrame) -> DataFrame:
    """Run PageRank over joint credits, weighted by shared entries, excluding solo-only artists."""
    credits = _filter_joint_credits(entries).groupBy("artist_name").count()
    pairs = (
        _generate_artist_pairs(credits)
        .groupBy("src", "dst")
        .agg(F.sum("count").alias("weight"))
    )
    edges = graph.symmetrize_edges(materialize(pairs, "partners"))
    return graph.pagerank(edges).toDF("artist", "partners", "influence")


def collaboration_distance(entries: DataFrame) -> DataFrame:
    """Count collaboration hops from each artist to the nearest artist with a home number one."""
    is_home_number_one = (F.col("country_code") == HOME_MARKET) & (
        F.col("music_rank") == 1
    )
    credits = materialize(
        entries.groupBy("artist_name").agg(
            F.bool_or(is_home_number_one).alias("leads")
        ),
        "credits",
    )
    artists = explode_artists(credits).withColumnRenamed("artist", "node")
    pairs = _generate_artist_pairs(credits).select("src", "dst").distinct()
    edges = materialize(graph.symmetrize_edges(pairs), "partners")
    distances = graph.find_nearest_sources(
        edges, artists.filter("leads").select("node").distinct()
    )
    return (
        artists.select("node")
        .distinct()
        .join(distances, "node", "left")
        .select(
            F.col("node").alias("artist"),
            "hops",
            F.col("source").alias("nearest_leader"),
        )
    )


def _filter_joint_credits(df: DataFrame) -> DataFrame:
    return df.filter(F.col("artist_name").contains(","))


def _generate_artist_pairs(credits: DataFrame) -> DataFrame:
    """Generate all artist pairs within each credit, with `src` sorted before `dst`.

    The fan-out is bounded by the number of artists on the credit.
    """
    remaining_artists = F.slice("artists", F.col("index") + 2, F.size("artists"))
    return (
        credits.withColumn(
            "artists", F.sort_array(credit_artists(F.col("artist_name")))
        )
        .select("*", F.posexplode("artists").alias("index", "src"))
        .withColumn("dst", F.explode(remaining_artists))
        .drop("artists", "index")
    )
