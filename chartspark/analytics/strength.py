"""Song ratings from pairwise comparisons, which unlike point totals account for opponent strength.

Within a snapshot, each pair of songs with different ranks is one comparison (a "game"). A
Bradley-Terry model is fitted per chart using the update from Hunter, "MM Algorithms for Generalized
Bradley-Terry Models" (2004), with a prior of one win and one loss against a song of strength 1.
Comparisons are aggregated in bounded-size arrays and never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.operators.aggregates import weekly_ranks
from chartspark.operators.entries import rank_cutoff
from chartspark.operators.joins import broadcast_if_fits, lookup
from chartspark.sites import FEED_KEY, SONG_KEY
from chartspark.workspace import materialize, save, scratch_folder, tasks_for

_SNAPSHOT = [*FEED_KEY, "week"]
_CHART_SONG = ["chart_id", *SONG_KEY]
_UPDATES_PER_SAVE = 4


def consensus_song_strength(
    entries: DataFrame,
    iterations: int = 20,
    block_size: int = 500,
    games_per_task: int = 10_000_000,
) -> DataFrame:
    """Return `games`, `wins` and `strength` per chart and song after `iterations` MM updates.

    Charts are independent, so one with at most `games_per_task` comparisons is shuffled once and
    fitted in a single task. A larger chart, or one with a snapshot of more than `block_size` songs,
    is distributed across the cluster on every iteration. Both paths produce the same strengths.
    """
    ranked = rank_cutoff(entries)
    size = F.col("count")
    is_large = (F.sum(size * (size + 1) / 2) > games_per_task) | (
        F.max(size) > block_size
    )
    sizes_by_chart = ranked.groupBy(*FEED_KEY, "basedt").count().groupBy("chart_id")
    large_charts = (
        sizes_by_chart.agg(is_large.alias("large")).filter("large").select("chart_id")
    )
    with scratch_folder(entries.sparkSession, "strength") as scratch_dir:
        large_charts = save(large_charts, f"{scratch_dir}/large")
        large_charts = broadcast_if_fits(
            large_charts, num_large_charts := large_charts.count()
        )
        small_chart_entries = lookup(ranked, large_charts, ["chart_id"], "left_anti")
        placings = weekly_ranks(
            small_chart_entries.repartition(tasks_for(entries, weight=2), "chart_id")
        )
        ratings = _fit_strengths_by_chart(placings, iterations)
        if num_large_charts:
            placings = weekly_ranks(
                lookup(ranked, large_charts, ["chart_id"], "left_semi")
            )
            ratings = ratings.unionByName(
                _fit_strengths_by_block(placings, iterations, block_size, scratch_dir)
            )
        return materialize(ratings, "strengths")


def _fit_strengths_by_chart(placings: DataFrame, iterations: int) -> DataFrame:
    """Fit each chart in a single task, pre-aggregating comparisons by (winner, loser) pair."""

    def fit_chart(chart: pa.Table) -> pa.Table:
        song_ids, first_indices = _factorize_rows(chart, SONG_KEY)
        snapshot_ids, _ = _factorize_rows(chart, _SNAPSHOT)
        num_songs = len(first_indices)
        winner, loser, counts = _count_pairwise_outcomes(
            snapshot_ids, chart["music_rank"].to_numpy(), song_ids, num_songs
        )
        wins, losses = (
            np.bincount(ids, counts, num_songs).astype("i8") for ids in (winner, loser)
        )
        strength = np.ones(num_songs)
        for _ in range(iterations):
            terms = counts / (strength[winner] + strength[loser])
            denominator = np.bincount(winner, terms, num_songs) + np.bincount(
                loser, terms, num_songs
            )
            strength = (wins + 1) / (2 / (strength + 1) + denominator)
        song_keys = chart.select(_CHART_SONG).take(first_indices)
        return pa.table(
            [*song_keys.columns, wins + losses, wins, strength], schema.names
        )

    schema = placings.select(*_CHART_SONG).schema.toNullable()
    schema = schema.add("games", "long").add("wins", "long").add("strength", "double")
    return placings.groupBy("chart_id").applyInArrow(fit_chart, schema)


def _factorize_rows(
    rows: pa.Table, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dense group ID over `columns` and the first row index of each group."""
    group_ids = np.zeros(len(rows), np.int64)
    for name in columns:
        encoded = rows[name].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, first_indices, group_ids = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    return group_ids, first_indices


def _count_pairwise_outcomes(
    snapshot_ids: np.ndarray, rank: np.ndarray, song_ids: np.ndarray, num_songs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the winner ID, loser ID and count of each distinct pairwise outcome in a chart."""
    get_pair_indices = cache(lambda size: np.triu_indices(size, 1))
    order = np.lexsort((rank, snapshot_ids))
    encoded_pairs = []
    for indices in np.split(order, np.flatnonzero(np.diff(snapshot_ids[order])) + 1):
        (higher, lower), songs, ranks = (
            get_pair_indices(len(indices)),
            song_ids[indices],
            rank[indices],
        )
        encoded_pairs.append(
            (songs[higher] * num_songs + songs[lower])[ranks[higher] != ranks[lower]]
        )
    unique_pairs, counts = np.unique(np.concatenate(encoded_pairs), return_counts=True)
    return *np.divmod(unique_pairs, num_songs), counts.astype(float)


def _fit_strengths_by_block(
    placings: DataFrame, iterations: int, block_size: int, scratch_dir: str
) -> DataFrame:
    """Fit in parallel over snapshots or their block pairs. Iterations shuffle only numeric data."""
    placings = save(placings, f"{scratch_dir}/placings")
    songs = placings.select(*_CHART_SONG).distinct()
    songs = save(
        songs.withColumn("song", F.monotonically_increasing_id()),
        f"{scratch_dir}/songs",
    )
    assignments = save(
        _seats(lookup(placings, songs, _CHART_SONG), block_size), f"{scratch_dir}/seats"
    )
    ratings = songs.withColumn("strength", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        ratings = _compute_iteration_stats(
            lookup(assignments, ratings.select("song", "strength"), ["song"])
        )
        if iteration % _UPDATES_PER_SAVE == 0:
            ratings = save(ratings, f"{scratch_dir}/{iteration}")
    return songs.join(ratings, "song").drop("song")


def _seats(placings: DataFrame, block_size: int) -> DataFrame:
    """Hash each snapshot's songs into blocks and assign them to block pairs, keyed by `table`."""
    num_blocks = F.ceil(F.col("count") / block_size)
    block = F.pmod(F.xxhash64("song"), num_blocks)
    other_block = F.col("other")
    assignment = F.struct(
        "song", "music_rank", F.signum(block - other_block).cast("int").alias("side")
    )
    return (
        lookup(placings, placings.groupBy(*_SNAPSHOT).count(), _SNAPSHOT)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .groupBy(
            *_SNAPSHOT, F.least(block, other_block), F.greatest(block, other_block)
        )
        .agg(F.collect_list(assignment).alias("seats"))
        .withColumn("table", F.monotonically_increasing_id())
        .select("table", F.inline("seats"))
    )


def _compute_iteration_stats(assignments: DataFrame) -> DataFrame:
    """Run one MM iteration.

    `pressure` is the update's denominator term: the sum of 1 / (song strength + opponent strength)
    over a song's comparisons.
    """
    block_pairs = assignments.groupBy("table").agg(
        F.collect_list(F.struct("song", "music_rank", "side", "strength")).alias("seat")
    )
    block_stats = _compute_block_stats(
        F.col("seat.music_rank"), F.col("seat.side"), F.col("seat.strength")
    )
    strength = (F.sum("wins") + 1) / (2 / (F.max("strength") + 1) + F.sum("pressure"))
    return (
        block_pairs.withColumn("result", block_stats)
        .select(F.inline(F.arrays_zip("seat", "result")))
        .select("seat.*", "result.*")
        .groupBy("song")
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            strength.alias("strength"),
        )
    )


def _compute_block_stats(ranks: Column, sides: Column, strengths: Column) -> Column:
    """Compute `games`, `wins` and `pressure` for each song in a block pair.

    Side 1 is compared with side -1. Side 0 marks a block that is paired with itself.
    """

    @F.arrow_udf("array<struct<games: long, wins: long, pressure: double>>")
    def compute_stats(
        ranks: pa.Array, sides: pa.Array, strengths: pa.Array
    ) -> pa.Array:
        rank, side, strength = (
            array.flatten().to_numpy() for array in (ranks, sides, strengths)
        )
        offsets = ranks.offsets.to_numpy() - ranks.offsets[0].as_py()
        games, wins = np.zeros((2, len(rank)), np.int64)
        denominator = np.zeros(len(rank))
        for span in (slice(*bounds) for bounds in pairwise(offsets)):
            win_mask = np.less.outer(rank[span], rank[span]) & np.equal.outer(
                side[span], -side[span]
            )
            pair_mask = win_mask | win_mask.T
            games[span], wins[span] = pair_mask.sum(axis=1), win_mask.sum(axis=1)
            denominator[span] = (
                pair_mask / np.add.outer(strength[span], strength[span])
            ).sum(axis=1)
        stats = pa.StructArray.from_arrays(
            [games, wins, denominator], ["games", "wins", "pressure"]
        )
        return pa.ListArray.from_arrays(offsets, stats)

    return compute_stats(ranks, sides, strengths)
