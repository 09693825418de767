"""Song overlap and rank agreement across sites and markets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.operators.entries import home_market, rank_cutoff, filter_weekly_entries
from chartspark.operators.joins import lookup
from chartspark.operators.names import canonicalize_names
from chartspark.sites import CHART_DEPTH, SITE_NAMES, SONG_KEY
from chartspark.workspace import materialize

_CHART_WEEK_KEYS = ("chart_id", "week")


def site_rank_comparison(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Pivot each song's weekly rank into one column for each of the four sites.

    `exclusive` flags songs that appear on only one site across all charts and weeks.
    """
    rank_cols = [f"{site}_rank" for site in SITE_NAMES]
    best_ranks = (
        F.min(F.when(F.col("site") == site, F.col("music_rank"))) for site in SITE_NAMES
    )
    site_ranks = (
        canonicalize_names(
            rank_cutoff(filter_weekly_entries(home_market(entries))), rules
        )
        .groupBy(*_CHART_WEEK_KEYS, *SONG_KEY)
        .agg(*(rank.alias(name) for rank, name in zip(best_ranks, rank_cols)))
    )
    site_peaks = F.array_compact(F.array(*map(F.min, rank_cols)))
    song_flags = site_ranks.groupBy(*SONG_KEY).agg(
        (F.size(site_peaks) == 1).alias("exclusive")
    )
    comparison = site_ranks.withColumns(
        {
            "sites": sum(F.col(name).isNotNull().cast("int") for name in rank_cols),
            "spread": F.greatest(*rank_cols) - F.least(*rank_cols),
        }
    )
    return lookup(comparison, song_flags, SONG_KEY)


def feed_agreement(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute Jaccard overlap and rank correlation for each pair of feeds per chart and week.

    Song pairs are never materialized. The songs shared by two feeds are aggregated into a
    contingency table of at most 100 by 100 ranks, and cumulative sums over that table give the
    concordant and discordant pair counts.
    """
    feed = F.concat_ws(":", "site", "country_code").alias("feed")
    sorted_listings = F.sort_array(
        F.collect_set(F.struct(feed, F.col("music_rank").alias("value")))
    )
    listings = F.col("listings")
    feed_ranks = (
        canonicalize_names(rank_cutoff(filter_weekly_entries(entries)), rules)
        .groupBy(*_CHART_WEEK_KEYS, *SONG_KEY)
        .agg(sorted_listings.alias("listings"))
        .select(
            *_CHART_WEEK_KEYS,
            F.filter(
                listings,
                lambda x, i: ~x["feed"].eqNullSafe(F.get(listings, i - 1)["feed"]),
            ).alias("feeds"),
        )
    )
    feed_ranks = materialize(feed_ranks, "feed-ranks")
    pair_keys = [*_CHART_WEEK_KEYS, "feed_a", "feed_b"]
    pair_stats = (
        _generate_feed_pairs(feed_ranks)
        .groupBy(*pair_keys, "value_a", "value_b")
        .count()
        .groupBy(*pair_keys)
        .agg(
            F.sum("count").alias("shared_songs"),
            F.collect_list(F.struct("value_a", "value_b", "count")).alias("cells"),
        )
        .select(
            *pair_keys,
            "shared_songs",
            _concordance_counts(F.col("cells")).alias("pairs"),
        )
        .select(*pair_keys, "shared_songs", "pairs.*")
    )
    feed_sizes = (
        feed_ranks.select(*_CHART_WEEK_KEYS, F.explode("feeds.feed").alias("feed"))
        .groupBy(*_CHART_WEEK_KEYS, "feed")
        .agg(F.count("*").alias("value"))
        .groupBy(*_CHART_WEEK_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("feed", "value"))).alias("feeds"))
    )
    shared = F.col("shared_songs")
    concordant = F.col("concordant")
    discordant = F.col("discordant")
    return (
        _generate_feed_pairs(feed_sizes)
        .join(pair_stats, pair_keys, "left")
        .fillna(0, ["shared_songs", "concordant", "discordant"])
        .select(
            *pair_keys,
            shared,
            (shared / (F.col("value_a") + F.col("value_b") - shared)).alias("overlap"),
            concordant,
            discordant,
            F.try_divide(concordant - discordant, concordant + discordant).alias(
                "order_agreement"
            ),
        )
    )


def _generate_feed_pairs(df: DataFrame) -> DataFrame:
    """Generate all pairs from the sorted `feeds` array, which has one element per feed."""
    remaining_feeds = F.slice("feeds", F.col("index") + 2, F.size("feeds"))
    return df.select("*", F.posexplode("feeds").alias("index", "a")).select(
        *_CHART_WEEK_KEYS,
        F.col("a.feed").alias("feed_a"),
        F.col("a.value").alias("value_a"),
        F.inline(remaining_feeds).alias("feed_b", "value_b"),
    )


def _concordance_counts(cells: Column) -> Column:
    """Count concordant and discordant song pairs from a contingency table of ranks."""

    @F.arrow_udf("concordant bigint, discordant bigint")
    def count_pairs(tables: pa.Array) -> pa.Array:
        table_ids = np.repeat(np.arange(len(tables)), tables.value_lengths().to_numpy())
        ranks_a, ranks_b, song_counts = (
            field.to_numpy() for field in tables.flatten().flatten()
        )
        # Iterate in feed A rank order; `seen_counts` counts the songs seen so far by feed B rank.
        seen_counts = np.zeros((len(tables), CHART_DEPTH + 1), np.int64)
        concordant, discordant = np.zeros((2, len(tables)), np.int64)
        for rank_a in np.unique(ranks_a):
            cell_idx = np.flatnonzero(ranks_a == rank_a)
            table_idx = table_ids[cell_idx]
            rank_b = ranks_b[cell_idx]
            count = song_counts[cell_idx]
            cum_counts = seen_counts[table_idx].cumsum(axis=1)
            row_idx = np.arange(len(table_idx))
            np.add.at(concordant, table_idx, count * cum_counts[row_idx, rank_b - 1])
            np.add.at(
                discordant,
                table_idx,
                count * (cum_counts[:, -1] - cum_counts[row_idx, rank_b]),
            )
            seen_counts[table_idx, rank_b] += count
        return pa.StructArray.from_arrays(
            [concordant, discordant], ["concordant", "discordant"]
        )

    return count_pairs(cells)
