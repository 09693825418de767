"""Approximate aggregations using sketches that merge map-side to avoid large shuffles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import format_chart_date, shift_date
from chartspark.operators.artists import explode_artists
from chartspark.operators.entries import drop_undated, require_present
from chartspark.operators.series import build_song_series
from chartspark.sites import SONG_KEY

ALL_SITES = "all"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_BITS = 14
# With 30 / min_share counters, the frequent-items sketch error is below a tenth of min_share.
_COUNTERS_PER_SHARE = 30


def monthly_catalog_sketches(entries: DataFrame) -> DataFrame:
    """Compute the entry count and a HyperLogLog sketch of songs for each site and month."""
    return (
        drop_undated(require_present(entries, *SONG_KEY))
        .groupBy("site", "month_start")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(F.xxhash64(*SONG_KEY), _HLL_BITS).alias("songs"),
        )
    )


def catalog_reach(sketches: DataFrame, trailing_months: int = 24) -> DataFrame:
    """Estimate distinct songs per month and trailing window, by site and across all sites."""
    is_same_month = F.col("months_later") == 0
    month = shift_date(F.col("month_start"), F.col("months_later"), "month")
    return (
        sketches.withColumn("site", F.explode(F.array("site", F.lit(ALL_SITES))))
        .withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
        )
        .groupBy("site", format_chart_date(month, "year_month").alias("month"))
        .agg(
            F.sum(F.when(is_same_month, F.col("entries"))).alias("entries"),
            _estimate_distinct_count(F.when(is_same_month, F.col("songs"))).alias(
                "month_songs"
            ),
            _estimate_distinct_count(F.col("songs")).alias("trailing_songs"),
        )
        .dropna(subset="entries")
    )


def longevity_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate quantiles of the weeks a song spends on a feed, by site, market and peak band."""
    peak_rank = F.array_min("ranks")
    band = (
        F.when(peak_rank == 1, "number_one")
        .when(peak_rank <= 10, "top10")
        .otherwise("rest")
    )
    quantiles = F.percentile_approx(F.size("ranks"), list(QUANTILES.values()))
    return (
        build_song_series(entries)
        .groupBy("site", "country_code", band.alias("peak_band"))
        .agg(
            F.count("*").alias("lives"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def dominant_artists(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find artists with at least `min_share` of a market's yearly credits in a single pass.

    The threshold is lowered to 75% of `min_share` so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / threshold)
    num_counters = math.ceil(_COUNTERS_PER_SHARE / min_share)
    top_artists = F.call_function(
        "approx_top_k", F.col("artist"), F.lit(k), F.lit(num_counters)
    )
    return (
        explode_artists(drop_undated(entries))
        .groupBy("country_code", F.year("chart_date").alias("chart_year"))
        .agg(top_artists.alias("leaders"), F.count("*").alias("total_credits"))
        .select(
            "country_code",
            "chart_year",
            F.inline("leaders").alias("artist", "credits"),
            "total_credits",
        )
        .filter(F.col("credits") >= threshold * F.col("total_credits"))
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
