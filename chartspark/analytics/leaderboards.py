"""Additional dashboard rankings and aggregates by period, chart, artist and momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartspark.analytics.views import all_chart_byperiod
from chartspark.functions.dates import format_chart_date, half_year_start, period_start
from chartspark.functions.labels import half_year_label
from chartspark.functions.text import credit_artists
from chartspark.operators.aggregates import collect_distinct_sites, mean_points
from chartspark.operators.credits import CREDIT_KEY, build_credit_bridge
from chartspark.operators.entries import (
    drop_undated,
    home_market,
    rank_cutoff,
    require_present,
    filter_weekly_entries,
)
from chartspark.operators.names import canonicalize_names
from chartspark.operators.ranking import rank_overall, top_k_with_ties, window_rank
from chartspark.sites import SONG_KEY
from chartspark.workspace import materialize, tasks_for

PERIOD_GRAINS = ("month", "quarter", "year")


def period_leaderboard(entries: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` songs per month, quarter and year from the weekly cross-site chart."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("basedt"), grain).alias("period_start"),
        )
        for grain in PERIOD_GRAINS
    )
    scores = (
        all_chart_byperiod(drop_undated(entries))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", *SONG_KEY)
        .agg(
            F.sum("avg_score").cast("decimal(18,2)").alias("period_score"),
            F.count("*").alias("dates"),
            F.min("integrated_rank").alias("best_rank"),
        )
    )
    return top_k_with_ties(
        scores, ["grain", "period_start"], "period_score", k, "period_rank"
    )


def canonical_weekly_chart(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Rank songs across sites per chart and date, merging spellings by canonical name."""
    eligible_entries = drop_undated(
        rank_cutoff(home_market(require_present(entries, *SONG_KEY)))
    )
    return (
        canonicalize_names(eligible_entries, rules)
        .groupBy("chart_id", F.col("chart_date").alias("basedt"), *SONG_KEY)
        .agg(mean_points(), F.size(collect_distinct_sites()).alias("sites"))
        .withColumn("integrated_rank", window_rank(["chart_id", "basedt"], "avg_score"))
    )


def half_year_leaders(
    canonical_chart: DataFrame, k: int = 5, months: int = 6
) -> DataFrame:
    """Return the top songs by weeks at number one per chart and half-year, up to dense rank `k`.

    Each chart's half-year periods are anchored to the month of its first number one.
    """
    anchor_date = F.min("basedt").over(Window.partitionBy("chart_id"))
    label = half_year_label(
        half_year_start(F.col("basedt"), F.col("anchor"), months), months
    )
    top1_counts = (
        canonical_chart.filter(F.col("integrated_rank") == 1)
        .withColumn("anchor", anchor_date)
        .groupBy("chart_id", label.alias("month6"), *SONG_KEY)
        .agg(
            F.count("*").alias("top1_count"),
            F.min("basedt").alias("first_win"),
            F.max("basedt").alias("last_win"),
        )
    )
    return top_k_with_ties(
        top1_counts, ["chart_id", "month6"], "top1_count", k, "place", dense=True
    )


def trending_songs(
    entries: DataFrame, window_weeks: int = 4, k: int = 100
) -> DataFrame:
    """Return each week's top `k` songs by points gained.

    The gain is the total over the last `window_weeks` weeks minus that of the preceding window.
    """
    song_window = Window.partitionBy(*SONG_KEY).orderBy(F.unix_date("week"))
    recent_sum, combined_sum = (
        F.sum("week_points").over(song_window.rangeBetween(1 - 7 * span, 0))
        for span in (window_weeks, 2 * window_weeks)
    )
    rising_songs = (
        rank_cutoff(filter_weekly_entries(entries))
        .groupBy("week", *SONG_KEY)
        .agg(F.sum("points").alias("week_points"))
        .withColumns(
            {"recent_points": recent_sum, "earlier_points": combined_sum - recent_sum}
        )
        .withColumn("gain", F.col("recent_points") - F.col("earlier_points"))
        .filter(F.col("gain") > 0)
    )
    return top_k_with_ties(rising_songs, ["week"], "gain", k, "trend_rank")


def dashboard_rollup(entries: DataFrame) -> DataFrame:
    """Aggregate entries, points, songs and credits over a cube of site, market and month.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for site, 2 for market and 1 for month.
    Rows are pre-aggregated and repartitioned by song before the cube expansion. Aggregating songs
    per credit afterwards gives both distinct counts without a second expansion. Both steps scale
    their partition count with the input size, since a task holds all its groups in memory.
    """
    dimension_bits = {"site": 4, "country_code": 2, "month": 1}
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    sum_exprs = [F.sum("entries").alias("entries"), F.sum("points").alias("points")]
    num_partitions = tasks_for(entries, weight=2)
    return (
        drop_undated(rank_cutoff(require_present(entries, *SONG_KEY)))
        .groupBy("site", "country_code", F.col("month_start").alias("month"), *SONG_KEY)
        .agg(F.count("*").alias("entries"), F.sum("points").alias("points"))
        .repartition(num_partitions, *SONG_KEY)
        .withColumn("rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits, *SONG_KEY)
        .agg(*sum_exprs)
        .repartition(num_partitions, "month", "artist_name")
        .groupBy("rolled_up", *dimension_bits, "artist_name")
        .agg(*sum_exprs, F.count("*").alias("songs"))
        .groupBy("rolled_up", *dimension_bits)
        .agg(*sum_exprs, F.sum("songs").alias("songs"), F.count("*").alias("credits"))
        .withColumn("month", format_chart_date(F.col("month"), "year_month"))
    )


def artist_leaderboard(entries: DataFrame) -> DataFrame:
    """Rank individual artists by points per market and year.

    Each artist on a joint credit receives its full `points` and an equal share as `shared_points`.
    """
    group_keys = ["country_code", "chart_year"]
    song_stats = (
        drop_undated(rank_cutoff(entries))
        .groupBy("country_code", F.year("chart_date").alias("chart_year"), *SONG_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("music_rank") == 1).alias("number_ones"),
            F.sum("points").alias("points"),
        )
        .withColumn("artists", credit_artists(F.col("artist_name")))
    )
    artist_stats = (
        song_stats.select("*", F.explode("artists").alias("artist"))
        .groupBy(*group_keys, "artist")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("number_ones").alias("number_ones"),
            F.count_distinct("music_name").alias("titles"),
            F.sum("points").alias("points"),
            F.sum(F.col("points") / F.size("artists")).alias("shared_points"),
        )
    )
    return rank_overall(
        materialize(artist_stats, "artists"), "points", "artist_rank", by=group_keys
    )


def cross_site_artists(entries: DataFrame) -> DataFrame:
    """Rank individual artists by home-market top-100 points across all sites and joint credits."""
    credit_stats = (
        rank_cutoff(home_market(entries))
        .groupBy(CREDIT_KEY)
        .agg(F.count("*").alias("entries"), F.sum("points").alias("points"))
    )
    artist_stats = (
        credit_stats.join(build_credit_bridge(entries).drop("entries"), CREDIT_KEY)
        .groupBy("artist")
        .agg(
            F.count_distinct("site").alias("sites"),
            F.sum("entries").alias("entries"),
            F.sum(F.col("entries") * (F.col("position") == 1).cast("int")).alias(
                "lead_entries"
            ),
            F.sum("points").alias("points"),
        )
    )
    return rank_overall(materialize(artist_stats, "artists"), "points", "artist_rank")
