"""Performance of home-chart artists and tracks in foreign markets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartspark.functions.dates import date_distance, shift_date
from chartspark.functions.text import split_artist_credit, normalize_name
from chartspark.operators.artists import (
    ROSTER_DEPTH,
    ROSTER_YEARS,
    build_artist_roster,
    explode_artists,
    filter_recent_home_chart,
    get_roster_credits,
)
from chartspark.operators.entries import drop_undated, foreign_markets, require_present
from chartspark.operators.joins import attach_scalar, lookup
from chartspark.sites import HOME_MARKET
from chartspark.workspace import materialize


def home_artist_roster(entries: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the artists credited on the home chart in the two years up to `as_of`."""
    credit_stats = (
        filter_recent_home_chart(entries, as_of)
        .groupBy("artist_name")
        .agg(
            F.count("*").alias("entries"),
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            F.min("music_rank").alias("best_rank"),
        )
    )
    # A credit can contain two spellings of one artist; count its entries only for the first.
    spellings = F.filter(
        split_artist_credit(F.col("artist_name")),
        lambda name: normalize_name(name) == F.col("artist"),
    )
    return (
        explode_artists(credit_stats)
        .select("*", F.posexplode(spellings).alias("nth", "spelling"))
        .groupBy("artist")
        .agg(
            F.sum(F.when(F.col("nth") == 0, F.col("entries"))).alias("entries"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("best_rank").alias("best_rank"),
            F.count_distinct("spelling").alias("spellings"),
        )
    )


def home_artist_share_abroad(
    entries: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the share of entries crediting a home-chart artist per foreign market and date."""
    group_keys = ["country_code", "chart_date"]
    roster = build_artist_roster(filter_recent_home_chart(entries, as_of))
    foreign_credits = materialize(
        _get_foreign_entries(entries)
        .groupBy(*group_keys, "artist_name")
        .agg(F.count("*").alias("entries"), F.min("music_rank").alias("best_rank")),
        "foreign-credits",
    )
    roster_credits = get_roster_credits(foreign_credits, roster).withColumn(
        "home", F.lit(True)
    )
    totals = (
        lookup(foreign_credits, roster_credits, ["artist_name"])
        .groupBy(*group_keys)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum(F.when(F.col("home"), F.col("entries")).otherwise(0)).alias(
                "home_entries"
            ),
            F.min(F.when(F.col("home"), F.col("best_rank"))).alias("best_home_rank"),
        )
    )
    artist_counts = (
        lookup(explode_artists(foreign_credits), roster, ["artist"], "left_semi")
        .groupBy(*group_keys)
        .agg(F.count_distinct("artist").alias("home_artists"))
    )
    return totals.join(artist_counts, group_keys, "left").select(
        *group_keys,
        "entries",
        "home_entries",
        F.coalesce("home_artists", F.lit(0)).alias("home_artists"),
        (F.col("home_entries") / F.col("entries")).alias("home_share"),
        "best_home_rank",
    )


def kpop_abroad_point_in_time(
    entries: DataFrame, lookback_years: int = ROSTER_YEARS
) -> DataFrame:
    """Return one row per foreign entry and credited artist on the roster as of the entry's date.

    The as-of match is computed once per artist and date, then joined to the entries. Window
    partitions are bounded by the number of dates, so an artist's entries are never shuffled
    into a single task.
    """
    is_roster_entry = (F.col("country_code") == HOME_MARKET) & (
        F.col("music_rank") <= ROSTER_DEPTH
    )
    credit_dates = (
        drop_undated(entries)
        .groupBy("artist_name", "chart_date")
        .agg(F.min(F.when(is_roster_entry, F.col("music_rank"))).alias("home_rank"))
    )
    artist_window = Window.partitionBy("artist").orderBy("chart_date")
    home_date = F.when(F.col("home_rank").isNotNull(), F.col("chart_date"))
    roster_history = (
        explode_artists(credit_dates)
        .groupBy("artist", "chart_date")
        .agg(F.min("home_rank").alias("home_rank"))
        .select(
            "artist",
            "chart_date",
            F.max(home_date).over(artist_window).alias("last_home_date"),
            F.last("home_rank", ignorenulls=True)
            .over(artist_window)
            .alias("last_home_rank"),
        )
        .filter(
            F.col("last_home_date")
            >= shift_date(F.col("chart_date"), -lookback_years, "year")
        )
    )
    foreign_entries = explode_artists(_get_foreign_entries(entries)).select(
        "chart_id",
        "chart_date",
        "country_code",
        "music_rank",
        "artist",
        "music_id",
        "music_name",
    )
    return lookup(foreign_entries, roster_history, ["artist", "chart_date"], "inner")


def home_to_foreign_lag(entries: DataFrame) -> DataFrame:
    """Compute the days from each track's home debut to its debut in each foreign market, if any."""
    tracks = drop_undated(require_present(entries, "music_id", allow_empty=False))
    run_stats = F.struct(
        F.min("chart_date").alias("debut"), F.min("music_rank").alias("peak")
    )
    track_runs = (
        tracks.groupBy("music_id", "country_code")
        .agg(run_stats.alias("run"))
        .groupBy("music_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("country_code", "run"))).alias(
                "runs"
            )
        )
    )
    markets = foreign_markets(tracks).agg(
        F.collect_set("country_code").alias("markets")
    )
    home_run = F.col("runs")[HOME_MARKET]
    foreign_run = F.col("runs")[F.col("country_code")]
    return (
        attach_scalar(track_runs.filter(home_run.isNotNull()), markets)
        .withColumn("country_code", F.explode("markets"))
        .select(
            "music_id",
            "country_code",
            home_run["debut"].alias("home_debut"),
            home_run["peak"].alias("home_peak"),
            foreign_run["debut"].alias("foreign_debut"),
            foreign_run["peak"].alias("foreign_peak"),
            date_distance(home_run["debut"], foreign_run["debut"]).alias("lag_days"),
        )
    )


def _get_foreign_entries(entries: DataFrame) -> DataFrame:
    return drop_undated(require_present(foreign_markets(entries), "music_id"))
