"""Splitting comma-separated credits into artists and building the roster of home-chart artists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import shift_date, today
from chartspark.functions.text import credit_artists
from chartspark.operators.entries import date_window, rank_cutoff
from chartspark.operators.joins import lookup
from chartspark.sites import HOME_MARKET

ROSTER_DEPTH = 200
ROSTER_YEARS = 2


def explode_artists(df: DataFrame) -> DataFrame:
    """Explode each row's credit into one row per distinct, upper-cased `artist`."""
    return df.withColumn("artist", F.explode(credit_artists(F.col("artist_name"))))


def map_credits_to_artists(df: DataFrame) -> DataFrame:
    """Map each credit to its artists. Credits are deduplicated first, so each is split once."""
    return explode_artists(df.select("artist_name").distinct())


def filter_home_chart(
    entries: DataFrame, home: str = HOME_MARKET, max_rank: int = ROSTER_DEPTH
) -> DataFrame:
    """Keep home-market entries ranked up to `max_rank`. Their artists qualify as home artists."""
    return rank_cutoff(entries.filter(F.col("country_code") == home), max_rank)


def filter_recent_home_chart(
    entries: DataFrame,
    as_of: date | None = None,
    home: str = HOME_MARKET,
    max_rank: int = ROSTER_DEPTH,
    lookback_years: int = ROSTER_YEARS,
) -> DataFrame:
    """Keep home-chart entries from the `lookback_years` up to `as_of`, both bounds inclusive."""
    start = shift_date(today(as_of), -lookback_years, "year")
    return date_window(filter_home_chart(entries, home, max_rank), start, today(as_of))


def build_artist_roster(df: DataFrame) -> DataFrame:
    """Return the distinct artists credited in `df`."""
    return map_credits_to_artists(df).select("artist").distinct()


def get_roster_credits(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the distinct credits in `df` that include at least one roster artist."""
    matched_df = lookup(
        map_credits_to_artists(df), roster.select("artist"), ["artist"], "left_semi"
    )
    return matched_df.select("artist_name").distinct()


def artist_semi_join(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep rows that credit a roster artist. Multiple matching artists do not duplicate a row."""
    return lookup(df, get_roster_credits(df, roster), ["artist_name"], "left_semi")


def artist_anti_join(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep rows that do not credit any roster artist."""
    return lookup(df, get_roster_credits(df, roster), ["artist_name"], "left_anti")
