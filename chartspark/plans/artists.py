"""Artist-level queries: rankings, foreign market reach and the collaboration graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartspark.analytics import abroad, leaderboards, network, sketches
from chartspark.operators.credits import build_credit_bridge
from chartspark.plans.common import REPORT_DATE, read_market_entries
from chartspark.sources.tables import read_entries


def artist_credit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site's credits to individual artists, without splitting known artist names."""
    return build_credit_bridge(read_entries(spark, data_dir))


def cross_site_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual artists across all four sites, handling each site's credit separators."""
    return leaderboards.cross_site_artists(read_entries(spark, data_dir))


def home_artist_roster(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the artists credited on the home chart in the two years up to `as_of`."""
    return abroad.home_artist_roster(read_market_entries(spark, data_dir), as_of)


def home_artist_share_abroad(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Compute home-chart artists' weekly share of entries in each foreign market."""
    return abroad.home_artist_share_abroad(read_market_entries(spark, data_dir), as_of)


def kpop_abroad_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join foreign entries to the home artist roster as of each entry's chart date."""
    return abroad.kpop_abroad_point_in_time(read_market_entries(spark, data_dir))


def home_to_foreign_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each track's home debut to its debut, if any, per foreign market."""
    return abroad.home_to_foreign_lag(read_market_entries(spark, data_dir))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists per market and year."""
    return leaderboards.artist_leaderboard(read_market_entries(spark, data_dir))


def approx_dominant_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists with at least 1% of a market's credits in a year."""
    return sketches.dominant_artists(read_market_entries(spark, data_dir))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of artists who share a credit."""
    return network.artist_collaborations(read_market_entries(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by their centrality in the collaboration graph."""
    return network.artist_influence(read_market_entries(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collaboration hops from each artist to the nearest home number-one artist."""
    return network.collaboration_distance(read_market_entries(spark, data_dir))
