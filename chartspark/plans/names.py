"""Entity resolution for song and artist names across sites and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartspark.analytics import identity
from chartspark.plans.common import resolve_job_folder, read_rules, new_run_path
from chartspark.sites import SITES
from chartspark.sources.tables import read_entries
from chartspark.workspace import save

_SITES_WITH_IDS = [site for site in SITES if site.has_ids]


def name_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each name rule is applied, and flag shadowed or unused rules."""
    return identity.name_rule_usage(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each artist alias chain to its final name and flag cycles."""
    return identity.resolve_alias_chains(
        read_entries(spark, data_dir), read_rules(spark, data_dir)
    )


def song_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 song dimension: names and validity ranges per site and song ID."""
    versions = identity.song_name_history(
        read_entries(spark, data_dir, _SITES_WITH_IDS)
    )
    return save(
        versions,
        new_run_path(resolve_job_folder(spark, out_dir), "analytics/song_dimension"),
    )


def site_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map site-specific song IDs to each other by canonical title and artist."""
    entries = read_entries(spark, data_dir, _SITES_WITH_IDS)
    return identity.site_id_crosswalk(entries, read_rules(spark, data_dir))


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings of the same song that share an ID or differ only in case."""
    return identity.song_identity_clusters(read_entries(spark, data_dir))


def similar_spelling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate spellings across the whole catalogue."""
    return identity.similar_spelling_candidates(read_entries(spark, data_dir))
