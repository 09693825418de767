"""Data quality checks on the stored chart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartspark.analytics import quality
from chartspark.sources.loads import check_batches
from chartspark.sources.tables import read_entries, read_table


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's missing weeks as date ranges to backfill."""
    return quality.missing_weeks(read_entries(spark, data_dir))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit snapshots for duplicates, missing or conflicting ranks, blank names and bad date keys."""
    return quality.snapshot_audit(read_entries(spark, data_dir))


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a site served a stale copy of an earlier chart."""
    return quality.stale_snapshots(read_entries(spark, data_dir))


def reload_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs that each staged batch would add, drop or move to a different rank."""
    checked_batches = check_batches(read_table(spark, data_dir, "load_batches"))
    return quality.reload_change_log(checked_batches, read_entries(spark, data_dir))
