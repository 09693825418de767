"""SparkSession builder and the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Disable the partition file listing cache; stale listings make reads fail after a load.
NO_FILE_CACHE_SETTINGS = {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One artist, song or chart can account for a third of all rows, so split skewed join
    # partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Re-list the weekly partitions and name rule files on every query, so plain SQL in any
    # session of the application sees a load as soon as it completes.
    **NO_FILE_CACHE_SETTINGS,
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Pages and documents can be several hundred KB each, so keep Arrow and Parquet batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "2048",
    # Writes span many weekly partitions. Keep even small writes parallel, and avoid launching
    # one listing task per partition on reads.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, streams and iterative jobs rerun the same few plans, so reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("chartspark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
