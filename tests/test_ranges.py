"""Test that large writes shuffle rows as compressed bundles."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartspark import workspace
from chartspark.plans import loading, streams
from chartspark.sites import SPOTIFY
from chartspark.warehouse.ranges import repartition_by_range_bundled
from chartspark.warehouse.raw import Warehouse
from tests.support import assert_rows_equal, make_entry, write_tables

JOBS = [
    loading.upsert_by_key,
    streams.stream_upsert_by_key,
    loading.weekly_refresh,
    loading.spotify_weekly_ingest,
    loading.weekly_ingest,
]


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def size_if_there(file):
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0


def test_range_partitioning_preserves_rows_orders_ranges_and_splits_skewed_key(spark):
    row_id = F.col("id")
    df = spark.range(6000).select(
        F.when(row_id % 7 > 0, F.when(row_id % 2 == 0, 5).otherwise(row_id % 50)).alias(
            "key"
        ),
        F.when(row_id % 5 > 0, F.concat(F.lit("노래"), row_id % 999)).alias("title"),
        F.when(row_id % 3 == 0, F.struct(F.timestamp_micros(row_id).alias("at"))).alias(
            "version"
        ),
    )
    repartitioned_df = repartition_by_range_bundled(df, 10, ["key"])
    assert_rows_equal(
        repartitioned_df.select(F.to_json(F.struct("*"))),
        df.select(F.to_json(F.struct("*"))),
    )

    by_partition = (
        repartitioned_df.fillna(-1)
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    ranges = sorted(
        by_partition.agg(F.min("key"), F.max("key"), F.count("*")).collect()
    )
    assert all(lower[2] <= higher[1] for lower, higher in pairwise(ranges))
    assert max(row_count for *_, row_count in ranges) < 6000 / 5
    assert repartition_by_range_bundled(df.limit(0), 10, ["key"]).isEmpty()


@pytest.mark.parametrize("job", JOBS)
def test_large_history_is_compressed_for_shuffle(spark, tmp_path, monkeypatch, job):
    history = [
        make_entry(
            "spotify",
            "20250602",
            rank,
            f"Song {rank}",
            f"Act {rank}",
            "US",
            chart_id=chart_id,
        )
        for chart_id in range(100)
        for rank in range(1, 201)
    ]
    data_dir = write_tables(tmp_path / "in", spotify_weekly_chart=history)
    (file,) = Path(data_dir).glob("spotify_weekly_chart.parquet/*.parquet")
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_TASK", file.stat().st_size - 1)
    existing_files = list_shuffle_files(spark)
    job(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert sum(
        map(size_if_there, list_shuffle_files(spark) - existing_files)
    ) < 10 * len(history)
    assert_rows_equal(
        Warehouse(spark, str(tmp_path / "out")).table(SPOTIFY).rows(), history
    )
