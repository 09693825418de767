"""Streaming jobs that process all available files in the data folder and then stop.

Rerun a job with the same `out_dir` to process only the files that arrived since the last run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartspark.plans.common import (
    REPORT_DATE,
    resolve_job_folder,
    open_warehouse,
    read_rules,
    union_site_tables,
    get_or_create_tables,
)
from chartspark.sites import (
    BILLBOARD,
    BUGS,
    GENIE,
    SITES,
    SPOTIFY,
    Site,
    with_track_link,
)
from chartspark.sources.tables import read_templates, stream_entries, stream_table
from chartspark.streaming.charts import LiveLeaderboard, LiveWeeklyChart, SongMilestones
from chartspark.streaming.completeness import RunCompleteness
from chartspark.streaming.foreign_hits import ForeignHits
from chartspark.streaming.ingest import BatchLoader, PageExtractor
from chartspark.warehouse.raw import ChartTable


def stream_page_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    track_link: str | None = None,
) -> DataFrame:
    """Extract chart rows from all four sites' pages as they arrive."""
    sites = [with_track_link(site, track_link) for site in SITES]
    job = PageExtractor(spark, _stream_path(spark, out_dir, "page_extraction"), sites)
    job.start(stream_table(spark, data_dir, "chart_pages")).awaitTermination()
    return job.rows()


def stream_append_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming Bugs batches exactly once, even across redeliveries and restarts."""
    (table,) = _load_streaming_batches(spark, data_dir, out_dir, [BUGS])
    return table.rows()


def stream_replace_period(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each period in the Billboard and Genie tables with its latest valid batch."""
    return union_site_tables(
        _load_streaming_batches(spark, data_dir, out_dir, [BILLBOARD, GENIE])
    )


def stream_upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming Spotify batches; a late-arriving batch never overwrites a newer correction."""
    (table,) = _load_streaming_batches(spark, data_dir, out_dir, [SPOTIFY])
    return table.rows()


def stream_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the all-time leaderboard as rows arrive from all four sites."""
    job = LiveLeaderboard(spark, _stream_path(spark, out_dir, "leaderboard"))
    job.start(
        stream_entries(spark, data_dir), read_rules(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_weekly_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each chart's weekly cross-site mean points as rows arrive."""
    job = LiveWeeklyChart(spark, _stream_path(spark, out_dir, "weekly_chart"))
    job.start(stream_entries(spark, data_dir)).awaitTermination()
    return job.read()


def stream_foreign_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Emit foreign-market entries by artists who chart in the home market.

    Includes entries that arrived before the artist first appeared on the home chart.
    """
    job = ForeignHits(spark, _stream_path(spark, out_dir, "foreign_hits"), as_of)
    job.start(stream_entries(spark, data_dir, [SPOTIFY])).awaitTermination()
    return job.read()


def stream_run_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which crawl runs received all their pages within the three-hour limit."""
    templates = read_templates(spark, data_dir)
    job = RunCompleteness(
        spark, _stream_path(spark, out_dir, "run_completeness"), templates
    )
    runs, pages = (
        stream_table(spark, data_dir, name) for name in ("crawl_runs", "chart_pages")
    )
    job.start(runs, pages).awaitTermination()
    return job.read()


def stream_song_milestones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track when each song first reaches the top 100, the top 10 and number one in each market."""
    job = SongMilestones(spark, _stream_path(spark, out_dir, "song_milestones"))
    job.start(stream_entries(spark, data_dir, [SPOTIFY])).awaitTermination()
    return job.read()


def _stream_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{resolve_job_folder(spark, out_dir)}/streams/{name}"


def _load_streaming_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None, sites: Sequence[Site]
) -> list[ChartTable]:
    warehouse = open_warehouse(spark, out_dir)
    tables = get_or_create_tables(warehouse, data_dir, sites)
    name = "_".join(["batches", *(site.name for site in sites)])
    job = BatchLoader(spark, _stream_path(spark, warehouse.root, name), tables)
    job.start(stream_table(spark, data_dir, "load_batches")).awaitTermination()
    return tables
