"""Chart aggregates that are updated incrementally as rows arrive.

Each is a single streaming aggregation without a watermark, since a late row must update its group
regardless of age. Rows are partially aggregated on the map side, and per-group state is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartspark.analytics.views import integrated_chart
from chartspark.functions.points import rank_points, rounded_mean
from chartspark.operators.aggregates import total_points
from chartspark.operators.entries import (
    drop_undated,
    home_market,
    rank_cutoff,
    require_present,
)
from chartspark.operators.ranking import rank_overall
from chartspark.sites import SONG_KEY
from chartspark.streaming.logs import UpsertLog
from chartspark.streaming.runner import start_foreach_batch

MILESTONES = (100, 10, 1)


class _AggregateTable:
    """Base class for tables that store the latest row per group of a streaming aggregation."""

    columns: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertLog(spark, f"{folder}/table", self.columns, self.key)

    def read(self) -> DataFrame:
        return self.table.read()

    def _follow(self, aggregate: DataFrame, every: str | None) -> StreamingQuery:
        return start_foreach_batch(aggregate, self.table.update, self.folder, every)


class LiveLeaderboard(_AggregateTable):
    """All-time leaderboard. Stores totals and computes ranks on read, as one row can shift them."""

    columns = (
        "music_name string, artist_name string, entries bigint, total_score bigint"
    )
    key = SONG_KEY

    def start(
        self, entries: DataFrame, rules: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return self._follow(total_points(integrated_chart(entries, rules)), every)

    def read(self) -> DataFrame:
        return rank_overall(self.table.read(), "total_score", "total_rank")


class LiveWeeklyChart(_AggregateTable):
    """Mean points across sites per song, chart and calendar week. Duplicate rows count once."""

    columns = (
        "chart_id bigint, week date, music_name string, artist_name string, entries bigint,"
        " best_rank int, avg_score decimal(12,2)"
    )
    key = ("chart_id", "week", *SONG_KEY)

    def start(self, entries: DataFrame, every: str | None = None) -> StreamingQuery:
        eligible = drop_undated(
            rank_cutoff(home_market(require_present(entries, *SONG_KEY)))
        )
        # A song has few distinct rows per chart and week. collect_set deduplicates them before the
        # shuffle, whereas a separate deduplication step would shuffle every duplicate.
        entry = F.struct("music_rank", "site", "basedt", "music_id")
        grouped_entries = (
            eligible.withColumnRenamed("week_start", "week")
            .groupBy(*self.key)
            .agg(F.collect_set(entry).alias("listings"))
        )
        ranks = F.col("listings.music_rank")
        points = F.aggregate(
            ranks, F.lit(0).cast("long"), lambda acc, r: acc + rank_points(r)
        )
        weekly = grouped_entries.select(
            *self.key,
            F.size(ranks).alias("entries"),
            F.array_min(ranks).alias("best_rank"),
            rounded_mean(points, F.size(ranks)).alias("avg_score"),
        )
        return self._follow(weekly, every)


class SongMilestones(_AggregateTable):
    """The date each track first reached the top 100, the top 10 and number one in each market."""

    columns = (
        "country_code string, music_id string, milestone int, reached_on date, music_rank int,"
        " chart_id bigint"
    )
    key = ("country_code", "music_id", "milestone")

    def start(self, entries: DataFrame, every: str | None = None) -> StreamingQuery:
        tracks = drop_undated(require_present(entries, "music_id", allow_empty=False))
        earliest = F.min(
            F.struct(F.col("chart_date").alias("reached_on"), "music_rank", "chart_id")
        )
        milestones = (
            tracks.withColumn("milestone", F.explode(F.lit(list(MILESTONES))))
            .filter(F.col("music_rank").between(1, F.col("milestone")))
            .groupBy(*self.key)
            .agg(earliest.alias("first"))
        )
        return self._follow(milestones.select(*self.key, "first.*"), every)
