"""A materialized all-time leaderboard, refreshed incrementally from the raw tables.

It stores aggregates per chart and week, and tracks the raw table files they were computed from. A
refresh reads only the weeks whose files have changed, whether through a load or plain SQL. Within
those weeks it replaces the aggregates of the charts that differ and appends the deltas to the
totals. Aggregates, source log and totals are committed together to prevent double counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.analytics.views import integrated_chart
from chartspark.functions.dates import format_chart_date, week_key
from chartspark.operators.entries import union_sources
from chartspark.operators.joins import broadcast_if_fits, lookup
from chartspark.operators.ranking import rank_overall
from chartspark.sites import SITES, SONG_KEY, WEEK_KEY
from chartspark.warehouse.raw import VIEW_NAMESPACE, Warehouse
from chartspark.warehouse.staging import StagingPaths
from chartspark.warehouse.table import PartitionedTable
from chartspark.workspace import save, scratch_folder

# The entry counts distinguish a song with zero points from a removed song or one with no ranks.
_TALLIES = ("entries", "ranked_entries", "points")
_COLUMNS = "music_name string, artist_name string, entries long, ranked_entries long, points long"
_TOTALS, _SOURCES = "totals", "sources"
_CHART_WEEK = ("week", "chart_id")


class _WeeklyAggregates(PartitionedTable):
    def _folded(self, name: str, report: DataFrame) -> DataFrame:
        return (
            _sums(["initial", *SONG_KEY], report)
            if name == _TOTALS
            else _get_latest_sources(report)
        )


class Leaderboard:
    """Materialized totals per reconciled song, stored in the warehouse's `analytics` folder."""

    def __init__(self, warehouse: Warehouse, rules: DataFrame) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.rules = rules
        path = f"{warehouse.root}/{VIEW_NAMESPACE}/leaderboard"
        schema = StructType.fromDDL(f"week string, chart_id long, {_COLUMNS}")
        self.table = _WeeklyAggregates(
            self.spark, path, schema, F.col("week"), "chart_id"
        )

    def refresh(self) -> list[str]:
        """Apply changes from the raw tables and return the weeks that were recomputed.

        A full recompute is needed only on the first refresh or after the name rules change.
        """
        for table in (*map(self.warehouse.table, SITES), self.table):
            table.recover()
        schema = StructType.fromDDL("week string, source string, refresh long")
        log = _get_latest_sources(self.table.report(_SOURCES, schema)).collect()
        stored = {row.week: row.source for row in log}
        current = self._sources()
        weeks = sorted(
            week for week in stored | current if stored.get(week) != current.get(week)
        )
        if not weeks and self.table.exists():
            return []

        refresh_id = max((row.refresh for row in log), default=0) + 1
        sources = [
            weeks,
            [current.get(week) for week in weeks],
            [refresh_id] * len(weeks),
        ]
        with scratch_folder(
            self.spark, "leaderboard"
        ) as scratch_dir, self.table.change() as stage:
            deltas = _sums(SONG_KEY, self._stage_tallies(stage, weeks, scratch_dir))
            changed = deltas.filter(F.greatest(*map(F.abs, _TALLIES)) > 0)
            reports = {
                _TOTALS: changed.select(
                    F.lit(not self.table.exists()).alias("initial"), "*"
                ),
                _SOURCES: self.spark.createDataFrame(
                    pa.table(sources, schema.names), schema
                ),
            }
            for name, report in reports.items():
                self.table.stage_report(stage, name, report)
        return weeks

    def standings(self) -> DataFrame:
        """Return each song's `total_score` and `total_rank`."""
        return rank_overall(
            _compute_scores(self._totals()), "total_score", "total_rank"
        )

    def movements(self) -> DataFrame:
        """Compare each song's current score and rank with those after the first refresh."""
        current = self._totals()
        baseline = current.filter("initial")
        scores = _compute_scores(baseline).withColumn("side", F.lit("old"))
        scores = scores.union(_compute_scores(current).withColumn("side", F.lit("new")))

        def pivot(side: str, metric: str) -> Column:
            side_value = F.when(F.col("side") == side, F.col(f"total_{metric}"))
            return F.max(side_value).alias(f"{side}_{metric}")

        comparison = (
            rank_overall(scores, "total_score", "total_rank", by=["side"])
            .groupBy(*SONG_KEY)
            .agg(
                *(
                    pivot(side, metric)
                    for metric in ("score", "rank")
                    for side in ("old", "new")
                )
            )
        )
        change_type = (
            F.when(F.col("old_rank").isNull(), "added")
            .when(F.col("new_rank").isNull(), "removed")
            .when(F.col("old_score").eqNullSafe(F.col("new_score")), "same")
            .otherwise("changed")
        )
        return comparison.withColumn("change", change_type)

    def _totals(self) -> DataFrame:
        return self.table.report(
            _TOTALS, StructType.fromDDL(f"initial boolean, {_COLUMNS}")
        )

    def _stage_tallies(
        self, stage: StagingPaths, weeks: list[str], scratch_dir: str
    ) -> DataFrame:
        """Stage changed aggregates for `weeks`. Return the new rows and the negated old rows."""
        aggregates = self._scored(weeks).to(self.table.schema)
        if not self.table.exists():
            return self.table.stage_clustered(stage, aggregates)
        retractions = _negate_aggregates(self.table.read_weeks(weeks).drop(WEEK_KEY))
        changed_keys = save(
            _find_changed_chart_weeks(union_sources(aggregates, retractions)),
            f"{scratch_dir}/charts",
        )
        key_stats = self.table.extent_of(changed_keys)
        aggregates, retractions = (
            lookup(
                df,
                broadcast_if_fits(changed_keys, key_stats.size),
                _CHART_WEEK,
                "left_semi",
            )
            for df in (aggregates, retractions)
        )
        aggregates = save(aggregates, f"{scratch_dir}/tallies")
        self.table.stage_replacement(stage, changed_keys, key_stats, aggregates)
        return union_sources(aggregates, retractions)

    def _scored(self, weeks: list[str]) -> DataFrame:
        entries = self.warehouse.entries(weeks)
        return integrated_chart(
            entries, self.rules, carried=("week_start", "chart_id")
        ).select(
            week_key(format_chart_date(F.col("week_start"))).alias("week"),
            "chart_id",
            *SONG_KEY,
            F.lit(1).alias("entries"),
            F.col("score").isNotNull().cast("int").alias("ranked_entries"),
            F.coalesce("score", F.lit(0)).alias("points"),
        )

    def _sources(self) -> dict[str, str]:
        """Fingerprint each week from the rules and its file names, which Spark never reuses."""
        rules_hash = self.rules.agg(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        ).first()[0]
        return {
            week: hashlib.sha256(f"{rules_hash} {files}".encode()).hexdigest()
            for week, files in self.warehouse.files_by_week()
        }


def _get_latest_sources(log: DataFrame) -> DataFrame:
    return log.groupBy("week").agg(
        F.max_by("source", "refresh").alias("source"), F.max("refresh").alias("refresh")
    )


def _find_changed_chart_weeks(deltas: DataFrame) -> DataFrame:
    """Return the chart weeks whose new and old rows differ, using a signed sum of row hashes."""
    sign = F.col("entries")
    row_hash = F.xxhash64(
        *SONG_KEY, *map(F.isnull, SONG_KEY), *(sign * F.col(name) for name in _TALLIES)
    )
    hash_sum = F.sum(row_hash.cast("decimal(20, 0)") * sign).alias("balance")
    return (
        deltas.groupBy(*_CHART_WEEK)
        .agg(hash_sum)
        .filter("balance <> 0")
        .drop("balance")
    )


def _sums(by: Sequence[str], *tallies: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(metric).alias(metric) for metric in _TALLIES)
    return union_sources(*tallies).groupBy(*by).agg(*sum_exprs)


def _negate_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.withColumns({metric: -F.col(metric) for metric in _TALLIES})


def _compute_scores(deltas: DataFrame) -> DataFrame:
    totals = _sums(SONG_KEY, deltas).filter(F.col("entries") > 0)
    score = F.when(F.col("ranked_entries") > 0, F.col("points"))
    return totals.select(*SONG_KEY, score.alias("total_score"))
