"""Monitor the run and page streams to check whether each run fetched all its pages on time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.sources.runs import is_backfill
from chartspark.streaming.logs import MicroBatchLog, UpsertLog
from chartspark.streaming.runner import start_foreach_batch

TIME_LIMIT = timedelta(hours=3)

_PAGE_KEYS = ["site", "country_code", "page_no"]
_RUN_COLUMNS = ["run_id", "site", "started_at"]
_FETCH_COLUMNS = ["run_id", *_PAGE_KEYS, "fetched_at"]
_EVENT_COLUMNS = (
    "run_id bigint, site string, started_at timestamp, country_code string, page_no int,"
    " fetched_at timestamp"
)
_STATUS_COLUMNS = "run_id bigint, site string, expected int, on_time int, out_of_time int, status string"


def run_completeness(
    runs: DataFrame, fetches: DataFrame, templates: DataFrame
) -> DataFrame:
    """Count each run's expected pages fetched within and outside `TIME_LIMIT`, and add a status."""
    hint = broadcast_if_small(templates)
    expected_pages = runs.join(
        hint(templates.select("template_id", *_PAGE_KEYS)), "site", "left"
    )
    run_fetches = lookup(fetches, runs, ["run_id", "site"], "inner")
    is_on_time = F.col("fetched_at").between(
        F.col("started_at"), F.col("started_at") + TIME_LIMIT
    )
    fetched_pages = run_fetches.groupBy("run_id", *_PAGE_KEYS).agg(
        F.bool_or(is_on_time).alias("in_time")
    )
    counts = (
        lookup(expected_pages, fetched_pages, ["run_id", *_PAGE_KEYS])
        .groupBy("run_id", "site")
        .agg(
            F.count("template_id").cast("int").alias("expected"),
            F.count_if("in_time").cast("int").alias("on_time"),
            F.count_if(~F.col("in_time")).cast("int").alias("out_of_time"),
        )
    )
    status = (
        F.when(F.col("on_time") == 0, "missing")
        .when(F.col("on_time") == F.col("expected"), "complete")
        .otherwise("partial")
    )
    return counts.withColumn("status", status)


class RunCompleteness:
    """Maintains each run's status. A page may arrive before its run, or arbitrarily late.

    Later pages cannot change a complete run, so its events are dropped during log compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, templates: DataFrame) -> None:
        self.spark = spark
        self.folder = folder
        self.templates = templates
        self._events = MicroBatchLog(spark, f"{folder}/events", _EVENT_COLUMNS)
        self._status = UpsertLog(spark, f"{folder}/status", _STATUS_COLUMNS, ["run_id"])

    def start(
        self, runs: DataFrame, pages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        run_starts = runs.filter(~is_backfill()).select(*_RUN_COLUMNS)
        fetches = pages.filter(F.col("html").isNotNull()).select(*_FETCH_COLUMNS)
        events = run_starts.unionByName(fetches, allowMissingColumns=True)
        return start_foreach_batch(events, self._update, self.folder, every)

    def read(self) -> DataFrame:
        return self._status.read()

    def _update(self, events: DataFrame, micro_batch_id: int) -> None:
        self._events.fold(micro_batch_id, self._of_open_runs)
        run_ids = broadcast_if_small(events)(events.select("run_id").distinct())
        prior_events = self._events.read(before=micro_batch_id).join(
            run_ids, "run_id", "left_semi"
        )
        run_events = prior_events.union(self._events.write(events, micro_batch_id))
        self._status.update(self._statuses(run_events), micro_batch_id)

    def _statuses(self, events: DataFrame) -> DataFrame:
        runs = events.select(*_RUN_COLUMNS).dropna(subset="started_at")
        fetches = events.select(*_FETCH_COLUMNS).dropna(subset="fetched_at")
        return run_completeness(runs, fetches, self.templates)

    def _of_open_runs(self, events: DataFrame) -> DataFrame:
        complete_runs = self._statuses(events).filter(F.col("status") == "complete")
        return lookup(events, complete_runs.select("run_id"), ["run_id"], "left_anti")
