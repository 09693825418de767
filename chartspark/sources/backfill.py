"""Backfill Billboard history over date ranges. A failed week does not block the others."""

from __future__ import annotations

import calendar
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import format_chart_date
from chartspark.operators.joins import lookup
from chartspark.sites import BILLBOARD, SONG_KEY
from chartspark.sources.pages import (
    explode_page_rows,
    filter_pages_by_runs,
    parse_pages,
)
from chartspark.sources.runs import with_fetch_status, is_backfill
from chartspark.sources.schemas import raw_schema
from chartspark.workspace import materialize

_PAGE_KEY = ["run_id", "page_no"]


class Backfill(NamedTuple):
    rows: DataFrame
    weeks: DataFrame
    rejected_ranges: DataFrame


def backfill_range(
    runs: DataFrame,
    pages: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> Backfill:
    """Extract the weeks requested by backfill runs, optionally limited to `start` through `end`.

    A range must start on a Sunday and end on a Saturday. Returns the chart rows, a status and row
    count for each week, and the runs whose range was rejected.
    """
    if start is not None and start.weekday() != calendar.SUNDAY:
        raise ValueError(f"A backfill starts on a Sunday, but {start} is a {start:%A}.")
    if end is not None and end.weekday() != calendar.SATURDAY:
        raise ValueError(f"A backfill ends on a Saturday, but {end} is a {end:%A}.")

    weeks = explode_requested_weeks(runs)
    if start is not None:
        weeks = weeks.filter(F.col("chart_date") >= start)
    if end is not None:
        weeks = weeks.filter(F.col("chart_date") <= end)

    parsed_pages = extract_weeks(weeks, pages)
    week_cols = ("run_id", "chart_id", "chart_date")
    return Backfill(
        rows=explode_page_rows(parsed_pages, *week_cols).select(
            *week_cols, "music_rank", *SONG_KEY
        ),
        weeks=with_fetch_status(weeks, parsed_pages, _PAGE_KEY).select(
            *week_cols, "status", "row_count"
        ),
        rejected_ranges=_validate_backfill_runs(runs).dropna(subset="reason"),
    )


def extract_weeks(weeks: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse the pages for `weeks` (from `explode_requested_weeks`) and join each to its week."""
    parsed_pages = parse_pages(
        filter_pages_by_runs(pages, weeks.select("run_id").distinct()), BILLBOARD
    )
    return materialize(
        lookup(parsed_pages, weeks, _PAGE_KEY, "inner"), "backfill-pages"
    )


def to_raw_rows(rows: DataFrame, key_offset_days: int = 1) -> DataFrame:
    """Convert backfilled rows to the raw schema. `basedt` defaults to the following Monday."""
    basedt = format_chart_date(F.date_add("chart_date", key_offset_days))
    raw_rows = rows.withColumns(
        {"basedt": basedt, "music_id": F.lit(None).cast("string")}
    )
    return raw_rows.select(*raw_schema(BILLBOARD).names)


def _validate_backfill_runs(runs: DataFrame) -> DataFrame:
    """Return the backfill runs with a rejection `reason`, which is null for valid date ranges."""
    reason = (
        F.when(F.weekday("run_date") != calendar.SUNDAY, "start_not_sunday")
        .when(F.col("range_end").isNull(), "no_end")
        .when(F.weekday("range_end") != calendar.SATURDAY, "end_not_saturday")
    )
    return runs.filter((F.col("site") == BILLBOARD.name) & is_backfill()).withColumn(
        "reason", reason
    )


def explode_requested_weeks(runs: DataFrame) -> DataFrame:
    """Explode valid ranges into weeks, mapping week n to page n. Reversed ranges yield no rows."""
    valid_runs = _validate_backfill_runs(runs).filter(F.col("reason").isNull())
    sundays = F.when(
        F.col("run_date") <= F.col("range_end"),
        F.sequence("run_date", "range_end", F.expr("interval 7 days")),
    )
    weeks = valid_runs.select(
        "run_id",
        "chart_id",
        "started_at",
        F.posexplode(sundays).alias("index", "chart_date"),
    )
    return weeks.withColumn("page_no", F.col("index") + 1).drop("index")
