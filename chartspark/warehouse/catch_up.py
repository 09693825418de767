"""Fill a feed's missing weeks from saved runs and build crawl requests for the remaining gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.analytics.quality import missing_weeks
from chartspark.functions.dates import format_chart_date
from chartspark.operators.entries import conform_source, union_sources
from chartspark.operators.joins import lookup
from chartspark.sites import BILLBOARD, FEED_KEY, PERIOD_KEY, SONG_KEY, SPOTIFY
from chartspark.sources.backfill import extract_weeks, explode_requested_weeks
from chartspark.sources.default_templates import default_page_templates
from chartspark.sources.loads import OK, build_run_loads
from chartspark.sources.pages import explode_page_rows
from chartspark.sources.runs import build_page_manifest, run_period
from chartspark.warehouse.loading import (
    LOADED,
    build_load_log_report,
    filter_runs_for_table,
)
from chartspark.warehouse.raw import ChartTable
from chartspark.workspace import materialize, save, scratch_folder

_FEED_WEEK_KEYS = ["chart_id", "country_code", "basedt"]
_CANDIDATE_COLUMNS = [
    *_FEED_WEEK_KEYS,
    "music_id",
    "music_rank",
    *SONG_KEY,
    "version",
    "is_whole_run",
]
_FILLED_REPORT = "filled"
_FILLED_COLUMNS = "site string, chart_id bigint, country_code string, week date, run_id bigint, rows_added bigint"


def fill_missing_weeks(
    table: ChartTable, runs: DataFrame, pages: DataFrame
) -> DataFrame:
    """Fill each missing week in the table from the latest valid run that has rows for it.

    Returns one row per feed and `week` that is or was missing, with the `run_id` that filled it,
    if any, and `rows_added`. Existing rows are never modified, and reruns skip filled weeks.
    """
    table.recover()
    week_starts = F.sequence("first_missing", "last_missing", F.expr("interval 7 days"))
    gaps = materialize(
        missing_weeks(conform_source(table.rows(), table.site))
        .select(*FEED_KEY, F.explode(week_starts).alias("week"))
        .withColumn("basedt", format_chart_date(F.col("week"))),
        "gaps",
    )
    schema = StructType.fromDDL(_FILLED_COLUMNS)
    with scratch_folder(table.spark, "catch-up") as scratch_dir:
        candidates = _get_run_candidates(table, gaps, runs, pages, scratch_dir)
        if table.site.name == BILLBOARD.name:
            candidates = union_sources(
                candidates, _get_backfill_candidates(gaps, runs, pages)
            )
        row_counts = candidates.groupBy(
            *_FEED_WEEK_KEYS, "version", "is_whole_run"
        ).count()
        latest = row_counts.groupBy(*_FEED_WEEK_KEYS).agg(
            F.max(F.struct("version", "is_whole_run", "count")).alias("newest")
        )
        selected = lookup(gaps, latest, _FEED_WEEK_KEYS, "inner").select(
            *gaps.columns, "newest.*"
        )
        selected = save(selected, f"{scratch_dir}/chosen")

        report = selected.select(*FEED_KEY, "week", "version.load_id", "count").toDF(
            *schema.names
        )
        # Log fully loaded runs so that the weekly job does not load them again.
        outcomes = selected.filter("is_whole_run").select(
            "version.*", *PERIOD_KEY, "count"
        )
        outcomes = outcomes.withColumns(
            {
                "verdict": F.lit(OK),
                "outcome": F.lit(LOADED),
                "row_count": F.col("count"),
            }
        )
        new_rows = lookup(
            candidates, selected, [*_FEED_WEEK_KEYS, "version"], "left_semi"
        )
        table.append(
            new_rows, {_FILLED_REPORT: report, **build_load_log_report("run", outcomes)}
        )

    filled = table.report(_FILLED_REPORT, schema)
    still_missing = lookup(
        gaps.drop("basedt"), filled, [*FEED_KEY, "week"], "left_anti"
    )
    return filled.unionByName(still_missing, allowMissingColumns=True).fillna(
        0, ["rows_added"]
    )


def with_crawl_requests(
    weeks: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the `run_date` and `urls` to crawl for each week that has no `run_id`.

    `templates` defaults to the sites' public URL templates.
    """
    templates = (
        default_page_templates(weeks.sparkSession) if templates is None else templates
    )
    lag_days = F.when(F.col("site") == SPOTIFY.name, 7).otherwise(0)
    dated = weeks.withColumn(
        "run_date", F.when(F.isnull("run_id"), F.date_add("week", lag_days))
    )
    missing_runs = (
        dated.filter(F.isnull("run_id"))
        .select("site", "chart_id", "run_date")
        .distinct()
    )
    requests = missing_runs.withColumns(
        {"run_id": F.col("run_date"), "run_kind": F.lit("manual"), "grain": F.lit("W")}
    )
    sorted_urls = F.sort_array(F.collect_list(F.struct("template_id", "url")))["url"]
    urls = (
        build_page_manifest(requests, templates)
        .groupBy(*FEED_KEY, F.col("run_id").alias("run_date"))
        .agg(F.array_join(sorted_urls, " ").alias("urls"))
    )
    return lookup(dated, urls, [*FEED_KEY, "run_date"])


def _get_run_candidates(
    table: ChartTable,
    gaps: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    scratch_dir: str,
) -> DataFrame:
    site = table.site
    table_runs = filter_runs_for_table(table, runs).withColumn("basedt", run_period())
    gap_runs = save(
        lookup(table_runs, gaps, PERIOD_KEY, "left_semi"), f"{scratch_dir}/runs"
    )
    columns = {
        "country_code": F.when(F.lit(site.has_markets), F.col("country_code")),
        "version": F.struct("issued_at", "load_id"),
        "is_whole_run": F.lit(not site.has_markets),
    }
    return (
        build_run_loads(gap_runs, pages, site, scratch_dir)
        .rows.withColumns(columns)
        .select(*_CANDIDATE_COLUMNS)
    )


def _get_backfill_candidates(
    gaps: DataFrame, runs: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return candidate rows for the missing weeks from Billboard backfill runs.

    A backfill's Sunday chart date maps to the following Monday. If any title or artist name
    exceeds its length limit, that run's entire week is dropped.
    """
    week_start = format_chart_date(F.date_add("chart_date", 1))
    requested_weeks = explode_requested_weeks(runs).withColumn("basedt", week_start)
    gap_weeks = lookup(requested_weeks, gaps, PERIOD_KEY, "left_semi")
    rows = explode_page_rows(
        extract_weeks(gap_weeks, pages), "run_id", "started_at", *PERIOD_KEY
    )
    invalid = rows.filter(
        (F.length("music_name") > BILLBOARD.title_length)
        | (F.length("artist_name") > BILLBOARD.credit_length)
    )
    version = F.struct(
        F.col("started_at").alias("issued_at"), F.col("run_id").alias("load_id")
    )
    return (
        lookup(
            rows,
            invalid.select("run_id", "basedt").distinct(),
            ["run_id", "basedt"],
            "anti",
        )
        .withColumns(
            {
                "country_code": F.lit(None).cast("string"),
                "version": version,
                "is_whole_run": F.lit(False),
            }
        )
        .select(*_CANDIDATE_COLUMNS)
    )
