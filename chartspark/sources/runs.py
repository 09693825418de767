"""Derive each crawl run's period and expected pages, and reconcile them with fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import format_chart_date, period_start, reporting_week
from chartspark.functions.text import replace_text
from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.sites import BILLBOARD, BUGS, GENIE, SPOTIFY
from chartspark.sources.pages import FETCH_FAILED

# Genie's chart grains and their calendar units. Its cumulative grain, S, has no period.
GRAIN_UNITS = {"D": "day", "W": "week", "M": "month"}

# Fetch report statuses: rows extracted, page fetched without rows, page not fetched.
SUCCESS = "성공"
FAILURE = "실패"
ERROR = "에러"


def is_backfill() -> Column:
    return F.col("run_kind") == "backfill"


def run_period() -> Column:
    """Return the `basedt` under which a run's rows are stored, or null if it has no period.

    Billboard and Bugs use the run date unchanged, Genie truncates it to its grain, and Spotify
    reports on the previous week.
    """
    site, run_date = F.col("site"), F.col("run_date")
    period_date = F.when(site.isin(BILLBOARD.name, BUGS.name), run_date)
    period_date = period_date.when(site == SPOTIFY.name, reporting_week(run_date)[0])
    for grain, unit in GRAIN_UNITS.items():
        period_date = period_date.when(
            (site == GENIE.name) & (F.col("grain") == grain),
            period_start(run_date, unit),
        )
    return format_chart_date(period_date)


def find_runs_without_period(runs: DataFrame) -> DataFrame:
    """Return Genie runs that have no period and cannot be loaded, such as cumulative chart runs."""
    reason = F.format_string("grain %s has no period to store a chart under", "grain")
    rejected_runs = runs.filter((F.col("site") == GENIE.name) & run_period().isNull())
    return rejected_runs.withColumn("reason", reason)


def build_page_manifest(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """List the pages that each non-backfill run must fetch, with their period key and URL."""
    site, run_date = F.col("site"), F.col("run_date")
    page_date = (
        F.when(site == BILLBOARD.name, format_chart_date(run_date, "iso"))
        .when(
            site == SPOTIFY.name, format_chart_date(reporting_week(run_date)[1], "iso")
        )
        .otherwise(F.col("basedt"))
    )
    placeholders = {
        "{chart}": F.col("chart_id").cast("string"),
        "{date}": page_date,
        "{grain}": F.col("grain"),
    }
    url = F.col("url_template")
    for placeholder, value in placeholders.items():
        url = replace_text(url, placeholder, value)

    eligible_runs = (
        runs.filter(~is_backfill())
        .withColumn("basedt", run_period())
        .dropna(subset="basedt")
    )
    return eligible_runs.join(broadcast_if_small(templates)(templates), "site").select(
        "run_id",
        "template_id",
        "site",
        "chart_id",
        "country_code",
        "page_no",
        "basedt",
        url.alias("url"),
    )


def with_fetch_status(
    expected_pages: DataFrame, parsed: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the received page count, row count and fetch status to each expected page."""
    fetch_stats = parsed.groupBy(*keys).agg(
        F.count("*").alias("page_count"),
        F.sum(F.size("rows")).alias("row_count"),
        F.bool_or(F.col("status") != FETCH_FAILED).alias("fetched"),
    )
    status = (
        F.when(F.col("row_count") > 0, SUCCESS)
        .when(F.col("fetched"), FAILURE)
        .otherwise(ERROR)
    )
    return (
        lookup(expected_pages, fetch_stats, keys)
        .fillna(0, ["page_count", "row_count"])
        .withColumn("status", status)
        .drop("fetched")
    )


def build_ingest_report(manifest: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compare the manifest with the parsed pages. Pages not in the manifest are ignored."""
    expected_pages = manifest.drop("chart_id", "url")
    return with_fetch_status(
        expected_pages, parsed, ["run_id", "site", "country_code", "page_no"]
    )
