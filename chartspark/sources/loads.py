"""Build loads: the rows for one site, chart and period, validated as a unit before writing.

A load is built from either a crawl run's saved pages or a previously staged batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.functions.dates import parse_chart_date
from chartspark.functions.text import exceeds_limits, parse_rank
from chartspark.operators.joins import lookup
from chartspark.sites import GENIE, PERIOD_KEY, SITE_NAMES, SITES, Site
from chartspark.sources.pages import (
    is_broken,
    explode_page_rows,
    filter_pages_by_runs,
    parse_pages,
)
from chartspark.sources.runs import run_period
from chartspark.workspace import save

OK = "ok"
EMPTY = "empty"
# Genie charts span two pages. Require both so a partial chart cannot overwrite a complete one.
GENIE_PAGES = (1, 2)

_HEADER_COLUMNS = ("load_id", "issued_at", *PERIOD_KEY, "verdict", "row_count")


@dataclass(frozen=True)
class Loads:
    """A collection of loads for one target table.

    `headers` has one row per load: `load_id`, `issued_at`, `chart_id`, `basedt`, `verdict` and
    `row_count`. `rows` has the chart rows of the valid loads, each with its load's header columns.
    """

    origin: str
    headers: DataFrame
    rows: DataFrame


def check_batches(batches: DataFrame) -> DataFrame:
    """Validate each batch, adding `record_count` and `verdict` (the first failed check, or `ok`).

    Each batch is a single row, so validation needs no shuffle and supports streaming DataFrames.
    """
    site, records = F.col("site"), F.col("records")
    record_count = F.coalesce(F.array_size(records), F.lit(0))
    has_markets = site.isin(*(s.name for s in SITES if s.has_markets))
    limits = {
        name: F.coalesce(
            *(F.when(site == s.name, s.length_limits[name]) for s in SITES)
        )
        for name in SITES[0].length_limits
    }
    keys = F.transform(
        records,
        lambda r: F.concat_ws(":", r["rank_text"].try_cast("int"), r["country_code"]),
    )
    verdict = (
        F.when(~site.isin(*SITE_NAMES), "bad_site")
        .when(parse_chart_date(F.col("basedt")).isNull(), "bad_date")
        .when(record_count == 0, EMPTY)
        .when(
            F.exists(records, lambda r: parse_rank(r["rank_text"]).isNull()), "bad_rank"
        )
        .when(F.exists(records, lambda r: exceeds_limits(r, limits)), "too_long")
        .when(
            has_markets & F.exists(records, lambda r: r["country_code"].isNull()),
            "null_key",
        )
        .when(
            has_markets & (F.size(F.array_distinct(keys)) < record_count),
            "repeated_key",
        )
        .otherwise(OK)
    )
    return batches.withColumns({"record_count": record_count, "verdict": verdict})


def get_batch_verdicts(checked_batches: DataFrame) -> DataFrame:
    """Return one validation result per batch, deduplicating redeliveries."""
    return checked_batches.select(
        "batch_id", "site", "record_count", "verdict"
    ).distinct()


def rejected_batches(checked_batches: DataFrame) -> DataFrame:
    """Return invalid batches in full with their verdicts, so they can be fixed and restaged."""
    return checked_batches.filter(~F.col("verdict").isin(OK, EMPTY)).dropDuplicates(
        ["batch_id"]
    )


def build_batch_loads(batches: DataFrame, site: Site, folder: str) -> Loads:
    """Build one load per distinct staged batch of `site`, validated once and saved to `folder`."""
    site_batches = batches.filter(F.col("site") == site.name).dropDuplicates(
        ["batch_id"]
    )
    loads = save(check_batches(site_batches), f"{folder}/batches").withColumnsRenamed(
        {"batch_id": "load_id", "staged_at": "issued_at", "record_count": "row_count"}
    )
    records = loads.filter(F.col("verdict") == OK).select(
        *_HEADER_COLUMNS, F.inline("records")
    )
    music_id = F.col("music_id") if site.has_ids else F.lit(None).cast("string")
    rows = records.withColumns(
        {"music_id": music_id, "music_rank": parse_rank(F.col("rank_text"))}
    )
    return Loads("batch", loads.select(*_HEADER_COLUMNS), rows.drop("rank_text"))


def build_run_loads(
    runs: DataFrame, pages: DataFrame, site: Site, folder: str
) -> Loads:
    """Build one load per run of `site`. Only their pages are parsed, once, and saved to `folder`."""
    run_pages = filter_pages_by_runs(pages, runs)
    parsed_pages = save(
        parse_pages(run_pages, site).select(
            "run_id", "page_no", "country_code", "status", "rows"
        ),
        f"{folder}/pages",
    ).withColumnRenamed("run_id", "load_id")
    rows = explode_page_rows(parsed_pages, "load_id", "country_code").drop("position")

    headers = runs.select(
        F.col("run_id").alias("load_id"),
        F.col("started_at").alias("issued_at"),
        "chart_id",
        run_period().alias("basedt"),
    )
    load_stats = lookup(headers, _aggregate_page_stats(parsed_pages, site), ["load_id"])
    if site.has_markets:
        load_stats = lookup(load_stats, _find_duplicate_keys(parsed_pages), ["load_id"])
    checked_loads = load_stats.fillna(0, ["row_count"]).withColumn(
        "verdict", _run_verdict(site)
    )
    headers = save(checked_loads.select(*_HEADER_COLUMNS), f"{folder}/headers")
    valid_headers = headers.filter(F.col("verdict") == OK)
    return Loads("run", headers, lookup(rows, valid_headers, ["load_id"], "inner"))


def _aggregate_page_stats(parsed_pages: DataFrame, site: Site) -> DataFrame:
    limits = dict(site.length_limits)
    country_code_too_long = F.length("country_code") > limits.pop("country_code")
    field_too_long = F.exists("rows", lambda row: exceeds_limits(row, limits))
    has_rows = F.size("rows") > 0
    has_first_page, has_second_page = (
        F.bool_or(F.col("page_no") == page_no) for page_no in GENIE_PAGES
    )
    return parsed_pages.groupBy("load_id").agg(
        F.sum(F.size("rows")).alias("row_count"),
        F.bool_or(field_too_long).alias("too_long"),
        F.bool_or(has_rows & country_code_too_long).alias("long_market"),
        F.bool_or(has_rows & F.isnull("country_code")).alias("null_key"),
        F.bool_or(is_broken()).alias("broken"),
        (has_first_page & has_second_page).alias("both_pages"),
    )


def _find_duplicate_keys(parsed_pages: DataFrame) -> DataFrame:
    """Find runs with a duplicate rank within a market. Ranks are shuffled as one array per page."""
    market_ranks = parsed_pages.groupBy("load_id", "country_code").agg(
        F.flatten(F.collect_list("rows.music_rank")).alias("ranks")
    )
    duplicates = market_ranks.filter(
        F.size(F.array_distinct("ranks")) < F.size("ranks")
    )
    return duplicates.groupBy("load_id").agg(F.lit(True).alias("repeated_key"))


def _run_verdict(site: Site) -> Column:
    checks = {}
    if site.name == GENIE.name:
        checks["missing_page"] = ~F.col("both_pages").eqNullSafe(True)
        checks["broken_page"] = F.col("broken")
    checks[EMPTY] = F.col("row_count") == 0
    checks["too_long"] = F.col("too_long")
    if site.has_markets:
        checks["too_long"] |= F.col("long_market")
        checks["null_key"] = F.col("null_key")
        checks["repeated_key"] = F.col("repeated_key")
    return F.coalesce(
        *(F.when(failed, verdict) for verdict, failed in checks.items()), F.lit(OK)
    )
