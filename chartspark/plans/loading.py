"""Jobs that write the raw tables. Each reads its tables back after writing and returns them.

Every run and batch outcome is logged with the table; see `warehouse.loading.load_outcomes`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.functions.text import parse_rank
from chartspark.operators.entries import conform_entries, union_sources
from chartspark.plans.common import (
    REPORT_DATE,
    resolve_job_folder,
    open_warehouse,
    read_history,
    read_rules,
    union_site_tables,
    get_or_create_table,
    get_or_create_tables,
    write_report,
)
from chartspark.sites import (
    BILLBOARD,
    BUGS,
    GENIE,
    SITES,
    SPOTIFY,
    OnEmpty,
    Site,
    with_track_link,
)
from chartspark.sources import loads
from chartspark.sources.runs import find_runs_without_period
from chartspark.sources.schemas import raw_schema
from chartspark.sources.tables import read_table, read_templates
from chartspark.warehouse import catch_up, loading, repairs, statements
from chartspark.warehouse.leaderboard import Leaderboard
from chartspark.warehouse.publishing import (
    compute_control_totals,
    compute_dashboard_coverage,
    create_dashboard_session,
    publish_views,
    read_period,
    read_seasonal_hits,
)
from chartspark.warehouse.raw import (
    RAW_NAMESPACE,
    ChartTable,
    Warehouse,
    count_by_period,
)
from chartspark.workspace import (
    new_intermediate_path,
    materialize,
    read_folders,
    run_concurrently,
    save,
    scratch_folder,
)

Periods = Mapping[str, tuple[date | None, date | None]]

# The month ending on the report date, plus open-ended ranges before and after it.
DASHBOARD_PERIODS: Periods = {
    "earlier": (None, date(2025, 5, 10)),
    "last_month": (date(2025, 5, 11), REPORT_DATE),
    "later": (date(2025, 6, 12), None),
}


def create_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the raw tables, load the validated history, and return counts per period."""
    open_warehouse(spark, out_dir).create_raw_tables(read_history(spark, data_dir))
    tables_by_site = {
        site: spark.table(f"{RAW_NAMESPACE}.{site.table}") for site in SITES
    }
    return materialize(count_by_period(conform_entries(tables_by_site)), "periods")


def billboard_weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the Billboard crawl runs, overwriting each run's period."""
    return _ingest(open_warehouse(spark, out_dir), data_dir, BILLBOARD, run_date).rows()


def bugs_weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the Bugs crawl runs, appending each run's rows."""
    return _ingest(open_warehouse(spark, out_dir), data_dir, BUGS, run_date).rows()


def genie_weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Combine the two pages of each weekly Genie run and overwrite that week."""
    return _ingest(open_warehouse(spark, out_dir), data_dir, GENIE, run_date).rows()


def spotify_weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    track_link: str | None = None,
) -> DataFrame:
    """Ingest every market's page from the Spotify crawl runs, upserting the rows by key."""
    site = with_track_link(SPOTIFY, track_link)
    return _ingest(open_warehouse(spark, out_dir), data_dir, site, run_date).rows()


def genie_daily_monthly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    grains: Sequence[str] = ("D", "M"),
) -> DataFrame:
    """Load Genie's daily and monthly charts into separate tables.

    The cumulative chart has no period: requesting it is an error, and its runs are reported
    as rejected.
    """
    warehouse = open_warehouse(spark, out_dir)
    tables = [warehouse.table(GENIE, grain) for grain in grains]
    runs, pages = _read_runs_and_pages(spark, data_dir)
    run_concurrently(
        spark, lambda table: loading.ingest_runs(table, runs, pages, run_date), tables
    )
    write_report(warehouse.root, "rejected_runs", find_runs_without_period(runs))
    return union_sources(
        *(t.rows().select(F.lit(t.grain).alias("grain"), "*") for t in tables)
    )


def weekly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    track_link: str | None = None,
) -> DataFrame:
    """Run all four sites' weekly jobs and return the outcome of every run."""
    tables = _ingest_all(open_warehouse(spark, out_dir), data_dir, run_date, track_link)
    outcomes = union_site_tables(tables, loading.load_outcomes).filter(
        F.col("origin") == "run"
    )
    return outcomes.withColumnRenamed("load_id", "run_id").drop(
        "origin", "issued_at", "logged_at"
    )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    as_of: date | None = REPORT_DATE,
    track_link: str | None = None,
) -> DataFrame:
    """Ingest saved pages for all sites, publish the dashboard views, and return the leaderboard."""
    warehouse = open_warehouse(spark, out_dir)
    _ingest_all(warehouse, data_dir, run_date, track_link)
    warehouse.rules().replace(read_rules(spark, data_dir))
    warehouse.register()
    publish_views(warehouse, as_of)
    return materialize(
        spark.sql("SELECT * FROM analytics.integrated_chart_summary"), "leaderboard"
    )


def fill_missing_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    track_link: str | None = None,
) -> DataFrame:
    """Backfill each feed's missing weeks from saved runs, and list the pages still to fetch."""
    warehouse = open_warehouse(spark, out_dir)

    def backfill_site(site: Site) -> DataFrame:
        table = get_or_create_table(
            warehouse, data_dir, with_track_link(site, track_link)
        )
        return catch_up.fill_missing_weeks(
            table, *_read_runs_and_pages(spark, data_dir)
        )

    weeks = union_sources(*run_concurrently(spark, backfill_site, SITES))
    return catch_up.with_crawl_requests(weeks, read_templates(spark, data_dir))


def validate_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each staged batch's validation verdict and quarantine rejected batches in full."""
    checked_batches = loads.check_batches(read_table(spark, data_dir, "load_batches"))
    write_report(
        resolve_job_folder(spark, out_dir),
        "rejected_batches",
        loads.rejected_batches(checked_batches),
    )
    return loads.get_batch_verdicts(checked_batches)


def append_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the valid staged Bugs batches."""
    return _load_batches(open_warehouse(spark, out_dir), data_dir, BUGS).rows()


def replace_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_empty: OnEmpty | None = None,
) -> DataFrame:
    """Overwrite periods of the Billboard and Genie tables with the staged batches.

    Unless overridden by `on_empty`, an empty batch fails for Billboard and clears the period
    for Genie.
    """
    warehouse = open_warehouse(spark, out_dir)
    sites = [
        replace(site, on_empty=on_empty or site.on_empty) for site in (BILLBOARD, GENIE)
    ]
    return union_site_tables(
        run_concurrently(spark, partial(_load_batches, warehouse, data_dir), sites)
    )


def upsert_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the valid staged Spotify batches on the table's key."""
    return _load_batches(open_warehouse(spark, out_dir), data_dir, SPOTIFY).rows()


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each staged Spotify batch would insert and update."""
    batches = read_table(spark, data_dir, "load_batches")
    staged_loads = loads.build_batch_loads(
        batches, SPOTIFY, new_intermediate_path(spark, "batches")
    )
    counts = loading.count_upserts(
        staged_loads, read_table(spark, data_dir, SPOTIFY.table)
    )
    return counts.withColumnRenamed("load_id", "batch_id")


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the leaderboard, load the staged batches, and refresh it incrementally."""
    warehouse = open_warehouse(spark, out_dir)
    get_or_create_tables(warehouse, data_dir)
    leaderboard = Leaderboard(warehouse, read_rules(spark, data_dir))
    leaderboard.refresh()
    run_concurrently(spark, partial(_load_batches, warehouse, data_dir), SITES)
    leaderboard.refresh()
    return leaderboard.movements()


def stored_analytics_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Publish the views once and compute their control totals before and after a load.

    The views are queried from a separate session.
    """
    warehouse = open_warehouse(spark, out_dir)
    rules = read_rules(spark, data_dir)
    warehouse.create_raw_tables(read_history(spark, data_dir))
    warehouse.rules().replace(rules.limit(0))
    publish_views(warehouse, as_of)
    dashboard_session = spark.newSession()

    def snapshot_totals(stage: str) -> DataFrame:
        totals = compute_control_totals(dashboard_session).select(
            F.lit(stage).alias("stage"), "*"
        )
        return spark.createDataFrame(totals.toArrow())

    totals_before = snapshot_totals("before")
    warehouse.rules().replace(rules)
    run_concurrently(spark, partial(_load_batches, warehouse, data_dir), SITES)
    return totals_before.union(snapshot_totals("after"))


def dashboard_period_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    periods: Periods = DASHBOARD_PERIODS,
) -> DataFrame:
    """Query the weekly chart by period via SQL from a separate session, before and after a load."""
    warehouse = open_warehouse(spark, out_dir)
    warehouse.create_raw_tables(read_history(spark, data_dir))
    publish_views(warehouse, REPORT_DATE)
    dashboard_session = create_dashboard_session(spark)
    folder = new_intermediate_path(spark, "answers")

    def snapshot_periods(stage: str) -> DataFrame:
        period_results = (
            read_period(dashboard_session, "all_chart_byperiod", *bounds).select(
                F.lit(stage).alias("stage"), F.lit(period).alias("period"), "*"
            )
            for period, bounds in periods.items()
        )
        return save(union_sources(*period_results), f"{folder}/{stage}")

    snapshot_periods("before")
    run_concurrently(spark, partial(_load_batches, warehouse, data_dir), SITES)
    return read_folders(
        spark, snapshot_periods("after").schema, [f"{folder}/before", f"{folder}/after"]
    )


def seasonal_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return each year's top-ten songs in the calendar month of `as_of`, with recurrence counts."""
    warehouse = open_warehouse(spark, out_dir)
    get_or_create_tables(warehouse, data_dir)
    warehouse.register()
    publish_views(warehouse, as_of)
    return materialize(read_seasonal_hits(spark, as_of.month), "season")


def load_by_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Insert the staged records via SQL, reload their periods, and count rows after each step.

    Runs one INSERT per site and verdict. Inserts that a table rejects are reported.
    """
    warehouse = open_warehouse(spark, out_dir)
    warehouse.create_raw_tables(read_history(spark, data_dir))
    publish_views(warehouse, as_of)
    batches = read_table(spark, data_dir, "load_batches").dropDuplicates(["batch_id"])
    checked_batches = materialize(loads.check_batches(batches), "batches")
    records = checked_batches.select(
        "site", "verdict", "chart_id", "basedt", F.inline("records")
    )
    records = records.withColumn("music_rank", parse_rank(F.col("rank_text")))
    records.createOrReplaceTempView("staged_records")

    def build_insert_sql(site: Site, verdict: str) -> str:
        columns = ", ".join(raw_schema(site).names)
        return f"""INSERT INTO {RAW_NAMESPACE}.{site.table} ({columns}) SELECT {columns}
            FROM staged_records WHERE site = '{site.name}' AND verdict = '{verdict}'"""

    def snapshot_coverage(stage: str) -> DataFrame:
        counts = compute_dashboard_coverage(spark).select(
            F.lit(stage).alias("stage"), "*"
        )
        return materialize(counts, "periods")

    verdicts = dict(
        checked_batches.groupBy("site")
        .agg(F.sort_array(F.collect_set("verdict")))
        .collect()
    )
    inserts = {
        f"{s.name} {v}": build_insert_sql(s, v)
        for s in SITES
        for v in verdicts.get(s.name, ())
    }
    write_report(
        warehouse.root, "inserts", statements.run_statements(warehouse, inserts)
    )
    spark.catalog.dropTempView("staged_records")
    coverage_after_insert = snapshot_coverage("inserted")
    run_concurrently(
        spark, partial(_load_batches, warehouse, data_dir), (BILLBOARD, GENIE)
    )
    return coverage_after_insert.union(snapshot_coverage("reloaded"))


def reload_by_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Force-reload Billboard and Genie periods from their latest staged batch via SQL.

    Each table runs a DELETE and an INSERT in a single transaction. Previously loaded batches
    are included, so this overwrites any later edits to their periods.
    """
    warehouse = open_warehouse(spark, out_dir)
    batches = read_table(spark, data_dir, "load_batches")

    def reload_site(site: Site) -> ChartTable:
        table = get_or_create_table(warehouse, data_dir, site)
        with scratch_folder(spark, "batches") as folder:
            latest_loads = loading.get_latest_period_loads(
                loads.build_batch_loads(batches, site, folder), site.on_empty
            )
            statements.reload_periods(warehouse, site, *latest_loads)
        return table

    return union_site_tables(run_concurrently(spark, reload_site, (BILLBOARD, GENIE)))


def repair_repeated_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the Bugs table after reruns and count the duplicates removed per row."""
    table = get_or_create_table(open_warehouse(spark, out_dir), data_dir, BUGS)
    repairs.repair_repeated_loads(table)
    return repairs.read_with_removed_duplicate_counts(table)


def realign_week_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-key Billboard and Bugs snapshots dated on other weekdays to that week's Monday."""
    warehouse = open_warehouse(spark, out_dir)

    def realign_site(site: Site) -> ChartTable:
        table = get_or_create_table(warehouse, data_dir, site)
        repairs.realign_week_keys(table)
        return table

    return union_site_tables(
        run_concurrently(spark, realign_site, (BILLBOARD, BUGS)),
        repairs.rows_with_source_key,
    )


def _read_runs_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "crawl_runs"), read_table(
        spark, data_dir, "chart_pages"
    )


def _ingest(
    warehouse: Warehouse, data_dir: str, site: Site, run_date: date | None
) -> ChartTable:
    table = get_or_create_table(warehouse, data_dir, site)
    loading.ingest_runs(
        table, *_read_runs_and_pages(warehouse.spark, data_dir), run_date
    )
    return table


def _ingest_all(
    warehouse: Warehouse, data_dir: str, run_date: date | None, track_link: str | None
) -> list[ChartTable]:
    sites = (with_track_link(site, track_link) for site in SITES)
    return run_concurrently(
        warehouse.spark, lambda s: _ingest(warehouse, data_dir, s, run_date), sites
    )


def _load_batches(warehouse: Warehouse, data_dir: str, site: Site) -> ChartTable:
    table = warehouse.table(site)
    read_source = partial(read_table, warehouse.spark, data_dir)
    loading.load_batches(
        table, read_source("load_batches"), history=read_source(site.table)
    )
    return table
