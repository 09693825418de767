"""Test dashboard SQL queries: partition pruning on date filters, and visibility of new loads."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartspark.analytics import views
from chartspark.plans import views as view_jobs
from chartspark.plans import views_sql
from chartspark.sites import DEFAULT_CHART_ID, GENIE, SITES
from chartspark.warehouse.loading import load_batches
from chartspark.warehouse.publishing import (
    PERIOD_VIEWS,
    create_dashboard_session,
    publish_views,
    read_period,
    read_seasonal_hits,
)
from chartspark.warehouse.raw import Warehouse
from chartspark.warehouse.repairs import repair_week_partitions
from tests.support import (
    assert_rows_equal,
    batch,
    group_by_table,
    list_data_files,
    to_dicts,
    run_duckdb,
    make_entry,
    get_executed_plan,
    make_df,
    record,
    rule,
    submit_jobs,
    write_tables,
)

PERIODS = [
    (None, None),
    (date(2025, 5, 21), date(2025, 6, 2)),
    (date(2025, 6, 3), date(2025, 6, 3)),
    (date(2025, 6, 12), None),
    (None, date(2023, 6, 10)),
    (date(2025, 6, 3), date(2025, 6, 2)),
]


def test_period_query_returns_view_rows_within_date_range(spark, awkward_dir):
    view_jobs.publish_views(spark, awkward_dir)
    dashboard = create_dashboard_session(spark)

    def make_query_job(period):
        return lambda: read_period(dashboard, "all_chart_byperiod", *period).toArrow()

    dated_rows = [
        row
        for row in to_dicts(run_duckdb(awkward_dir, views_sql.ALL_CHART_BYPERIOD))
        if row["basedt"]
    ]
    for (start, end), future in submit_jobs(
        {period: make_query_job(period) for period in PERIODS}
    ).items():
        expected = [
            row
            for row in dated_rows
            if (start or date.min) <= row["basedt"] <= (end or date.max)
        ]
        assert bool(expected) == ((start, end) != PERIODS[-1])
        assert_rows_equal(future.result(), expected)

    entries_df = dashboard.table("analytics.integrated_chart").filter(
        F.col("basedt") >= "2025-05-21"
    )
    query_template = "SELECT * FROM {}_between(start_date => '2025-05-21')"
    assert_rows_equal(
        dashboard.sql(query_template.format("integrated_chart")), entries_df
    )
    assert_rows_equal(
        dashboard.sql(query_template.format("integrated_chart_summary")),
        views.integrated_chart_summary(entries_df),
    )


def test_period_query_prunes_week_partitions_in_all_four_tables(spark, tmp_path):
    keys = ("20250526", "20250602", "20250604", "20250609", "n/a")
    history = [
        make_entry(site.name, key, 1, key, "Ann") for site in SITES for key in keys
    ]
    data_dir = write_tables(tmp_path / "in", **group_by_table(history))
    view_jobs.publish_views(spark, data_dir, str(tmp_path))
    for file in tmp_path.glob("raw_data/*/week_key=*/*.parquet"):
        if file.parent.name != "week_key=20250602":
            file.write_text("Spoiled by the test, so that opening it fails.")

    for view in PERIOD_VIEWS:
        result_df = read_period(
            create_dashboard_session(spark), view, date(2025, 6, 3), date(2025, 6, 8)
        )
        scans = re.findall(
            r"FileScan parquet \S+\.(\w+_weekly_chart)(.*)",
            get_executed_plan(result_df),
        )
        assert {table for table, _ in scans} == {site.table for site in SITES}
        for _, scan in scans:
            assert re.search(
                r"PartitionFilters: \[\S+week_key\S+ >= 20250602.* <= 20250608", scan
            )
            assert "GreaterThanOrEqual(basedt,20250603)" in scan
        assert {row["music_name"] for row in to_dicts(result_df)} == {"20250604"}


@pytest.fixture
def only_june_opens(spark, tmp_path):
    """Return a dashboard session with May and July partitions corrupted so reading them fails."""
    keys = (
        "20250519",
        "20250602",
        "20250604",
        "20250609",
        "20250707",
        "19400101",
        "n/a",
        None,
    )
    history = group_by_table(
        [make_entry(site.name, key, 1, key, "Ann") for site in SITES for key in keys]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_raw_tables(
        {s: make_df(spark, s.table, history[s.table]) for s in SITES}
    )
    publish_views(warehouse)
    for file in tmp_path.glob("raw_data/*/week_key=20250[57]*/*.parquet"):
        file.write_text("Spoiled by the test, so that opening it fails.")
    return create_dashboard_session(spark)


def test_any_date_filter_on_view_prunes_week_partitions(only_june_opens):
    only_june_opens.sql(
        "INSERT INTO raw_data.genie_weekly_chart (basedt, music_name, music_rank)"
        " VALUES ('20250604', 'inserted', 1), ('20250707', 'inserted later', 1)"
    )
    june_titles = {"20250602", "20250604", "inserted", "20250609"}
    titles_by_condition = {
        "basedt BETWEEN '2025-06-03' AND '2025-06-08'": {"20250604", "inserted"},
        "basedt >= TIMESTAMP '2025-06-01 00:00:00' AND basedt < DATE '2025-07-01'": june_titles,
        "basedt IN (DATE '2025-06-02', DATE '2025-06-09')": {"20250602", "20250609"},
        "year(basedt) = 2025 AND month(basedt) = 6": june_titles,
        "basedt < '2000-01-01'": {"19400101"},
    }
    expected = {
        f"{view} WHERE {condition}": titles
        for view in ("all_chart_byperiod", "integrated_chart")
        for condition, titles in titles_by_condition.items()
    }
    expected["top_five_monthly_chart_by_site WHERE month = '2025-06'"] = june_titles

    def make_query_job(source):
        return lambda: to_dicts(only_june_opens.sql(f"SELECT * FROM {source}"))

    for source, future in submit_jobs(
        {source: make_query_job(source) for source in expected}
    ).items():
        assert not future.exception(), source
        assert {row["music_name"] for row in future.result()} == expected[
            source
        ], source


def test_filtering_view_preserves_ranks(spark, awkward_dir):
    view_jobs.publish_views(spark, awkward_dir)
    for condition in ("basedt >= DATE '2025-05-21'", "basedt IS NULL", "true"):
        expected = run_duckdb(
            awkward_dir, f"FROM ({views_sql.ALL_CHART_BYPERIOD}) WHERE {condition}"
        )
        assert expected.num_rows
        assert_rows_equal(
            spark.table("analytics.all_chart_byperiod").filter(condition), expected
        )
    assert_rows_equal(
        spark.table("raw_data.calendar_entries"), spark.table("raw_data.chart_entries")
    )


def test_seasonal_hits_scans_only_requested_month(only_june_opens):
    hits = [
        (2025, key, "Ann", 1, 1, 100, 1) for key in ("20250602", "20250604", "20250609")
    ]
    assert_rows_equal(read_seasonal_hits(only_june_opens, 6), hits)


def test_rows_in_wrong_week_partition_have_null_date_until_repaired(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **group_by_table([make_entry("genie", "20250526", 1, "A", "Bo")]),
    )
    view_jobs.publish_views(spark, data_dir, str(tmp_path))
    table = Warehouse(spark, str(tmp_path)).table(GENIE)
    original_files = list_data_files(table.path)
    spark.sql(
        """INSERT INTO raw_data.genie_weekly_chart (basedt, music_name, week_key) VALUES
        ('20250602', 'B', '20250526'), ('20250526', 'C', '20250526'), ('20250602', 'D', 'June')"""
    )

    def assert_dates(**dates):
        actual_df = spark.sql(
            "SELECT music_name, basedt FROM analytics.integrated_chart"
        )
        assert_rows_equal(actual_df, dates.items())

    may, june = date(2025, 5, 26), date(2025, 6, 2)
    assert_dates(A=may, B=None, C=may, D=june)
    assert len(repair_week_partitions(table)) == 2
    assert_dates(A=may, B=june, C=may, D=june)
    assert repair_week_partitions(table) == [] and original_files <= list_data_files(
        table.path
    )
    reload_batch = batch(1, "genie", [record(1, "E")], chart_id=DEFAULT_CHART_ID)
    load_batches(table, make_df(spark, "load_batches", [reload_batch]))
    assert_dates(A=may, C=may, E=june)


def test_sql_in_second_session_sees_new_loads_and_rules_immediately(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **group_by_table([make_entry("genie", "20250602", 1, "A", "Bo")]),
    )
    view_jobs.publish_views(spark, data_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    dashboard = spark.newSession()
    dashboard.sql("USE analytics")

    def assert_titles(*titles):
        for source in (
            "integrated_chart",
            "integrated_chart_between('2025-06-01', NULL)",
        ):
            assert_rows_equal(
                dashboard.sql(f"SELECT music_name FROM {source}"), zip(titles)
            )

    assert_titles("A")
    staged_batches = [
        batch(1, "genie", [record(1, "B")]),
        batch(2, "genie", [record(1, "C")], "20250609"),
    ]
    load_batches(warehouse.table(GENIE), make_df(spark, "load_batches", staged_batches))
    assert_titles("B", "C")
    warehouse.rules().replace(
        make_df(spark, "name_rules", [rule(1, "genie", "title", "B", "D")])
    )
    assert_titles("D", "C")
