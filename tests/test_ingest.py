"""Test the weekly jobs, from saved pages to tables and views, against a sequential reference."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from chartspark.plans import loading, quality_sql, views_sql
from chartspark.sites import BUGS, FEED_KEY, GENIE, SITES
from chartspark.warehouse.loading import load_outcomes
from chartspark.warehouse.raw import Warehouse
from tests import plain_extraction as plain
from tests.markup_samples import page, render_page, run
from tests.support import (
    assert_rows_equal,
    to_multiset,
    group_by_table,
    to_dicts,
    run_duckdb,
    make_entry,
    read_stored_entries,
    write_tables,
)


def test_weekly_refresh_matches_sequential_reference(spark, data_dir, tmp_path):
    expected = {site.table: plain.ingest(data_dir, site.name) for site in SITES}
    expected_dir = write_tables(
        tmp_path / "expected",
        **expected,
        name_rules=plain.read_stored_rows(data_dir, "name_rules"),
    )
    leaderboard_df = loading.weekly_refresh(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        leaderboard_df, run_duckdb(expected_dir, views_sql.INTEGRATED_CHART_SUMMARY)
    )
    for site in SITES:
        assert_rows_equal(spark.table(site.table), expected[site.table])


def test_weekly_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    outcomes = to_multiset(
        loading.weekly_ingest(spark, awkward_dir, str(tmp_path)), "verdict", "outcome"
    )
    failure_reasons = (
        "empty",
        "too_long",
        "missing_page",
        "broken_page",
        "repeated_key",
    )
    assert {(reason, "failed") for reason in failure_reasons} <= set(outcomes)
    assert {("ok", "loaded"), ("ok", "superseded"), ("empty", "skipped")} <= set(
        outcomes
    )
    for site in SITES:
        rerun_df = getattr(loading, f"{site.name}_weekly_ingest")(
            spark, awkward_dir, str(tmp_path)
        )
        assert_rows_equal(rerun_df, plain.ingest(awkward_dir, site.name))


def test_daily_and_monthly_charts_use_separate_tables(spark, data_dir, tmp_path):
    expected = [
        {**row, "grain": grain}
        for grain in "DM"
        for row in plain.ingest(data_dir, "genie", grain)
    ]
    assert expected
    assert_rows_equal(
        loading.genie_daily_monthly_ingest(spark, data_dir, str(tmp_path)), expected
    )
    assert not Warehouse(spark, str(tmp_path)).table(GENIE).exists()


def test_rejects_cumulative_chart(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", crawl_runs=[run(1, "genie", grain="S")])
    with pytest.raises(ValueError, match="cumulative"):
        loading.genie_daily_monthly_ingest(spark, data_dir, grains=["S"])
    loading.genie_daily_monthly_ingest(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reports/rejected_runs/*").select("run_id"),
        [(1,)],
    )


def test_ingest_filters_by_run_date_and_loads_late_arriving_pages(spark, tmp_path):
    first_date = date(2025, 6, 2)
    second_date = date(2025, 6, 10)
    pages = [
        page(n, "bugs", render_page("bugs", [(n, "Song", "Ann")]), run_id=n)
        for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        crawl_runs=[
            run(1, "bugs", first_date),
            run(2, "bugs", first_date),
            run(3, "bugs", second_date),
        ],
        chart_pages=[pages[0], pages[2]],
    )

    def ingest(run_date=None):
        chart_df = loading.bugs_weekly_ingest(spark, data_dir, str(tmp_path), run_date)
        return chart_df.select("basedt", "music_rank")

    assert_rows_equal(ingest(first_date), [("20250602", 1)])
    write_tables(data_dir, chart_pages=[pages[1]])
    assert_rows_equal(ingest(), [("20250602", 1), ("20250602", 2), ("20250610", 3)])
    outcomes_df = load_outcomes(Warehouse(spark, str(tmp_path)).table(BUGS))
    assert_rows_equal(
        outcomes_df.select("load_id", "outcome"), [(n, "loaded") for n in (1, 2, 3)]
    )


def test_fill_missing_weeks_matches_brute_force_reference(spark, data_dir, tmp_path):
    candidates_by_week = defaultdict(lambda: defaultdict(list))
    weekly_loads = (
        load for site in SITES for load in plain.valid_runs(data_dir, site.name)
    )
    for source, _, rows in (*weekly_loads, *plain.valid_backfills(data_dir)):
        for row in rows:
            market = row["country_code"] if row["site"] == "spotify" else None
            by_run = candidates_by_week[
                row["site"], row["chart_id"], market, row["basedt"]
            ]
            by_run[source["started_at"], source["run_id"]].append(
                {**row, "country_code": market}
            )

    expected_weeks = []
    expected_rows = [
        {"country_code": None, **row} for row in read_stored_entries(data_dir)
    ]
    for gap in to_dicts(run_duckdb(data_dir, quality_sql.MISSING_WEEKS)):
        feed = [gap[name] for name in FEED_KEY]
        for week in (
            gap["first_missing"] + timedelta(weeks=n) for n in range(gap["weeks"])
        ):
            candidates = candidates_by_week[*feed, f"{week:%Y%m%d}"].items()
            (_, run_id), rows = max(candidates, default=((None, None), []))
            expected_weeks.append((*feed, week, run_id, len(rows)))
            expected_rows += rows
    filled_df = loading.fill_missing_weeks(spark, data_dir, str(tmp_path))
    assert_rows_equal(filled_df.drop("run_date", "urls"), expected_weeks)
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).entries().select(*expected_rows[0]),
        expected_rows,
    )


def test_fill_missing_weeks_uses_latest_valid_run_or_requests_crawl(spark, tmp_path):
    def make_page(run_id, site, *titles, page_no=1, market=None):
        markup = render_page(
            site, [(rank, title, "Ann") for rank, title in enumerate(titles, 1)]
        )
        return {
            **page(0, site, markup, run_id=run_id),
            "page_no": page_no,
            "country_code": market,
        }

    def make_template(template_id, site, market, url):
        fields = {
            "template_id": template_id,
            "site": site,
            "country_code": market,
            "page_no": template_id,
        }
        return {**fields, "url_template": url}

    week1, week2, week3 = (date(2025, 5, day) for day in (12, 19, 26))
    feeds = [("bugs", None), ("genie", None), ("spotify", "KR"), ("spotify", "US")]
    history = [
        *(
            make_entry("billboard", basedt, 1, "Old", "Ann")
            for basedt in ("20250505", "20250526")
        ),
        *(
            make_entry(site, basedt, 1, "Old", "Ann", market)
            for site, market in feeds
            for basedt in ("20250505", "20250519")
        ),
        make_entry("spotify", "20250512", 1, "Old", "Ann", "GB"),
    ]
    backfill = {"run_kind": "backfill", "range_end": date(2025, 5, 24)}
    data_dir = write_tables(
        tmp_path / "in",
        **group_by_table(history),
        crawl_runs=[
            *(run(run_id, "bugs", week1) for run_id in (1, 2, 3)),
            run(4, "bugs", week3),
            run(5, "genie", week1),
            run(6, "spotify", week2),
            {**run(7, "billboard", date(2025, 5, 11)), **backfill},
        ],
        chart_pages=[
            make_page(1, "bugs", "Outdated"),
            make_page(2, "bugs", "New", "New"),
            make_page(3, "bugs", "x" * 101),
            make_page(4, "bugs", "Not in a gap"),
            make_page(5, "genie", "Half a chart"),
            make_page(6, "spotify", "New", market="KR"),
            make_page(6, "spotify", "Already stored", market="GB"),
            make_page(7, "billboard", "New"),
            make_page(7, "billboard", "Spoiled", "x" * 201, page_no=2),
        ],
        page_templates=[
            make_template(2, "genie", None, "g/{grain}/{date}/2"),
            make_template(1, "genie", None, "g/{grain}/{date}/1"),
            make_template(3, "spotify", "US", "s/{chart}/{date}"),
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            loading.fill_missing_weeks(spark, data_dir, str(tmp_path)).drop("chart_id"),
            [
                ("billboard", None, week1, 7, 1, None, None),
                ("billboard", None, week2, None, 0, week2, None),
                ("bugs", None, week1, 2, 2, None, None),
                ("genie", None, week1, None, 0, week1, "g/W/20250512/1 g/W/20250512/2"),
                ("spotify", "KR", week1, 6, 1, None, None),
                ("spotify", "US", week1, None, 0, week2, "s/1/2025-05-15"),
            ],
        )
    titles = to_multiset(Warehouse(spark, str(tmp_path)).entries(), "music_name")
    assert titles == {("Old",): len(history), ("New",): 4}
    after_ingest_df = loading.bugs_weekly_ingest(spark, data_dir, str(tmp_path))
    assert after_ingest_df.filter("music_name = 'New'").count() == 2
