"""Tests for raw table creation, loading, repair and aggregation."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartspark.analytics import views
from chartspark.operators.entries import conform_entries
from chartspark.plans import loading as jobs
from chartspark.plans import views as view_jobs
from chartspark.plans import views_sql
from chartspark.sites import BILLBOARD, BUGS, GENIE, SITES, SPOTIFY
from chartspark.warehouse import leaderboard, raw, repairs
from chartspark.warehouse.leaderboard import Leaderboard
from chartspark.warehouse.loading import load_batches, load_outcomes
from chartspark.warehouse.publishing import VIEW_COLUMNS, read_views
from chartspark.warehouse.raw import Warehouse
from tests.support import (
    assert_rows_equal,
    batch,
    group_by_table,
    list_data_files,
    run_duckdb,
    make_entry,
    make_df,
    monday_of,
    record,
    rule,
    read_stored_rows,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def start(warehouse, site, *history):
    return warehouse.start_from(site, make_df(warehouse.spark, site.table, history))


def load(table, *batches):
    return load_batches(table, make_df(table.spark, "load_batches", batches))


def test_create_tables_enforces_constraints_and_distinguishes_null_from_empty(
    spark, tmp_path, warehouse
):
    valid_rows = [
        make_entry("bugs", key, 1, "🌙" * 100, "Ann")
        for key in ("20250602", None, "", "n/a", "")
    ]
    invalid_rows = [
        make_entry("bugs", "20250602", 1, "x" * 101, "Ann"),
        make_entry("spotify", "20250602", None, "A", "B"),
    ]
    data_dir = write_tables(
        tmp_path / "in", **group_by_table(valid_rows + invalid_rows)
    )
    for _ in range(2):
        jobs.create_raw_tables(spark, data_dir, warehouse.root)

    assert all(spark.catalog.databaseExists(name) for name in raw.NAMESPACES)
    for site in SITES:
        expected_dtypes = [
            *make_df(spark, site.table, []).dtypes,
            ("week_key", "string"),
        ]
        assert spark.table(f"raw_data.{site.table}").dtypes == expected_dtypes
    assert_rows_equal(
        spark.table("raw_data.bugs_weekly_chart").drop("week_key"), valid_rows
    )
    assert_rows_equal(
        warehouse.rejected_rows().select("site", "reason"),
        [("bugs", "music_name is longer than 100"), ("spotify", "music_rank is null")],
    )
    load(warehouse.table(BUGS), batch(1, "bugs", [record(1, "New")]))
    assert spark.table("raw_data.bugs_weekly_chart").count() == len(valid_rows) + 1


def test_table_is_partitioned_by_week_regardless_of_size(warehouse):
    start(
        warehouse,
        BUGS,
        *(make_entry("bugs", key, 1, "A", "Ann") for key in ("20250528", None)),
    )
    load(warehouse.table(BUGS), batch(1, "bugs", [record(1, "New")]))
    assert warehouse.table(BUGS).partitions() == ["20250526", "20250602", "undated"]


def test_load_replaces_rows_inserted_via_sql(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path / "in")
    table_name = "raw_data.genie_weekly_chart"
    jobs.create_raw_tables(spark, data_dir, warehouse.root)
    for week in ("20250526", "20250602"):
        spark.sql(
            f"INSERT INTO {table_name} VALUES ('{week}', 'id', 'By hand', 1, 'Ann', 1, '{week}')"
        )
    load(warehouse.table(GENIE), batch(1, "genie", [record(1, "Loaded")]))
    assert_rows_equal(
        spark.table(table_name).select("basedt", "music_name"),
        [("20250526", "By hand"), ("20250602", "Loaded")],
    )
    assert jobs.create_raw_tables(spark, data_dir, warehouse.root).isEmpty()


@pytest.mark.parametrize("site", [GENIE, SPOTIFY])
def test_correcting_one_chart_rewrites_only_the_affected_file(
    warehouse, monkeypatch, site
):
    monkeypatch.setattr("chartspark.warehouse.table.ROWS_PER_FILE", 20)
    history = [
        make_entry(site.name, week, rank, "Old", "Ann", chart_id=chart_id)
        for rank in range(1, 11)
        for chart_id in range(12)
        for week in ("20250526", "20250602")
    ]
    table = start(warehouse, site, *history)
    files_before = list_data_files(table.path)
    corrected = [record(rank, "New", market="KR") for rank in range(1, 11)]
    load(table, batch(1, site.name, corrected, chart_id=7))

    (replaced_file,) = Path(table.path).glob("_replaced/*/week_key=*/*.parquet")
    assert (len(files_before), len(files_before ^ list_data_files(table.path))) == (
        12,
        2,
    )
    assert set(pq.read_table(replaced_file)["chart_id"].to_pylist()) == {6, 7}
    for row in history:
        if (row["basedt"], row["chart_id"]) == ("20250602", 7):
            row["music_name"] = "New"
    assert_rows_equal(table.rows(), history)

    files_before = list_data_files(table.path)
    load(table, batch(2, site.name, corrected, chart_id=99))
    assert files_before < list_data_files(table.path)


def test_load_returns_totals_without_an_extra_count_job(spark, warehouse, caplog):
    staged = [batch(n, "genie", [record(1, "A")] * n) for n in (1, 2)]
    staged += [
        batch(3, "genie", [], chart_id=2),
        batch(4, "genie", [record("NEW", "A")]),
    ]
    genie = start(warehouse, GENIE)
    bugs = start(warehouse, BUGS)
    zero_totals = dict.fromkeys(
        ("loaded", "cleared", "superseded", "skipped", "failed", "rows"), 0
    )
    assert load(genie, *staged) == dict.fromkeys(zero_totals, 1) | {
        "skipped": 0,
        "rows": 2,
    }
    assert load(genie, *staged) == zero_totals | {"failed": 1}
    assert load(genie) == zero_totals

    sc = spark.sparkContext
    with caplog.at_level("INFO", "chartspark"):
        sc.setLocalProperty("spark.jobGroup.id", warehouse.root)
        load(bugs, batch(1, "bugs", [record(1, "A")]))
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert "bugs_weekly_chart: 1 loaded" in caplog.text
    # Two jobs deduplicate batches, three cluster and write the rows, and one writes the log.
    assert len(sc.statusTracker().getJobIdsForGroup(warehouse.root)) <= 6


def test_compacts_only_partitions_with_many_small_files(warehouse):
    table = start(warehouse, BUGS, make_entry("bugs", "20250526", 1, "A", "Ann"))
    for chart_id in range(3):
        load(table, batch(chart_id, "bugs", [record(1, "B")] * 2, chart_id=chart_id))
    rows_before = table.rows().toArrow()
    assert [repairs.compact_small_files(table, spare_files=1) for _ in range(2)] == [
        ["20250602"],
        [],
    ]
    assert len(list_data_files(table.path)) == 2
    assert_rows_equal(table.rows(), rows_before)


def test_repairs_handle_year_boundary_and_rewrite_only_affected_partitions(warehouse):
    keys = ("20250101", "20241223", "20250106", "20250106")
    table = start(
        warehouse,
        BILLBOARD,
        *(make_entry("billboard", key, 1, "A", "Ann") for key in keys),
    )
    for repair, partition in (
        (repairs.realign_week_keys, "week_key=20241230"),
        (repairs.repair_repeated_loads, "week_key=20250106"),
    ):
        files_before = list_data_files(table.path)
        repair(table)
        assert {folder for folder, _ in files_before ^ list_data_files(table.path)} == {
            partition
        }
    assert_rows_equal(
        table.rows().select("basedt"), [("20241223",), ("20241230",), ("20250106",)]
    )


@pytest.mark.parametrize(
    ("on_empty", "outcome", "charts_left"),
    [
        ("fail", "failed", [1, 2]),
        ("skip", "skipped", [1, 2]),
        ("clear", "cleared", [2]),
    ],
)
def test_empty_batch_follows_on_empty_policy(warehouse, on_empty, outcome, charts_left):
    history = (
        make_entry("genie", "20250602", 1, "Old", "Ann", chart_id=chart_id)
        for chart_id in (1, 2)
    )
    table = start(warehouse, replace(GENIE, on_empty=on_empty), *history)
    load(table, batch(1, "genie", []))
    assert_rows_equal(
        table.rows().select("chart_id"), [(chart_id,) for chart_id in charts_left]
    )
    assert_rows_equal(
        load_outcomes(table).select("verdict", "outcome"), [("empty", outcome)]
    )


def test_append_site_supports_replace_write_mode(warehouse):
    table = start(warehouse, replace(BUGS, write_mode="replace"))
    load(table, *(batch(batch_id, "bugs", [record(1, "A")]) for batch_id in (1, 2)))
    assert table.rows().count() == 1


def test_upsert_reports_inserts_and_updates_and_rejects_invalid_keys(warehouse):
    def make_kr_records(title, *ranks):
        return [record(rank, title, market="KR") for rank in ranks]

    table = start(
        warehouse,
        SPOTIFY,
        *(make_entry("spotify", "20250602", n, "Old", "A") for n in (1, 2)),
    )
    load(
        table,
        batch(1, "spotify", make_kr_records(None, 2, 3)),
        batch(2, "spotify", make_kr_records("Twice", 1, "01")),
        batch(3, "spotify", [record(1, "No market")]),
    )
    assert_rows_equal(
        table.rows().select("music_rank", "music_name"),
        [(1, "Old"), (2, None), (3, None)],
    )
    assert_rows_equal(
        load_outcomes(table).select("load_id", "verdict", "inserted", "updated"),
        [(1, "ok", 1, 1), (2, "repeated_key", 0, 0), (3, "null_key", 0, 0)],
    )


def test_repair_deduplicates_rows_and_is_idempotent(spark, data_dir, warehouse):
    row_counts = Counter(
        tuple(row.values()) for row in read_stored_rows(data_dir, BUGS.table)
    )
    assert max(row_counts.values()) > 1
    for _ in range(2):
        repaired_df = jobs.repair_repeated_loads(spark, data_dir, warehouse.root)
        assert_rows_equal(
            repaired_df, [(*row, count - 1) for row, count in row_counts.items()]
        )


def test_realign_week_keys_retains_or_quarantines_every_row(spark, data_dir, warehouse):
    retained_rows = []
    quarantined_by_site = {BILLBOARD: [], BUGS: []}
    for site in quarantined_by_site:
        rows = read_stored_rows(data_dir, site.table)
        earliest_keys = {}
        for row in sorted(rows, key=lambda row: row["basedt"] or ""):
            key = row["basedt"]
            monday = monday_of(row["basedt"])
            if (
                monday
                and earliest_keys.setdefault((row["chart_id"], monday), key) == key
            ):
                retained_rows.append(
                    {**row, "site": site.name, "basedt": monday, "source_basedt": key}
                )
            else:
                quarantined_by_site[site].append(
                    {**row, "reason": "superseded" if monday else "undated"}
                )
    for _ in range(2):
        assert_rows_equal(
            jobs.realign_week_keys(spark, data_dir, warehouse.root), retained_rows
        )
    for site, expected in quarantined_by_site.items():
        assert_rows_equal(
            repairs.read_quarantined_rows(warehouse.table(site)), expected
        )


def test_published_views_reflect_new_loads_and_rules_across_sessions(
    spark, tmp_path, warehouse
):
    history = group_by_table([make_entry("genie", "20250602", 1, "A", "Ann")])
    data_dir = write_tables(tmp_path / "in", **history)
    for _ in range(2):
        view_jobs.publish_views(spark, data_dir, warehouse.root)
    dashboard_session = spark.newSession()
    columns_by_view = {
        name: " ".join(view.columns)
        for name, view in read_views(dashboard_session).items()
    }
    assert columns_by_view == VIEW_COLUMNS

    def assert_totals(*expected):
        view_name = "integrated_chart_summary"
        for view in (spark.table(view_name), read_views(dashboard_session)[view_name]):
            assert_rows_equal(view.select("music_name", "total_score"), expected)

    assert_totals(("A", 100))
    staged = [
        batch(1, "bugs", [record(1, "A")], "20240101"),
        batch(2, "genie", [record(2, "B")]),
    ]
    jobs.append_snapshot(
        spark, write_tables(data_dir, load_batches=staged), warehouse.root
    )
    assert_totals(("A", 200))
    jobs.replace_period(spark, data_dir, warehouse.root)
    assert_totals(("A", 100), ("B", 99))
    make_df(
        spark, "name_rules", [rule(1, "genie", "title", "B", "A")]
    ).write.insertInto("raw_data.name_rules")
    assert_totals(("A", 199))


def test_published_views_match_duckdb_results(spark, data_dir):
    view_jobs.publish_views(spark, data_dir)
    for name, view in read_views(spark.newSession()).items():
        actual = view.toArrow()
        expected = run_duckdb(data_dir, getattr(views_sql, name.upper()))
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(actual, expected)


def test_missing_chart_id_column_defaults_to_a_single_chart(spark, tmp_path, warehouse):
    old_entry = make_entry("genie", "20250602", 1, "Old", "Ann")
    new_batch = batch(1, "genie", [record(1, "New")])
    data_dir = write_tables(
        tmp_path / "in", **group_by_table([old_entry]), load_batches=[new_batch]
    )
    for file in Path(data_dir).glob("*/*.parquet"):
        if "chart_id" in pq.read_schema(file).names:
            pq.write_table(pq.read_table(file).drop_columns("chart_id"), file)
    loaded_df = jobs.replace_period(spark, data_dir)
    assert_rows_equal(loaded_df.select("music_name", "chart_id"), [("New", 0)])

    history_df = make_df(spark, GENIE.table, [old_entry]).drop("chart_id")
    warehouse.create_raw_tables({GENIE: history_df})
    for entries_df in (warehouse.entries(), conform_entries({GENIE: history_df})):
        assert_rows_equal(entries_df.select("music_name", "chart_id"), [("Old", 0)])


def test_incremental_leaderboard_matches_full_recompute_after_each_change_type(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("chartspark.warehouse.table.MAX_REPORT_FOLDERS", 1)

    def refresh_and_verify(rules, *expected_weeks):
        board = Leaderboard(warehouse, make_df(spark, "name_rules", rules))
        assert board.refresh() == list(expected_weeks)
        integrated_df = views.integrated_chart(warehouse.entries(), board.rules)
        assert_rows_equal(
            board.standings(), views.integrated_chart_summary(integrated_df)
        )
        return board

    genie = start(
        warehouse,
        GENIE,
        *(
            make_entry("genie", "20250602", 1, title, "Ann")
            for title in ("Gone", "Zero", "Unranked")
        ),
        make_entry("genie", "20250526", None, "Unranked", "Ann"),
    )
    bugs = start(
        warehouse, BUGS, *[make_entry("bugs", "20250602", 1, "Twice", "Ann")] * 2
    )
    refresh_and_verify([], "20250526", "20250602")

    load(genie, batch(1, "genie", [record(101, "Zero"), record(2, "New")]))
    repairs.repair_repeated_loads(bugs)
    refresh_and_verify([], "20250602")
    board = refresh_and_verify([])
    assert_rows_equal(
        board.movements().select("music_name", "old_score", "new_score", "change"),
        [
            ("Gone", 100, None, "removed"),
            ("Zero", 100, 0, "changed"),
            ("Unranked", 100, None, "changed"),
            ("Twice", 200, 100, "changed"),
            ("New", None, 99, "added"),
        ],
    )

    start(
        warehouse,
        BILLBOARD,
        make_entry("billboard", "20250602", 1, "Moved in later", "Ann"),
    )
    refresh_and_verify([], "20250602")
    rename_rules = [rule(1, "genie", "title", "New", "Twice")]
    refresh_and_verify(rename_rules, "20250526", "20250602")
    load(genie, batch(2, "genie", [], "20250526"))
    refresh_and_verify(rename_rules, "20250526")


def test_leaderboard_recomputes_only_changed_charts(spark, warehouse, monkeypatch):
    unchanged_entries = [
        make_entry("genie", "20250602", 1, "Stays", "Ann", chart_id=n)
        for n in range(2, 12)
    ]
    genie = start(
        warehouse,
        GENIE,
        make_entry("genie", "20250602", 1, None, "Ann"),
        *unchanged_entries,
    )
    board = Leaderboard(warehouse, make_df(spark, "name_rules", []))
    board.refresh()
    load(genie, batch(1, "genie", [record(1, "Ann", None)]))
    input_row_counts = []
    original_sums = leaderboard._sums

    def sums_spy(group_cols, *dfs):
        input_row_counts.extend(df.count() for df in dfs)
        return original_sums(group_cols, *dfs)

    monkeypatch.setattr(leaderboard, "_sums", sums_spy)
    assert board.refresh() == ["20250602"]
    assert sum(input_row_counts) == 2
    assert_rows_equal(
        board.standings(), [("Stays", "Ann", 1000, 1), ("Ann", None, 100, 2)]
    )
