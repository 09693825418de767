"""Tests for modifying raw tables with plain Spark SQL and with validated transactions."""

from pathlib import Path

import pytest

from chartspark.analytics.views import rank_summary
from chartspark.plans.common import REPORT_DATE
from chartspark.sites import GENIE, SITES, SPOTIFY
from chartspark.warehouse.loading import load_batches
from chartspark.warehouse.publishing import (
    create_dashboard_session,
    publish_views,
    read_period,
)
from chartspark.warehouse.raw import Warehouse
from chartspark.warehouse.statements import (
    Refused,
    reload_periods,
    run_statements,
    run_transaction,
)
from tests.support import assert_rows_equal, batch, list_data_files, make_df, record

INSERT_INTO_GENIE = (
    "INSERT INTO raw_data.genie_weekly_chart (basedt, music_name, music_rank)"
)
INSERT_INTO_SPOTIFY = (
    "INSERT INTO raw_data.spotify_weekly_chart (basedt, country_code, music_rank)"
)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.register()
    return warehouse


def titles(table):
    return table.read_weeks().select("week_key", "music_name")


def test_plain_sql_rejects_entire_insert_when_a_value_exceeds_length_limit(
    spark, warehouse
):
    for site in SITES:
        name = f"raw_data.{site.table}"
        limits = {"basedt": 8, **site.length_limits}
        limits = {
            col: limits[col] for col in spark.table(name).columns if col in limits
        }
        for column, limit in limits.items():
            with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
                spark.sql(
                    f"INSERT INTO {name} ({column}) VALUES ('a'), ('{'a' * (limit + 1)}')"
                )
        max_length_values = ", ".join(
            f"repeat('🌙', {limit})" for limit in limits.values()
        )
        spark.sql(
            f"INSERT INTO {name} ({', '.join(limits)}) SELECT {max_length_values}"
        )
        assert spark.table(name).count() == 1
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            f"{INSERT_INTO_GENIE} SELECT '', repeat('a', int(id)), 1 FROM range(0, 102, 1, 4)"
        )
    assert spark.table("raw_data.genie_weekly_chart").count() == 1


def test_plain_insert_without_week_key_is_visible_immediately_and_replaced_on_load(
    spark, warehouse
):
    publish_views(warehouse, REPORT_DATE)
    table = warehouse.table(GENIE)
    rows = "('20250602', 'Replaced', 1), ('20250526', 'Kept', 1), ('', 'Empty', 1)"
    spark.newSession().sql(f"{INSERT_INTO_GENIE} VALUES {rows}, (NULL, 'Null', 1)")
    for view_df in (
        spark.table("analytics.rank_summary"),
        read_period(
            create_dashboard_session(spark), "all_chart_byperiod", None, REPORT_DATE
        ),
        rank_summary(warehouse.entries(), REPORT_DATE),
    ):
        assert_rows_equal(view_df.select("music_name"), [("Replaced",), ("Kept",)])

    reload_batch = batch(1, "genie", [record(1, "Loaded")], chart_id=0)
    load_batches(table, make_df(spark, "load_batches", [reload_batch]))
    assert not table.unfiled_files()
    assert_rows_equal(
        spark.table("raw_data.genie_weekly_chart").select(
            "week_key", "basedt", "music_name"
        ),
        [
            ("20250602", "20250602", "Loaded"),
            ("20250526", "20250526", "Kept"),
            ("undated", "", "Empty"),
            ("undated", None, "Null"),
        ],
    )


def test_next_load_quarantines_entire_plain_insert_with_null_key(spark, warehouse):
    table = warehouse.table(SPOTIFY)
    spark.sql(
        f"{INSERT_INTO_SPOTIFY} SELECT '20250602', 'US', nullif(id, 3) FROM range(0, 4, 1, 4)"
    )
    spark.sql(f"{INSERT_INTO_SPOTIFY} SELECT '20250602', 'KR', explode(array(1, 1, 2))")
    reload_batch = batch(1, "spotify", [record(1, "Merged", market="KR")], chart_id=0)
    load_batches(table, make_df(spark, "load_batches", [reload_batch]))
    assert_rows_equal(
        table.rows().select("music_rank", "music_name"), [(1, "Merged"), (2, None)]
    )
    assert_rows_equal(
        warehouse.rejected_rows().select("country_code", "reason"),
        [("US", "in an insert where music_rank is null")] * 4,
    )


def test_transaction_runs_statements_in_order_and_preserves_unaffected_files(warehouse):
    table = warehouse.table(GENIE)
    rows = "('20250602', 'Old', 1), ('20250603', 'Tuesday', 1), ('20250526', 'Kept', 1)"
    assert (
        run_transaction(
            warehouse, f"{INSERT_INTO_GENIE} VALUES {rows}, (NULL, 'Null', 1);"
        )
        == 4
    )
    files_before = list_data_files(table.path)
    run_transaction(
        warehouse,
        f"{INSERT_INTO_GENIE} VALUES ('20250602', 'Too early', 1)",
        "delete from `RAW_DATA`.`GENIE_WEEKLY_CHART`\nwhere BASEDT = '20250602'",
        "INSERT INTO genie_weekly_chart VALUES ('20250602', 'id', 'It''s {new}', 1, 'Ann', 5)",
    )
    assert {week for week, _ in files_before ^ list_data_files(table.path)} == {
        "week_key=20250602"
    }
    assert_rows_equal(
        titles(table),
        [
            ("20250602", "It's {new}"),
            ("20250602", "Tuesday"),
            ("20250526", "Kept"),
            ("undated", "Null"),
        ],
    )


def test_delete_by_period_prunes_other_partitions(warehouse):
    table = warehouse.table(GENIE)
    keys = ("20250526", "20250603", "20250608", "n/a")
    run_transaction(
        warehouse,
        *(f"{INSERT_INTO_GENIE} VALUES ('{key}', '{key}', 1)" for key in keys),
    )
    for file in Path(table.path).glob("week_key=20250526/*.parquet"):
        file.write_text("Spoiled by the test, so that opening it fails.")
    delete = "DELETE FROM genie_weekly_chart WHERE basedt = '{}' AND chart_id = 0"
    run_transaction(warehouse, delete.format("20250608"), delete.format("n/a"))
    assert_rows_equal(
        table.read_weeks(["20250602", "undated"]).select("basedt"), [("20250603",)]
    )


def test_delete_with_subquery_follows_sql_null_semantics(warehouse):
    table = warehouse.table(GENIE)
    delete = "DELETE FROM genie_weekly_chart WHERE music_rank"
    run_transaction(
        warehouse,
        f"{INSERT_INTO_GENIE} SELECT '20250602', 'A', nullif(id, 0) FROM range(3)",
    )
    one_and_null = "(SELECT nullif(id, 0) FROM range(2))"
    run_transaction(
        warehouse, f"{delete} NOT IN {one_and_null}", f"{delete} IN {one_and_null}"
    )
    assert_rows_equal(table.rows().select("music_rank"), [(None,), (2,)])


def test_reload_replaces_or_clears_periods_and_prunes_other_partitions(
    spark, warehouse
):
    def make_chart_df(title, *periods):
        values = [
            (basedt, None, title, 1, "Ann", chart_id) for chart_id, basedt in periods
        ]
        return make_df(spark, GENIE.table, values)

    table = warehouse.table(GENIE)
    pruned = (1, "20250526")
    replaced = [(1, "20250602"), (1, None)]
    cleared = (1, "n'a")
    unchanged = (2, "20250602")
    history = make_chart_df("Old", pruned, *replaced, cleared, unchanged)
    assert reload_periods(warehouse, GENIE, make_chart_df("None"), history) == 5
    for file in Path(table.path).glob("week_key=20250526/*.parquet"):
        file.write_text("Spoiled by the test, so that opening it fails.")

    periods = make_chart_df("Any", *replaced, cleared, cleared)
    assert (
        reload_periods(warehouse, GENIE, periods, make_chart_df("New", *replaced)) == 2
    )
    with pytest.raises(Refused):
        reload_periods(warehouse, GENIE, periods, make_chart_df("a" * 101, *replaced))
    assert_rows_equal(
        table.read_weeks(["20250602", "undated"]).select(
            "chart_id", "basedt", "music_name"
        ),
        [*((*period, "New") for period in replaced), (*unchanged, "Old")],
    )


def test_delete_resolves_files_for_empty_and_cached_tables(warehouse):
    table = warehouse.table(GENIE)
    delete = "DELETE FROM genie_weekly_chart WHERE music_rank = 1"
    run_transaction(
        warehouse,
        delete,
        f"{INSERT_INTO_GENIE} SELECT '20250602', 'A', id FROM range(2)",
    )
    cached_df = table.read_weeks().cache()
    assert cached_df.count() == 2
    run_transaction(warehouse, delete)
    cached_df.unpersist()
    assert_rows_equal(table.rows().select("music_rank"), [(0,)])


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ("('20250602', NULL, 2)", "country_code is null"),
        ("('2025-06-02', 'KR', 2)", "basedt is longer than 8"),
        ("('20250602 ', 'KR', 2)", "basedt is longer than 8"),
    ],
)
def test_rejected_insert_rolls_back_transaction(warehouse, row, reason):
    run_transaction(warehouse, f"{INSERT_INTO_SPOTIFY} VALUES ('20250602', 'KR', 7)")
    with pytest.raises(Refused, match=f"1 of 2 rows .* {reason}"):
        run_transaction(
            warehouse,
            "DELETE FROM spotify_weekly_chart WHERE true",
            f"{INSERT_INTO_SPOTIFY} VALUES ('20250602', 'KR', 1), {row}",
        )
    assert_rows_equal(warehouse.table(SPOTIFY).rows().select("music_rank"), [(7,)])


def test_unsupported_or_multi_table_transaction_changes_nothing(warehouse):
    insert = f"{INSERT_INTO_GENIE} VALUES ('20250602', 'A', 1)"
    unsupported = (
        "DROP TABLE x",
        "DELETE FROM genie_weekly_chart",
        f"{INSERT_INTO_SPOTIFY} SELECT 1, 1, 1",
    )
    for statement in unsupported:
        with pytest.raises(ValueError, match="raw table|one table"):
            run_transaction(warehouse, insert, statement)
    assert warehouse.entries().isEmpty()


def test_rejected_and_failed_statements_are_reported_without_blocking_others(warehouse):
    outcomes = run_statements(
        warehouse,
        {
            "long": f"{INSERT_INTO_GENIE} VALUES ('20250602', repeat('a', 101), 1)",
            "misspelled": f"{INSERT_INTO_GENIE} SELECT * FROM nowhere",
            "fine": f"{INSERT_INTO_GENIE} VALUES ('20250602', 'A', 1), ('20250602', 'A', 1)",
        },
    )
    assert_rows_equal(
        outcomes.selectExpr("name", "rows_inserted", "left(refusal, 11)"),
        [
            ("long", 0, "1 of 1 rows"),
            ("misspelled", 0, "[TABLE_OR_V"),
            ("fine", 2, None),
        ],
    )
    assert_rows_equal(titles(warehouse.table(GENIE)), [("20250602", "A")] * 2)
