"""Tests for the seven analytics views on a 15-row dataset, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from chartspark.analytics import views
from tests.support import (
    assert_rows_equal,
    to_dicts,
    make_entries_df,
    make_entry,
    make_df,
    rule,
)

TODAY = date(2025, 6, 11)
DUO_CREDIT = "리아 (RÍA) & Max"
ROWS = [
    make_entry("bugs", "20241104", 1, "Old", "Zed"),
    make_entry("billboard", "20250602", 1, "Hit.", "RIA & Max"),
    make_entry("bugs", "20250602", 1, "Hit.", "리아(RÍA)"),
    make_entry("bugs", "20250602", 2, "Undefeated", "Ann"),
    make_entry("genie", "20250602", 3, "Undefeated", "Ann"),
    make_entry("genie", "20250602", 103, "Tail", "Bo"),
    make_entry("spotify", "20250602", 2, "Hit.", "RÍA, Max"),
    make_entry("spotify", "20250602", 3, "Undefeated", "Ann"),
    make_entry("spotify", "20250602", 150, "Deep", "Cy"),
    make_entry("spotify", "20250602", 1, "Hit.", "RÍA, Max", "US"),
    make_entry("spotify", "20250602", 7, "Duet", "Dee, CY", "US"),
    make_entry("spotify", "20250602", 4, "NoId", "Ann", "GB", music_id=None),
    make_entry("bugs", "20250609", 1, "Hit.", "리아(RÍA)"),
    make_entry("spotify", "20241104", 1, "Solo", "Eve", "GLOBAL"),
    make_entry("spotify", "20230605", 120, "Solo", "Eve"),
]
RULES = [
    rule(1, "bugs", "artist", "리아(RÍA)", DUO_CREDIT, only_title="Hit."),
    rule(2, "bugs", "artist", "리아(RÍA)", "리아 (RÍA)"),
    rule(3, "spotify", "artist", "RÍA, Max", DUO_CREDIT),
    rule(4, "billboard", "artist", "RIA & Max", DUO_CREDIT, only_title="Hit."),
    rule(5, "bugs", "title", "feat", "Feat", kind="substring"),
    rule(6, "spotify", "title", "feat", "Feat", kind="substring"),
]


@pytest.fixture(scope="module")
def entries(spark):
    return make_entries_df(spark, ROWS)


def test_leaderboard_canonicalizes_names_and_keeps_negative_points(spark, entries):
    integrated_df = views.integrated_chart(entries, make_df(spark, "name_rules", RULES))
    assert integrated_df.count() == 9
    assert_rows_equal(
        views.integrated_chart_summary(integrated_df),
        [
            ("Hit.", DUO_CREDIT, 399, 1),
            ("UndeFeated", "Ann", 197, 2),
            ("Old", "Zed", 100, 3),
            ("Undefeated", "Ann", 98, 4),
            ("Tail", "Bo", -2, 5),
        ],
    )


def test_weekly_chart_uses_raw_names_and_skips_rank_after_tie(entries):
    june = date(2025, 6, 2)
    assert_rows_equal(
        views.all_chart_byperiod(entries),
        [
            (date(2024, 11, 4), "Old", "Zed", 100, 1),
            (june, "Hit.", "RIA & Max", 100, 1),
            (june, "Hit.", "리아(RÍA)", 100, 1),
            (june, "Hit.", "RÍA, Max", 99, 3),
            (june, "Undefeated", "Ann", Decimal("98.33"), 4),
            (date(2025, 6, 9), "Hit.", "리아(RÍA)", 100, 1),
        ],
    )


def test_rank_summary_uses_calendar_week_numbers(spark):
    days = ["20241202", "20241209", "20241223", "20250603", "20250609", "20250616"]
    entries = make_entries_df(
        spark, [make_entry("genie", day, 3, "Song", "Ann") for day in days]
    )
    assert_rows_equal(
        views.rank_summary(entries, TODAY).drop("music_name", "artist_name"),
        [
            ("GENIE", "20241209", "2024년 12월 1주차", 3, 98, "3등"),
            ("GENIE", "20241223", "2024년 12월 3주차", 3, 98, "3등"),
            ("GENIE", "20250609", "2025년 06월 2주차", 3, 98, "3등"),
        ],
    )


def test_monthly_winners_include_foreign_markets(entries):
    assert_rows_equal(
        views.top_one_monthly_chart(entries, TODAY),
        [
            ("2024-11", "Old", "Zed", 1, "2024-11~2025-04", "2025-05~2025-10"),
            ("2024-11", "Solo", "Eve", 1, "2024-11~2025-04", "2025-05~2025-10"),
            ("2025-06", "Hit.", "리아(RÍA)", 2, "2025-05~2025-10", "2025-05~2025-10"),
        ],
    )


def test_monthly_winners_are_sorted_and_ties_resolve_to_later_half_year(spark):
    days = ["20250602", None, "20241202", "20250106"]
    entries = make_entries_df(
        spark, [make_entry("bugs", day, 1, "Song", "Ann") for day in days]
    )
    rows = to_dicts(views.top_one_monthly_chart(entries, date(2025, 6, 1)))
    assert [row["month"] for row in rows] == ["2024-12", "2025-01", "2025-06", None]
    assert {row["recent_month6"] for row in rows} == {"2025-06~2025-11"}


def test_top_songs_by_site(entries):
    assert_rows_equal(
        views.top_five_monthly_chart_by_site(entries),
        [
            ("BUGS", "2024-11", "Old", "Zed", 1),
            ("BUGS", "2025-06", "Hit.", "리아(RÍA)", 2),
            ("BILLBOARD", "2025-06", "Hit.", "RIA & Max", 1),
        ],
    )


def test_top_songs_by_site_include_ties_at_cutoff(spark):
    entries = make_entries_df(
        spark, [make_entry("bugs", "20250602", 1, title, "Ann") for title in "AABBC"]
    )
    top_songs = views.top_five_monthly_chart_by_site(entries, k=1)
    assert_rows_equal(top_songs.select("music_name"), [("A",), ("B",)])


def test_foreign_entries_match_once_and_ignore_case(entries):
    assert_rows_equal(
        views.kpop_in_foreign_chart(entries, TODAY),
        [
            ("20250602", "US", "id", "Hit.", 1, "RÍA, Max"),
            ("20250602", "US", "id", "Duet", 7, "Dee, CY"),
        ],
    )


def test_domestic_artist_filter_includes_date_boundaries_and_rank_200(spark):
    domestic = {
        "Early": ("20230610", 1),
        "First": ("20230611", 1),
        "Last": ("20250611", 200),
        "Late": ("20250612", 1),
        "Low": ("20250602", 201),
    }
    rows = [
        make_entry("spotify", day, rank, "Song", artist)
        for artist, (day, rank) in domestic.items()
    ]
    rows += [
        make_entry("spotify", "20200106", 300, "Song", artist, "US")
        for artist in domestic
    ]
    matched_df = views.kpop_in_foreign_chart(make_entries_df(spark, rows), TODAY)
    assert_rows_equal(
        matched_df.select("original_artist_name"), [("First",), ("Last",)]
    )
