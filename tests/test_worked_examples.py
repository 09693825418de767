"""Tests for history, audit and comparison queries using small inputs and hand-computed results."""

from datetime import date

import pytest

from chartspark.plans import artists, charts, names, quality
from tests.support import (
    assert_rows_equal,
    batch,
    group_by_table,
    make_entry,
    record,
    rule,
    write_tables,
)

MAY_5, MAY_12, MAY_26, JUNE_2 = (
    date(2025, *day) for day in ((5, 5), (5, 12), (5, 26), (6, 2))
)


def make_snapshot(day, titles, site="bugs", **kwargs):
    """Build a snapshot with one entry per single-letter title, ranked in order from 1."""
    return [
        make_entry(site, f"{day:%Y%m%d}", rank, title, "Ann", **kwargs)
        for rank, title in enumerate(titles, 1)
    ]


# The 19 May snapshot is missing, A appears twice on 5 May, and Tuesday 20 May is ignored.
HISTORY = [
    *make_snapshot(MAY_5, "ABA"),
    *make_snapshot(MAY_12, "AC"),
    *make_snapshot(date(2025, 5, 20), "Z"),
    *make_snapshot(MAY_26, "CAB"),
    *make_snapshot(JUNE_2, "D"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, entries, columns, **tables):
        data_dir = write_tables(tmp_path, **group_by_table(entries), **tables)
        return query(spark, data_dir).select(*columns.split())

    return run_query


def test_missing_week_does_not_cause_re_entry(run):
    columns = "week music_name last_rank movement peak_rank weeks_on_chart"
    assert_rows_equal(
        run(charts.rank_movement, HISTORY, columns),
        [
            (MAY_5, "A", None, "new", 1, 1),
            (MAY_5, "B", None, "new", 2, 1),
            (MAY_12, "A", 1, "same", 1, 2),
            (MAY_12, "C", None, "new", 2, 1),
            (MAY_26, "C", 2, "up", 1, 2),
            (MAY_26, "A", 1, "down", 1, 3),
            (MAY_26, "B", None, "re_entry", 2, 2),
            (JUNE_2, "D", None, "new", 1, 1),
        ],
    )


def test_missing_week_does_not_split_or_extend_chart_run(run):
    columns = (
        "music_name first_week last_week weeks peak_rank weeks_at_one still_charting"
    )
    assert_rows_equal(
        run(charts.song_chart_runs, HISTORY, columns),
        [
            ("A", MAY_5, MAY_26, 3, 1, 2, False),
            ("B", MAY_5, MAY_5, 1, 2, 0, False),
            ("B", MAY_26, MAY_26, 1, 3, 0, False),
            ("C", MAY_12, MAY_26, 2, 1, 1, False),
            ("D", JUNE_2, JUNE_2, 1, 1, 1, True),
        ],
    )


def test_turnover_compares_with_previous_loaded_week(run):
    assert_rows_equal(
        run(
            charts.chart_turnover,
            HISTORY,
            "week previous_week entered exited stayed mean_move",
        ),
        [
            (MAY_12, MAY_5, 1, 1, 1, 0.0),
            (MAY_26, MAY_12, 1, 0, 2, 1.0),
            (JUNE_2, MAY_26, 1, 3, 0, None),
        ],
    )


def test_tied_ranks_are_neither_concordant_nor_discordant(run):
    tied_entries = [
        make_entry("genie", "20250505", rank, title, "Ann")
        for rank, title in zip((1, 2, 2, 4), "BaCE")
    ]
    entries = [
        *make_snapshot(MAY_5, "ABCD"),
        *tied_entries,
        *make_snapshot(MAY_5, "F", "spotify"),
    ]
    columns = "feed_a feed_b shared_songs overlap concordant discordant order_agreement"
    rules = [rule(1, "genie", "title", "a", "A")]
    assert_rows_equal(
        run(charts.feed_agreement, entries, columns, name_rules=rules),
        [
            ("bugs", "genie", 3, 0.6, 1, 1, 0.0),
            ("bugs", "spotify:KR", 0, 0.0, 0, 0, None),
            ("genie", "spotify:KR", 0, 0.0, 0, 0, None),
        ],
    )


def test_snapshot_is_stale_at_exactly_80_percent_overlap_and_ties_use_latest_source(
    run,
):
    titles_by_week = {MAY_5: "ABCDE", MAY_12: "ABCDF", MAY_26: "ABCDG", JUNE_2: "ABCXY"}
    entries = [
        row
        for day, titles in titles_by_week.items()
        for row in make_snapshot(day, titles)
    ] * 2
    assert_rows_equal(
        run(
            quality.stale_snapshots,
            entries,
            "week copied_week placings shared_placings",
        ),
        [(MAY_12, MAY_5, 5, 4), (MAY_26, MAY_12, 5, 4)],
    )


def test_snapshot_audit_counts_each_data_quality_issue(run):
    ranked_titles = [(1, "A"), (1, "A"), (4, ""), (4, None), (None, " "), (None, "B")]
    entries = [
        make_entry("bugs", "20240229", rank, title, "Ann")
        for rank, title in ranked_titles
    ]
    entries += [
        make_entry("bugs", "20250229", 0, "A", "Ann"),
        *make_snapshot(MAY_5, "AB"),
    ]
    columns = (
        "date_status row_count repeated_rows null_ranks missing_ranks contested_ranks"
    )
    assert_rows_equal(
        run(quality.snapshot_audit, entries, f"{columns} blank_names"),
        [
            ("other_day", 6, 1, 2, 2, 1, 2),
            ("invalid", 1, 0, 0, 0, 0, 0),
            ("monday", 2, 0, 0, 0, 0, 0),
        ],
    )


def test_reload_change_log_compares_only_markets_in_the_batch(run):
    entries = [
        *make_snapshot(JUNE_2, "ABC", "spotify"),
        *make_snapshot(JUNE_2, "U", "spotify", market="US"),
    ]
    reloaded = [
        record(rank, title, market="KR") for rank, title in zip((1, 2, "03", 4), "ADBA")
    ]
    batches = [
        *[batch(1, "spotify", reloaded)] * 2,
        batch(2, "bugs", [record(7, None)]),
    ]
    batches.append(batch(3, "bugs", [record("NEW", "X")]))
    columns = "batch_id music_name old_rank new_rank change"
    assert_rows_equal(
        run(quality.reload_change_log, entries, columns, load_batches=batches),
        [
            (1, "B", 2, 3, "moved"),
            (1, "C", 3, None, "dropped"),
            (1, "D", None, 2, "added"),
            (2, None, None, 7, "added"),
        ],
    )


def test_rollup_distinguishes_subtotals_from_null_markets(run):
    entries = [*make_snapshot(MAY_5, "Aa"), *make_snapshot(MAY_12, "A", "spotify")]
    entries += [
        make_entry("bugs", "20250505", 101, "Deep", "Ann"),
        make_entry("bugs", None, 1, "B", "Ann"),
    ]
    columns = "rolled_up site country_code month entries points songs credits"
    expected_groups = [
        (0, "bugs", None, 2, 199, 2),
        (0, "spotify", "KR", 1, 100, 1),
        (2, "bugs", None, 2, 199, 2),
        (2, "spotify", None, 1, 100, 1),
        (4, None, None, 2, 199, 2),
        (4, None, "KR", 1, 100, 1),
        (6, None, None, 3, 299, 2),
    ]
    assert_rows_equal(
        run(charts.dashboard_rollup, entries, columns),
        [
            (grouping_id + month_grouping_bit, site, market, month, *counts, 1)
            for grouping_id, site, market, *counts in expected_groups
            for month_grouping_bit, month in enumerate(("2025-05", None))
        ],
    )


def test_two_year_lookback_from_leap_day_starts_on_february_28(run):
    domestic_rankings = [
        ("20220228", 200, "ann"),
        ("20220227", 1, "Bo"),
        ("20240301", 1, "Cy"),
        ("20240101", 1, "Di"),
        ("20240229", 7, "Di"),
        ("20240229", 5, "di"),
        ("20240229", 201, "Ed"),
    ]
    entries = [
        make_entry("spotify", key, rank, "Home", credit)
        for key, rank, credit in domestic_rankings
    ]
    entries.append(
        make_entry("spotify", "20240229", 1, "Abroad", "Ann, Bo,Cy, Di, DI, Ed", "US")
    )
    assert_rows_equal(
        run(
            artists.kpop_abroad_point_in_time,
            entries,
            "artist last_home_date last_home_rank",
        ),
        [("ANN", date(2022, 2, 28), 200), ("DI", date(2024, 2, 29), 5)],
    )


def test_name_history_adds_version_for_reverted_name_but_not_for_gap(run):
    titles_by_week = {MAY_5: "BA", MAY_12: "BAB", MAY_26: "B", JUNE_2: "A"}
    entries = [
        row
        for day, titles in titles_by_week.items()
        for row in make_snapshot(day, titles)
    ]
    entries += make_snapshot(MAY_5, "X", "genie", music_id="None")
    assert_rows_equal(
        run(names.song_name_history, entries, "version music_name valid_from valid_to"),
        [(1, "A", MAY_5, MAY_12), (2, "B", MAY_12, JUNE_2), (3, "A", JUNE_2, None)],
    )
