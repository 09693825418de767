"""Tests that the initial load of historical data shuffles only out-of-order rows."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartspark import workspace
from chartspark.sites import SPOTIFY
from chartspark.sources.tables import read_table
from chartspark.warehouse import table as table_module
from chartspark.warehouse.raw import Warehouse
from tests.shuffles import counting_shuffles
from tests.support import assert_rows_equal, make_entry, write_tables


def week(basedt, chart_ids):
    return [
        make_entry(
            "spotify",
            basedt,
            rank,
            f"Song {chart} {rank}",
            f"Act {rank}",
            chart_id=chart,
        )
        for chart in chart_ids
        for rank in range(1, 201)
    ]


def load_history_with_shuffle_metrics(spark, base_dir, monkeypatch, *files):
    """Load history that is too large for one task and return the table and shuffle metrics."""
    for rows in files:
        data_dir = write_tables(base_dir / "in", spotify_weekly_chart=rows)
    total_bytes = sum(
        file.stat().st_size for file in Path(data_dir).glob("spotify*/*.parquet")
    )
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_TASK", total_bytes - 1)
    history = read_table(spark, data_dir, SPOTIFY.table)
    with counting_shuffles(spark) as shuffle_metrics:
        table = Warehouse(spark, str(base_dir / "out")).start_from(SPOTIFY, history)
    assert_rows_equal(table.rows(), [row for rows in files for row in rows])
    return table, shuffle_metrics


def max_files_per_period(table):
    period_files = (
        table.read().select("basedt", "chart_id", F.input_file_name()).distinct()
    )
    return max(Counter(row[:2] for row in period_files.collect()).values())


def test_only_late_and_undated_charts_are_shuffled(spark, tmp_path, monkeypatch):
    first_week = week("20250526", range(100))
    second_week = week("20250602", range(100))
    undated = [
        make_entry("spotify", basedt, None, None, None)
        for basedt in (None, "", "n/a", None)
    ]
    files = first_week[:-50], second_week + first_week[-50:] + undated
    table, shuffle_metrics = load_history_with_shuffle_metrics(
        spark, tmp_path, monkeypatch, *files
    )
    assert shuffle_metrics.bytes < 2 * len(first_week + second_week)
    assert max_files_per_period(table) <= 2
    assert table.partitions() == ["20250526", "20250602", "undated"]


@pytest.mark.parametrize("files", [1, 4])
def test_history_sorted_by_rank_is_clustered_on_load(
    spark, tmp_path, monkeypatch, files
):
    monkeypatch.setattr(table_module, "ROWS_PER_FILE", 12_000)
    history = sorted(week("20250602", range(220)), key=lambda row: row["music_rank"])
    table, _ = load_history_with_shuffle_metrics(
        spark, tmp_path, monkeypatch, *(history[n::files] for n in range(files))
    )
    assert max_files_per_period(table) <= 2
