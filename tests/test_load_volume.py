"""Test that a load shuffles only the periods it modifies, not others in the same files."""

import pytest

from chartspark.plans import loading, streams
from chartspark.warehouse import table as table_module
from chartspark.warehouse.raw import ChartTable
from tests import awkward
from tests.support import list_data_files, make_entry, real_date, write_tables

OTHER_CHART_ID = 987_654
JOBS = (
    loading.stored_analytics_views,
    loading.incremental_summary_refresh,
    loading.dashboard_period_filter,
    streams.stream_upsert_by_key,
    loading.upsert_by_key,
    loading.weekly_refresh,
    loading.spotify_weekly_ingest,
    loading.weekly_ingest,
)


@pytest.mark.parametrize("job", JOBS)
def test_unchanged_chart_is_shuffled_only_on_initial_load(
    spark, tmp_path, monkeypatch, job
):
    tables = awkward.tables()
    history = tables["spotify_weekly_chart"]
    valid_dates = filter(real_date, {row["basedt"] for row in history})
    unchanged_rows = [
        make_entry("spotify", day, 1, "Stays", "Ann", chart_id=OTHER_CHART_ID)
        for day in valid_dates
    ]
    backlog = {
        name: [row for row in tables[name] if row["site"] == "spotify"]
        for name in ("load_batches", "crawl_runs", "chart_pages")
    }
    data_dir = write_tables(
        tmp_path / "in", spotify_weekly_chart=history + unchanged_rows, **backlog
    )
    shuffled_counts = []
    written_tables = []
    original_write = ChartTable._write

    def spy_write(table, df, *args):
        if table.site.name == "spotify":
            shuffled_counts.append(df.filter(df.chart_id == OTHER_CHART_ID).count())
            written_tables.append(table)
        original_write(table, df, *args)

    monkeypatch.setattr(ChartTable, "_write", spy_write)
    monkeypatch.setattr(table_module, "SMALL_FILE_BYTES", 0)
    job(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert list_data_files(written_tables[-1].path, "_replaced/*/week_key=*/*.parquet")
    assert sum(shuffled_counts) == len(unchanged_rows)
    assert written_tables[-1].rows().filter(
        f"chart_id = {OTHER_CHART_ID}"
    ).count() == len(unchanged_rows)
