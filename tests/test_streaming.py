"""Tests that a stream's final result is independent of arrival order, batching and restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartspark.plans import streams, streams_sql
from chartspark.sites import BUGS, SITES
from chartspark.sources.tables import stream_table
from chartspark.streaming import logs
from chartspark.streaming.ingest import BatchLoader, PageExtractor
from chartspark.warehouse.raw import Warehouse
from tests import awkward
from tests import plain_extraction as plain
from tests.markup_samples import UNPARSABLE_HTML, page, render_page, run
from tests.support import (
    assert_rows_equal,
    batch,
    group_by_table,
    run_duckdb,
    make_entry,
    make_df,
    record,
    submit_jobs,
    read_stored_rows,
    write_tables,
)

# These jobs start from the stored history; the others use the chart tables as streaming sources.
LOADING_JOBS = ["stream_append_once", "stream_replace_period", "stream_upsert_by_key"]
JOBS = [
    *LOADING_JOBS,
    "stream_page_extraction",
    "stream_leaderboard",
    "stream_weekly_chart",
    "stream_foreign_hits",
    "stream_run_completeness",
    "stream_song_milestones",
]


def delete_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash before the micro-batch commits."""
    (commits_dir,) = Path(out_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run each job on three batches of randomly ordered rows, replaying the second batch."""

    def run_in_three_batches(job, base_dir):
        sample = random.Random(1).sample
        shuffled = {
            name: sample(rows, len(rows)) for name, rows in awkward.tables().items()
        }
        history = [site.table for site in SITES] if job in LOADING_JOBS else []
        static = {
            name: shuffled.pop(name)
            for name in ("name_rules", "page_templates", *history)
        }
        data_dir = write_tables(base_dir / "in", **static)
        out_dir = str(base_dir / "out")
        for batch_id in range(3):
            write_tables(
                data_dir, **{name: rows[batch_id::3] for name, rows in shuffled.items()}
            )
            result = getattr(streams, job)(spark, data_dir, out_dir)
            if batch_id == 1:
                delete_last_commit(out_dir)
        return result.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(logs, "FOLD_WIDTH", 2)
        return submit_jobs(
            {
                job: partial(run_in_three_batches, job, tmp_path_factory.mktemp(job))
                for job in JOBS
            }
        )


@pytest.mark.parametrize("job", JOBS)
def test_streaming_result_matches_batch_result(results, awkward_dir, job):
    if job == "stream_page_extraction":
        expected = plain.extract_all_rows(read_stored_rows(awkward_dir, "chart_pages"))
    else:
        expected = run_duckdb(awkward_dir, getattr(streams_sql, job.upper()))
    assert_rows_equal(results[job].result(), expected)


def test_compaction_bounds_write_amplification_and_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "FOLD_WIDTH", 3)
    schema = "key int, value int"
    expected = {}
    rows_written = {}
    for batch_id in range(26):
        if batch_id % 10 == 0:
            table = logs.UpsertLog(spark, str(tmp_path), schema, ["key"])
        keys = [None, batch_id % 7] if batch_id else range(1000)
        expected |= (updates := dict.fromkeys(keys, batch_id if batch_id % 5 else None))
        for _ in range(2):
            table.update(make_df(spark, schema, updates.items()), batch_id)
        files = list(tmp_path.glob("[0-9]*/*.parquet"))
        rows_written |= {file: pq.read_metadata(file).num_rows for file in files}
        assert len({file.parent for file in files}) <= 7
    assert_rows_equal(table.read(), expected.items())
    # Each row is written once, then rewritten once at each of the two compaction levels.
    assert sum(rows_written.values()) <= 3 * (1000 + 2 * 25)


def test_completed_run_is_evicted_from_log_and_stays_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "FOLD_WIDTH", 2)
    runs = [run(run_id, "bugs") for run_id in (1, 2)]

    def make_page_batch(run_id, hours):
        fetched_at = runs[0]["started_at"] + timedelta(hours=hours)
        return {
            "chart_pages": [
                {**page(1, "bugs", "<p>", run_id=run_id), "fetched_at": fetched_at}
            ]
        }

    template = {"template_id": 1, "site": "bugs", "page_no": 1}
    batches = [
        {"crawl_runs": runs, "page_templates": [template]},
        make_page_batch(1, 1),
    ]
    for tables in (*batches, make_page_batch(1, 9), make_page_batch(2, 9)):
        data_dir = write_tables(tmp_path / "in", **tables)
        statuses = streams.stream_run_completeness(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        statuses.select("status", "out_of_time"), [("complete", 0), ("missing", 1)]
    )
    compacted_df = spark.read.parquet(f"{tmp_path}/streams/run_completeness/events/0-2")
    assert_rows_equal(compacted_df.select("run_id"), [(2,)])


def test_pending_entry_is_emitted_once_on_first_artist_match(spark, tmp_path):
    batches = [
        (make_entry("spotify", "20250602", 1, "Duet", "Ann, Bo", "US"), 0),
        (make_entry("spotify", "20250602", 1, "Solo", "ANN"), 1),
        (make_entry("spotify", "20250602", 2, "Solo", "bo"), 1),
    ]
    for row, expected_count in batches:
        data_dir = write_tables(tmp_path / "in", **group_by_table([row]))
        assert (
            streams.stream_foreign_hits(spark, data_dir, str(tmp_path)).count()
            == expected_count
        )


def test_running_stream_quarantines_invalid_batches_and_continues(spark, tmp_path):
    invalid = batch(1, "bugs", [record("NEW", "A")])
    valid = batch(2, "bugs", [record(1, "B")])
    data_dir = write_tables(tmp_path / "in", load_batches=[invalid])
    table = Warehouse(spark, str(tmp_path)).table(BUGS)
    job = BatchLoader(spark, str(tmp_path / "stream"), [table])
    query = job.start(
        stream_table(spark, data_dir, "load_batches", 1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(data_dir, load_batches=[valid, invalid])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.rows().select("music_name"), [("B",)])
    assert job.rejected_batches().toArrow().to_pylist() == [
        {**invalid, "verdict": "bad_rank"}
    ]


def test_pages_without_rows_are_recorded_with_failure_reason(spark, tmp_path):
    pages = [
        page(1, "bugs", render_page("bugs", [(1, "A", "Ann")])),
        page(2, "bugs", None),
        page(3, "radio", "<p>"),
        page(4, "billboard", UNPARSABLE_HTML),
    ]
    job = PageExtractor(spark, str(tmp_path / "stream"))
    stream_df = stream_table(
        spark, write_tables(tmp_path / "in", chart_pages=pages), "chart_pages"
    )
    job.start(stream_df).awaitTermination()
    failed_pages = job.barren_pages().select("page_id", "status")
    assert_rows_equal(
        failed_pages, [(2, "fetch_failed"), (3, "unknown_site"), (4, "broken")]
    )
    assert job.rows().count() == 1
