"""Test that duplicate keys in a crawl run are detected without a row-level shuffle."""

from chartspark.sites import SPOTIFY
from chartspark.sources.loads import build_run_loads
from tests.markup_samples import page, render_page, run
from tests.shuffles import counting_shuffles
from tests.support import assert_rows_equal, make_df

TOP, REST = range(1, 101), range(101, 201)
# Synthetic runs: run ID -> (market and ranks for each page, expected verdict).
RUNS = {
    1: ([("KR", TOP), ("US", TOP)], "ok"),
    2: ([("KR", TOP), ("KR", REST), ("KR", [])], "ok"),
    3: ([("KR", TOP), ("US", [*TOP, 7])], "repeated_key"),
    4: ([("KR", TOP), ("KR", [100, *REST])], "repeated_key"),
    5: ([("KR", [*TOP, "NEW", "NEW"])], "ok"),
}


def test_detects_duplicate_ranks_within_and_across_pages(spark, tmp_path):
    page_specs = [
        (run_id, *spec) for run_id, (run_pages, _) in RUNS.items() for spec in run_pages
    ]
    pages = [
        page(
            n,
            "spotify",
            render_page("spotify", [(rank, "A", "B") for rank in ranks]),
            run_id,
            market,
        )
        for n, (run_id, market, ranks) in enumerate(page_specs)
    ]
    runs_df = make_df(spark, "crawl_runs", [run(run_id, "spotify") for run_id in RUNS])
    with counting_shuffles(spark) as shuffle_metrics:
        loads = build_run_loads(
            runs_df, make_df(spark, "chart_pages", pages), SPOTIFY, str(tmp_path)
        )

    expected = [(run_id, verdict) for run_id, (_, verdict) in RUNS.items()]
    assert_rows_equal(loads.headers.select("load_id", "verdict"), expected)
    assert shuffle_metrics.rows < sum(len(ranks) for *_, ranks in page_specs) / 4
