"""Test the shared workspace directory, the CLI and every query on empty input tables."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from chartspark import cli, workspace
from chartspark.plans.catalog import discover_queries
from tests.support import submit_jobs, write_tables

# Queries that return rows even on empty input: a fixed list of views or weeks, or one aggregate.
EMPTY_INPUT_ROW_COUNTS = {
    "publish_views": 7,
    "stored_analytics_views": 14,
    "first_month": 1,
    "week_spine": 27,
    "week_of_month": 27,
}


def test_intermediates_use_checkpoint_dir_and_cleanup_preserves_other_jobs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "numbers-of-another-job").mkdir()
    workspace.materialize(spark.range(3), "numbers")
    assert len(list(checkpoint_dir.glob("numbers-*"))) == 2
    workspace.release_intermediates(spark)
    assert [path.name for path in checkpoint_dir.glob("numbers-*")] == [
        "numbers-of-another-job"
    ]


def test_context_manager_removes_only_intermediates_created_in_scope(spark):
    existing_df = workspace.materialize(spark.range(3), "earlier")
    with workspace.own_intermediates(spark):
        workspace.materialize(spark.range(3), "within")
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("within-*"))
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session)


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), workspace.scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        workspace.save(spark.range(3), scratch_dir)
        raise KeyError
    assert Path(scratch_dir).parent.exists()
    assert not Path(scratch_dir).exists()


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def count_rows(query):
        return query(spark, data_dir).toArrow().num_rows

    return submit_jobs(
        {name: partial(count_rows, query) for name, query in discover_queries().items()}
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_returns_expected_row_count_on_empty_input(empty_results, name):
    assert empty_results[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_cli_runs_query_with_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--as-of", "2023-06-07", "--output", output_path, "--format", "csv"]
    cli.main(["run", "rank_summary", "--data-dir", awkward_dir, *options])
    assert {
        row.basedt for row in spark.read.csv(output_path, header=True).collect()
    } == {"20230605"}
    with pytest.raises(SystemExit):
        cli.main(["run", "snapshot_audit", "--data-dir", awkward_dir, *options])


def test_cli_runs_sql_against_views(spark, awkward_dir, capsys):
    cli.main(
        [
            "sql",
            "SELECT DISTINCT site_name FROM integrated_chart",
            "--data-dir",
            awkward_dir,
        ]
    )
    assert "genie" in capsys.readouterr().out
    min_date_sql = "SELECT min(basedt) FROM all_chart_byperiod_between('2025-06-04')"
    cli.main(["sql", min_date_sql, "--data-dir", awkward_dir])
    assert "2025-06-09" in capsys.readouterr().out


def test_cli_runs_dml_against_raw_table(spark, tmp_path, capsys):
    data_dir_args = ["--data-dir", write_tables(tmp_path / "in")]
    cli.main(["run", "append_snapshot", *data_dir_args, "--out-dir", f"{tmp_path}/out"])
    statements = [
        "INSERT INTO bugs_weekly_chart (basedt, music_rank) SELECT '20250602', id FROM range(1, 3)",
        "DELETE FROM bugs_weekly_chart WHERE music_rank = 1",
    ]
    cli.main(["sql", *statements, *data_dir_args, "--warehouse", f"{tmp_path}/out"])
    stored_df = spark.read.parquet(f"{tmp_path}/out/raw_data/bugs_weekly_chart")
    assert [row.music_rank for row in stored_df.collect()] == [2]
    assert "rows_inserted" in capsys.readouterr().out
