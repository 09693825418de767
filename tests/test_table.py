"""Tests for PartitionedTable: which files a write modifies and recovery from interrupted writes."""

import threading
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.operators import joins
from chartspark.warehouse import table as table_module
from chartspark.warehouse.table import PartitionedTable
from chartspark.workspace import HadoopFileSystem
from tests.support import (
    assert_rows_equal,
    to_multiset,
    list_data_files,
    make_df,
    settings,
)

TABLE_SCHEMA = "week string, rank int, title string"
HISTORY = [
    ("a", 1, "Kept"),
    ("a", 2, "Old"),
    ("b", 1, "Cleared"),
    ("c", 1, "Untouched"),
]


class Stopped(Exception):
    pass


def open_table(spark, path):
    return PartitionedTable(
        spark, str(path), StructType.fromDDL(TABLE_SCHEMA), F.col("week"), "rank"
    )


def create_seeded_table(spark, path):
    """Create a table from HISTORY and reopen it, as if an earlier run had written it."""
    open_table(spark, path).create(make_df(spark, TABLE_SCHEMA, HISTORY))
    return open_table(spark, path)


def replace_some(table):
    keys = make_df(table.spark, "week string, rank int", [("a", 2), ("b", 1), ("d", 1)])
    df = make_df(table.spark, TABLE_SCHEMA, [("a", 2, "New"), ("d", 1, "Added")])
    table.replace(keys, df, {"log": df})


def append_some(table):
    df = make_df(
        table.spark, TABLE_SCHEMA, [("a", 2, "Old"), ("b", 2, "New"), ("d", 1, "Added")]
    )
    table.append(df.select("title", "rank", "week"), {"log": df})


EXPECTED_AFTER_REPLACE = [
    ("a", 1, "Kept"),
    ("a", 2, "New"),
    ("c", 1, "Untouched"),
    ("d", 1, "Added"),
]
EXPECTED_AFTER_APPEND = [*HISTORY, ("a", 2, "Old"), ("b", 2, "New"), ("d", 1, "Added")]


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_replace_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    table = create_seeded_table(spark, tmp_path)
    files_before = list_data_files(tmp_path)
    untouched = list_data_files(tmp_path, "week_key=c/*.parquet")
    replace_some(table)

    assert_rows_equal(table.read(), EXPECTED_AFTER_REPLACE)
    assert list_data_files(tmp_path) & files_before == untouched
    assert (
        list_data_files(tmp_path, "_replaced/*/*/*.parquet") == files_before - untouched
    )


def test_replace_copies_retained_rows_of_large_file_to_separate_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "SMALL_FILE_BYTES", 0)
    table = create_seeded_table(spark, tmp_path / "a folder")
    replace_some(table)
    assert_rows_equal(table.read(), EXPECTED_AFTER_REPLACE)
    assert len(list_data_files(table.path, "week_key=a/*.parquet")) == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path)
    files_before = list_data_files(tmp_path)
    append_some(table)
    assert_rows_equal(table.read(), EXPECTED_AFTER_APPEND)
    assert files_before < list_data_files(tmp_path)


def test_report_compaction_preserves_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_REPORT_FOLDERS", 2)
    table = open_table(spark, tmp_path)
    for _ in range(5):
        append_some(table)
        files = table.report("log", table.schema).inputFiles()
        assert len({Path(file).parent for file in files}) <= 2
    assert_rows_equal(table.report("log", table.schema), table.read())


def test_replace_retains_files_appended_by_another_writer(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.create(make_df(spark, TABLE_SCHEMA, HISTORY))
    append_some(open_table(spark, tmp_path))
    files_before = list_data_files(tmp_path)
    replace_some(table)
    assert files_before <= list_data_files(tmp_path) | list_data_files(
        tmp_path, "_replaced/*/*/*.parquet"
    )


def test_create_overwrites_existing_rows_and_reports(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path)
    append_some(table)
    table.create(make_df(spark, TABLE_SCHEMA, HISTORY[:1]))
    assert_rows_equal(table.read(), HISTORY[:1])
    assert_rows_equal(table.report("log", table.schema), [])


def test_write_fails_on_row_outside_replaced_partitions(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path)
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace_weeks(["a"], make_df(spark, TABLE_SCHEMA, [("c", 2, "X")]))
    assert_rows_equal(table.read(), HISTORY)


def test_replace_moves_rows_across_partitions_and_matches_null_keys(spark, tmp_path):
    table = create_seeded_table(spark, tmp_path / "a folder")
    table.append(make_df(spark, TABLE_SCHEMA, [("a", None, "Unranked")]))
    keys = make_df(spark, "week string, rank int", [("a", None)])
    table.replace(keys, make_df(spark, TABLE_SCHEMA, [("c", 2, "Moved")]))
    assert_rows_equal(table.read(), [*HISTORY, ("c", 2, "Moved")])


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    rank = F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 50).cast("int")
    df = spark.range(24_000).select(F.lit("a"), rank, F.col("id").cast("string"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        open_table(spark, tmp_path).create(df.toDF("week", "rank", "title"))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("week_key=a/*.parquet")
    ]
    assert sum(row_counts) == 24_000
    assert max(row_counts) < 24_000 / 5


@pytest.mark.parametrize(
    ("write", "expected"),
    [(replace_some, EXPECTED_AFTER_REPLACE), (append_some, EXPECTED_AFTER_APPEND)],
)
def test_write_is_atomic_when_any_file_operation_fails(
    spark, tmp_path, monkeypatch, write, expected
):
    completed_ops, lock = [], threading.Lock()

    def inject_failure_after(max_ops, patch):
        completed_ops.clear()
        for name in ("mark", "rename"):

            def run_or_fail(fs, path, *args, operation=getattr(HadoopFileSystem, name)):
                with lock:
                    if len(completed_ops) == max_ops:
                        raise Stopped
                    operation(fs, path, *args)
                    completed_ops.append(Path(path).name)

            patch.setattr(HadoopFileSystem, name, run_or_fail)

    for max_ops in count():
        table = create_seeded_table(spark, tmp_path / str(max_ops))
        try:
            with monkeypatch.context() as patch:
                inject_failure_after(max_ops, patch)
                write(table)
            break
        except Stopped:
            reopened = open_table(spark, table.path)
            if "_STAGED" in completed_ops:
                with pytest.raises(RuntimeError, match="unfinished"):
                    reopened.read()
            reopened.recover()
            committed = not reopened.report("log", table.schema).isEmpty()
            assert committed == ("_STAGED" in completed_ops)
            assert to_multiset(reopened.read()) == to_multiset(
                expected if committed else HISTORY
            )
    assert max_ops >= 5
