"""Test that a merge of any size shuffles rows once to match keys and once to write them."""

from chartspark.operators import joins
from chartspark.sites import SPOTIFY
from chartspark.warehouse.loading import load_batches, load_outcomes
from chartspark.warehouse.raw import Warehouse
from tests.shuffles import counting_shuffles
from tests.support import (
    assert_rows_equal,
    batch,
    make_entry,
    make_df,
    record,
    settings,
)


def placing(rank, title):
    return make_entry("spotify", "20250602", rank, title, "Ann")


def create_seeded_table(spark, warehouse_dir, history):
    return Warehouse(spark, str(warehouse_dir)).start_from(
        SPOTIFY, make_df(spark, SPOTIFY.table, history)
    )


def merge(table, batch_id, title, ranks):
    records = [record(rank, title, market="KR") for rank in ranks]
    load_batches(
        table,
        make_df(table.spark, "load_batches", [batch(batch_id, "spotify", records)]),
    )


def test_merge_above_broadcast_limit_adds_no_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    old_ranks = range(1, 1001)
    new_ranks = range(501, 1501)
    table = create_seeded_table(
        spark, tmp_path, [placing(rank, "Old") for rank in old_ranks]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with counting_shuffles(spark) as shuffle_metrics:
            merge(table, 1, "New", new_ranks)

    expected = [
        placing(rank, "New" if rank in new_ranks else "Old")
        for rank in {*old_ranks, *new_ranks}
    ]
    assert_rows_equal(table.rows(), expected)
    assert shuffle_metrics.rows < len(old_ranks) + len(new_ranks) + len(expected) + 500


def test_duplicate_keys_are_preserved_until_upserted_by_newer_batch(spark, tmp_path):
    history = [
        placing(rank, title) for rank in (1, 2, None) for title in ("A", "A", None)
    ]
    table = create_seeded_table(spark, tmp_path, history)
    merge(table, 2, "Newer", [1, 3])
    merge(table, 1, "Late", [1, 3, 4])

    upserted_rows = [placing(1, "Newer"), placing(3, "Newer"), placing(4, "Late")]
    assert_rows_equal(table.rows(), history[3:] + upserted_rows)
    counts_df = load_outcomes(table).select("load_id", "inserted", "updated")
    assert_rows_equal(counts_df, [(2, 1, 1), (1, 1, 2)])
