"""Tests for how task sizes and shuffle counts scale with input size."""

import re
from pathlib import Path

from pyspark.sql import functions as F

from chartspark import workspace
from chartspark.models import rule_suggestions, training
from chartspark.operators import similarity
from chartspark.plans import charts, loading, views
from chartspark.warehouse.publishing import (
    create_dashboard_session,
    publish_views,
    read_period,
    read_views,
)
from chartspark.warehouse.raw import Warehouse
from chartspark.warehouse.table import PartitionedTable
from tests.support import (
    assert_rows_equal,
    to_multiset,
    list_data_files,
    get_executed_plan,
    make_df,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_hash_shuffles(df):
    """Return the keys and partition count of each hash-partitioned shuffle in the executed plan."""
    plan = get_executed_plan(df).partition("== Initial Plan ==")[0]
    matches = re.findall(r"\bExchange hashpartitioning\((.*), (\d+)\), [A-Z_]+,", plan)
    return [
        (re.sub(r"#\d+L?", "", keys), int(partitions)) for keys, partitions in matches
    ]


def patch_task_count(num_tasks, path, monkeypatch):
    total_bytes = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_TASK", total_bytes / num_tasks)


def test_rollup_task_count_scales_with_input_size(spark, awkward_dir, monkeypatch):
    expected = charts.dashboard_rollup(spark, awkward_dir).toArrow()
    patch_task_count(20, f"{awkward_dir}/spotify_weekly_chart.parquet", monkeypatch)
    rollup = charts.dashboard_rollup(spark, awkward_dir)
    partitions = dict(get_hash_shuffles(rollup))
    assert (
        min(partitions["music_name, artist_name"], partitions["month, artist_name"])
        >= 20
    )
    assert_rows_equal(rollup, expected)


def test_large_table_uses_more_range_partitions_than_session_default(
    spark, tmp_path, monkeypatch
):
    df = spark.range(4000).select(F.lit("a").alias("week"), "id")
    df = workspace.save(df, str(tmp_path / "a history"))
    patch_task_count(40, tmp_path / "a history", monkeypatch)
    table = PartitionedTable(
        spark, str(tmp_path / "table"), df.schema, F.col("week"), "id"
    )
    table.create(df)
    assert len(list_data_files(table.path)) >= 40
    assert_rows_equal(table.read(), df)


def test_published_weekly_chart_uses_only_broadcast_joins(spark, awkward_dir, tmp_path):
    loading.create_raw_tables(spark, awkward_dir, str(tmp_path))
    publish_views(Warehouse(spark, str(tmp_path)))
    dashboard = create_dashboard_session(spark)
    with settings(dashboard, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            read_period(dashboard, "all_chart_byperiod", None, None)
        )
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_published_view_shuffles_foreign_entries_once(spark, awkward_dir, tmp_path):
    views.publish_views(spark, awkward_dir, str(tmp_path))
    with settings(spark, NO_BROADCAST_CONF):
        keys = dict(get_hash_shuffles(read_views(spark)["kpop_in_foreign_chart"]))
    assert "artist_name, music_id" in keys
    assert not any("music_rank" in key for key in keys)


def test_training_limits_examples_per_task(spark, monkeypatch):
    examples = spark.range(4000, numPartitions=1).withColumn("rank", F.col("id") % 10)
    features = {"rank": F.col("rank")}
    label = F.col("rank") > F.col("id") % 7
    baseline_model = training.fit_logistic_regression(examples, features, label)
    monkeypatch.setattr(training, "EXAMPLES_PER_TASK", 1000)
    repartitioned_model = training.fit_logistic_regression(examples, features, label)
    assert (
        max(
            to_multiset(
                repartitioned_model.summary.predictions.select(F.spark_partition_id())
            ).values()
        )
        < 1200
    )
    assert (
        abs(repartitioned_model.coefficients[0] - baseline_model.coefficients[0]) < 1e-7
    )


def test_cooccurrence_count_pairs_listings_in_one_shuffle(spark):
    schema = (
        "site string, chart_id long, week int, music_name string, artist_name string,"
        " music_rank int, id long, profile struct<title: string, artists: array<string>>"
    )
    listings = [
        ("bugs", "A", 1),
        ("bugs", "B", 2),
        ("genie", "A", 5),
        ("genie", "C", 6),
    ]
    rows = [
        (
            site,
            1,
            week,
            title,
            "Ann",
            rank,
            listing_id,
            {"title": title, "artists": ["ANN"]},
        )
        for listing_id, (site, title, rank) in enumerate(listings)
        for week in range(3)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        cooccurrences = rule_suggestions._count_cooccurrences(
            make_df(spark, schema, rows), rule_suggestions.SITE_PRIORITY
        )
        assert [keys for keys, _ in get_hash_shuffles(cooccurrences)] == [
            "id, partner_id",
            "chart_id, week",
        ]
    assert_rows_equal(cooccurrences, [(0, 2, 3), (1, 3, 3)])


def test_singleton_keys_are_pruned_before_candidate_generation(spark, monkeypatch):
    common_grams = [f"c{n}" for n in range(8)]
    rows = [
        (n, [*common_grams, *(f"{n % 20}-{i}" for i in range(4))]) for n in range(21)
    ]
    sets_per_key = []
    original_candidates = similarity._candidates

    def spy_on_candidates(keyed_df, *args):
        sets_per_key.extend(to_multiset(keyed_df, "bucket", "gram").values())
        return original_candidates(keyed_df, *args)

    monkeypatch.setattr(similarity, "_candidates", spy_on_candidates)
    sets = make_df(spark, "id long, grams array<string>", rows)
    assert_rows_equal(similarity.find_similar_pairs(sets, 0.7, crowd=2), [(0, 20, 1.0)])
    assert min(sets_per_key) > 1


def test_foreign_entries_are_shuffled_once_by_track(spark, awkward_dir, monkeypatch):
    patch_task_count(20, f"{awkward_dir}/spotify_weekly_chart.parquet", monkeypatch)
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_hash_shuffles(views.kpop_in_foreign_chart(spark, awkward_dir))
    assert any(
        keys == "artist_name, music_id" and num_tasks >= 20
        for keys, num_tasks in shuffles
    )
    assert not any("music_rank" in keys for keys, _ in shuffles)
