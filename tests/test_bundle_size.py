"""Test that shuffled bundles contain only the input columns."""

from pyspark.sql import functions as F

from chartspark.warehouse.ranges import repartition_by_range_bundled
from tests.shuffles import counting_shuffles
from tests.support import assert_rows_equal


def test_compressible_rows_shuffle_fewer_bytes_than_per_row_hashes(spark):
    row_id, row_count = F.col("id"), 100_000
    chart = F.floor(row_id / 200).alias("chart")
    rank = (row_id % 200).alias("rank")
    df = spark.range(row_count, numPartitions=2).select(chart, rank)
    with counting_shuffles(spark) as shuffle_metrics:
        repartitioned = repartition_by_range_bundled(df, 4, ["chart"]).toArrow()
    assert_rows_equal(repartitioned, df)
    assert shuffle_metrics.bytes < 2 * row_count
