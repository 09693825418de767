"""Identify the rows that must be shuffled to cluster a table.

Historical data written incrementally is mostly clustered already. Only the unclustered rows, such
as late-arriving charts, are worth shuffling. The data layout is measured rather than assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartspark.operators.joins import fits_broadcast, lookup
from chartspark.workspace import save

# Minimum rows per task and week to justify a separate output file.
MIN_ROWS_IN_PLACE = 10_000
# Maximum number of open output files per task, one per week partition.
MAX_OPEN_FILES = 64
# Unclustered rows are written twice, so above this fraction a full shuffle costs no more.
MAX_SHUFFLE_FRACTION = 0.3

# Contiguous rows can still be split across two tasks by a file boundary.
_MAX_TASKS_PER_KEY = 2


def find_keys_to_shuffle(
    df: DataFrame, week_col: str, cluster_col: str, rows_per_file: int, temp_dir: str
) -> DataFrame | None:
    """Return the (`week_col`, `cluster_col`) keys to shuffle, or None to use a full shuffle.

    Rows with other keys can be written without a shuffle and end up in few files, none of them
    small. The keys are materialized in `temp_dir` so that every join splits the rows consistently.
    """
    keys = [week_col, cluster_col]
    task_id = F.spark_partition_id()
    row_id = F.monotonically_increasing_id()
    positions_df = df.select(*keys, task_id.alias("_task"), row_id.alias("_place"))
    is_clustered = F.max("_place") - F.min("_place") < rows_per_file
    runs_df = positions_df.groupBy("_task", *keys).agg(
        F.count("*").alias("_size"), is_clustered.alias("_close")
    )
    runs_df = save(runs_df, f"{temp_dir}/runs")
    total_size = F.coalesce(F.sum("_size"), F.lit(0)).alias("_size")
    approx_key_count = F.approx_count_distinct(F.struct(*keys))
    row_count, run_count, key_count = runs_df.agg(
        total_size, F.count("*"), approx_key_count
    ).first()
    if run_count > _MAX_TASKS_PER_KEY * key_count:
        return None

    task_weeks_df = (
        runs_df.groupBy("_task", week_col)
        .agg(total_size)
        .filter(F.col("_size") >= MIN_ROWS_IN_PLACE)
    )
    size_rank = F.row_number().over(
        Window.partitionBy("_task").orderBy(F.desc("_size"), week_col)
    )
    task_weeks_df = task_weeks_df.select(
        "_task", week_col, (size_rank <= MAX_OPEN_FILES).alias("_own_file")
    )
    can_write_in_place = F.bool_and(
        F.col("_close") & F.col("_own_file").eqNullSafe(True)
    )
    can_skip_shuffle = (
        can_write_in_place & (F.count("*") <= _MAX_TASKS_PER_KEY)
    ).alias("_stays")
    key_stats_df = (
        lookup(runs_df, task_weeks_df, ["_task", week_col])
        .groupBy(*keys)
        .agg(total_size, can_skip_shuffle)
    )
    shuffle_keys_df = save(key_stats_df.filter(~F.col("_stays")), f"{temp_dir}/keys")
    shuffle_row_count, shuffle_key_count = shuffle_keys_df.agg(
        total_size, F.count("*")
    ).first()
    use_partial_shuffle = (
        shuffle_row_count <= MAX_SHUFFLE_FRACTION * row_count
        and fits_broadcast(shuffle_key_count)
    )
    return F.broadcast(shuffle_keys_df.select(*keys)) if use_partial_shuffle else None
