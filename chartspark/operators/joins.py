"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB, given the short keys and names in chart data.
MAX_BROADCAST_ROWS = 750_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe equality.

    The null-safe condition also guards against skew. Adaptive query execution can split a skewed
    partition only if both sides come directly from a shuffle, and a `table` just grouped by `keys`
    would otherwise reuse its partitioning. This condition forces an exchange, so Spark measures
    the table and either broadcasts it or splits each hot key of `rows` across many tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    source: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> Callable[[DataFrame], DataFrame]:
    """Count a stored table once and return a join hint function for it and derived DataFrames.

    Returns `F.broadcast` for up to `max_rows` rows, and otherwise a no-op that lets Spark shuffle.
    """
    return F.broadcast if _has_at_most_rows(source, max_rows) else lambda table: table


def fits_broadcast(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_fits(table: DataFrame, row_count: int) -> DataFrame:
    """Broadcast `table` if its precomputed `row_count` is within the broadcast threshold."""
    return F.broadcast(table) if fits_broadcast(row_count) else table


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop rows with no match in `keys` using a broadcast semi join, ahead of a shuffle join.

    Above `max_keys` keys the filter would need its own shuffle, so `rows` is returned unchanged.
    """
    if not _has_at_most_rows(keys, max_keys):
        return rows
    return lookup(rows, F.broadcast(keys), keys.columns, "left_semi")


def add_join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join with a `tile` column, to join on along with `keys`.

    Each key's rows are hashed into blocks of about `block_size` per side, and every pair of left
    and right blocks gets its own tile. The join result is unchanged, but a row is compared with
    only one block per tile, so a task's work is bounded by its input size, which Spark balances.
    """
    tagged_keys = left.select(*keys, F.lit(0).alias("side")).union(
        right.select(*keys, F.lit(1))
    )
    count_exprs = (
        F.ceil(F.count_if(F.col("side") == side) / block_size) for side in (0, 1)
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        F.array(*count_exprs).alias("_blocks")
    )
    hot_keys = block_counts.filter(F.array_max("_blocks") > 1)

    def add_tile_column(rows: DataFrame, side: int) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.greatest(F.col("_blocks")[n], F.lit(1)) for n in (side, 1 - side)
        )
        block_ids = {
            side: F.pmod(F.xxhash64(row_id_col), num_blocks),
            1 - side: F.col("_other"),
        }
        return (
            lookup(rows, hot_keys, keys)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), num_other_blocks - 1)))
            .select(
                *rows.columns,
                (F.shiftleft(block_ids[0], 32) + block_ids[1]).alias("tile"),
            )
        )

    return add_tile_column(left, 0), add_tile_column(right, 1)


def attach_scalar(rows: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Add `scalar_df` (one column, at most one row) to `rows` as a scalar subquery."""
    (name,) = scalar_df.columns
    return rows.withColumn(name, scalar_df.scalar())


def _has_at_most_rows(table: DataFrame, rows: int) -> bool:
    return table.limit(rows + 1).count() <= rows
