"""Ranking by a measure in descending order, with nulls last and ties sharing a rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from chartspark.operators.joins import lookup

_DIGIT_BITS = 16
_SIGN_BIT = -(2**63)


def window_rank(by: Sequence[str], measure: str, dense: bool = False) -> Column:
    """Return a window rank for groups small enough to sort in one task, such as a chart week."""
    rank_expr = F.dense_rank() if dense else F.rank()
    return rank_expr.over(Window.partitionBy(*by).orderBy(F.desc_nulls_last(measure)))


def top_k_with_ties(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    k: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Keep the rows ranked at most `k` in each group. Ties can yield more than `k` rows.

    Filtering directly on the window rank lets each task keep only its local top `k` before the
    shuffle, regardless of group size.
    """
    return df.withColumn(rank_col, window_rank(by, measure, dense)).filter(
        F.col(rank_col) <= k
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Rank rows within groups of any size by a low-cardinality measure, such as mean points.

    A rank is one plus the number of preceding rows (distinct values if `dense`), so it can be
    computed from each group's histogram. Only the histogram is sorted, then joined back by value.
    """
    tie_count = F.lit(1) if dense else F.count("*")
    histogram = df.groupBy(*by, measure).agg(tie_count.alias("_tied"))
    rank = (_ahead(by, measure) + 1).cast("int").alias(rank_col)
    return lookup(df, histogram.select(*by, measure, rank), [*by, measure])


def rank_overall(
    df: DataFrame, measure: str, rank_col: str = "rank", by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows globally, or within a few very large groups, by a measure of any cardinality.

    To avoid sorting even the histogram in a single task, each value is split into four 16-bit
    radix digits. A value is outranked by those with a higher digit after a shared prefix, which
    are counted at each digit position by a running sum over at most 65,536 buckets.
    """
    keyed_df = df.withColumn("_value", _unsigned_sort_key(df, measure))
    prefixes = [
        F.shiftrightunsigned("_value", bits) for bits in range(0, 64, _DIGIT_BITS)
    ]
    exploded_prefixes = F.posexplode(F.array(*prefixes)).alias("_digit", "_prefix")
    prefix_keys = [*by, "_digit", "_prefix"]
    parent_keys = [*by, "_digit", F.shiftrightunsigned("_prefix", _DIGIT_BITS)]

    value_counts = (
        keyed_df.groupBy(*by, "_value")
        .agg(F.count("*").alias("_tied"))
        .select("*", exploded_prefixes)
    )
    preceding_counts = (
        value_counts.groupBy(*prefix_keys)
        .agg(F.sum("_tied").alias("_tied"))
        .select(*prefix_keys, _ahead(parent_keys, "_prefix").alias("_ahead"))
    )
    ranks = (
        lookup(value_counts, preceding_counts, prefix_keys)
        .groupBy(*by, "_value")
        .agg((F.sum("_ahead") + 1).cast("int").alias(rank_col))
    )
    return lookup(keyed_df, ranks, [*by, "_value"]).drop("_value")


def _ahead(partition_cols: Sequence[Column | str], value_col: str) -> Column:
    """Sum the histogram counts (`_tied`) of all higher values in the window partition."""
    desc_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_last(value_col)
    )
    return F.sum("_tied").over(desc_window) - F.col("_tied")


def _unsigned_sort_key(df: DataFrame, measure: str) -> Column:
    """Encode the measure as an order-preserving unsigned 64-bit key, with null lowest."""
    data_type = df.schema[measure].dataType
    if isinstance(data_type, DecimalType):
        unscaled_value = F.col(measure) * 10**data_type.scale
    elif isinstance(data_type, IntegralType):
        unscaled_value = F.col(measure)
    else:
        raise TypeError(
            f"Ties are exact only for integers and decimals; {measure} is {data_type}."
        )
    return F.coalesce(
        unscaled_value.cast("long").bitwiseXOR(F.lit(_SIGN_BIT)), F.lit(0)
    )
