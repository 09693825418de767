"""Column expressions for converting ranks to points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartspark.sites import CHART_DEPTH


def rank_points(rank: Column, depth: int = CHART_DEPTH) -> Column:
    """Return `depth` points for first place and one fewer per place below. Can be negative."""
    return F.lit(depth + 1) - rank


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count`, rounded half up to two decimal places.

    Rankings use the rounded mean, so it must be exact. Spark's built-in decimal average keeps only
    four places, and double rounding would turn 98.12496 into 98.13.
    """
    return (total.cast("decimal(19,0)") / count.cast("decimal(19,0)")).cast(
        "decimal(12,2)"
    )
