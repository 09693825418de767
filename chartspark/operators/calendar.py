"""Date spines for chart weeks and bucketing into half-year periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartspark.functions.dates import (
    date_distance,
    format_chart_date,
    half_year_start,
    period_start,
    shift_date,
    today,
)
from chartspark.functions.labels import half_year_label
from chartspark.operators.entries import date_window
from chartspark.operators.joins import attach_scalar


def week_spine(
    spark: SparkSession, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Generate each Monday and its date key, from the week `months` months back through `as_of`."""
    mondays = F.sequence(*_spine_range(as_of, months), F.expr("interval 7 days"))
    spine = spark.range(1, numPartitions=1).select(F.explode(mondays).alias("monday"))
    return spine.withColumn("basedt", format_chart_date(F.col("monday")))


def filter_to_spine_range(
    entries: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Filter entries to the `week_spine` range. Unlike joining the spine, this prunes the scan."""
    return date_window(entries, *_spine_range(as_of, months))


def _spine_range(as_of: date | None, months: int) -> tuple[Column, Column]:
    return period_start(shift_date(today(as_of), -months, "month"), "week"), today(
        as_of
    )


def week_of_month(spine: DataFrame) -> DataFrame:
    """Number the spine's Mondays from 1 within each month, even if the spine starts mid-month."""
    month_window = Window.partitionBy(period_start(F.col("monday"), "month")).orderBy(
        "monday"
    )
    return spine.withColumn("week_of_month", F.row_number().over(month_window))


def calendar_join(entries: DataFrame, spine: DataFrame) -> DataFrame:
    """Inner join entries to the spine's Mondays on the date key.

    The spine is safe to broadcast: it has at most 53 rows per year, regardless of data volume.
    """
    return entries.join(F.broadcast(spine), "basedt")


def first_month(df: DataFrame) -> DataFrame:
    """Return a single row with the earliest `month_start`."""
    return df.agg(F.min("month_start").alias("first_month"))


def half_year_bucket(df: DataFrame, anchor: DataFrame, months: int = 6) -> DataFrame:
    """Add each row's period start and label. Periods are aligned to `anchor`, not to January."""
    start = half_year_start(F.col("month_start"), F.col("first_month"), months)
    return (
        attach_scalar(df, anchor)
        .withColumn("period_start", start)
        .withColumn("month6", half_year_label(F.col("period_start"), months))
        .drop("first_month")
    )


def nearest_period(
    periods: DataFrame, as_of: date | None = None, months: int = 6
) -> DataFrame:
    """Return one row of the period whose midpoint is nearest `as_of` (the later one on a tie)."""
    midpoint = shift_date(F.col("period_start"), months // 2, "month")
    distance = F.abs(date_distance(today(as_of), midpoint))
    return periods.orderBy(distance.asc_nulls_last(), F.desc("period_start")).limit(1)


def order_by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("month"))
