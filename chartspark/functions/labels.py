"""Display labels for the dashboard. Null inputs produce null labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartspark.functions.dates import format_chart_date, shift_date


def week_label(monday: Column, week_of_month: Column) -> Column:
    """Format the year, month and week of the month, e.g. `2025년 06월 1주차`."""
    return F.concat(
        F.date_format(monday, "yyyy'년' MM'월' "), week_of_month, F.lit("주차")
    )


def rank_label(rank: Column) -> Column:
    """Format a rank, e.g. `3등` for third place."""
    return F.concat(rank, F.lit("등"))


def half_year_label(start: Column, months: int = 6) -> Column:
    """Like `2025-05~2025-10`: a period's first and last month."""
    end = shift_date(start, months - 1, "month")
    return F.concat(
        format_chart_date(start, "year_month"),
        F.lit("~"),
        format_chart_date(end, "year_month"),
    )


def site_label(site: Column) -> Column:
    return F.upper(site)
