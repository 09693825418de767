"""Parsing, formatting and calendar arithmetic for chart dates and period keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMATS = {
    "compact": "yyyyMMdd",
    "iso": "yyyy-MM-dd",
    "year_month": "yyyy-MM",
    "year": "yyyy",
    "month": "MM",
}

# Spark's cast also accepts signs, padding and year zero, so validate the format first.
_DATE_PATTERNS = {
    "compact": r"\A(?!0000)[0-9]{8}\z",
    "iso": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "year_month": r"\A(?!0000)[0-9]{4}-[0-9]{2}\z",
}

_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def today(as_of: date | None = None) -> Column:
    """Return `as_of` as a column, defaulting to the session's current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def parse_chart_date(text: Column, style: str = "compact") -> Column:
    """Parse `text` as a date, or return null if invalid. A year-month parses to its first day."""
    iso_text = text
    if style == "compact":
        iso_text = F.concat_ws(
            "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
        )
    return F.when(text.rlike(_DATE_PATTERNS[style]), iso_text.try_cast("date"))


def format_chart_date(date_col: Column, style: str = "compact") -> Column:
    return F.date_format(date_col, DATE_FORMATS[style])


def period_start(date_col: Column, unit: str) -> Column:
    """Truncate a date to its day, week, month, quarter or year. Weeks start on Monday."""
    if unit not in _DAYS_PER_UNIT and unit not in _MONTHS_PER_UNIT:
        raise ValueError(f"Unknown calendar unit {unit!r}.")
    return date_col if unit == "day" else F.trunc(date_col, unit)


def week_key(basedt: Column) -> Column:
    """Return the key of the Monday on or before `basedt`, or `undated` if the date is invalid."""
    monday = period_start(parse_chart_date(basedt), "week")
    return F.coalesce(F.replace(monday.cast("string"), F.lit("-")), F.lit("undated"))


def is_monday(date_col: Column) -> Column:
    return F.weekday(date_col) == 0


def shift_date(date_col: Column, offset: Column | int, unit: str) -> Column:
    """Shift a date by `offset` calendar units, clamping to the end of a shorter target month."""
    if unit in _DAYS_PER_UNIT:
        return F.date_add(date_col, offset * _DAYS_PER_UNIT[unit])
    return F.add_months(date_col, offset * _MONTHS_PER_UNIT[unit])


def date_distance(start: Column, end: Column, unit: str = "day") -> Column:
    """Count the days or month boundaries from `start` to `end`; negative if `end` is earlier."""
    if unit == "day":
        return F.datediff(end, start)
    if unit == "month":
        return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    raise ValueError(f"Distances are counted in days or months, not in {unit!r}.")


def reporting_week(run_date: Column) -> tuple[Column, Column]:
    """Return the Monday and Thursday of the week loaded by a Monday run of the streaming chart.

    That site's reporting weeks end on Thursday, so each run loads the previous week.
    """
    return F.date_sub(run_date, 7), F.date_sub(run_date, 4)


def half_year_start(date_col: Column, anchor: Column, months: int = 6) -> Column:
    """Return the start of the period containing `date_col`, aligned to `anchor`'s month."""
    period_index = F.floor(date_distance(anchor, date_col, "month") / months).cast(
        "int"
    )
    return shift_date(period_start(anchor, "month"), period_index * months, "month")
