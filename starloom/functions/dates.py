"""Date expressions. Differences count calendar boundaries crossed, not elapsed time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | str | date


def parse_yyyymmdd(column: str) -> Column:
    """Parse an eight-digit ``yyyymmdd`` integer as a date, returning null for invalid dates.

    Validation uses integer arithmetic, which is several times cheaper than casting the number
    to a string and parsing it.
    """
    quoted_col = f"`{column}`"
    year = f"int({quoted_col} div 10000)"
    month = f"int({quoted_col} div 100 % 100)"
    day = f"int({quoted_col} % 100)"
    days_in_month = f"day(last_day(make_date({year}, {month}, 1)))"
    return F.expr(
        f"""CASE
        WHEN {quoted_col} < 10000101 OR {quoted_col} > 99991231 THEN NULL
        WHEN {month} = 0 OR {month} > 12 OR {day} = 0 THEN NULL
        WHEN {day} <= 28 OR {day} <= {days_in_month} THEN make_date({year}, {month}, {day}) END"""
    )


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def calendar_year_diff(start: DateLike, end: DateLike) -> Column:
    """Count the year boundaries between two dates: 31 December to 1 January is one year."""
    return F.year(_to_column(end)) - F.year(_to_column(start))


def calendar_month_diff(start: DateLike, end: DateLike) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is one month."""
    return (
        12 * calendar_year_diff(start, end)
        + F.month(_to_column(end))
        - F.month(_to_column(start))
    )


def _to_column(value: DateLike) -> Column | str:
    return F.lit(value) if isinstance(value, date) else value
