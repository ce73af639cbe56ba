"""Month arithmetic on closing dates.

Month offsets are ``year * 12 + month`` differences, so 31 January and
1 February are one month apart; ``months_between`` and ``add_months`` treat
month ends specially and are not used for offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL_DATE = dt.date(1, 1, 1)
SENTINEL_TEXT = "0001-01-01"
OPEN_END = dt.date(9999, 12, 31)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_number(col: Column) -> Column:
    """year * 12 + month of a date column."""
    return F.year(col) * 12 + F.month(col)


def month_number_of(value: dt.date) -> int:
    return value.year * 12 + value.month


def months_before(d: dt.date, col: Column) -> Column:
    """How many calendar months ``col`` lies before ``d`` (0 in d's month)."""
    return F.lit(month_number_of(d)) - month_number(col)


def month_start(d: dt.date, back: int = 0) -> dt.date:
    """First day of the month ``back`` months before ``d``'s month."""
    n = month_number_of(d) - 1 - back
    return dt.date(n // 12, n % 12 + 1, 1)


def month_end(d: dt.date, back: int = 0) -> dt.date:
    """Last day of the month ``back`` months before ``d``'s month."""
    start = month_start(d, back - 1)
    return start - dt.timedelta(days=1)


def in_month(col: Column, d: dt.date) -> Column:
    """``col`` falls in the calendar month of ``d`` (date literals, so the
    condition reaches the Parquet scan as a range filter)."""
    return (col >= F.lit(month_start(d))) & (col <= F.lit(month_end(d)))


def complete_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    A month counts once its day of month is reached (31 Jan to 28 Feb is 0,
    to 1 Mar is 1); negative spans are truncated toward zero.
    """
    diff = month_number(end) - month_number(start)
    return (F.when((diff > 0) & (F.dayofmonth(end) < F.dayofmonth(start)), diff - 1)
            .when((diff < 0) & (F.dayofmonth(end) > F.dayofmonth(start)), diff + 1)
            .otherwise(diff))
