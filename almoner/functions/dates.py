"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    dayofmonth,
    expr,
    lit,
    month,
    trunc,
    try_add,
    try_multiply,
    weekday,
    year,
)

OPEN_END = date(9999, 12, 31)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Passing a datetime to ``F.lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC; null if out of range."""
    return try_add(
        timestamp_ntz_lit(datetime(1970, 1, 1)),
        try_multiply(expr("INTERVAL '0.001' SECOND"), millis),
    )


def hours_between(earlier: Column, later: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    return (later - earlier).cast("decimal(24,6)").cast("double") / 3600


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def completed_years(birth: Column, day: Column) -> Column:
    """Return the age on ``day`` in whole years. Dates before birth count backwards, truncated toward zero.

    A 29 February birthday falls on 1 March in non-leap years, which ``months_between`` gets wrong.
    Subtracting the dates as yyyymmdd integers and truncating handles both cases.
    """
    return ((_to_yyyymmdd(day) - _to_yyyymmdd(birth)) / 10_000).cast("int")


def _to_yyyymmdd(day: Column) -> Column:
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def date_at_age(birth: Column, age: int) -> Column:
    """Return the first date on which ``completed_years`` reaches ``age``, which must be positive."""
    return date_add(add_months(month_start(birth), 12 * age), dayofmonth(birth) - 1)


def fill_open_end(end_date: Column, sentinel: date = OPEN_END) -> Column:
    """Replace a null end date with a far-future sentinel so open-ended periods can be compared."""
    return coalesce(end_date, lit(sentinel))


def is_active(end_date: Column, as_of: date) -> Column:
    """Return true unless the period ended before ``as_of``."""
    return end_date.isNull() | (end_date >= lit(as_of))


def older_than_years(day: Column, years: int, as_of: date) -> Column:
    """Return true if ``day`` is strictly more than ``years`` years before ``as_of``; null if ``day`` is null."""
    return day < add_months(lit(as_of), -12 * years)
