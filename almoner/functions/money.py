"""Exact arithmetic on amounts in francs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, datediff, greatest, lit, when

from almoner.entities import AMOUNT_TYPE

TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts or partial sums as ``TOTAL_TYPE``; null if the input is empty or all null."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts; 0 if the input is empty or all null."""
    return coalesce(total(amount), lit(0).cast(TOTAL_TYPE))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents. Integer sums are still exact and far cheaper than wide decimal sums."""
    return (amount * 100).cast("bigint")


def to_francs(cents: Column) -> Column:
    """Convert cents to francs as ``TOTAL_TYPE``."""
    return (cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def period_days(start: Column, end: Column) -> Column:
    """Return the inclusive length of a period in days; 1 if ``end`` precedes ``start`` or either is null."""
    return greatest(datediff(end, start) + 1, lit(1))


def daily_cost(amount: Column, start: Column, end: Column) -> Column:
    """Return the amount per day of the period, rounded to the cent with ties away from zero.

    Uses integer division on cents, which is still exact and far cheaper than decimal division.
    """
    cents = to_cents(amount)
    days = period_days(start, end).cast("bigint")
    daily_cents = call_function(
        "div", 2 * cents + when(amount < 0, -days).otherwise(days), 2 * days
    )
    return to_francs(daily_cents).cast(AMOUNT_TYPE)
