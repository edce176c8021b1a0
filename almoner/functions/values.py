"""Value validation and cleaning. Accepted values, thresholds and formats are passed in, never hard-coded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def lookup(
    key: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up a key in a small mapping, returning ``default`` for unknown or null keys."""
    return coalesce(
        *[when(key == code, lit(value)) for code, value in mapping.items()],
        lit(default),
    )


def in_domain(value: Column, accepted_values: Iterable[str]) -> Column:
    """Return true if the value exactly matches one of ``accepted_values``; null if the value is null."""
    return when(value.isNotNull(), value.isin(*accepted_values))


def exceeds_cap(
    payment_type: Column, amount: Column, caps: Mapping[str, Decimal | int]
) -> Column:
    """Return true if the amount exceeds the cap for its payment type; false if the cap or amount is missing."""
    return null_to_false(amount > lookup(payment_type, caps))


def matches_format(value: Column, pattern: str) -> Column:
    """Return true on a full regex match; false for null. Unlike ``$``, this rejects a trailing newline."""
    return null_to_false(value.rlike(rf"\A(?:{pattern})\z"))


def life_dates_error(
    birth: Column, death: Column, earliest_birth: date, as_of: date
) -> Column:
    """Return an error code for invalid birth or death dates; null if they are plausible or ``birth`` is null."""
    return (
        when(death < birth, "death_before_birth")
        .when(birth > lit(as_of), "born_in_future")
        .when(birth < lit(earliest_birth), "born_too_early")
    )


def freshness_status(age_hours: Column, warn_after: int, error_after: int) -> Column:
    """Classify data age as pass, warn or error. A null age (no data ever received) is an error."""
    return (
        when(age_hours <= warn_after, "pass")
        .when(age_hours <= error_after, "warn")
        .otherwise("error")
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)
