"""SQL partition expressions, chosen so that an incremental load touches few partitions."""

from __future__ import annotations

# Number of trailing digits ignored when assigning a key to a range.
RANGE_DIGITS = 6

# Ranges are hashed into this many buckets, which also caps the partition count for non-sequential keys.
MAX_RANGES = 2**14


def by_day(column: str) -> str:
    """Return an expression that partitions a date or timestamp column by day."""
    return f"CAST({column} AS date)"


def by_month(column: str) -> str:
    """Return an expression that partitions a date column by month."""
    return f"trunc({column}, 'month')"


def by_key_range(column: str) -> str:
    """Return an expression that partitions sequential keys by range. Keys may have a text prefix or suffix."""
    range_key = rf"regexp_replace(CAST({column} AS string), r'\d{{1,{RANGE_DIGITS}}}(?=\D*$)', '')"
    return f"pmod(xxhash64({range_key}), {MAX_RANGES})"
