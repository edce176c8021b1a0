"""Deterministic keys and null-safe row comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    md5,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

NULL_TOKEN = "_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the MD5 hash of the dash-separated parts. The key is deterministic across runs and systems."""
    columns = [col(part) if isinstance(part, str) else part for part in parts]
    return md5(
        concat_ws(
            "-",
            *[coalesce(column.cast("string"), lit(NULL_TOKEN)) for column in columns],
        )
    )


def is_flat(schema: StructType) -> bool:
    """Return whether every column has an atomic (non-nested) type."""
    return all(isinstance(field.dataType, AtomicType) for field in schema)


def checksum(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of flat columns. Null flags are included because Spark's hash functions skip nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Compare two aliased DataFrames or struct columns on ``columns`` using null-safe equality."""
    return reduce(
        and_,
        [col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}")) for name in columns],
    )


def changed_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that differ, or an empty string if all match."""
    return concat_ws(
        ",", *[when(~null_safe_equal(left, right, [name]), name) for name in columns]
    )


def quote_identifier(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
