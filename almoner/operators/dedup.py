"""Deduplicate rows by key.

Spark plans a ``row_number() = 1`` filter as a partial ``WindowGroupLimit`` below the shuffle: each
input task emits one row per key, so a key with millions of duplicates is reduced map-side.
Unlike ``max_by`` over a struct, the window also lets unused columns be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_first

from almoner.operators.sieve import KeyFilter, is_large


def first_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``. Null keys compare equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the ``order`` columns. Nulls are treated as greater than any value."""
    return first_by_key(rows, keys, [desc_nulls_first(name) for name in order])


def deduplicate_sparse(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``latest_by_key`` to file-backed rows. For large tables, sort and shuffle only candidate duplicates."""
    if not is_large(rows):
        return latest_by_key(rows, keys, order)
    duplicate_filter = KeyFilter.of_repeats(rows, keys)
    return duplicate_filter.others(rows).union(
        latest_by_key(duplicate_filter.candidates(rows), keys, order)
    )


def earliest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key by the ``order`` columns."""
    return first_by_key(rows, keys, [asc_nulls_last(name) for name in order])


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their exact counts in ``n_rows``. Null keys compare equal."""
    candidates = (
        KeyFilter.of_repeats(rows, keys).candidates(rows) if is_large(rows) else rows
    )
    return (
        candidates.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
