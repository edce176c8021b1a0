"""Equi-joins for keys that may be null or hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from almoner.functions.keys import changed_columns, checksum, is_flat, same_values
from almoner.operators.sieve import PRINT, Sieve, fingerprint, is_worth_sifting, sifted
from almoner.storage.scratch import materialise


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that agree with some row of ``keys`` on all of its columns, nulls being equal.

    A large table is sifted first, so that it is not shuffled whole once the keys are too many to broadcast.
    """
    return _filtering_join(sifted(rows, keys), keys, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that agree with no row of ``keys``, nulls being equal.

    A large table is read twice, so that the rows which cannot match go past the join and its shuffle.
    """
    if not is_worth_sifting(rows, keys):
        return _filtering_join(rows, keys, "left_anti")
    sieve = Sieve.of(keys)
    return sieve.others(rows).union(
        _filtering_join(sieve.candidates(rows), keys, "left_anti")
    )


def _filtering_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Adaptive execution can split a hot key on the left only, so the right side is made distinct."""
    return rows.alias("rows").join(
        keys.distinct().alias("keys"), same_values("rows", "keys", keys.columns), how
    )


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows, nulls being equal, to an aggregate that has one or a few rows ``per_key``.

    Under plain equality an aggregate feeds the join directly, and adaptive execution can then neither
    measure it for a broadcast nor split a hot key of ``rows``. The null-safe comparison gives the
    aggregate a shuffle of its own, which makes both possible.
    """
    added = [f"per_key.{name}" for name in per_key.columns if name not in keys]
    joined = rows.alias("rows").join(
        per_key.alias("per_key"), same_values("rows", "per_key", keys), how
    )
    return joined.select("rows.*", *added)


def attach_label(
    rows: DataFrame, labels: DataFrame, key: str, usual: object
) -> DataFrame:
    """Add to rows the other column of ``labels``, which has exactly one row for each ``key``, never null, of theirs.

    Of a large table, the rows with the ``usual`` label go past the join and its shuffle. Which label is called
    usual decides what the join costs, never what it returns.
    """
    (label,) = set(labels.columns) - {key}
    if not is_worth_sifting(rows, labels.select(key)):
        return rows.join(labels, key).select(*rows.columns, label)
    unusual = materialise(labels.where(~col(label).eqNullSafe(lit(usual))))
    sieve = Sieve.of(unusual.select(key))
    joined = sieve.candidates(rows).join(
        unusual.withColumn("_is_unusual", lit(True)), key, "left"
    )
    every = sieve.others(rows).unionByName(joined, allowMissingColumns=True)
    return every.select(
        *rows.columns,
        when(col("_is_unusual"), col(label)).otherwise(usual).alias(label),
    )


def orphans(
    children: DataFrame, parents: DataFrame, key: str, measure: Column | None = None
) -> DataFrame:
    """The keys of ``children`` that no parent has, with their ``measure`` or row count. A null key has no parent."""
    counted = children.groupBy(key).agg(
        count("*").alias("n_rows") if measure is None else measure
    )
    # Catalyst would move an anti join below the count, and so shuffle every child.
    known = parents.select(key).distinct().withColumn("_is_known", lit(True))
    return counted.join(known, key, "left").where(isnull("_is_known")).drop("_is_known")


def net_moves(old: DataFrame, new: DataFrame) -> DataFrame:
    """The whole rows that ``new`` has more often than ``old``, with a positive ``_sign``, and the reverse."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .where("_sign != 0")
    )


def differences(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare two tables whose ``key`` is unique and never null.

    Returns the keys that differ with both sides as the structs ``old`` and ``new``, the ``change_kind``
    (added, removed or changed) and, for changed rows, ``changed_columns`` in the order of ``columns``.
    Large tables are read twice: first for checksums, and then for just the rows whose checksums disagree.
    """
    old = old.select(key, *columns)
    new = new.select(key, *columns)
    if is_flat(old.schema) and is_worth_sifting(old, new):
        old, new = map(_unsettled_keys(old, new, key).candidates, (old, new))
    pairs = old.select(key, struct(*columns).alias("old")).join(
        new.select(key, struct(*columns).alias("new")), key, "full"
    )
    kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(~same_values("old", "new", columns), "changed")
    )
    changed = when(
        col("change_kind") == "changed", changed_columns("old", "new", columns)
    )
    return (
        pairs.withColumn("change_kind", kind)
        .where(col("change_kind").isNotNull())
        .withColumn("changed_columns", changed)
    )


def _unsettled_keys(old: DataFrame, new: DataFrame, key: str) -> Sieve:
    """The sieve for all keys but those with one row on each side and the same checksum on both."""
    figures = (
        fingerprint([key]).alias(PRINT),
        checksum(old.columns).alias("checksum"),
        isnull(key).alias("is_null"),
    )
    sides = old.select(*figures, lit(True).alias("is_old")).union(
        new.select(*figures, lit(False))
    )
    is_settled = expr(
        "count(*) = 2 AND count_if(is_old AND NOT is_null) = 1 AND bit_xor(checksum) = 0"
    )
    return Sieve.of_fingerprints(
        [key],
        sides.groupBy(PRINT).agg(is_settled.alias("settled")).where("NOT settled"),
    )
