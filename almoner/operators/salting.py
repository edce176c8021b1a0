"""Salt skewed join keys to spread their rows across tasks. Salting affects partitioning, never the join result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, when, xxhash64

# Must be a power of two, because the salt is taken from the low bits of a hash.
NUM_SALTS = 16

# A key is hot if it has at least this fraction of the rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01


@dataclass(frozen=True)
class KeySalter:
    """Salts the keys in ``hot_hashes``, or all keys if it is None, using a hash of the ``spread_by`` column.

    Adaptive query execution further splits skewed partitions, but only those exceeding hundreds of megabytes.
    """

    spread_by: str
    hot_hashes: Sequence[int] | None = None

    @classmethod
    def of_hot_keys(cls, df: DataFrame, key: str, spread_by: str) -> KeySalter:
        """Detect hot keys, including null, in a single pass over the key column without a shuffle."""
        hashes = df.select(F.hash(key).alias("hash"))
        return cls(spread_by, hashes.freqItems(["hash"], HOT_KEY_FRACTION).first()[0])

    def if_hot(self, key: str, value: Column) -> Column:
        """Return ``value`` for rows with a hot key, and 0 otherwise."""
        if self.hot_hashes is None:
            return value
        is_hot = (
            f"hash({key}) IN ({', '.join(map(str, self.hot_hashes))})"
            if self.hot_hashes
            else "false"
        )
        return when(expr(is_hot), value).otherwise(0)

    def salt(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``_salt`` column to the large side of the join."""
        return df.withColumn(
            "_salt",
            self.if_hot(
                key, xxhash64(self.spread_by).bitwiseAND(NUM_SALTS - 1).cast("int")
            ),
        )

    def repeat(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row on the small side of the join once per ``_salt`` value of its key."""
        return df.withColumn(
            "_salt", explode(sequence(lit(0), self.if_hot(key, lit(NUM_SALTS - 1))))
        )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run an inner join with every key salted. ``lookup`` is replicated, so it should be much smaller than ``df``."""
    salter = KeySalter(spread_by)
    return (
        salter.salt(df, key)
        .join(salter.repeat(lookup, key), [key, "_salt"])
        .drop("_salt")
    )
