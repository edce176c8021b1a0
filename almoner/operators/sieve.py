"""Prefilter rows by key at scan time with a Bloom filter, so that only candidate matches are shuffled.

The filter is stored as a table of at most 65,536 rows with 8 MB of bits, so it can always be broadcast. It has
no false negatives, but its false positive rate grows with the number of keys, so an exact check must follow.
The filter affects only the cost of that check, never its result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from almoner.operators.frames import with_costly_column
from almoner.storage.files import Folder, uri_to_path

# Below this Parquet input size, shuffling is faster than building a Bloom filter.
SIFT_BYTES = 2**24

# Bytes of Parquet input per task when counting fingerprints.
COUNT_BYTES = 2**23

# Sample fraction for hot key detection, and the maximum number of hot keys to track.
_HOT_SAMPLE, _HOT_KEYS = 0.001, 1000

FINGERPRINT_COLUMN = "_fingerprint"

# A 38-bit fingerprint selects a block, a word within that block, and three bits within that word.
_PRINT_BITS, _WORDS = 38, 16
_BLOCK_INDEX_EXPR = f"shiftright({FINGERPRINT_COLUMN}, 22)"
_WORD_INDEX_EXPR = f"int(shiftright({FINGERPRINT_COLUMN}, 18) & {_WORDS - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright({FINGERPRINT_COLUMN}, {shift}) & 63))"
    for shift in (0, 6, 12)
)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the truncated key hash used by the Bloom filter. Keys must have the same types to hash equally."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _PRINT_BITS)


def is_large(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are large enough to justify prefiltering. Triggers no Spark job."""
    if df.isStreaming:
        return False
    return any(
        total_bytes >= SIFT_BYTES
        for total_bytes in accumulate(_file_sizes(df), initial=0)
    )


def _file_sizes(df: DataFrame) -> Iterator[int]:
    return (Folder(df.sparkSession, uri_to_path(uri)).size() for uri in df.inputFiles())


def _compute_salted_fingerprints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's fingerprint. Hot keys, which are known duplicates, get a ``_salt`` to avoid skew."""
    fingerprint_expr = fingerprint(columns).alias(FINGERPRINT_COLUMN)
    sample_counts = df.sample(_HOT_SAMPLE, seed=0).groupBy(fingerprint_expr).count()
    hot_keys = (
        sample_counts.where(col("count") > 1)
        .orderBy(desc("count"), FINGERPRINT_COLUMN)
        .limit(_HOT_KEYS)
    )
    salt = when(isnotnull("count"), spark_partition_id())
    return (
        df.select(fingerprint_expr)
        .join(broadcast(hot_keys), FINGERPRINT_COLUMN, "left")
        .select(FINGERPRINT_COLUMN, salt.alias("_salt"))
    )


@dataclass(frozen=True)
class KeyFilter:
    """Bloom filter on the key ``columns`` that splits rows into candidates and non-matches. A key is never split."""

    columns: Sequence[str]
    blocks: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Build a filter from the rows of ``keys_df``. Null keys compare equal."""
        return cls.of_fingerprints(
            keys_df.columns,
            keys_df.select(fingerprint(keys_df.columns).alias(FINGERPRINT_COLUMN)),
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, columns: Sequence[str]) -> KeyFilter:
        """Build a filter of the duplicate keys in ``df``. Only fingerprints are shuffled to find them.

        Nearly all fingerprints are distinct, so map-side aggregation would hold a whole input split in memory
        for no benefit. They are counted after the shuffle, with the partition count scaled to the table size.
        """
        num_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            sum(_file_sizes(df)) // COUNT_BYTES,
        )
        partition_cols = expr(_BLOCK_INDEX_EXPR), "_salt"
        counts = (
            _compute_salted_fingerprints(df, columns)
            .repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols, FINGERPRINT_COLUMN)
            .count()
        )
        return cls.of_fingerprints(
            columns, counts.where("count > 1 OR _salt IS NOT NULL")
        )

    @classmethod
    def of_fingerprints(
        cls, columns: Sequence[str], fingerprints: DataFrame
    ) -> KeyFilter:
        """Build a filter from precomputed ``fingerprint`` values in ``FINGERPRINT_COLUMN``."""
        words_sql = ", ".join(
            f"bit_or(if(_word = {word_index}, _bits, 0L))"
            for word_index in range(_WORDS)
        )
        bit_positions = fingerprints.selectExpr(
            f"{_BLOCK_INDEX_EXPR} AS _block",
            f"{_WORD_INDEX_EXPR} AS _word",
            f"{_BIT_MASK_EXPR} AS _bits",
        )
        return cls(
            columns,
            bit_positions.groupBy("_block").agg(
                expr(f"array({words_sql})").alias("_words")
            ),
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = expr(
            f"{_BLOCK_INDEX_EXPR} = _block AND (~_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) = 0"
        )
        fingerprinted = with_costly_column(
            df, FINGERPRINT_COLUMN, fingerprint(self.columns)
        )
        return fingerprinted.join(broadcast(self.blocks), might_contain, how).drop(
            FINGERPRINT_COLUMN
        )


def should_prefilter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether ``df`` is large and has all the columns of ``keys_df`` with matching types."""
    return set(keys_df.dtypes) <= set(df.dtypes) and is_large(df)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows matching ``keys_df`` and, for large tables, drop most others. ``df`` is not shuffled."""
    return KeyFilter.of(keys_df).candidates(df) if should_prefilter(df, keys_df) else df
