"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds two Bloom filters over the text hashes, "seen" and "seen again". In the second pass, rows whose
hash is not in "seen again" pass through unchanged. The remaining candidates are grouped by their full SHA-256, so a
false positive adds a little shuffle but never drops a row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from almoner.llm import tasks
from almoner.llm.arrays import splitmix64, run_starts
from almoner.llm.exchange import BUFFER_BYTES, PARCEL_SCHEMA, Exchange
from almoner.llm.tasks import Batches
from almoner.operators.dedup import earliest_by_key
from almoner.operators.joins import join_aggregate
from almoner.storage.scratch import ScratchFolder

# These settings give a false positive rate of about 0.5%.
FILTER_BITS_PER_ROW = 16
BITS_PER_HASH = 4

# A larger "seen again" filter is folded to this size before broadcast, which raises its false positive rate.
MAX_FILTER_BYTES = 2**27

_WORDS_PER_TASK = 2**21

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text with each whitespace run collapsed to one space. Null is treated as empty."""
    return unhex(
        sha2(regexp_replace(coalesce(text, lit("")), _IRREGULAR_SPACE, " "), 256)
    )


def duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Exactly one row per ``text_digest`` is kept, even among identical rows: one with the lowest id, with null ids
    sorted last. Null and empty texts are duplicates of each other, but not of whitespace-only text.
    """
    digests = docs.select("doc_id", text_digest(col("text")).alias("digest"))
    digests = tasks.store(digests.withColumn("row", monotonically_increasing_id()))
    unique, candidates = DuplicateBloomFilter.of(digests, max_filter_bytes).split(
        digests
    )
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = candidates.groupBy("digest").agg(first_row, count("*").alias("size"))

    def build_report(
        df: DataFrame, keep_id_col: str, group_size: Column, is_kept: Column
    ) -> DataFrame:
        result_cols = (
            col(keep_id_col).alias("keep_id"),
            group_size.cast("long").alias("group_size"),
            is_kept.alias("kept"),
        )
        return df.select(
            "doc_id", *result_cols, lower(F.hex("digest")).alias("text_sha256")
        )

    joined = join_aggregate(candidates, groups, ["digest"])
    return build_report(unique, "doc_id", lit(1), lit(True)).union(
        build_report(
            joined, "first.doc_id", col("size"), col("row") == col("first.row")
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, with all columns. Partially deduplicates before the shuffle."""
    hashed_docs = docs.select(
        struct("*").alias("row"), "doc_id", text_digest(col("text")).alias("digest")
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        bloom_filter = DuplicateBloomFilter.of(
            tasks.store(hashed_docs.select("digest"), scratch), max_filter_bytes
        )
    unique, candidates = bloom_filter.split(hashed_docs)
    return unique.union(earliest_by_key(candidates, ["digest"], ["doc_id"])).select(
        "row.*"
    )


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter containing every duplicated ``digest``. All bits for a digest are in one 64-bit word."""

    spark: SparkSession
    words: Broadcast

    @classmethod
    def of(
        cls, df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
    ) -> DuplicateBloomFilter:
        """Build partial filters in each task, then merge them in parallel with one range of words per task."""
        spark = df.sparkSession
        n_words = 1 << (df.count() * FILTER_BITS_PER_ROW // 64).bit_length()
        folded_size = min(n_words, 1 << (max_bytes // 8).bit_length() - 1)
        n_partitions = min(
            tasks.task_count(spark, n_words, _WORDS_PER_TASK), folded_size
        )
        exchange = Exchange.of(
            n_partitions, word=pa.int64(), seen=pa.uint64(), again=pa.uint64()
        )
        layout = _FilterLayout(
            n_words, folded_size, -(-folded_size // n_partitions), exchange
        )
        partials = tasks.map_batches(
            df.select(xxhash64("digest")),
            partial(_build_partial_filters, layout=layout),
            PARCEL_SCHEMA,
        )
        merged = tasks.map_batches(
            exchange.deliver(partials),
            partial(_merge, layout=layout),
            "part int, again binary",
        )
        words = np.zeros((n_partitions, layout.part_size), np.uint64)
        for partition_id, seen_again in merged.collect():
            words[partition_id] = np.frombuffer(seen_again, np.uint64)
        return cls(spark, spark.sparkContext.broadcast(words.ravel()[:folded_size]))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows whose ``digest`` is definitely unique and candidate duplicates."""
        is_candidate = tasks.map_column(
            self.spark, xxhash64("digest"), partial(_probe, words=self.words), "boolean"
        )
        return df.where(~is_candidate), df.where(is_candidate)


@dataclass(frozen=True)
class _FilterLayout:
    """Filter sizes in words. Word ``i`` of ``size`` folds onto ``i % folded_size``; a task merges ``part_size`` of those."""

    size: int
    folded_size: int
    part_size: int
    exchange: Exchange


def _words_and_bits(hashes: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    values = hashes.to_numpy()
    mixed = splitmix64(values)
    masks = np.zeros(len(values), np.uint64)
    for i in range(BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed >> 6 * i & 63)
    return values & n_words - 1, masks


def _insert(
    seen: np.ndarray, seen_again: np.ndarray, words: np.ndarray, masks: np.ndarray
) -> None:
    """Set bits in ``seen``, and in ``seen_again`` if already set. Each iteration updates a word at most once."""
    order = np.argsort(words)
    words, masks = words[order], masks[order]
    while len(words):
        is_first = run_starts(words)
        seen_again[words[is_first]] |= seen[words[is_first]] & masks[is_first]
        seen[words[is_first]] |= masks[is_first]
        pending = ~is_first & (seen_again[words] & masks != masks)
        words, masks = words[pending], masks[pending]


def _build_partial_filters(batches: Batches, layout: _FilterLayout) -> Batches:
    """Build both filters from a task's rows and route their non-zero words to the partitions that merge them."""

    def build_filters(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, masks = _words_and_bits(batch[0], layout.size)
        unique_words, indices = np.unique(words, return_inverse=True)
        seen, seen_again = np.zeros((2, len(unique_words)), np.uint64)
        _insert(seen, seen_again, indices, masks)
        return layout.exchange.records(
            unique_words % layout.folded_size // layout.part_size,
            unique_words,
            seen,
            seen_again,
        )

    return layout.exchange.send(
        map(build_filters, tasks.coalesce_batches(batches, BUFFER_BYTES))
    )


def _merge(parcels: Batches, layout: _FilterLayout) -> Batches:
    for partition_id, records in layout.exchange.receive(parcels):
        seen, seen_again = np.zeros(
            (2, layout.size // layout.folded_size * layout.part_size), np.uint64
        )
        for batch in tasks.coalesce_batches(records, BUFFER_BYTES):
            fold, word = np.divmod(batch["word"].to_numpy(), layout.folded_size)
            indices = fold * layout.part_size + word % layout.part_size
            np.bitwise_or.at(seen_again, indices, batch["again"].to_numpy())
            _insert(seen, seen_again, indices, batch["seen"].to_numpy())
        folded = np.bitwise_or.reduce(seen_again.reshape(-1, layout.part_size))
        yield pa.record_batch(
            {"part": np.int32([partition_id]), "again": [folded.tobytes()]}
        )


def _probe(hashes: pa.Array, words: Broadcast) -> pa.Array:
    indices, masks = _words_and_bits(hashes, len(words.value))
    return pa.array(words.value[indices] & masks == masks)
