"""Deduplicate passages across a corpus using super-k-mer partitioning, keeping the first occurrence.

A window's *minimiser* is the smallest hash among its short word n-grams. Equal windows have equal minimisers, and
adjacent windows usually share one. Each such run of windows is therefore shuffled to its minimiser's bucket as a single
string, which cuts shuffle volume from about twenty times the text size to about three. Sorting a bucket groups equal
windows. They are compared word by word, so hashes only affect partitioning, never whether a window is removed.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, length, struct, xxhash64

from almoner.llm import tasks
from almoner.llm.arrays import (
    RollingHash,
    to_binary_array,
    span_mask,
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    row_sums,
    run_offsets,
    run_starts,
)
from almoner.llm.exchange import BUFFER_BYTES, PARCEL_SCHEMA, Exchange
from almoner.llm.tasks import Batches
from almoner.llm.words import TokenizedTexts

MINIMISER_WORDS = 3

# Cap on the number of minimisers treated as hot keys, since the list is sent to every task.
MAX_HOT_MINIMISERS = 2**20

_SAMPLED_BYTES_PER_BUCKET = 2**16

# Start position of a string or window. ``variant`` is a hash of the text that distinguishes rows with the same id.
_POSITION_FIELDS = {"doc_id": pa.int64(), "variant": pa.int32(), "start": pa.int32()}


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, bucket_bytes: int = 2**23
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position, and are matched against the original input. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single
    spaces). Texts shorter than a window keep all their words, and null text becomes empty. Rows with the same id are
    ordered by text hash. Rows with the same id and text count as one document and all get the same result.
    """
    texts = _with_text_keys(docs)
    spans = _find_repeated_spans(texts, window_words, bucket_bytes)
    spans_per_text = spans.groupBy("doc_id", "variant").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    cleaned = tasks.map_batches(
        texts.join(tasks.store(spans_per_text), ["doc_id", "variant"], "left"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )
    return cleaned.withColumn("doc_id", tasks.original_id())


def _with_text_keys(docs: DataFrame) -> DataFrame:
    key_cols = tasks.sortable_id().alias("doc_id"), F.hash("text").alias("variant")
    return tasks.select_id_and_text(docs).select(*key_cols, "text")


@dataclass(frozen=True)
class _Routing:
    """Partitioning scheme for windows. To reduce skew, those with a hot (``crowded``) minimiser use their own hash."""

    window_words: int
    exchange: Exchange
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def strings(self, batches: Batches) -> Batches:
        """Yield the position, ``stop``, ``words`` and ``minimiser`` of each run of windows sharing a minimiser."""
        for batch in tasks.split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            starts = words.window_starts(self.window_words)
            minimisers = self._minimisers(words, starts)
            run_bounds = run_offsets(minimisers, words.texts[starts])
            span_starts = starts[run_bounds[:-1]]
            span_stops = starts[run_bounds[1:] - 1] + self.window_words
            sizes = words.offsets[span_stops] - words.offsets[span_starts]
            for chunk in chunk_by_size(sizes, tasks.SLICE_BYTES):
                row_idx = words.texts[span_starts[chunk]]
                byte_idx = concat_ranges(
                    words.offsets[span_starts[chunk]], sizes[chunk]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_idx),
                        "variant": batch["variant"].take(row_idx),
                        "start": (span_starts[chunk] - words.bounds[row_idx]).astype(
                            np.int32
                        ),
                        "stop": (span_stops[chunk] - words.bounds[row_idx]).astype(
                            np.int32
                        ),
                        "words": to_binary_array(
                            words.data.take(byte_idx), lengths_to_offsets(sizes[chunk])
                        ),
                        "minimiser": minimisers[run_bounds[chunk]].view(np.int64),
                    }
                )

    def _minimisers(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        width = min(MINIMISER_WORDS, self.window_words)
        rolling_hash = RollingHash(words.hashes())
        min_hashes = rolling_hash.at(np.arange(len(words) - width + 1), width)
        n_covered = 1
        while step := min(n_covered, self.window_words - width + 1 - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        minimisers = min_hashes[starts]
        if len(self.crowded):
            is_hot = (
                self.crowded.take(
                    np.searchsorted(self.crowded, minimisers), mode="clip"
                )
                == minimisers
            )
            minimisers[is_hot] = rolling_hash.at(starts[is_hot], self.window_words)
        return minimisers


def _find_repeated_spans(
    texts: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    n_buckets = tasks.task_count(
        texts.sparkSession, 3 * tasks.text_bytes(texts), bucket_bytes
    )
    exchange = Exchange.of(
        n_buckets, **_POSITION_FIELDS, stop=pa.int32(), words=pa.binary()
    )
    routing = _with_hot_minimisers(
        _Routing(window_words, exchange), texts, bucket_bytes
    )
    return tasks.map_batches(
        exchange.deliver(
            tasks.map_batches(
                texts, partial(_route_to_buckets, routing=routing), PARCEL_SCHEMA
            )
        ),
        partial(_find_bucket_spans, routing=routing, bucket_bytes=bucket_bytes),
        "doc_id bigint, variant int, start int, stop int",
    )


def _with_hot_minimisers(
    routing: _Routing, texts: DataFrame, bucket_bytes: int
) -> _Routing:
    """Mark minimisers whose distinct strings alone would fill a bucket as hot. Sampling affects routing, not results."""
    fraction = min(_SAMPLED_BYTES_PER_BUCKET / bucket_bytes, 1.0)
    strings = tasks.map_batches(
        texts.sample(fraction, seed=0),
        lambda batches: (
            batch.select(["minimiser", "words"]) for batch in routing.strings(batches)
        ),
        "minimiser bigint, words binary",
    )
    distinct_strings = strings.select(
        "minimiser", xxhash64("words"), length("words").alias("size")
    ).distinct()
    loads = (
        distinct_strings.groupBy("minimiser")
        .agg(F.sum("size").alias("load"))
        .where(col("load") > fraction * bucket_bytes)
    )
    hot_minimisers = (
        loads.orderBy(desc("load")).limit(MAX_HOT_MINIMISERS).toArrow()["minimiser"]
    )
    return replace(routing, crowded=np.sort(hot_minimisers.to_numpy().view(np.uint64)))


def _route_to_buckets(batches: Batches, routing: _Routing) -> Batches:
    """Deduplicate strings map-side and send only the first occurrence to its minimiser's bucket.

    This reduces skew from hot passages. Later occurrences are known duplicates, so they are sent without their words
    and distributed across all buckets.
    """

    def iter_records() -> Batches:
        for strings in tasks.coalesce_batches(routing.strings(batches), BUFFER_BYTES):
            distinct_strings, spans = _deduplicate_strings(strings)
            minimiser_buckets = (
                splitmix64(distinct_strings["minimiser"].to_numpy()) % exchange.buckets
            )
            text_buckets = (
                splitmix64(spans["doc_id"].to_numpy() ^ spans["variant"].to_numpy())
                % exchange.buckets
            )
            yield exchange.records(
                text_buckets, *spans.columns, pa.nulls(len(spans), pa.binary())
            )
            yield exchange.records(
                minimiser_buckets, *distinct_strings.drop_columns("minimiser").columns
            )

    exchange = routing.exchange
    return exchange.send(iter_records())


def _find_bucket_spans(
    parcels: Batches, routing: _Routing, bucket_bytes: int
) -> Batches:
    """Yield the spans to remove for each bucket. Hot strings are deduplicated incrementally as batches are read."""
    for _, records in routing.exchange.receive(parcels):
        buffer = []
        for batch in tasks.coalesce_batches(records, 2 * bucket_bytes):
            is_known_duplicate = batch["words"].is_null()
            yield batch.filter(is_known_duplicate).select([*_POSITION_FIELDS, "stop"])
            strings, spans = _deduplicate_strings(
                pa.concat_batches(
                    [*buffer, batch.filter(pc.invert(is_known_duplicate))]
                )
            )
            buffer = [strings]
            yield spans
        yield _find_repeated_windows(buffer[0], routing.window_words)


def _deduplicate_strings(
    strings: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each string and the spans covered by duplicates, both in corpus order."""
    position_cols = [strings[name].to_numpy() for name in _POSITION_FIELDS]
    order = np.lexsort(position_cols[::-1])
    order = order[run_starts(*(values[order] for values in position_cols))]
    string_ids = strings["words"].dictionary_encode().indices.to_numpy()[order]
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(string_ids, return_index=True)[1]] = True
    duplicate_spans = (
        values[order[~is_first]]
        for values in [*position_cols, strings["stop"].to_numpy()]
    )
    return strings.take(order[is_first]), _merge_spans(*duplicate_spans)


def _find_repeated_windows(
    strings: pa.RecordBatch, window_words: int
) -> pa.RecordBatch:
    """Return the spans of windows that duplicate an earlier window. ``strings`` must be in corpus order."""
    words = TokenizedTexts.of_spaced(*from_binary_array(strings["words"]))
    starts = words.window_starts(window_words)
    duplicate_starts = starts[
        words.first_equal_windows(starts, window_words) < np.arange(len(starts))
    ]
    row_idx = np.searchsorted(words.bounds, duplicate_starts, "right") - 1
    doc_id, variant, string_start = (
        strings[name].to_numpy()[row_idx] for name in _POSITION_FIELDS
    )
    start = (string_start + duplicate_starts - words.bounds[row_idx]).astype(np.int32)
    return _merge_spans(doc_id, variant, start, start + window_words)


def _merge_spans(
    doc_id: np.ndarray, variant: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. Within each text, both starts and stops must be in ascending order."""
    is_new_span = run_starts(doc_id, variant)
    is_new_span[1:] |= start[1:] > stop[:-1]
    return pa.record_batch(
        [
            doc_id[is_new_span],
            variant[is_new_span],
            start[is_new_span],
            stop[np.roll(is_new_span, -1)],
        ],
        [*_POSITION_FIELDS, "stop"],
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in tasks.split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        text_starts = words.bounds[batch["spans"].value_parent_indices().to_numpy()]
        start, stop = (
            text_starts + values.to_numpy()
            for values in batch["spans"].flatten().flatten()
        )
        keep_mask = ~span_mask(start, stop, len(words))
        sizes = np.diff(words.offsets)
        cleaned_texts = to_binary_array(
            words.data[np.repeat(keep_mask, sizes)],
            lengths_to_offsets(sizes * keep_mask)[words.bounds],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - row_sums(keep_mask, words.bounds),
                "text": pc.binary_slice(cleaned_texts, 0, -1).view(pa.string()),
            }
        )
