"""Build word shingle sets and count the shingles exclusive to each text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from almoner.llm import tasks
from almoner.llm.arrays import (
    RollingHash,
    find_first_occurrences,
    splitmix64,
    concat_ranges,
    parent_row_indices,
    run_offsets,
    sort_by_hash,
)
from almoner.llm.exchange import BUFFER_BYTES, PARCEL_SCHEMA, Exchange
from almoner.llm.tasks import Batches
from almoner.llm.words import TokenizedTexts

_TEXT_BYTES_PER_BUCKET = 2**23
_MULTIPLE_TEXTS_KEY = 0


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles, and per-text offsets into them.

    ASCII letters are lower-cased first. A text with fewer than ``width`` words yields one shingle, or none if it has
    no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx = parent_row_indices(counts)
    hashes = RollingHash(words.hashes()).at(
        concat_ranges(words.bounds[:-1], counts),
        np.minimum(words.counts, width)[text_idx],
    )
    keys = hashes + splitmix64(np.arange(len(counts)))[text_idx]
    is_first = find_first_occurrences(
        keys, lambda left, right: keys[left] == keys[right]
    ) == np.arange(len(keys))
    return hashes[is_first], np.searchsorted(
        text_idx[is_first], np.arange(len(counts) + 1)
    )


def count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_solitary`` per ``text_key``: a close lower bound on the number of shingles found in no other text.

    This is the only step that shuffles every shingle, so hashes are truncated to 32 bits. Colliding shingles appear
    shared, which can only lower a count. Frequent shingles are deduplicated per batch before the shuffle.
    """
    n_buckets = tasks.task_count(
        texts.sparkSession, tasks.text_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )
    posting_exchange = Exchange.of(n_buckets, key=pa.uint32(), owner=pa.int64())
    count_exchange = Exchange.of(n_buckets, owner=pa.int64(), count=pa.int64())
    postings = tasks.map_batches(
        texts, partial(_emit_postings, width=width, to=posting_exchange), PARCEL_SCHEMA
    )
    partial_counts = tasks.map_batches(
        posting_exchange.deliver(postings),
        partial(
            _count_exclusive_postings, postings=posting_exchange, to=count_exchange
        ),
        PARCEL_SCHEMA,
    )
    schema = "text_key bigint, n_solitary bigint"
    return tasks.map_batches(
        count_exchange.deliver(partial_counts),
        partial(_sum_partial_counts, tallies=count_exchange),
        schema,
    )


def _emit_postings(batches: Batches, width: int, to: Exchange) -> Batches:
    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = shingle_sets(batch["text"], width)
        return pa.record_batch(
            {
                "hash": hashes,
                "owner": np.repeat(batch["text_key"].to_numpy(), np.diff(offsets)),
            }
        )

    def deduplicate_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = batch["hash"].to_numpy()
        text_keys = batch["owner"].to_numpy().copy()
        first_idx = find_first_occurrences(
            hashes, lambda left, right: hashes[left] == hashes[right]
        )
        text_keys[first_idx[text_keys != text_keys[first_idx]]] = _MULTIPLE_TEXTS_KEY
        is_first = first_idx == np.arange(len(first_idx))
        distinct_hashes = hashes[is_first]
        return to.records(
            (distinct_hashes >> 32) * to.buckets >> 32,
            distinct_hashes.astype(np.uint32),
            text_keys[is_first],
        )

    return to.send(
        map(
            deduplicate_postings,
            tasks.coalesce_batches(
                map(build_postings, tasks.split_batches(batches)), BUFFER_BYTES
            ),
        )
    )


def _count_exclusive_postings(
    parcels: Batches, postings: Exchange, to: Exchange
) -> Batches:
    def count_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
        order, hashes = sort_by_hash(bucket["key"].to_numpy().astype(np.uint64) << 32)
        text_keys = bucket["owner"].to_numpy()[order]
        starts = run_offsets(hashes)[:-1]
        text_keys = text_keys[
            starts[
                np.minimum.reduceat(text_keys, starts)
                == np.maximum.reduceat(text_keys, starts)
            ]
        ]
        text_keys, counts = np.unique(
            text_keys[text_keys != _MULTIPLE_TEXTS_KEY], return_counts=True
        )
        return to.records(text_keys % to.buckets, text_keys, counts)

    return to.send(
        count_bucket(pa.concat_batches(list(records)))
        for _, records in postings.receive(parcels)
    )


def _sum_partial_counts(parcels: Batches, tallies: Exchange) -> Batches:
    for _, records in tallies.receive(parcels):
        sums = (
            pa.Table.from_batches(records)
            .group_by("owner", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from sums.select(["owner", "count_sum"]).rename_columns(
            ["text_key", "n_solitary"]
        ).to_batches()
