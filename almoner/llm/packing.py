"""Pack tokenised documents into training sequences without splitting documents that fit in one sequence."""

from __future__ import annotations

import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from almoner.llm import tasks
from almoner.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    run_offsets,
)
from almoner.llm.bin_search import best_fit_decreasing, improve_by_swaps
from almoner.llm.tasks import Batches
from almoner.llm.tokens import ENCODE_SLICE_BYTES, Tokenization

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    group_pieces: int = 8192,
    max_sweeps: int = 8,
) -> DataFrame:
    """Tokenise documents and bin-pack them into as few sequences of ``capacity`` tokens as the heuristic can find.

    Longer documents are split into full-length pieces; only the first may be shorter. Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (token offset within the document), ``length``, ``ids_crc32`` (checksum of the
    token ids as little-endian uint32), ``ids`` (as ``tokenization.id_type()``), ``sequence_id`` and ``offset``.

    Null or empty text encodes to just the end token. All rows are packed, including duplicates and rows with null ids.
    """
    split_fn = partial(
        _tokenise_and_split,
        tokenization=tokenization,
        id_type=tokenization.id_type(),
        capacity=capacity,
    )
    pieces = tasks.map_batches(tasks.select_id_and_text(docs), split_fn, _PIECE_SCHEMA)
    pieces = tasks.store(pieces.withColumn("item", monotonically_increasing_id()))
    is_full = col("length") == capacity
    full_pieces = pieces.where(is_full).withColumns(
        {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    )
    short_pieces = pieces.where(~is_full)
    packed_pieces = short_pieces.join(
        assign_sequences(short_pieces, capacity, group_pieces, max_sweeps), "item"
    )
    return full_pieces.unionByName(packed_pieces).drop("item")


def assign_sequences(
    items: DataFrame, capacity: int, group_size: int, max_sweeps: int
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``item``, whose ``length`` must be from 1 to ``capacity``.

    Items are hash-partitioned into groups of about ``group_size``. Each group reflects the corpus's length
    distribution and is packed independently, so partitioning costs less than one extra sequence per group.
    A sequence's id is the id of its first item.
    """
    n_groups = max(-(-items.count() // group_size), 1)
    grouped_items = items.select(
        "item",
        "length",
        pmod(xxhash64("item"), lit(n_groups)).cast("int").alias("group"),
    )
    return tasks.map_batches(
        grouped_items.repartitionById(
            tasks.task_count(items.sparkSession, n_groups, 32), "group"
        ).sortWithinPartitions("group", "item"),
        partial(_place, capacity=capacity, max_sweeps=max_sweeps),
        "item bigint, sequence_id bigint, offset bigint",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenise_and_split(
    batches: Batches, tokenization: Tokenization, id_type: np.dtype, capacity: int
) -> Batches:
    for batch in tasks.split_batches(batches, limit=ENCODE_SLICE_BYTES):
        token_ids, offsets = tokenization.encode(batch["text"])
        n_tokens = np.diff(offsets)
        piece_counts = -(-n_tokens // capacity)
        row_idx = parent_row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        starts = np.maximum(
            n_tokens[row_idx] - (piece_counts[row_idx] - piece_idx) * capacity, 0
        )
        bounds = np.append(offsets[row_idx] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:stop])
                    for start, stop in pairwise(bounds.tolist())
                ],
                "ids": to_binary_array(token_ids.astype(id_type), bounds),
            }
        )


def _place(batches: Batches, capacity: int, max_sweeps: int) -> Batches:
    for _, group_batches in tasks.iter_groups(batches, "group"):
        group = pa.concat_batches(list(group_batches))
        items = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins = improve_by_swaps(
            lengths, best_fit_decreasing(lengths, capacity), capacity, max_sweeps
        )
        order = np.argsort(bins, kind="stable")
        bin_offsets = run_offsets(bins[order])
        first_idx = np.repeat(bin_offsets[:-1], np.diff(bin_offsets))
        token_offsets = lengths_to_offsets(lengths[order])
        items = items[order]
        yield pa.record_batch(
            {
                "item": items,
                "sequence_id": items[first_idx],
                "offset": token_offsets[:-1] - token_offsets[first_idx],
            }
        )
