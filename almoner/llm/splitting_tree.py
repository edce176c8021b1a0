"""Assign blocks from multiple sources to shards as a global random shuffle would, without sorting the blocks.

The root of a binary tree over the shards holds every source's quota. Each node samples blocks for its left child
without replacement (a multivariate hypergeometric draw) and assigns the rest to its right child. Quotas are therefore
met exactly and shard sizes differ by at most one block. A node's sample depends only on the seed and the node, so
subtrees can be expanded by separate tasks and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from almoner.llm import tasks
from almoner.llm.tasks import Batches

# NumPy's hypergeometric sampler requires a population smaller than 10**9.
MAX_BLOCKS = 10**9 - 1

# A prime larger than any quota, so multiplying by it permutes the residues modulo a quota.
_STRIDE = 2_654_435_761

SOURCES_PER_TREE = 2**16

_LEVELS_PER_STAGE = 8
_NODE_SCHEMA = "shard bigint, stop bigint, source_no array<bigint>, first array<bigint>, count array<bigint>"


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block`` in ``[0, quota)`` for each ``source_no``.

    Each tree node is one row with three integers per source that it has blocks from. To bound the row size,
    each group of ``SOURCES_PER_TREE`` sources gets a separate tree over the same shards.
    """
    quotas = quotas.where(col("quota") > 0).select("source_no", "quota")
    source_groups = quotas.groupBy(floor(col("source_no") / SOURCES_PER_TREE))
    nodes = source_groups.agg(
        sort_array(collect_list(struct("source_no", "quota"))).alias("all")
    ).select(
        lit(0).cast("long").alias("shard"),
        lit(n_shards).cast("long").alias("stop"),
        col("all.source_no").cast("array<bigint>").alias("source_no"),
        transform("all", lambda _: lit(0).cast("long")).alias("first"),
        col("all.quota").cast("array<bigint>").alias("count"),
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = tasks.map_batches(
            nodes, partial(_expand_nodes, seed=seed), _NODE_SCHEMA
        ).repartition("shard")
    allocations = nodes.select(
        "shard", inline(arrays_zip("source_no", "first", "count"))
    ).join(quotas, "source_no")
    draws = allocations.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    block_offset = pmod(xxhash64("source_no", lit(seed)), "quota")
    return draws.select(
        "source_no",
        pmod(col("draw") * _STRIDE + block_offset, "quota").alias("block"),
        "shard",
    )


def _expand_nodes(batches: Batches, seed: int) -> Batches:
    for batch in batches:
        for start, stop, *vectors in zip(*batch.columns, strict=True):
            allocations = np.array([vector.values.to_numpy() for vector in vectors])
            for node in _split_node(
                start.as_py(), stop.as_py(), allocations, _LEVELS_PER_STAGE, seed
            ):
                yield pa.record_batch(
                    [[value] for value in node], names=batch.schema.names
                )


def _split_node(
    start: int, stop: int, allocations: np.ndarray, levels: int, seed: int
) -> Iterator[tuple]:
    """Split the node for shards ``[start, stop)`` up to ``levels`` deep and yield the resulting non-empty nodes."""
    sources, offsets, counts = allocations[:, allocations[2] > 0]
    if not len(sources):
        return
    if not levels or stop - start == 1:
        yield start, stop, sources, offsets, counts
        return
    middle = (start + stop) // 2
    sample_size = int(counts.sum()) * (middle - start) // (stop - start)
    left_counts = np.random.default_rng(
        [seed, start, stop, sources[0]]
    ).multivariate_hypergeometric(counts, sample_size)
    yield from _split_node(
        start, middle, np.array([sources, offsets, left_counts]), levels - 1, seed
    )
    yield from _split_node(
        middle,
        stop,
        np.array([sources, offsets + left_counts, counts - left_counts]),
        levels - 1,
        seed,
    )
