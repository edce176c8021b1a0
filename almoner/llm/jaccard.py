"""Exact Jaccard similarity self-join on word shingles, implemented as a T-occurrence query.

A set of n shingles requires an overlap of at least T = ceil(similarity * n), so any match must appear in one of its
posting lists other than the T - 1 longest. This prefix filter is used to co-locate candidates in Spark:

1. Prune texts with more than n - T exclusive shingles, which cannot match, and deduplicate identical sets.
2. Keep each remaining set's short posting lists. Lists that start with the same set, the *pivot*, form one cell.
   A pair is found via its rarest common shingle, so rarer shingles do not count toward a set's overlap bound (*reach*).
3. Run DivideSkip on each cell. Large cells are hash-partitioned into blocks, with the most central set copied to each.
4. In large cells, compare the sets not yet connected to the largest component against every block.

No candidate is dropped, and clusters are found without enumerating all pairs in a group. The only source of error is
64-bit hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from almoner.llm import tasks
from almoner.llm.arrays import to_binary_array, splitmix64, lengths_to_offsets, row_sums
from almoner.llm.divide_skip import every_link, spanning_links
from almoner.llm.shingles import shingle_sets, count_exclusive_shingles
from almoner.llm.tasks import Batches
from almoner.operators.dedup import earliest_by_key
from almoner.operators.graph import connected_components
from almoner.operators.joins import join_aggregate
from almoner.storage.scratch import ScratchFolder

_DOC_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    ``block_sets`` and ``block_shingles`` are approximate limits on block size. They do not affect the results.
    """

    min_percent: int = 75
    shingle_words: int = 5
    block_shingles: int = 2**19
    block_sets: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    ``component_id`` is the minimum id in the connected component, and is null only if all of its ids are null. Null
    texts and texts without words have no shingles and never match. Rows sharing an id are clustered by their own text.
    """
    return _assign_clusters(docs, similarity or SimilarityConfig()).select(
        tasks.original_id().alias("doc_id"),
        "n_shingles",
        tasks.original_id("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep the row with the minimum id per cluster, with all columns. Rows with the same id and text count as one."""
    duplicates = _assign_clusters(docs, similarity or SimilarityConfig()).where(
        struct(*_DOC_KEY) != col("leader")
    )
    rows = earliest_by_key(
        docs.select(struct("*").alias("row"), *_doc_key_columns()), _DOC_KEY, ["doc_id"]
    )
    return rows.join(
        tasks.store(duplicates.select(*_DOC_KEY).distinct()), _DOC_KEY, "left_anti"
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their set's representative.

    Pairs have ``doc_id``, a greater ``other_id`` and their ``similarity``; each id is the minimum among documents with
    the same set. The mapping has ``doc_id`` and that ``representative_id`` for every row with words. Unlike the
    clustering output, the number of pairs can be quadratic in the size of a near-duplicate group.
    """
    similarity = similarity or SimilarityConfig()
    with ScratchFolder(docs.sparkSession) as scratch:
        rows = _compute_shingles(docs, similarity, scratch).where(col("n_shingles") > 0)
        sets = _distinct_sets(rows, scratch)
        min_ids = rows.groupBy("set_key").agg(F.min("doc_id").alias("least"))
        own_block = _hash_block_id("blocks")
        other_block = col("other")
        replicated = _assign_cells(sets, similarity, scratch).withColumn(
            "other", explode(_all_block_ids("blocks"))
        )
        search_key = xxhash64(
            "pivot", least(own_block, other_block), greatest(own_block, other_block)
        ).alias("search")
        label = (
            when(own_block == other_block, col("node"))
            .otherwise(own_block)
            .alias("label")
        )
        edges = _find_edges(
            replicated.select(search_key, "node", "reach", label),
            sets,
            every_link,
            similarity,
        )
        edges = edges.withColumns(
            {"src": least("src", "dst"), "dst": greatest("src", "dst")}
        ).distinct()
        for endpoint in ("src", "dst"):
            edges = edges.join(
                sets.select(
                    col("node").alias(endpoint), col("doc_id").alias(f"{endpoint}_id")
                ),
                endpoint,
            )
        pairs = edges.withColumns(
            {"low": least("src_id", "dst_id"), "high": greatest("src_id", "dst_id")}
        )
        id_cols = tasks.original_id("low").alias("doc_id"), tasks.original_id(
            "high"
        ).alias("other_id")
        member_cols = tasks.original_id().alias("doc_id"), tasks.original_id(
            "least"
        ).alias("representative_id")
        members = join_aggregate(rows, min_ids, ["set_key"]).select(*member_cols)
        return tasks.store(pairs.select(*id_cols, "similarity")), tasks.store(members)


def _doc_key_columns() -> list[Column]:
    return [
        tasks.sortable_id().alias("doc_id"),
        xxhash64(coalesce("text", lit(""))).alias("text_key"),
    ]


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key and ``n_shingles``, with its cluster's size and representative key (``leader``)."""
    with ScratchFolder(docs.sparkSession) as scratch:
        rows = _compute_shingles(docs, similarity, scratch)
        sets = _distinct_sets(rows, scratch)
        set_components = sets.join(
            _find_components(sets, similarity, scratch), "node", "left"
        ).select("set_key", coalesce("component", "node").alias("component"))
        clustered = (
            rows.where(col("n_shingles") > 0)
            .join(set_components, "set_key", "left")
            .drop("shingles")
        )
        clustered = clustered.withColumn(
            "set_key", when(col("component").isNull(), col("set_key"))
        )
        clustered = tasks.store(clustered, scratch)
        representatives = clustered.groupBy("component", "set_key").agg(
            F.min(struct(*_DOC_KEY)).alias("leader"), count("*").alias("component_size")
        )
        assignments = join_aggregate(
            clustered, representatives, ["component", "set_key"]
        ).drop("component", "set_key")
        empty_docs = rows.where(col("n_shingles") == 0).withColumns(
            {"leader": struct(*_DOC_KEY), "component_size": lit(1)}
        )
        return tasks.store(assignments.union(empty_docs.select(*assignments.columns)))


def _compute_shingles(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Compute each row's set size and 128-bit ``set_key``, plus its ``shingles`` if enough are shared for a match."""
    texts = docs.select(*_doc_key_columns(), col("text").cast("string"))
    exclusive_counts = tasks.store(
        count_exclusive_shingles(texts.drop("doc_id"), similarity.shingle_words),
        scratch,
    )
    signatures = tasks.map_batches(
        texts.join(exclusive_counts, "text_key", "left"),
        partial(_compute_set_signatures, similarity=similarity),
        "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, shingles array<bigint>",
    )
    return tasks.store(signatures, scratch)


def _distinct_sets(rows: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Deduplicate candidate sets, keeping the minimum ``doc_id``, and assign ``node`` ids in order of ``size``."""
    distinct = earliest_by_key(
        rows.where(F.size("shingles") > 0), ["set_key"], ["doc_id"]
    )
    by_size = (
        distinct.drop("text_key")
        .withColumnRenamed("n_shingles", "size")
        .orderBy("size", "set_key")
    )
    return tasks.store(
        by_size.withColumn("node", monotonically_increasing_id()), scratch
    )


def _find_edges(
    members: DataFrame, sets: DataFrame, find: Callable, similarity: SimilarityConfig
) -> DataFrame:
    """Partition sets by ``search`` key, sort by descending centrality, and run ``find`` on each group to get edges."""
    partitioned = members.join(
        sets.select("node", "size", "shingles"), "node"
    ).repartition("search")
    return tasks.map_batches(
        partitioned.sortWithinPartitions("search", desc(_centrality_score())),
        partial(_search_blocks, find=find, min_percent=similarity.min_percent),
        "src bigint, dst bigint, similarity double",
    )


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    def find_spanning_edges(members: DataFrame) -> DataFrame:
        return tasks.store(
            _find_edges(members, sets, spanning_links, similarity).select("src", "dst"),
            scratch,
        )

    cells = _assign_cells(sets, similarity, scratch)
    block_ids = when(col("node") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    block_members = cells.withColumns(
        {"block": explode(block_ids), "label": col("node")}
    )
    edges = find_spanning_edges(
        block_members.select(
            xxhash64("pivot", "block").alias("search"), "node", "reach", "label"
        )
    )
    components = connected_components(edges, scratch)

    large_cells = cells.where(col("blocks") > 1)
    if large_cells.isEmpty():
        return components
    labelled = large_cells.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    edges = find_spanning_edges(
        _replicate_unmatched_sets(tasks.store(labelled, scratch), similarity)
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(edges.union(components), scratch)
    )


def _assign_cells(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return each set's ``node``, ``size`` and ``reach`` per ``pivot`` cell, with the cell's ``blocks`` and ``hub``."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = join_aggregate(postings, shingle_counts, ["shingle"]).withColumn(
        "place", row_number().over(frequency_window).cast("long")
    )
    percent = similarity.min_percent
    rank = col("place")
    size = col("size")
    # The smaller set in a pair needs a larger fraction of its shingles to overlap, so it can use a shorter prefix.
    in_short_prefix = ((100 + percent) * rank >= 2 * percent * size).alias("as_smaller")
    prefixes = ranked.where(100 * rank >= percent * size).select(
        "shingle", "node", "size", "place", in_short_prefix
    )
    prefixes = tasks.store(prefixes, scratch)

    # Node ids are ordered by size, so both minima come from the same set.
    min_aggs = [F.min(when(col("as_smaller"), col(name))) for name in ("node", "size")]
    pivots = prefixes.groupBy("shingle").agg(
        min_aggs[0].alias("pivot"),
        min_aggs[1].alias("least"),
        F.max("node").alias("last"),
    )
    candidates = join_aggregate(
        prefixes, pivots.where(col("pivot") < col("last")), ["shingle"]
    )
    may_match = (col("node") >= col("pivot")) & (
        (100 + percent) * rank >= percent * (size + col("least"))
    )
    members = (
        candidates.where(may_match)
        .groupBy("pivot", "node", "size")
        .agg(F.max(rank).alias("reach"))
    )
    members = tasks.store(members, scratch)
    cell_aggs = _block_count(similarity).alias("blocks"), F.max(_centrality_score())[
        "node"
    ].alias("hub")
    return join_aggregate(members, members.groupBy("pivot").agg(*cell_aggs), ["pivot"])


def _replicate_unmatched_sets(
    cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate sets outside a cell's largest component to all blocks in batches; every missing edge involves one."""
    component_sizes = cells.groupBy("pivot", "label").agg(F.sum("size").alias("volume"))
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(struct("volume", "label"))["label"].alias("main")
    )
    unmatched = join_aggregate(cells, largest_components, ["pivot"]).where(
        col("label") != col("main")
    )
    batch_counts = unmatched.groupBy("pivot").agg(
        _block_count(similarity).alias("turns")
    )
    build_side = join_aggregate(cells, batch_counts, ["pivot"]).withColumns(
        {"block": _hash_block_id("blocks"), "turn": explode(_all_block_ids("turns"))}
    )
    probe_side = join_aggregate(unmatched, batch_counts, ["pivot"]).withColumns(
        {"block": explode(_all_block_ids("blocks")), "turn": _hash_block_id("turns")}
    )
    members = build_side.unionByName(probe_side.drop("main"))
    return members.select(
        xxhash64("pivot", "block", "turn").alias("search"), "node", "reach", "label"
    ).distinct()


def _block_count(similarity: SimilarityConfig) -> Column:
    required_blocks = greatest(
        F.sum("size") / similarity.block_shingles, count("*") / similarity.block_sets
    )
    return least(ceil(required_blocks), count("*"))


def _centrality_score() -> Column:
    """Score a set by the shingles it may share with its cell minus its remaining shingles."""
    return struct(2 * col("reach") - col("size"), "node")


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _compute_set_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in tasks.split_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        key_halves = np.column_stack(
            [
                row_sums(hashes, offsets, np.uint64),
                row_sums(splitmix64(hashes), offsets, np.uint64),
            ]
        )
        may_match = (
            100 * (sizes - batch["n_solitary"].fill_null(0).to_numpy())
            >= similarity.min_percent * sizes
        )
        candidate_hashes = hashes[np.repeat(may_match, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": sizes,
                "set_key": to_binary_array(
                    key_halves.ravel(), 2 * np.arange(len(offsets))
                ),
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes * may_match), candidate_hashes
                ),
            }
        )


def _search_blocks(batches: Batches, find: Callable, min_percent: int) -> Batches:
    def iter_edge_batches() -> Batches:
        for _, parts in tasks.iter_groups(batches, "search"):
            block = pa.concat_batches(list(parts))
            nodes, sizes, overlap_bounds, labels = (
                block[name].to_numpy() for name in ("node", "size", "reach", "label")
            )
            tokens = block["shingles"].flatten().to_numpy()
            if edges := list(
                find(
                    tokens,
                    lengths_to_offsets(sizes),
                    overlap_bounds,
                    labels,
                    min_percent,
                )
            ):
                queries, matches, overlaps = np.transpose(edges)
                similarities = overlaps / (sizes[queries] + sizes[matches] - overlaps)
                yield pa.record_batch(
                    {
                        "src": nodes[queries],
                        "dst": nodes[matches],
                        "similarity": similarities,
                    }
                )

    return tasks.coalesce_batches(iter_edge_batches(), 2**16)
