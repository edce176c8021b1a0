"""Reachability and connected components over an edge table with non-null columns ``src`` and ``dst``.

Both algorithms run until convergence, with no depth limit. Every iteration is checkpointed to scratch
storage, which truncates the lineage and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, struct, when

from almoner.operators.frames import union_all
from almoner.operators.joins import join_aggregate
from almoner.storage.scratch import ScratchFolder

HOPS_PER_PASS = 4


def find_reachable_nodes(
    edges: DataFrame, origins: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each ``node`` reachable from each ``origin``, excluding the origin itself, with its minimum ``hops``.

    Runs a breadth-first search from all origins at once. Each iteration's result is materialised before it is compared
    with the visited set. Once that result is small enough to broadcast, as in the long tail of a deep graph, the
    visited set is only scanned and not shuffled again.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    frontier = origins.selectExpr("origin", "origin AS node", "0 AS hops")
    visited_dfs = [frontier]
    join_keys = ["origin", "node"]
    for depth in count(HOPS_PER_PASS, HOPS_PER_PASS):
        levels = union_all(_expand_frontier(frontier, edges))
        reached = scratch.materialise(
            levels.groupBy(*join_keys).agg(F.min("hops").alias("hops"))
        )
        already_visited = union_all(visited_dfs).join(reached, join_keys, "left_semi")
        visited_dfs.append(
            scratch.materialise(reached.join(already_visited, join_keys, "left_anti"))
        )
        frontier = visited_dfs[-1].where(col("hops") == depth)
        if frontier.isEmpty():
            return union_all(visited_dfs[1:])


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> Iterator[DataFrame]:
    for _ in range(HOPS_PER_PASS):
        reached = frontier.join(edges, col("node") == col("src"))
        frontier = reached.selectExpr(
            "origin", "dst AS node", "hops + 1 AS hops"
        ).distinct()
        yield frontier


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each connected ``node`` to the minimum node of its ``component``. The minimum node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    parent_edges = edges.where(col("src") != col("dst")).select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("parent")
    )
    parent_edges = scratch.materialise(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = scratch.materialise(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("node").alias("centre"), col("parent").alias("other")),
        struct(col("parent").alias("centre"), col("node").alias("other")),
    )
    return (
        edges.select(inline(both_directions))
        .groupBy("centre")
        .agg(
            least(F.min("other"), col("centre")).alias("least"),
            F.count("*").alias("degree"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    return (
        _aggregate_neighbours(edges)
        .where((col("least") < col("centre")) & (col("degree") > 1))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to the minimum of that node and its neighbours."""
    joined = join_aggregate(
        edges,
        _aggregate_neighbours(edges).withColumnRenamed("centre", "parent"),
        ["parent"],
    )
    return joined.select("node", col("least").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_aggregate(edges, min_parents, ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )
