"""Test deduplication, join, ordered group, history and graph operators against plain Python reference results."""

import random
from collections import defaultdict, deque
from itertools import pairwise

from pyspark.sql.functions import col, count_distinct, expr, when

from almoner.operators.dedup import earliest_by_key, latest_by_key
from almoner.operators.frames import create_small_df
from almoner.operators.graph import connected_components, find_reachable_nodes
from almoner.operators.history import merge_snapshot, open_versions
from almoner.operators.joins import (
    join_aggregate,
    diff_tables,
    find_orphan_keys,
    semi_join,
    anti_join,
)
from almoner.operators.ordering import OrderedGroups
from almoner.operators.salting import NUM_SALTS, KeySalter, salted_join
from almoner.storage.scratch import ScratchFolder
from tests.support import to_multiset, index_by_key, configured, parse_timestamp


def test_deduplication_keeps_one_whole_row_per_key(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, 1, "x"),
        (None, None, "undated"),
    ]
    df = create_small_df(spark, versions, "key string, version int, value string")
    assert to_multiset(latest_by_key(df, ["key"], ["version"])) == to_multiset(
        [("a", 2, None), (None, None, "undated")]
    )
    assert to_multiset(earliest_by_key(df, ["key"], ["version"])) == to_multiset(
        [("a", 1, "old"), (None, 1, "x")]
    )


def test_null_keys_match_in_null_safe_joins_but_count_as_orphans(spark):
    df = create_small_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    keys_df = create_small_df(spark, [("a",), ("a",), (None,)], "key string")
    assert to_multiset(semi_join(df, keys_df)) == to_multiset(
        [("a", 1), ("a", 2), (None, 4)]
    )
    assert to_multiset(anti_join(df, keys_df)) == to_multiset([("b", 3)])
    assert to_multiset(find_orphan_keys(df, keys_df, "key")) == to_multiset(
        [("b", 1), (None, 1)]
    )
    assert to_multiset(
        join_aggregate(df, keys_df.groupBy("key").count(), ["key"])
    ) == to_multiset([("a", 1, 2), ("a", 2, 2), (None, 4, 1)])
    assert to_multiset(salted_join(df, keys_df, "key", spread_by="n")) == to_multiset(
        df.join(keys_df, "key")
    )


def test_hot_keys_use_all_salts_and_few_other_keys_are_replicated(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    df = spark.range(6000).select("id", key.alias("key"))
    salter = KeySalter.of_hot_keys(df, "key", spread_by="id")

    salt_counts_df = (
        salter.salt(df, "key").groupBy("key").agg(count_distinct("_salt").alias("n"))
    )
    assert index_by_key(salt_counts_df.where("n > 1"), "key", "n") == {
        "hot": NUM_SALTS,
        None: NUM_SALTS,
    }
    assert (
        salter.repeat(df.select("key").distinct(), "key").where("_salt = 1").count()
        <= 100
    )


def test_diff_tables_reports_changed_columns(spark):
    schema = "key int, x string, y string"
    old_df = create_small_df(
        spark, [(1, None, "same"), (2, None, "b"), (3, None, None)], schema
    )
    new_df = create_small_df(
        spark, [(1, None, "same"), (2, "", "B"), (4, None, None)], schema
    )
    diff_df = diff_tables(old_df, new_df, "key", ["x", "y"]).drop("old", "new")
    assert to_multiset(diff_df) == to_multiset(
        [(2, "changed", "x,y"), (3, "removed", None), (4, "added", None)]
    )


def test_rank_lag_and_lead_span_partitions_of_a_large_group(spark):
    groups = {"hot": list(range(0, 900, 3)), "pair": [1, 2], "single": [6]}
    rows = [(key, n) for key, numbers in groups.items() for n in numbers]
    random.Random(1).shuffle(rows)

    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ScratchFolder(spark) as scratch:
        ordered = OrderedGroups.of(
            create_small_df(spark, rows, "key string, n int"), ["key"], ["n"], scratch
        )
        assert ordered.sliced.where("key = 'hot'").drop("n").distinct().count() > 4
        filtered = ordered.where(~col("n").between(200, 600))
        actual = to_multiset(
            filtered.with_rank("rank")
            .with_previous("before", col("n"))
            .with_next("after", col("n"))
            .rows
        )

    expected = []
    for key, numbers in groups.items():
        padded = [None, *[n for n in numbers if not 200 <= n <= 600], None]
        expected += [
            (key, padded[i], i, padded[i - 1], padded[i + 1])
            for i in range(1, len(padded) - 1)
        ]
    assert actual == to_multiset(expected)


def test_with_latest_forward_fills_across_all_null_partitions(spark):
    value = when(col("id").isin(5, 700), col("id"))
    df = spark.range(900).select((col("id") < 800).alias("key"), "id")
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ScratchFolder(spark) as scratch:
        latest_by_id = index_by_key(
            OrderedGroups.of(df, ["key"], ["id"], scratch)
            .with_latest("last", value)
            .rows,
            "id",
            "last",
        )
    assert latest_by_id == {
        n: 5 if 5 <= n < 700 else 700 if 700 <= n < 800 else None for n in range(900)
    }


def test_merge_snapshot_closes_missing_keys_only_when_requested(spark):
    first_ts = parse_timestamp("2025-01-01")
    second_ts = parse_timestamp("2025-02-01")
    schema = "id int, code string, note string"
    history_df = open_versions(
        create_small_df(spark, [(1, None, "a"), (2, "N", "a"), (3, None, "a")], schema),
        first_ts,
    )
    snapshot_df = create_small_df(
        spark, [(1, None, "untracked edit"), (2, None, "a"), (4, None, "a")], schema
    )
    present_key_versions = [
        (1, None, "a", first_ts, None),
        (2, "N", "a", first_ts, second_ts),
        (2, None, "a", second_ts, None),
        (4, None, "a", second_ts, None),
    ]
    for close_missing, expected_valid_to in ((False, None), (True, second_ts)):
        merged_df = merge_snapshot(
            history_df, snapshot_df, "id", ["code"], second_ts, close_missing
        )
        assert to_multiset(merged_df) == to_multiset(
            [*present_key_versions, (3, None, "a", first_ts, expected_valid_to)]
        )


def compute_hop_distances(edges: list[tuple], origin: str) -> dict[str, int]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops, queue = {origin: 0}, deque([origin])
    while queue:
        node = queue.popleft()
        for target in adjacency[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def test_connected_components_span_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = [f"c{n}" for n in range(300)]
    rng.shuffle(chain)
    edges = [*pairwise(chain), ("loop", "loop"), ("", "é"), ("é", "")]
    edges += [(f"s{n}", "s50") for n in range(100)]
    edges += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {
        node: min(compute_hop_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }

    with ScratchFolder(spark) as scratch:
        actual = to_multiset(
            connected_components(
                create_small_df(spark, edges, "src string, dst string"), scratch
            )
        )
    assert actual == to_multiset(
        entry for entry in component_by_node.items() if entry[0] != entry[1]
    )


def test_reachability_returns_shortest_distances_and_handles_cycles(spark):
    edges = [
        *pairwise("abcdefa"),
        ("a", "c"),
        ("a", "c"),
        ("d", "d"),
        ("x", "e"),
        ("f", "leaf"),
    ]
    edges += [*pairwise("eghijklmnb"), ("m", "x")]
    origins = ["a", "x", "leaf"]
    with ScratchFolder(spark) as scratch:
        origins_df = create_small_df(spark, zip(origins), "origin string")
        actual = to_multiset(
            find_reachable_nodes(
                create_small_df(spark, edges, "src string, dst string"),
                origins_df,
                scratch,
            )
        )
    assert actual == to_multiset(
        (o, node, hops)
        for o in origins
        for node, hops in compute_hop_distances(edges, o).items()
        if hops
    )
