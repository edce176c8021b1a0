"""Data test and lineage reports built from warehouse run events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from almoner.operators.graph import find_reachable_nodes
from almoner.operators.salting import salted_join
from almoner.storage.scratch import ScratchFolder

# Statuses of an executed test, in order of increasing severity.
TEST_STATUSES = ["pass", "warn", "fail"]


def summarize_test_outcomes(run_events: DataFrame) -> DataFrame:
    """Return each data test's run counts by status, latest status and number of runs since it last passed.

    Core tests appear in nearly every run, so this avoids a per-test sort: the last pass is found by aggregation,
    and the failing streak is the number of runs after it.
    """
    statuses = lit(TEST_STATUSES)
    worst_status = element_at(
        statuses, F.max(array_position(statuses, col("status"))).cast("int")
    )
    outcomes = (
        run_events.select("executed_at", "invocation_id", inline("results"))
        .where(col("node").startswith("test.") & col("status").isin(TEST_STATUSES))
        .groupBy("node", "executed_at", "invocation_id")
        .agg(worst_status.alias("status"))
    )
    run_key = struct("executed_at", "invocation_id")
    status = col("status")
    last_pass = col("last_pass")
    last_passes = outcomes.groupBy("node").agg(
        F.max(when(status == "pass", run_key)).alias("last_pass")
    )
    return (
        salted_join(outcomes, last_passes, "node", spread_by="invocation_id")
        .groupBy("node")
        .agg(
            *[count_if(status == name).alias(f"n_{name}") for name in TEST_STATUSES],
            max_by(status, run_key).alias("last_status"),
            F.max("executed_at").alias("last_executed_at"),
            count_if(last_pass.isNull() | (run_key > last_pass)).alias(
                "failing_streak"
            ),
        )
    )


def get_lineage_edges(run_events: DataFrame) -> DataFrame:
    """Return the distinct lineage edges across all runs, where node ``src`` depends on node ``dst``."""
    nodes = run_events.select(inline("results"))
    return (
        nodes.select(col("node").alias("src"), explode("depends_on").alias("dst"))
        .dropna()
        .distinct()
    )


def find_dashboard_upstreams(run_events: DataFrame) -> DataFrame:
    """Return each dashboard's transitive upstream dependencies, with a hop count and a root flag."""
    scratch = ScratchFolder(run_events.sparkSession)
    edges = scratch.materialise(get_lineage_edges(run_events))
    dashboards = edges.where(col("src").startswith("exposure.")).select(
        col("src").alias("origin")
    )
    return (
        find_reachable_nodes(edges, dashboards, scratch)
        .join(edges.select("src").distinct(), col("node") == col("src"), "left")
        .select(
            col("origin").alias("exposure"),
            col("node").alias("upstream_node"),
            "hops",
            col("src").isNull().alias("is_root"),
        )
    )


def assess_change_impact(upstreams: DataFrame) -> DataFrame:
    """Count the dashboards downstream of each source or model, given the output of ``find_dashboard_upstreams``."""
    return upstreams.groupBy(col("upstream_node").alias("node")).agg(
        count("*").alias("n_dashboards"),
        count_if(col("hops") == 1).alias("n_direct"),
        F.max("hops").alias("max_hops"),
    )
