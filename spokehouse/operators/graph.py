"""Iterative graph algorithms built on joins and aggregates. Each iteration is snapshotted to truncate its lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.totals import zero_if_null
from spokehouse.operators.hot_keys import HotKeys
from spokehouse.operators.joins import lookup, with_totals
from spokehouse.sources.frames import union_all
from spokehouse.sources.scratch import snapshot_with_metric, snapshot

STEPS_PER_SNAPSHOT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to ``root``, the smallest node of its component.

    Root nodes are excluded. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink geometrically and the edge count
    never grows. Neighbours are only aggregated to their minimum, so high-degree nodes add no extra cost.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("_smallest")

    def find_min_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
        return links.groupBy(node.alias(node_alias)).agg(F.min(root).alias("_smallest"))

    oriented_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links, changed_count = snapshot_with_metric(
        oriented_edges.where(node != root).distinct()
    )
    while changed_count:
        hot_keys = HotKeys(links, "node")
        large_star = lookup(
            links, find_min_neighbours(links, "root"), ["root"], hot=hot_keys
        ).select(
            node,
            coalesce(min_neighbour, root).alias("root"),
            min_neighbour.isNotNull().alias("_moved"),
        )
        small_star = lookup(
            large_star, find_min_neighbours(large_star, "node"), ["node"]
        ).select(
            when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
            (col("_moved") | (root != min_neighbour)).alias("_moved"),
        )
        deduplicated = small_star.groupBy("node", "root").agg(
            bool_or("_moved").alias("_moved")
        )
        links, changed_count = snapshot_with_metric(deduplicated, count_if("_moved"))
    return links.select("node", "root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` from edges (``source``, ``node``, ``weight``) between ``nodes``.

    Scores are proportional to the expected visits of one random walk from every node. A walk terminates at its first
    teleport, and always teleports from a dangling node. Visits equal 1 plus the damped inflow, so several steps can
    run in one query without a global sum. The maximum absolute change in visits over those steps bounds each node's
    relative error; normalising the scores to sum to 1 at most doubles that error.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    propagate = _build_propagation_step(nodes, edges, damping)
    visits = col("visits")
    teleport_probability = when(col("_dead_end"), 1.0).otherwise(1 - damping)
    metrics = struct(
        F.sum(visits),
        F.sum(visits * teleport_probability),
        F.max(F.abs(visits - col("_before"))),
    )
    estimate = nodes.withColumn("visits", lit(1 / (1 - damping)))
    while True:
        next_estimate = estimate
        for _ in range(STEPS_PER_SNAPSHOT):
            next_estimate = propagate(next_estimate)
        with_previous = next_estimate.join(
            estimate.withColumnRenamed("visits", "_before"), "node"
        )
        result, (total_visits, terminated_walks, max_delta) = snapshot_with_metric(
            with_previous, metrics
        )
        if max_delta <= tolerance / 2:
            return result.select("node", (visits / total_visits).alias("score"))
        # Every walk terminates exactly once. Rescaling to enforce this removes the slowest-decaying error term.
        estimate = result.select(
            "node", (visits * (node_count / terminated_walks)).alias("visits")
        )


def _build_propagation_step(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that advances each node's ``visits`` by one step and flags dangling nodes as ``_dead_end``.

    The visits stay partitioned by node and the edges are shuffled once per query, so a step costs one shuffle.
    Edges are distinct pairs, so a node's degree is bounded by the number of nodes.
    """
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.selectExpr("node AS source", "node", "0 AS weight")
    weighted_edges = with_totals(
        union_all([edges, self_loops]), "source", _outgoing=F.sum("weight")
    )
    transitions = snapshot(
        weighted_edges.select(
            "source", "node", try_divide("weight", "_outgoing").alias("_share")
        )
    )
    next_visits = (1 + damping * F.sum(col("visits") * zero_if_null("_share"))).alias(
        "visits"
    )
    is_dangling = bool_or(col("_share").isNull()).alias("_dead_end")

    def propagate(estimate: DataFrame) -> DataFrame:
        source_visits = estimate.selectExpr("node AS source", "visits").hint(
            "shuffle_hash"
        )
        return (
            transitions.join(source_visits, "source")
            .groupBy("node")
            .agg(next_visits, is_dangling)
        )

    return propagate
