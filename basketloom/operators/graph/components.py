"""Connected components, and their use in detecting rings (clusters of similar users)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from basketloom.operators.baskets import Baskets
from basketloom.operators.similarity.baskets import find_similar_sets
from basketloom.operators.similarity.twins import deduplicate_baskets
from basketloom.plans.materialize import materialize, materialize_with_metrics, release
from basketloom.plans.skew import skew_join


def _symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.selectExpr(
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, other)"
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with an edge to another node, and its ``component``: the minimum reachable node id.

    Large-star and small-star steps alternate until both endpoints of every edge agree on the minimum
    node. In practice the number of iterations is logarithmic, regardless of the graph's diameter
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014). No step collects a
    node's adjacency list.
    """
    ordered = edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while True:
        directed_edges = _symmetrize_edges(edges, "high", "low")
        nodes = materialize(
            directed_edges.groupBy("node").agg(
                expr("least(node, min(other)) AS component")
            )
        )
        # Large-star: connect each node's larger neighbours to the minimum of itself and its neighbours.
        rewired = (
            skew_join(edges, nodes.toDF("low", "lowest"), ["low"])
            .selectExpr("high", "lowest AS low")
            .distinct()
        )
        large_star, metrics = materialize_with_metrics(
            skew_join(rewired, nodes.toDF("high", "component"), ["high"]),
            n_split=expr("count_if(low != component)"),
        )
        if not metrics["n_split"]:
            return nodes
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_ids = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = skew_join(large_star, min_ids, ["high"]).selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )
        prev_edges = edges
        edges = materialize(small_star.distinct())
        release(prev_edges, nodes, large_star)


def cluster_similar_baskets(
    baskets: Baskets, threshold: float, larger_than: int = 0
) -> DataFrame:
    """Cluster baskets with more than ``larger_than`` items into components of the exact similarity graph.

    Returns one row per linked ``basket``; ``ring_id`` is the minimum basket id in its cluster. Identical
    baskets are deduplicated and counted rather than paired, so cost stays linear in the number of duplicates.
    """
    deduplicated = deduplicate_baskets(baskets, larger_than)
    sets = deduplicated.sets.selectExpr(
        "set_id AS node", "n_owners AS n", "first_owner"
    )
    edges = materialize(
        find_similar_sets(deduplicated, threshold).select("set_a", "set_b")
    )
    linked_owner_counts = materialize(
        skew_join(
            _symmetrize_edges(edges, "set_a", "set_b"),
            sets.selectExpr("node AS other", "n"),
            ["other"],
            "left",
        )
        .groupBy("node")
        .agg(F.sum("n").alias("n_linked"))
    )
    set_components = materialize(
        sets.join(linked_owner_counts, "node", "left")
        .withColumn("n_links", expr("n - 1 + coalesce(n_linked, 0)"))
        .filter("n_links > 0")
        .join(connected_components(edges, "set_a", "set_b"), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = set_components.groupBy("component").agg(
        F.min("first_owner").alias("ring_id"), F.sum("n").alias("ring_size")
    )
    clustered = skew_join(set_components, clusters, ["component"]).withColumnRenamed(
        "node", "set_id"
    )
    return skew_join(deduplicated.owners, clustered, ["set_id"]).selectExpr(
        "owner AS basket", "ring_id", "ring_size", "n_links"
    )
