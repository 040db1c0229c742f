"""Group near-duplicate pairs into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from basketloom.operators.graph.components import connected_components
from basketloom.plans.materialize import materialize, release
from basketloom.plans.skew import skew_join


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small, task-local graph with the minimum node in its component.

    This lets a task emit just one edge per node, regardless of how many pairs it found.
    """
    roots = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component, and materialize the result.

    ``nodes`` has one row per ``node``, and each row of ``edges`` connects ``node`` to ``other``.
    """
    components = connected_components(edges, "node", "other")
    assigned_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labeled_nodes = skew_join(assigned_nodes, component_ids, ["component"], "left")
    result = materialize(
        labeled_nodes.withColumn("component_id", coalesce("component_id", "first_id"))
    )
    release(components)
    return result
