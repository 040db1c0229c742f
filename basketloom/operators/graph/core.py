"""The dense core (bipartite k-core) of a set of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize_with_metrics, release
from basketloom.plans.skew import count_by_keys, skew_join

# Broadcast up to this many newly removed ids, so that late iterations scan the entries without shuffling them.
_MAX_BROADCAST_NODES = 200_000


def dense_core(baskets: Baskets, min_items: int, min_baskets: int) -> DataFrame:
    """Return the largest subset of entries with at least ``min_items`` per basket and ``min_baskets`` per item.

    Baskets and items below their minimum degree are pruned until none remain. Each iteration rewrites
    only the degree table. The result has each entry's ``n_items`` and ``n_baskets`` within the core.
    """
    edges = baskets.entries.selectExpr(
        "stack(2, true, basket, item, false, item, basket) AS (is_basket, node, other)"
    )
    node_key = ["is_basket", "node"]
    below_min_degree = col("degree") < when(col("is_basket"), min_items).otherwise(
        min_baskets
    )

    degrees, metrics = materialize_with_metrics(
        count_by_keys(edges, node_key, "degree"), n_weak=count_if(below_min_degree)
    )
    while metrics["n_weak"]:
        removed = degrees.filter(below_min_degree).select(*node_key)
        if metrics["n_weak"] <= _MAX_BROADCAST_NODES:
            removed = broadcast(removed)
        decrements = skew_join(edges, removed, node_key, "left_semi").selectExpr(
            "NOT is_basket", "other", "-1L"
        )
        # Decrementing an already removed node gives it a negative degree, which is filtered out below.
        updated = (
            degrees.filter(~below_min_degree)
            .union(decrements)
            .groupBy(*node_key)
            .agg(F.sum("degree").alias("degree"))
        )
        prev_degrees = degrees
        degrees, metrics = materialize_with_metrics(
            updated.filter("degree > 0"), n_weak=count_if(below_min_degree)
        )
        release(prev_degrees)

    sizes = degrees.filter("is_basket").selectExpr(
        "node AS basket", "degree AS n_items"
    )
    supports = degrees.filter("NOT is_basket").selectExpr(
        "node AS item", "degree AS n_baskets"
    )
    core = skew_join(skew_join(baskets.entries, sizes, ["basket"]), supports, ["item"])
    return core.select("basket", "item", "n_items", "n_baskets")
