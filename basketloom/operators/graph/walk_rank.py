"""PageRank (Brin and Page, 1998) on the undirected graph of baskets and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from basketloom.functions.hashing import fast_bucket
from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize, materialize_with_metrics
from basketloom.plans.skew import (
    block_count,
    explode_blocks,
    repartition_for_fan_out,
    skew_join,
)

# A node with more edges than this has them salted over several tasks.
EDGES_PER_SALT = 100_000

_CHECKPOINT_INTERVAL = 5


def walk_rank(
    baskets: Baskets,
    n_iterations: int = 20,
    damping: float = 0.85,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Return each ``item``'s ``degree`` and PageRank ``score`` after exactly ``n_iterations`` synchronous updates.

    The graph is bipartite, so the final item scores depend on only one side per iteration.
    The other side is not computed.
    """
    items, metrics = materialize_with_metrics(
        baskets.supports(), n_items=count("*"), largest=F.max("support")
    )
    n_nodes = max(baskets.count + metrics["n_items"], 1)
    edges = materialize(skew_join(baskets.sized_entries(), items, ["item"]))

    # Without hubs, an iteration's sums are already partitioned for the next join, which halves the shuffles.
    has_hubs = max(baskets.census.largest, metrics["largest"] or 0) > edges_per_salt
    join_keys = ["node", "salt"] if has_hubs else ["node"]

    def cache_directed_edges(*cols: str) -> DataFrame:
        """Cache the edges in one direction, partitioned and sorted by the join keys, so that only scores are shuffled."""
        directed_edges = edges.select(*cols).toDF(
            "node", "degree", "target", "target_degree"
        )
        salted = directed_edges.withColumn(
            "salt", fast_bucket(block_count("degree", edges_per_salt), "target")
        ).drop("degree")
        return (
            repartition_for_fan_out(salted, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    def propagate_scores(scores: DataFrame, directed_edges: DataFrame) -> DataFrame:
        contributions = scores.selectExpr("node", "degree", "score / degree AS share")
        if has_hubs:
            contributions = contributions.withColumn(
                "salt", explode_blocks(block_count("degree", edges_per_salt))
            )
        incoming = directed_edges.join(contributions.hint("merge"), join_keys).groupBy(
            "target"
        )
        score = (1 - damping) / n_nodes + damping * F.sum("share")
        return incoming.agg(F.max("target_degree"), score).toDF(
            "node", "degree", "score"
        )

    edges_to_items = cache_directed_edges("basket", "size", "item", "support")
    edges_to_baskets = cache_directed_edges("item", "support", "basket", "size")
    initial_nodes = baskets.census.sizes if n_iterations % 2 else items
    scores = initial_nodes.toDF("node", "degree").withColumn("score", lit(1 / n_nodes))
    try:
        for iterations_left in reversed(range(n_iterations)):
            scores = propagate_scores(
                scores, edges_to_baskets if iterations_left % 2 else edges_to_items
            )
            if iterations_left % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
    finally:
        edges_to_items.unpersist()
        edges_to_baskets.unpersist()
    return scores.withColumnRenamed("node", "item")
