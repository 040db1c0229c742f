"""Item recommendations based on popularity within each basket's community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from basketloom.operators.baskets import Baskets
from basketloom.operators.graph.communities import find_communities
from basketloom.operators.numbering import encode_baskets, decode_ids
from basketloom.plans.materialize import materialize_with_count
from basketloom.plans.ranking import top_per_group, with_position
from basketloom.plans.skew import (
    repartition_for_fan_out,
    count_by_keys,
    skew_join,
    with_join_hint,
)

# A basket's candidate positions are split into blocks of at most this size to spread the fan-out across tasks.
_BLOCK = 1000


def _top_community_items(
    basket_labels: DataFrame, item_counts: DataFrame, k: int
) -> DataFrame:
    """Return enough top items from each basket's community to include ``k`` unseen ones, or all if there are too few."""
    order = ["label", desc("n_peers"), desc("support"), "item"]
    ranked, n_ranked = materialize_with_count(with_position(item_counts, order))
    position_bounds = ranked.groupBy("label").agg(
        F.min("position").alias("top"), F.max("position").alias("bottom")
    )
    block_starts = (
        skew_join(basket_labels, position_bounds, ["label"])
        .selectExpr("basket", "top", f"least(bottom, top + degree + {k - 1}) AS bottom")
        .selectExpr(
            "basket", "bottom", f"explode(sequence(top, bottom, {_BLOCK}L)) AS start"
        )
    )
    positions = repartition_for_fan_out(block_starts, "basket", "start").selectExpr(
        "basket",
        f"explode(sequence(start, least(bottom, start + {_BLOCK - 1}))) AS position",
    )
    return skew_join(positions, with_join_hint(ranked, n_ranked), ["position"]).select(
        "basket", "item", "n_peers", "support"
    )


def recommend(baskets: Baskets, k: int = 10) -> DataFrame:
    """Recommend ``k`` items not already in each basket (all, if fewer exist), with their ``position``.

    Items are ranked by support within the basket's community, then by global support. No entries
    are sampled or dropped, so the result is the exact top ``k`` of that ranking.
    """
    baskets, basket_ids, item_ids = encode_baskets(baskets)
    communities = find_communities(baskets)
    supports = communities.items.selectExpr("item", "degree AS support")
    peer_counts = count_by_keys(
        skew_join(baskets.entries, communities.baskets, ["basket"]),
        ["label", "item"],
        "n_peers",
    )
    community_candidates = _top_community_items(
        communities.baskets, skew_join(peer_counts, supports, ["item"]), k
    )
    global_labels = communities.baskets.withColumn("label", col("degree") > 0)
    global_candidates = _top_community_items(
        global_labels, supports.selectExpr("*", "true AS label", "0L AS n_peers"), k
    )
    scored = (
        community_candidates.unionByName(global_candidates)
        .groupBy("basket", "item")
        .agg(F.max("n_peers").alias("n_peers"), F.max("support").alias("support"))
        .join(baskets.entries, ["basket", "item"], "left_anti")
    )
    ranked = top_per_group(
        scored, ["basket"], [desc("n_peers"), desc("support"), "item"], k
    )
    return decode_ids(
        decode_ids(ranked.select("basket", "position", "item"), "item", item_ids),
        "basket",
        basket_ids,
    )
