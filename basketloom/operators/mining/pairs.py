"""Frequent pair mining and top-k item neighbors by co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.ordering import OrderedBaskets, order_baskets
from basketloom.operators.mining.support import Support, to_threshold_column
from basketloom.plans.ranking import top_per_group
from basketloom.plans.skew import count_by_keys, skew_join


def _count_pairs(
    ordered: OrderedBaskets, baskets: Baskets, min_support: Support
) -> DataFrame:
    """Return each frequent pair ``x, y`` with its ``support`` and the item supports ``n_x`` and ``n_y``."""
    pair_counts = count_by_keys(
        ordered.pairs(), [*baskets.group, "first", "second"], "support"
    )
    pairs = pair_counts.filter(
        col("support") >= to_threshold_column(min_support, baskets)
    )
    for code_col, item_col in {"first": "x", "second": "y"}.items():
        items = ordered.items.selectExpr(
            f"code AS {code_col}", f"item AS {item_col}", f"support AS n_{item_col}"
        )
        pairs = skew_join(pairs, items, [code_col], "left")
    return pairs


def frequent_pairs(baskets: Baskets, min_support: Support) -> DataFrame:
    """Return all pairs ``item_a`` < ``item_b`` that meet the minimum support.

    ``support`` is the pair support; ``support_a`` and ``support_b`` are the individual item supports.
    """
    return _count_pairs(
        order_baskets(baskets, min_support), baskets, min_support
    ).selectExpr(
        *baskets.group,
        "least(x, y) AS item_a",
        "greatest(x, y) AS item_b",
        "support",
        "IF(x < y, n_x, n_y) AS support_a",
        "IF(x < y, n_y, n_x) AS support_b",
    )


def with_lift(pairs: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``lift``, the ratio of each pair's observed support to its expected support under independence."""
    return pairs.withColumn(
        "lift", expr(f"double(support) * {n_baskets} / (double(support_a) * support_b)")
    )


def top_k_neighbors(
    baskets: Baskets, similarity: Column, k: int, min_support: int = 2
) -> DataFrame:
    """Return each item's exact top ``k`` neighbors as ``item, position, partner, support, closeness``.

    Baskets must be ungrouped. Ties are broken by descending ``support`` (the number of shared
    baskets), then by ascending partner. ``similarity`` is an expression over ``support``,
    ``item_support`` and ``partner_support`` that must increase with ``support`` and decrease with
    ``partner_support``. This monotonicity avoids pairing all items shared by two very large baskets.
    """
    pairs = _count_pairs(
        order_baskets(baskets, min_support, for_top=k), baskets, min_support
    )
    directed = pairs.selectExpr(
        "stack(2, x, y, n_x, n_y, y, x, n_y, n_x) AS (item, partner, item_support, partner_support)",
        "support",
    )
    scored = directed.select(
        "item", "partner", "support", similarity.alias("closeness")
    )
    ranked = top_per_group(
        scored, ["item"], [desc("closeness"), desc("support"), "partner"], k
    )
    return ranked.select("item", "position", "partner", "support", "closeness")
