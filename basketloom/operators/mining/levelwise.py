"""Level-wise itemset mining: Apriori (Agrawal and Srikant, 1994) and its PCY variant.

As in that paper's AprioriTid, a pass does not join a candidate table to the original baskets.
Each basket keeps the frequent itemsets it contained in the previous pass, and any two that differ
only in their last item are merged into a new candidate. Candidates with zero support are therefore
never generated, and baskets are pruned as the itemsets grow.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sort_array

from basketloom.functions.hashing import fast_bucket
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.ordering import order_baskets
from basketloom.operators.mining.pair_buckets import DEFAULT_BUCKETS, filter_by_buckets
from basketloom.operators.mining.support import Support, to_threshold_column
from basketloom.plans.materialize import passes
from basketloom.plans.skew import count_by_keys


def mine_frequent_paths(
    baskets: Baskets,
    min_support: Support,
    rank: str | None = None,
    screen_pairs: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return every frequent ``path`` of items with its ``support``, using one pass per path length.

    Args:
        baskets: The baskets to mine.
        min_support: The minimum support threshold.
        rank: An entry column that must strictly increase along a path. If omitted, each frequent
            itemset is returned once, with its items in unspecified order.
        screen_pairs: A filter applied before counting that drops pairs that cannot be frequent.
    """
    threshold = to_threshold_column(min_support, baskets)
    prefix_key = [*baskets.group, "prefix"]
    value = f"({rank or 'code'} AS rank, item)"
    rank_exprs = [f"second.rank AS {rank}"] if rank else []

    # Project each basket on a prefix: the items after the prefix are mined as a separate basket.
    entries = baskets.entries.selectExpr("*", "slice(array(item), 1, 0) AS prefix")
    projected = Baskets(entries, prefix_key, baskets.long_basket)
    levels = []
    with passes() as keep_only:
        while True:
            ordered = order_baskets(projected, threshold, value)
            levels.append(
                ordered.items.selectExpr(
                    *baskets.group, "concat(prefix, array(item)) AS path", "support"
                )
            )
            keep_only(*levels, ordered.pairs())
            if not ordered.n_pairs:
                return reduce(DataFrame.unionByName, levels)
            pairs = ordered.pairs().filter("first.rank < second.rank")
            if screen_pairs and len(levels) == 1:
                pairs = screen_pairs(pairs)
            entries = pairs.selectExpr(
                *baskets.basket_key,
                "concat(prefix, array(first.item)) AS prefix",
                "second.item",
                *rank_exprs,
            )
            projected = Baskets(
                entries,
                prefix_key,
                None if ordered.long_pairs is None else baskets.long_basket,
            )


def _to_itemsets(paths: DataFrame) -> DataFrame:
    return paths.withColumn("path", sort_array("path")).withColumnRenamed(
        "path", "itemset"
    )


def apriori(baskets: Baskets, min_support: Support) -> DataFrame:
    """Return all frequent ``itemset, support`` rows by generating and counting candidates level by level."""
    return _to_itemsets(mine_frequent_paths(baskets, min_support))


def pcy(
    baskets: Baskets, min_support: Support, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Mine frequent itemsets like ``apriori``, but count a pair only if its hash bucket is frequent.

    Only pairs of frequent items are hashed, which lowers bucket counts and makes the filter more
    selective. The number of buckets affects performance but not the result.
    """
    if n_buckets < 1:
        raise ValueError(f"the number of buckets must be at least 1, not {n_buckets}")
    threshold = to_threshold_column(min_support, baskets)

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        hashed = pairs.withColumn(
            "bucket", fast_bucket(n_buckets, "first.rank", "second.rank")
        )
        counts = count_by_keys(hashed, [*baskets.group, "bucket"], "pair_count")
        return filter_by_buckets(
            hashed, counts.filter(col("pair_count") >= threshold), baskets.group
        )

    return _to_itemsets(
        mine_frequent_paths(baskets, threshold, screen_pairs=prune_pairs)
    )
