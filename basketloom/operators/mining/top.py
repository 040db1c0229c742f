"""Top-k itemset mining without a support threshold."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode

from basketloom.operators.baskets import Baskets, to_arrays
from basketloom.operators.mining.pairs import frequent_pairs
from basketloom.operators.mining.projection import project, to_initial_projection
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from basketloom.plans.ranking import top, top_per_group
from basketloom.plans.skew import skew_join


def _top_by_support(itemsets: DataFrame, k: int) -> DataFrame:
    return top(itemsets, [desc("support"), F.size("itemset"), "itemset"], k)


def _count_prefix_support(tails: DataFrame) -> DataFrame:
    return tails.groupBy(col("prefix").alias("itemset")).agg(
        F.count("*").alias("support")
    )


def _project_pairs(entries: DataFrame) -> DataFrame:
    """Project baskets on every two-item prefix. The caller must limit each basket to a few items."""
    return project(project(to_initial_projection(to_arrays(entries))))


def _top_pairs(baskets: Baskets, k: int) -> DataFrame:
    # Pairs of the most frequent items give a lower bound on the support of the top k pairs.
    top_items = top(baskets.supports(), [desc("support"), "item"], k + 1)
    seed_pairs = _top_by_support(
        _count_prefix_support(
            _project_pairs(skew_join(baskets.entries, top_items, ["item"], "left_semi"))
        ),
        k,
    )
    kth_pair = seed_pairs.filter(col("position") == k).first()
    min_support = max(kth_pair["support"] if kth_pair else 0, 2)

    candidates = frequent_pairs(baskets, min_support).selectExpr(
        "array(item_a, item_b) AS itemset", "support"
    )
    top_k, n_found = materialize_with_count(_top_by_support(candidates, k))
    if n_found == k:
        return top_k
    # Fill the remaining positions with pairs that occur once. They tie on support, so only the
    # first k + 1 items of each basket can appear in a selected pair.
    leading_entries = top_per_group(baskets.entries, ["basket"], ["item"], k + 1)
    fallback_pairs = _count_prefix_support(_project_pairs(leading_entries)).join(
        top_k, "itemset", "left_anti"
    )
    return materialize(
        _top_by_support(top_k.drop("position").unionByName(fallback_pairs), k)
    )


def top_itemsets(baskets: Baskets, k: int = 100) -> DataFrame:
    """Return the top ``k`` itemsets of two or more items by support, then size, then items, with ``position``.

    An itemset always ranks after its subsets, so only the current top ``k`` need to be extended.
    """
    top_k = _top_pairs(baskets, k)
    candidate_items = top_k.select(explode("itemset").alias("item"))
    tails = _project_pairs(
        skew_join(baskets.entries, candidate_items, ["item"], "left_semi")
    )
    for size in count(3):
        top_k_tails = skew_join(
            tails.filter("tail_size > 0"),
            top_k.selectExpr("itemset AS prefix"),
            ["prefix"],
            "left_semi",
        )
        tails = project(materialize(top_k_tails))
        top_k, metrics = materialize_with_metrics(
            _top_by_support(
                top_k.drop("position").unionByName(_count_prefix_support(tails)), k
            ),
            n_new=count_if(F.size("itemset") == size),
        )
        if metrics["n_new"] <= size:
            break
    return top_k
