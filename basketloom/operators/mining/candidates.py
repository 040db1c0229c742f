"""Candidate itemset generation from a table of frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.containment import with_support
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join, tiled_pairs, with_group_size


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``item``, with the ``subset`` that excludes that item."""
    return itemsets.selectExpr("*", "explode(itemset) AS item").selectExpr(
        "*", "array_remove(itemset, item) AS subset"
    )


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Generate every k-itemset (k >= 3) whose (k-1)-subsets are all in ``frequent``.

    ``frequent`` may mix sizes. Two itemsets are merged if they differ only in their last item. Items
    are ordered by degree (the number of itemsets containing them), so a high-degree item sorts last
    and its many neighbors are not paired with each other.
    """
    members = frequent.filter("size(itemset) > 1").selectExpr(
        "itemset", "explode(itemset) AS item"
    )
    prefixed = materialize(
        with_group_size(members, ["item"], "degree")
        .groupBy("itemset")
        .agg(expr("sort_array(collect_list((degree, item))).item AS path"))
        .selectExpr(
            "slice(path, 1, size(path) - 1) AS stem", "element_at(path, -1) AS last"
        )
    )
    same_prefix_pairs = tiled_pairs(
        with_group_size(prefixed, ["stem"], "n_sets"), ["stem"], "last", "n_sets"
    )
    merged = same_prefix_pairs.selectExpr(
        "sort_array(concat(stem, array(first, second))) AS itemset"
    )
    frequent_subsets = skew_join(
        leave_one_out(merged),
        frequent.selectExpr("itemset AS subset"),
        ["subset"],
        "left_semi",
    )
    return (
        count_by_keys(frequent_subsets, ["itemset"], "n_known")
        .filter("n_known = size(itemset)")
        .select("itemset")
    )


def count_candidates(frequent: DataFrame, baskets: Baskets) -> DataFrame:
    """Return the candidates of a complete frequent itemset table, with ``support`` and ``frequent`` columns.

    Only the negative border (candidates not already in the table) has to be counted.
    """
    negative_border = with_support(
        materialize(
            generate_candidates(frequent).join(frequent, "itemset", "left_anti")
        ),
        baskets,
    )
    confirmed = frequent.filter("size(itemset) > 2").withColumn("frequent", lit(True))
    return confirmed.unionByName(negative_border.withColumn("frequent", lit(False)))
