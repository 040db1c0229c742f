"""Closed itemsets, interest measures and association rules from a complete, materialized frequent itemset table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.candidates import leave_one_out
from basketloom.operators.mining.containment import containing_baskets
from basketloom.plans.ranking import top_per_group
from basketloom.plans.skew import skew_join, with_join_hint


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support, flagging those with no frequent superset as ``maximal``."""
    # Support is anti-monotone, so both checks only need supersets with one additional item.
    supersets = leave_one_out(itemsets.filter("size(itemset) > 1")).selectExpr(
        "subset AS itemset", "support AS above"
    )
    return (
        itemsets.select("itemset", "support")
        .unionByName(supersets, allowMissingColumns=True)
        .groupBy("itemset")
        .agg(F.max("support").alias("support"), F.max("above").alias("best_superset"))
        .filter("best_superset IS NULL OR best_superset < support")
        .selectExpr("itemset", "support", "best_superset IS NULL AS maximal")
    )


def _generate_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Return every split of a frequent itemset into a ``subset`` and one ``item``, with their supports and ``lift``."""
    lookup = with_join_hint(itemsets, itemsets.count())
    subsets = lookup.selectExpr("itemset AS subset", "support AS subset_support")
    items = lookup.filter("size(itemset) = 1").selectExpr(
        "itemset[0] AS item", "support AS item_support"
    )
    splits = skew_join(
        skew_join(
            leave_one_out(itemsets.filter("size(itemset) > 1")), subsets, ["subset"]
        ),
        items,
        ["item"],
    )
    return splits.withColumn(
        "lift", expr(f"support / subset_support * {n_baskets} / item_support")
    )


def itemset_interest(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Compute interest measures that adjust for item popularity, for itemsets of two or more items.

    ``min_lift`` is about 1 if some item is independent of the rest, as very common items tend to
    be. ``all_confidence`` is the itemset's support divided by the support of its most frequent
    item (Omiecinski, "Alternative interest measures for mining associations", 2003).
    """
    return (
        _generate_rules(itemsets, n_baskets)
        .groupBy("itemset", "support")
        .agg(
            F.min("lift").alias("min_lift"),
            expr("min(support / item_support) AS all_confidence"),
        )
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5
) -> DataFrame:
    """Generate rules from an ``antecedent`` itemset to one ``consequent``, with support, confidence and lift."""
    ratio = Fraction(min_confidence).limit_denominator(1_000_000)
    meets_confidence = (
        col("support") * ratio.denominator >= col("subset_support") * ratio.numerator
    )
    rules = _generate_rules(itemsets, n_baskets).filter(meets_confidence)
    return rules.selectExpr(
        "subset AS antecedent",
        "item AS consequent",
        "support",
        "support / subset_support AS confidence",
        "lift",
    )


def _match_antecedents(rules: DataFrame, baskets: Baskets) -> DataFrame:
    """Return ``basket, itemset, item, confidence`` for each rule and each basket containing its antecedent."""
    rules = rules.selectExpr(
        "antecedent AS itemset", "consequent AS item", "confidence"
    )
    return skew_join(containing_baskets(rules, baskets), rules, ["itemset"])


def apply_rules(rules: DataFrame, baskets: Baskets, k: int = 3) -> DataFrame:
    """Recommend the top ``k`` items not already in each basket, ranked by highest rule confidence."""
    recommendations = (
        _match_antecedents(rules, baskets)
        .groupBy("basket", "item")
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
        .join(baskets.entries, ["basket", "item"], "left_anti")
    )
    return top_per_group(recommendations, ["basket"], [desc("confidence"), "item"], k)


def backtest_rules(
    rules: DataFrame, baskets: Baskets, later_baskets: Baskets
) -> DataFrame:
    """Evaluate rules mined from ``baskets`` against a later period.

    Adds ``n_open``, the number of baskets containing the antecedent but not the consequent, and
    ``n_fulfilled``, the number of those that contain the consequent in ``later_baskets``.
    """
    join_keys = ["basket", "item"]
    predictions = skew_join(
        _match_antecedents(rules, baskets), baskets.entries, join_keys, "left_anti"
    )
    outcomes = (
        skew_join(
            predictions,
            later_baskets.entries.selectExpr(*join_keys, "true AS came"),
            join_keys,
            "left",
        )
        .groupBy(col("itemset").alias("antecedent"), col("item").alias("consequent"))
        .agg(count("*").alias("n_open"), count("came").alias("n_fulfilled"))
    )
    return rules.join(outcomes, ["antecedent", "consequent"], "left").fillna(
        0, ["n_open", "n_fulfilled"]
    )
