"""Incremental support updates. An itemset gains support only from baskets where one of its items is new."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketloom.operators.baskets import LONG_BASKET, Baskets
from basketloom.operators.mining.containment import with_support
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.plans.materialize import materialize, materialize_with_count, passes
from basketloom.plans.skew import count_by_keys, skew_join, tiled_join

# Once updated baskets exceed this fraction of all entries, recomputing is cheaper than an incremental update.
RECOUNT_SHARE = 1 / 3

PAIR = ["item_a", "item_b"]


def get_updated_basket_entries(entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return all entries of the baskets that appear in the materialized table ``new_entries``."""
    return skew_join(
        entries, new_entries.select("basket").distinct(), ["basket"], "left_semi"
    )


def pair_support_deltas(updated_entries: DataFrame) -> DataFrame:
    """Compute each pair's ``support`` delta from ``basket, item, is_new`` rows, counting new-old and new-new pairs."""
    new_entries = updated_entries.filter("is_new").selectExpr(
        "basket", "item AS new_item"
    )
    pairs = tiled_join(new_entries, updated_entries, ["basket"]).filter(
        "NOT is_new OR new_item < item"
    )
    ordered = pairs.selectExpr(
        "least(item, new_item) AS item_a", "greatest(item, new_item) AS item_b"
    )
    return count_by_keys(ordered, PAIR, "support")


def add_uncounted_support(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Increment each pair's ``support`` for every basket that contains both items, at least one ``uncounted``."""
    entries_a = entries.selectExpr(
        "basket", "item AS item_a", "uncounted AS uncounted_a"
    )
    entries_b = entries.selectExpr("basket", "item AS item_b", "uncounted")
    matches = skew_join(
        skew_join(pairs, entries_a, ["item_a"]), entries_b, ["basket", "item_b"]
    ).filter("uncounted_a OR uncounted")
    combined = pairs.unionByName(matches.selectExpr(*PAIR, "1L AS support"))
    return combined.groupBy(PAIR).agg(F.sum("support").alias("support"))


def _shuffle_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on all columns of ``keys_df``, without broadcasting either side."""
    return skew_join(
        rows, keys_df.distinct().hint("merge"), keys_df.columns, "left_semi"
    )


def find_updated_itemsets(
    entries: DataFrame, stored: DataFrame, min_support: int
) -> DataFrame:
    """Return ``itemset, old_support, support`` for every frequent itemset whose support has increased.

    ``entries`` has all ``basket, item, is_new`` rows, and ``stored`` has each previously frequent
    ``itemset`` with its ``old_support``. If the update is large, or an oversized basket gained many items,
    the affected items are mined from scratch; the result is the same either way.

    Sort-merge joins are forced because itemset tables compress so well that Spark's file-size
    estimate would lead it to broadcast them regardless of row count.
    """
    stored = stored.hint("merge")
    updated_entries, n_updated = materialize_with_count(
        _shuffle_semi_join(entries, entries.filter("is_new").select("basket"))
    )
    pair_counts = updated_entries.groupBy("basket").agg(
        expr("count_if(is_new) * double(count(*)) AS n_pairs")
    )
    n_pairs = pair_counts.agg(F.sum("n_pairs")).first()[0] or 0
    n_entries = entries.count()
    affected = materialize(_shuffle_semi_join(entries, updated_entries.select("item")))
    if n_updated > RECOUNT_SHARE * n_entries or n_pairs > LONG_BASKET * n_updated:
        return _recount(affected, stored, min_support)
    return _run_fup(updated_entries, affected, stored, min_support)


def _recount(affected: DataFrame, stored: DataFrame, min_support: int) -> DataFrame:
    recounted = frequent_itemsets(Baskets(affected), min_support)
    updated_itemsets = materialize(
        recounted.join(stored, "itemset", "left").filter(
            "support > coalesce(old_support, 0)"
        )
    )
    newly_frequent = with_support(
        updated_itemsets.filter("old_support IS NULL").selectExpr(
            "itemset", "support AS new_support"
        ),
        Baskets(affected.filter("NOT is_new")),
    ).selectExpr("itemset", "support AS old_support", "new_support AS support")
    return newly_frequent.unionByName(
        updated_itemsets.filter("old_support IS NOT NULL")
    )


def _run_fup(
    updated_entries: DataFrame, affected: DataFrame, stored: DataFrame, min_support: int
) -> DataFrame:
    """Count support deltas level by level within the updated baskets (Cheung et al., "FUP", 1996).

    New items sort first in each basket, and itemsets are extended in that order from a new item. Each
    updated itemset is therefore generated once per basket, and only from two currently frequent subsets.
    """
    item_supports = affected.groupBy("item").agg(
        expr("count_if(NOT is_new) AS old_support"), F.count("*").alias("support")
    )
    items = materialize(item_supports.filter(col("support") >= min_support))
    levels = [
        items.filter("support > old_support").selectExpr(
            "array(item) AS itemset", "old_support", "support"
        )
    ]
    history = affected.filter("NOT is_new").drop("is_new")
    extensions = skew_join(updated_entries, items.hint("merge"), ["item"])
    extensions = extensions.selectExpr(
        "basket", "(NOT is_new AS is_old, old_support, item) AS step"
    )
    extensions = extensions.selectExpr("*", "slice(array(step), 1, 0) AS path")
    with passes() as keep_only:
        for size in count(2):
            prefixes = extensions.filter(
                "size(path) > 0 OR NOT step.is_old"
            ).withColumnRenamed("step", "leader")
            pairs = tiled_join(
                prefixes, extensions.hint("merge"), ["basket", "path"]
            ).filter("leader < step")
            occurrences = materialize(
                pairs.selectExpr(
                    "basket", "array_append(path, leader) AS path", "step"
                ).withColumn(
                    "itemset", expr("sort_array(array_append(path.item, step.item))")
                )
            )
            history = _prune_entries(history, occurrences, size)
            updated_itemsets = _add_gains(occurrences, history, stored)
            frequent, n_frequent = materialize_with_count(
                updated_itemsets.filter(col("support") >= min_support)
            )
            levels.append(frequent)
            keep_only(*levels, occurrences, history)
            if n_frequent < 2:
                return reduce(DataFrame.unionByName, levels)
            extensions = skew_join(
                occurrences, frequent.hint("merge"), ["itemset"], "left_semi"
            ).drop("itemset")


def _prune_entries(history: DataFrame, itemsets: DataFrame, size: int) -> DataFrame:
    """Keep entries for the itemsets' items in baskets with at least ``size`` of them. Later levels need no others."""
    relevant_entries = _shuffle_semi_join(
        history, itemsets.selectExpr("explode(itemset) AS item")
    )
    eligible_baskets = count_by_keys(relevant_entries, ["basket"], "n_held").filter(
        col("n_held") >= size
    )
    return materialize(
        _shuffle_semi_join(relevant_entries, eligible_baskets.select("basket"))
    )


def _add_gains(
    occurrences: DataFrame, history: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add deltas to old supports. Only unstored itemsets are counted, in ``history`` baskets with their rarest item."""
    rarest = "array_min(transform(array_append(path, step), taken -> (taken.old_support AS n, taken.item AS item)))"
    deltas = occurrences.groupBy("itemset").agg(
        F.count("*").alias("gain"), expr(f"min({rarest}.item) AS rarest")
    )
    deltas = materialize(deltas.join(stored, "itemset", "left"))
    unmatched = deltas.filter("old_support IS NULL").drop("old_support")
    candidate_baskets = _shuffle_semi_join(
        history, unmatched.selectExpr("rarest AS item")
    ).select("basket")
    backfilled = with_support(
        unmatched, Baskets(materialize(_shuffle_semi_join(history, candidate_baskets)))
    )
    combined = deltas.filter("old_support IS NOT NULL").unionByName(
        backfilled.withColumnRenamed("support", "old_support")
    )
    return combined.selectExpr(
        "itemset", "old_support", "old_support + gain AS support"
    )
