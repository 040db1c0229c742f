"""Candidate generation by prefix filtering, with no false negatives (Xiao et al., "PPJoin", 2008).

With each set's items ordered by ascending frequency, two similar sets must share an item in their
prefixes, where enough items remain in both to meet the threshold. Only prefix items are used as
join keys, which keeps hot items, sorted last in every set, out of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from basketloom.operators.similarity.jaccard import meets_threshold
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join, tiled_join

# Sets above this size are never shuffled into a single partition for sorting.
LARGE_SET = 100_000

# Items are ordered by tier: 8 levels per doubling of frequency, each split 64 ways by hash.
_TIER = "floor(8 * log2(frequency)) * 64 + pmod(xxhash64(item), 64) AS tier"


def find_shared_members(members: DataFrame) -> DataFrame:
    """Materialize the ``set_id, size, item`` rows whose item occurs in multiple sets, adding its ``tier``."""
    tiers = (
        count_by_keys(members, ["item"], "frequency")
        .filter("frequency > 1")
        .selectExpr("item", _TIER)
    )
    return materialize(skew_join(members, tiers, ["item"]))


def build_set_prefixes(
    shared_members: DataFrame, threshold: float, largest: int
) -> DataFrame:
    """Materialize each set's prefix items. ``remaining`` counts the set's items in the same or a later tier."""
    suffix_window = Window.partitionBy("set_id").orderBy(desc("tier"))
    is_large = col("size") > LARGE_SET
    with_remaining = shared_members.filter(~is_large).withColumn(
        "remaining", count("*").over(suffix_window)
    )
    if largest > LARGE_SET:
        # For large sets, run the window over tiers (a few thousand at most) instead of individual items.
        large_members = shared_members.filter(is_large)
        tier_keys = ["set_id", "tier"]
        tiers = count_by_keys(large_members, tier_keys, "n").select(
            *tier_keys, F.sum("n").over(suffix_window).alias("remaining")
        )
        with_remaining = with_remaining.unionByName(
            skew_join(large_members, tiers, tier_keys)
        )
    return materialize(
        with_remaining.filter(
            meets_threshold("remaining", "remaining", "size", threshold)
        )
    )


def generate_candidates_across(
    prefixes_a: DataFrame, prefixes_b: DataFrame, threshold: float
) -> DataFrame:
    """Join two prefix tables on item and return distinct ``set_a, set_b, size_a, size_b`` candidate pairs."""

    def alias_columns(prefixes: DataFrame, side: str) -> DataFrame:
        return prefixes.selectExpr(
            "item",
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"remaining AS left_{side}",
        )

    return (
        tiled_join(
            alias_columns(prefixes_a, "a"), alias_columns(prefixes_b, "b"), ["item"]
        )
        .filter(meets_threshold("least(left_a, left_b)", "size_a", "size_b", threshold))
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
    )


def generate_candidates_within(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Run ``generate_candidates_across`` as a self-join, returning pairs of distinct sets with the smaller first."""
    # A shorter prefix is sufficient when the other set is at least as large.
    short_prefixes = prefixes.filter(
        meets_threshold("remaining", "size", "size", threshold)
    )
    candidates = generate_candidates_across(short_prefixes, prefixes, threshold)
    return candidates.filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
