"""Deduplicate identical sets before a similarity join and expand the results back to owner pairs.

Each distinct set is compared only once, regardless of how many *owners* (users, businesses or
reviews) share it. A ``set_id`` is a 128-bit content hash, so it is consistent across tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basketloom.functions.hashing import set_digest
from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize, materialize_with_metrics
from basketloom.plans.skew import skew_join, tiled_join


@dataclass(frozen=True)
class DistinctSets:
    """Baskets deduplicated by content.

    Attributes:
        owners: One ``owner, set_id, size`` row per basket.
        sets: One ``set_id, size, n_owners, first_owner`` row per distinct set.
        members: One ``set_id, size, item`` row per item of each distinct set.
        largest: The maximum set size.
    """

    owners: DataFrame
    sets: DataFrame
    members: DataFrame
    largest: int


def deduplicate_baskets(baskets: Baskets, larger_than: int = 0) -> DistinctSets:
    """Return the distinct sets among baskets with more than ``larger_than`` items."""
    digests = baskets.entries.groupBy(col("basket").alias("owner")).agg(
        set_digest("item").alias("set_id"), count("*").alias("size")
    )
    owners, metrics = materialize_with_metrics(
        digests.filter(col("size") > larger_than), largest=F.max("size")
    )
    sets = materialize(
        owners.groupBy("set_id", "size").agg(
            count("*").alias("n_owners"), F.min("owner").alias("first_owner")
        )
    )
    members = skew_join(
        baskets.entries, sets.withColumnRenamed("first_owner", "basket"), ["basket"]
    )
    return DistinctSets(
        owners, sets, members.select("set_id", "size", "item"), metrics["largest"] or 0
    )


def build_self_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set with itself, using the output schema of a similarity join."""
    return sets.selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "size AS size_a",
        "size AS size_b",
        "size AS n_common",
        "1D AS jaccard",
    )


def expand_to_owner_pairs(
    set_pairs: DataFrame, a: DistinctSets, b: DistinctSets
) -> DataFrame:
    """Expand each ``set_a, set_b`` row into one row per ``owner_a, owner_b`` combination for those sets."""
    with_owner_a = skew_join(
        set_pairs, a.owners.selectExpr("set_id AS set_a", "owner AS owner_a"), ["set_a"]
    )
    pairs = tiled_join(
        with_owner_a,
        b.owners.selectExpr("set_id AS set_b", "owner AS owner_b"),
        ["set_b"],
    )
    return pairs.selectExpr("*", "set_a = set_b AS are_twins").drop("set_a", "set_b")
