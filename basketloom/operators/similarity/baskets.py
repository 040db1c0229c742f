"""Similarity joins over baskets. Sets are kept as one row per item, so they can be of any size.

The joins return ``owner_a, owner_b, size_a, size_b, n_common, jaccard``, where an owner is a basket ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.pairs import top_k_neighbors
from basketloom.operators.similarity import prefix_filter
from basketloom.operators.similarity.jaccard import (
    filter_similar_pairs,
    normalize_pair_order,
)
from basketloom.operators.similarity.minhash import (
    CROWDED_BUCKET,
    Banding,
    generate_lsh_candidates,
    compute_signatures,
)
from basketloom.operators.similarity.twins import (
    DistinctSets,
    deduplicate_baskets,
    build_self_pairs,
    expand_to_owner_pairs,
)
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidates that meet the threshold, counting overlap by looking up the first set's items in the second."""
    probes = skew_join(
        candidates, members.selectExpr("set_id AS set_a", "item"), ["set_a"]
    )
    common_items = skew_join(
        probes,
        members.selectExpr("set_id AS set_b", "item"),
        ["set_b", "item"],
        "left_semi",
    )
    return filter_similar_pairs(
        count_by_keys(common_items, ["set_a", "set_b", "size_a", "size_b"], "n_common"),
        threshold,
    )


def find_similar_sets(distinct_sets: DistinctSets, threshold: float) -> DataFrame:
    """Return all ``set_a, set_b`` pairs of distinct sets that meet the similarity threshold."""
    shared_members = prefix_filter.find_shared_members(distinct_sets.members)
    prefixes = prefix_filter.build_set_prefixes(
        shared_members, threshold, distinct_sets.largest
    )
    return _verify_candidates(
        prefix_filter.generate_candidates_within(prefixes, threshold),
        shared_members,
        threshold,
    )


def similar_baskets(
    baskets: Baskets, threshold: float, larger_than: int = 0
) -> DataFrame:
    """Return all pairs of baskets with more than ``larger_than`` items whose ``jaccard`` meets the threshold."""
    distinct_sets = deduplicate_baskets(baskets, larger_than)
    set_pairs = find_similar_sets(distinct_sets, threshold).unionByName(
        build_self_pairs(distinct_sets.sets.filter("n_owners > 1"))
    )
    return normalize_pair_order(
        expand_to_owner_pairs(set_pairs, distinct_sets, distinct_sets).filter(
            "NOT are_twins OR owner_a < owner_b"
        )
    )


def find_similar_baskets_across(
    baskets_a: Baskets, baskets_b: Baskets, threshold: float
) -> DataFrame:
    """Return all pairs with one basket from each collection whose ``jaccard`` meets the threshold."""
    a = deduplicate_baskets(baskets_a)
    b = deduplicate_baskets(baskets_b)
    shared_members = prefix_filter.find_shared_members(
        materialize(a.members.union(b.members).distinct())
    )
    prefixes = prefix_filter.build_set_prefixes(
        shared_members, threshold, max(a.largest, b.largest)
    )
    prefixes_a, prefixes_b = (
        skew_join(prefixes, side.sets, ["set_id"], "left_semi") for side in (a, b)
    )
    candidates = prefix_filter.generate_candidates_across(
        prefixes_a, prefixes_b, threshold
    ).filter("set_a != set_b")
    common_sets = a.sets.join(b.sets, "set_id", "left_semi")
    pairs = expand_to_owner_pairs(
        _verify_candidates(candidates, shared_members, threshold).unionByName(
            build_self_pairs(common_sets)
        ),
        a,
        b,
    )
    return pairs.select("owner_a", "owner_b", "size_a", "size_b", "n_common", "jaccard")


def find_similar_baskets_lsh(
    baskets: Baskets,
    threshold: float,
    larger_than: int = 0,
    banding: Banding | None = None,
    crowded_bucket: int = CROWDED_BUCKET,
) -> DataFrame:
    """Approximate ``similar_baskets`` with MinHash LSH. May miss a few pairs, but has no false positives."""
    banding = banding or Banding.for_threshold(threshold)
    signatures = compute_signatures(
        baskets.entries, "basket", banding.n_hashes, banding.seed
    ).filter(col("size") > larger_than)
    bucketed = materialize(
        signatures.select(
            expr("basket AS owner"), "size", banding.buckets_of_signature("signature")
        )
    )
    candidates, fallback_owners = generate_lsh_candidates(
        bucketed, threshold, crowded_bucket
    )

    # Outside oversized buckets, duplicates are too few to justify deduplication, so each basket is its own set.
    set_candidates = candidates.withColumnsRenamed(
        {"owner_a": "set_a", "owner_b": "set_b"}
    )
    set_pairs = _verify_candidates(
        set_candidates, baskets.entries.withColumnRenamed("basket", "set_id"), threshold
    )
    pairs = normalize_pair_order(
        set_pairs.withColumnsRenamed({"set_a": "owner_a", "set_b": "owner_b"})
    )
    if fallback_owners is None:
        return pairs
    fallback_entries = materialize(
        skew_join(
            baskets.entries, fallback_owners.toDF("basket"), ["basket"], "left_semi"
        )
    )
    return pairs.unionByName(similar_baskets(Baskets(fallback_entries), threshold))


def find_nearest_items(baskets: Baskets, k: int = 5, min_common: int = 2) -> DataFrame:
    """Return the ``k`` nearest neighbors of each ``item``, by Jaccard similarity of the baskets containing them."""
    jaccard = expr("support / (item_support + partner_support - support)")
    neighbors = top_k_neighbors(baskets, jaccard, k, min_common)
    return neighbors.withColumnsRenamed({"support": "n_common", "closeness": "jaccard"})
