"""Test how much basket history incremental mining needs for each itemset size."""

from __future__ import annotations

from basketloom.operators.mining import incremental
from tests.helpers import (
    assert_same_rows,
    create_df,
    brute_force_supports,
    written_plans,
)


def test_history_is_pruned_per_itemset_size_without_broadcast_semi_joins(
    spark, monkeypatch
):
    history_counts = []
    original_add_gains = incremental._add_gains
    monkeypatch.setattr(
        incremental,
        "_add_gains",
        lambda *args: history_counts.append(args[1].count())
        or original_add_gains(*args),
    )
    old_baskets = {"grows": "ab", "full": "abc", "pair": "ac"} | {
        f"s{n}": "a" for n in range(20)
    }
    rows = [
        (name, item, False) for name, items in old_baskets.items() for item in items
    ] + [("grows", "c", True)]
    entries = create_df(spark, "basket string, item string, is_new boolean", rows)
    stored_itemsets = create_df(
        spark,
        "itemset array<string>, old_support long",
        list(brute_force_supports(old_baskets.values(), 2).items()),
    )
    with written_plans() as plans:
        updated_itemsets = incremental.find_updated_itemsets(
            entries, stored_itemsets, 2
        )
    assert_same_rows(
        updated_itemsets,
        [
            (["c"], 2, 3),
            (["a", "c"], 2, 3),
            (["b", "c"], 1, 2),
            (["a", "b", "c"], 1, 2),
        ],
    )
    assert history_counts == [7, 3]
    assert not any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for plan in plans
        for line in plan.splitlines()
    )
