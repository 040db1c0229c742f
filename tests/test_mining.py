"""Compare the miners with brute-force enumeration, using limits low enough to exercise every hot-key path."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

from basketloom.operators.baskets import (
    Baskets,
    to_arrays,
    to_large_arrays,
    sorted_runs,
)
from basketloom.operators.mining import incremental, ordering, projection
from basketloom.operators.mining.candidates import generate_candidates
from basketloom.operators.mining.chunked import mine_in_chunks
from basketloom.operators.mining.containment import containing_baskets, with_support
from basketloom.operators.mining.levelwise import apriori, pcy
from basketloom.operators.mining.ordering import order_baskets
from basketloom.operators.mining.pairs import frequent_pairs
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.rules import association_rules
from basketloom.operators.mining.sequences import frequent_sequences
from basketloom.operators.mining.support import RelativeSupport, absolute_support
from basketloom.operators.mining.top import top_itemsets
from basketloom.plans.materialize import materialize, create_scratch_folder
from basketloom.sources.files import list_backwards
from tests.helpers import (
    assert_same_rows,
    baskets_of,
    broadcasts_exploded_rows,
    create_df,
    generate_random_sets,
    collect_rows,
    brute_force_supports,
    written_plans,
)

MINERS = {
    "projection": frequent_itemsets,
    "apriori": apriori,
    "pcy": partial(pcy, n_buckets=70),
}


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    sets=st.lists(
        st.sets(st.sampled_from("abcdefgh"), min_size=1, max_size=6),
        min_size=8,
        max_size=25,
    ),
    min_support=st.integers(1, 4),
    long_basket=st.integers(1, 6),
)
def test_itemsets_match_brute_force_for_any_long_basket_threshold(
    spark, sets, min_support, long_basket
):
    baskets = baskets_of(
        spark, {str(n): items for n, items in enumerate(sets)}, long_basket=long_basket
    )
    assert_same_rows(
        frequent_itemsets(baskets, min_support),
        list(brute_force_supports(sets, min_support).items()),
    )


@pytest.mark.parametrize(("task_budget", "long_basket"), [(0, 1000), (12, 5)])
def test_skewed_prefixes_are_split_to_fit_task_budget(
    spark, monkeypatch, task_budget, long_basket
):
    projection_sizes = []
    original_map_batches = projection.map_batches

    def record_projection_sizes(prefixes, *args):
        projection_sizes.extend(
            row[0] for row in prefixes.selectExpr("size(flatten(tails))").collect()
        )
        return original_map_batches(prefixes, *args)

    monkeypatch.setattr(projection, "map_batches", record_projection_sizes)
    sets = generate_random_sets(1)
    mined = frequent_itemsets(
        baskets_of(spark, sets, long_basket=long_basket), 2, task_budget
    )
    assert_same_rows(mined, list(brute_force_supports(sets.values(), 2).items()))
    assert max(projection_sizes, default=0) <= task_budget


def test_skewed_tails_are_pruned_in_place_without_reaggregation(spark, monkeypatch):
    sets = generate_random_sets(1, n_items=7, max_size=5)
    expected = list(brute_force_supports(sets.values(), 2).items())
    with written_plans() as plans:
        assert_same_rows(
            frequent_itemsets(baskets_of(spark, sets), 2, task_budget=5), expected
        )
    explode_plans = [plan for plan in plans if "Generate explode(tail" in plan]
    assert explode_plans and not any("collect_list" in plan for plan in explode_plans)
    monkeypatch.setattr(projection, "_MAX_FOLLOWERS", 1)
    assert_same_rows(
        frequent_itemsets(baskets_of(spark, sets), 2, task_budget=5), expected
    )


def test_long_tails_of_skewed_prefixes_are_not_collected_into_arrays(
    spark, monkeypatch
):
    tail_lengths = []
    original_split = projection._cut_until_they_fit

    def record_tail_lengths(tails, *args):
        tail_lengths.extend(row[0] for row in tails.select(F.size("tail")).collect())
        return original_split(tails, *args)

    monkeypatch.setattr(projection, "_cut_until_they_fit", record_tail_lengths)
    items = [f"i{n:02}" for n in range(40)]
    small_baskets = {f"s{n}": set(items[n : n + 4]) for n in range(0, 40, 4)} | {
        "long": set(items[:9])
    }
    sets = [*small_baskets.values(), set(items)]
    supports = [
        (itemset, sum(set(itemset) <= basket for basket in sets))
        for itemset in brute_force_supports(small_baskets.values())
    ]
    baskets = baskets_of(spark, small_baskets | {"giant": items}, long_basket=5)
    assert_same_rows(frequent_itemsets(baskets, 2, task_budget=12), supports)
    assert 0 < max(tail_lengths) <= 12


@pytest.mark.parametrize("method", MINERS)
def test_chunked_mining_matches_brute_force_for_every_method(spark, method):
    sets = generate_random_sets(2, n_sets=60, max_size=7)
    supports = brute_force_supports(sets.values())
    candidates = mine_in_chunks(
        baskets_of(spark, sets), 9, 3, MINERS[method]
    ).candidates.collect()
    assert all(row["support"] == supports[tuple(row["itemset"])] for row in candidates)
    assert {tuple(row["itemset"]) for row in candidates if row["frequent"]} == set(
        brute_force_supports(sets.values(), 9)
    )
    assert not all(row["frequent"] for row in candidates)


def test_grouped_mining_supports_per_group_thresholds_and_non_string_items(spark):
    rng = random.Random(3)
    groups = {t: [set(rng.sample(range(8, 16), 4)) for _ in range(20)] for t in (2, 5)}
    rows = [
        (t, n, item)
        for t, sets in groups.items()
        for n, items in enumerate(sets)
        for item in items
    ]
    baskets = Baskets(
        create_df(spark, "t int, basket int, item bigint", rows), ["t"], long_basket=3
    )
    expected = [
        (t, *entry)
        for t, sets in groups.items()
        for entry in brute_force_supports(sets, t).items()
    ]
    assert_same_rows(frequent_itemsets(baskets, col("t")), expected)


def test_itemsets_match_mllib_fpgrowth_on_dense_baskets(spark):
    reviews = spark.range(96_000).selectExpr(
        "string(id % 8000) AS user_id",
        "string(1000 DIV (10 + pmod(xxhash64(id), 200))) AS business_id",
    )
    baskets = Baskets.of(reviews)
    model = FPGrowth(minSupport=199.5 / 8000).fit(to_arrays(baskets.entries))
    expected = collect_rows(model.freqItemsets.select(sort_array("items"), "freq"))
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_same_rows(frequent_itemsets(baskets, 200), expected)
    assert_same_rows(frequent_itemsets(baskets, 200, task_budget=2000), expected)


def test_result_larger_than_one_batch_is_complete(spark):
    baskets = baskets_of(spark, {name: "abcdefghijklmno" for name in "xy"})
    assert frequent_itemsets(baskets, 2).distinct().count() == 2**15 - 1


def test_oversized_baskets_are_probed_instead_of_expanded(spark):
    all_items = [f"i{n:05}" for n in range(30_000)]
    small_baskets = {f"s{n}": all_items[2 * n : 2 * n + 2] for n in range(15_000)}
    baskets = baskets_of(
        spark, {**small_baskets, "giant": all_items, "another": all_items}
    )
    assert order_baskets(baskets, 3).pairs().count() == 3 * len(small_baskets)
    assert_same_rows(
        frequent_pairs(baskets, 3),
        [(*pair, 3, 3, 3) for pair in small_baskets.values()],
    )


def test_top_k_avoids_pair_explosion_for_overlapping_oversized_baskets(spark):
    all_items = [f"i{n:05}" for n in range(30_000)]
    baskets = baskets_of(spark, {"giant": all_items, "another": all_items})
    assert order_baskets(baskets, 2, for_top=5).n_pairs <= 2 * 6 * len(all_items)


@pytest.mark.parametrize(
    ("miner", "min_support"), [(frequent_itemsets, 2), (apriori, 4)]
)
def test_supports_are_exact_across_probed_and_tiled_baskets(
    spark, monkeypatch, miner, min_support
):
    rng = random.Random(7)
    probe_calls = []
    original_probe = ordering._probe
    monkeypatch.setattr(
        ordering,
        "_probe",
        lambda *args: probe_calls.append(args) or original_probe(*args),
    )
    items = [f"i{n:03}" for n in range(400)]
    oversized_baskets = [set(items[:202]), set(items[198:])]
    small_baskets = [
        set(rng.sample(items[192:208], rng.randint(2, 4))) for _ in range(60)
    ] + [{item} for item in items * 3]
    candidates = brute_force_supports(
        [*small_baskets, oversized_baskets[0] & oversized_baskets[1]]
    )
    supports = {
        itemset: sum(
            set(itemset) <= basket for basket in oversized_baskets + small_baskets
        )
        for itemset in candidates
    }
    baskets = baskets_of(
        spark,
        {str(n): basket for n, basket in enumerate(oversized_baskets + small_baskets)},
        long_basket=3,
    )
    assert_same_rows(
        miner(baskets, min_support),
        [entry for entry in supports.items() if entry[1] >= min_support],
    )
    assert probe_calls


def test_many_long_baskets_generate_pairs_once_without_probing(spark, monkeypatch):
    monkeypatch.delattr(ordering, "_probe")
    rng = random.Random(8)
    baskets = baskets_of(
        spark, {str(n): map(str, rng.sample(range(4400), 1100)) for n in range(60)}
    )
    assert 0 < order_baskets(baskets, 10).n_pairs <= 60 * 1100 * 1099 // 2


def test_business_baskets_are_mined_in_chunks(spark):
    audiences = generate_random_sets(9, n_sets=50, max_size=7)
    rows = [(user, business) for business, users in audiences.items() for user in users]
    baskets = Baskets.of(
        create_df(spark, "user_id string, business_id string", rows * 2),
        side="business",
    )
    frequent = (
        mine_in_chunks(baskets, 8, 3)
        .candidates.filter("frequent")
        .select("itemset", "support")
    )
    assert_same_rows(
        frequent, list(brute_force_supports(audiences.values(), 8).items())
    )


def test_exploded_rows_are_not_broadcast_and_intermediate_tables_are_deleted(
    spark, monkeypatch
):
    # Other sessions may write to the checkpoint folder too, so count the tables in a new subfolder.
    folder = create_scratch_folder(spark)
    monkeypatch.setattr(
        "basketloom.plans.materialize.checkpoint_folder", lambda _: folder
    )
    baskets = Baskets(
        materialize(
            baskets_of(spark, generate_random_sets(2, n_sets=60, max_size=7)).entries
        )
    )
    assert baskets.count == 60
    n_tables_before = len(list(list_backwards(spark, folder)))
    with written_plans() as plans:
        mined = apriori(baskets, 9)
        n_tables_retained = len(list(list_backwards(spark, folder))) - n_tables_before
        frequent = materialize(mined)
        materialize(association_rules(frequent, baskets.count))
        materialize(with_support(frequent.drop("support"), baskets))
    assert not any(map(broadcasts_exploded_rows, plans))
    assert (
        0 < n_tables_retained <= 1 + frequent.agg(F.max(F.size("itemset"))).first()[0]
    )


def test_skewed_basket_is_sorted_across_multiple_tasks(spark):
    items = [str(n) for n in range(5000)]
    baskets = baskets_of(spark, {"hot": items, "small": "ba"})
    runs = sorted_runs(baskets.entries, ["basket"]).filter("basket = 'hot'").collect()
    assert max(len(row["items"]) for row in runs) < len(items) / 4
    assert_same_rows(
        to_large_arrays(baskets),
        [("hot", 5000, sorted(items)), ("small", 2, ["a", "b"])],
    )


def test_small_batch_updates_itemsets_without_full_recompute(spark, monkeypatch):
    monkeypatch.delattr(incremental, "frequent_itemsets")
    old_baskets = generate_random_sets(10, n_sets=80, n_items=9, max_size=5)
    ranked_items = [
        item
        for item, _ in Counter(
            item for items in old_baskets.values() for item in items
        ).most_common()
    ]
    new_baskets = old_baskets | {
        "s0": old_baskets["s0"] | {ranked_items[0], ranked_items[-1]},
        "s1": old_baskets["s1"] | {ranked_items[1], "unseen"},
        "newcomer": set(ranked_items[:5]),
    }
    rows = [
        (name, item, item not in old_baskets.get(name, ()))
        for name, items in new_baskets.items()
        for item in items
    ]
    stored_itemsets = create_df(
        spark,
        "itemset array<string>, old_support long",
        list(brute_force_supports(old_baskets.values(), 4).items()),
    )
    old_supports = brute_force_supports(old_baskets.values())
    expected = [
        (items, old_supports.get(items, 0), n)
        for items, n in brute_force_supports(new_baskets.values(), 4).items()
    ]
    updated_itemsets = incremental.find_updated_itemsets(
        create_df(spark, "basket string, item string, is_new boolean", rows),
        stored_itemsets,
        4,
    )
    assert_same_rows(updated_itemsets, [row for row in expected if row[2] > row[1]])
    assert any(old_support < 4 for _, old_support, _ in expected)


def test_support_thresholds_are_resolved_and_validated(spark):
    baskets = baskets_of(spark, {str(n): "a" for n in range(201)})
    assert absolute_support(RelativeSupport(one_in=100), baskets) == 3
    assert absolute_support(RelativeSupport(one_in=100, at_least=10), baskets) == 10
    with pytest.raises(ValueError, match="at least 1"):
        frequent_itemsets(baskets, 0)


def test_candidates_require_all_subsets_frequent_and_hub_generates_none(spark):
    frequent = ["ab", "ac", "bc", "bd", "cd", "abc", "abd", "acd", "bcd", "bce", "bde"]
    hub_pairs = [sorted(["a", f"spoke{n}"]) for n in range(20_000)]
    itemsets = create_df(
        spark,
        "itemset array<string>",
        [(list(items),) for items in [*frequent, *hub_pairs]],
    )
    assert_same_rows(
        generate_candidates(itemsets),
        [(tuple(items),) for items in ("abc", "bcd", "abcd")],
    )


@pytest.mark.parametrize("long_basket", [5, 1000])
def test_containment_returns_itemset_completion_time(spark, long_basket):
    rng = random.Random(4)
    sets = generate_random_sets(4, max_size=20)
    times = {
        name: {item: rng.randint(0, 9) for item in sorted(items)}
        for name, items in sets.items()
    }
    candidates = {
        tuple(sorted(items)) for items in generate_random_sets(4, n_sets=60).values()
    } | {("unknown",), ("2", "unknown")}
    rows = [
        (name, *entry) for name, entries in times.items() for entry in entries.items()
    ]
    baskets = Baskets(
        create_df(spark, "basket string, item string, time int", rows),
        long_basket=long_basket,
    )
    itemsets = create_df(
        spark,
        "itemset array<string>",
        [(items,) for items in [*candidates, *candidates, ()]],
    )
    matches = [
        (items, name, max(map(item_times.get, items)))
        for items in candidates
        for name, item_times in times.items()
        if set(items) <= set(item_times)
    ]
    assert_same_rows(containing_baskets(itemsets, baskets, since="time"), matches)
    supports = Counter(items for items, _, _ in matches)
    assert_same_rows(
        with_support(itemsets, baskets),
        [(items, supports[items]) for items in [*candidates, *candidates, ()]],
    )


@pytest.mark.parametrize(
    ("sets", "k"),
    [
        (generate_random_sets(5), 40),
        ({"x": "abcdefghijkl", "y": "kl", "z": "mn"}, 5),
        ({"x": "abcde", "y": "abcde", "z": "afg"}, 100),
        ({"x": "a"}, 3),
    ],
    ids=["skewed", "ties at one", "fewer than k", "no pairs"],
)
def test_top_itemsets_match_brute_force(spark, sets, k):
    non_singletons = [
        entry
        for entry in brute_force_supports(sets.values()).items()
        if len(entry[0]) > 1
    ]
    expected = sorted(
        non_singletons, key=lambda entry: (-entry[1], len(entry[0]), entry[0])
    )[:k]
    assert (
        collect_rows(
            top_itemsets(baskets_of(spark, sets), k)
            .orderBy("position")
            .drop("position")
        )
        == expected
    )


@pytest.mark.parametrize("long_basket", [4, 1000])
def test_sequences_require_strictly_increasing_days(spark, long_basket):
    rng = random.Random(6)
    days = {
        name: {item: rng.randint(0, 5) for item in sorted(items)}
        for name, items in generate_random_sets(6, 80, 8).items()
    }
    supports = Counter(
        sequence
        for visits in days.values()
        for size in range(2, len(visits) + 1)
        for sequence in combinations(sorted(visits, key=visits.get), size)
        if len({visits[item] for item in sequence}) == size
    )
    rows = [(name, *visit) for name, visits in days.items() for visit in visits.items()]
    visits = Baskets(
        create_df(spark, "basket string, item string, day int", rows),
        long_basket=long_basket,
    )
    assert_same_rows(
        frequent_sequences(visits, 3),
        [entry for entry in supports.items() if entry[1] >= 3],
    )
