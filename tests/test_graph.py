"""Test graph algorithms on chains, hubs and planted communities."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from basketloom.operators.graph import communities
from basketloom.operators.graph.communities import item_communities
from basketloom.operators.graph.components import (
    cluster_similar_baskets,
    connected_components,
)
from basketloom.operators.graph.core import dense_core
from basketloom.operators.graph.walk_rank import walk_rank
from tests.helpers import (
    assert_same_rows,
    baskets_of,
    create_df,
    generate_random_sets,
    collect_rows,
    written_plans,
)


def test_connected_components_of_long_chain_hub_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    cycle = [(600, 601), (601, 602), (602, 600), (601, 600)]
    edges = [*pairwise(chain), *((900, n) for n in range(400, 500)), *cycle, (7, 7)]
    expected = [
        (n, min(nodes))
        for nodes in (chain, [900, *range(400, 500)], [600, 601, 602])
        for n in nodes
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges), "a", "b"),
        expected,
    )


def test_clustering_counts_duplicate_baskets_without_pairwise_comparison(spark):
    duplicates = {f"c{n:05}": "abcd" for n in range(20_000)}
    sets = {
        **duplicates,
        "bridge": "bcde",
        "end": "cdef",
        "alone": "axyz",
        "t1": "pq",
        "t2": "pq",
    }
    expected = [(name, "bridge", 20_002, 20_000) for name in duplicates]
    expected += [("bridge", "bridge", 20_002, 20_001), ("end", "bridge", 20_002, 1)]
    expected += [("t1", "t1", 2, 1), ("t2", "t1", 2, 1)]
    assert_same_rows(cluster_similar_baskets(baskets_of(spark, sets), 0.5), expected)


def test_dense_core_prunes_chain_and_distinguishes_basket_and_item_ids(spark):
    chain = {f"u{n}": {f"b{n}", f"b{n + 1}"} for n in range(5)}
    core = {"b0": {"b0", "x"}, "x": {"b0", "x"}}
    expected = [
        (basket, item, 2, 2) for basket, items in core.items() for item in items
    ]
    assert_same_rows(dense_core(baskets_of(spark, {**chain, **core}), 2, 2), expected)


@pytest.mark.parametrize("n_steps", [3, 4])
def test_walk_rank_with_salted_hubs_matches_power_iteration(spark, n_steps):
    sets = generate_random_sets(1)
    adjacency = defaultdict(list)
    for basket, items in sets.items():
        for item in items:
            adjacency["basket", basket].append(("item", item))
            adjacency["item", item].append(("basket", basket))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(n_steps):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    expected = [
        (name, len(adjacency[side, name]), score)
        for (side, name), score in scores.items()
        if side == "item"
    ]
    assert_same_rows(
        walk_rank(baskets_of(spark, sets), n_steps, edges_per_salt=4), expected
    )


def test_iterative_algorithms_tolerate_loss_of_shuffle_and_cached_data(
    spark, monkeypatch
):
    baskets = baskets_of(spark, generate_random_sets(3))
    expected = collect_rows(walk_rank(baskets, 7)), collect_rows(
        dense_core(baskets, 3, 4)
    )
    jsc = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet

    def write_and_simulate_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    assert_same_rows(walk_rank(baskets, 7), expected[0])
    assert_same_rows(dense_core(baskets, 3, 4), expected[1])
    assert all(expected)


def test_planted_communities_are_recovered_despite_global_hub(spark):
    rng = random.Random(2)
    sets = {"hermit": {"remote"}}
    for user in range(600):
        local_items = {f"{user % 6}-{n}" for n in rng.sample(range(12), 4)}
        sets[f"u{user}"] = local_items | {
            "everywhere",
            f"{rng.randrange(6)}-{rng.randrange(12)}",
        }
    rows = item_communities(baskets_of(spark, sets)).collect()
    community_by_item = {row["item"]: row["community_id"] for row in rows}
    labels_per_group = [
        {community_by_item[f"{group}-{n}"] for n in range(12)} for group in range(6)
    ]
    assert [len(labels) for labels in labels_per_group] == [1] * 6 and len(
        set.union(*labels_per_group)
    ) == 6
    assert community_by_item["remote"] == "remote"
    assert {row["community_id"]: row["community_size"] for row in rows} == Counter(
        community_by_item.values()
    )


def test_label_propagation_uses_numeric_ids_and_bucketing_and_is_hub_threshold_invariant(
    spark, monkeypatch
):
    baskets = baskets_of(
        spark,
        {
            f"u{n}": {f"{n % 2}-{(n + step) % 5}" for step in range(3)}
            for n in range(20)
        },
    )
    with written_plans() as plans:
        expected = item_communities(baskets).collect()
    voting_plans = [plan for plan in plans if "best#" in plan and "loss" in plan]
    assert voting_plans and all(
        "Bucketed: true" in plan and ":string" not in plan for plan in voting_plans
    )
    monkeypatch.setattr(communities, "_HUB_DEGREE", 4)
    assert_same_rows(item_communities(baskets), expected)
