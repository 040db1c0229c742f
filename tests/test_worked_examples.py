"""Tests for association rules, hash buckets and profiling on small inputs with hand-computed expected values."""

from __future__ import annotations

import hashlib
import math

import pytest

from basketloom.operators.baskets import largest_baskets
from basketloom.operators.mining import pair_buckets
from basketloom.operators.mining.chunked import compare_chunkings
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.rules import (
    apply_rules,
    association_rules,
    backtest_rules,
    closed_itemsets,
    itemset_interest,
)
from basketloom.operators.quality import discover_schema
from basketloom.operators.reviews import summarize_by_state_and_year
from basketloom.operators.similarity.texts import index_texts, find_near_duplicates
from basketloom.operators.words import extract_keywords
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import skew_join
from tests.helpers import assert_same_rows, baskets_of, create_df, collect_rows

# 32 baskets. Supports: a 20, b 10, c 21, d 1; ab 10, ac 9, ad 1.
EXAMPLE_BASKETS = {
    f"{items}{n}": items
    for items, n_copies in {"ab": 10, "ac": 9, "ad": 1, "c": 12}.items()
    for n in range(n_copies)
}


@pytest.fixture(scope="module")
def baskets(spark):
    return baskets_of(spark, EXAMPLE_BASKETS)


@pytest.fixture(scope="module")
def frequent(baskets):
    return materialize(frequent_itemsets(baskets, 10))


@pytest.fixture(scope="module")
def rules(frequent):
    return materialize(association_rules(frequent, len(EXAMPLE_BASKETS)))


def test_min_support_is_inclusive(frequent):
    assert_same_rows(
        frequent, [(["a"], 20), (["b"], 10), (["c"], 21), (["a", "b"], 10)]
    )


def test_min_confidence_is_inclusive(frequent, rules):
    assert_same_rows(rules, [(["a"], "b", 10, 0.5, 1.6), (["b"], "a", 10, 1.0, 1.6)])
    assert_same_rows(
        association_rules(frequent, len(EXAMPLE_BASKETS), 0.51).select("consequent"),
        [("a",)],
    )


def test_itemset_with_equal_support_superset_is_not_closed(frequent):
    assert_same_rows(
        closed_itemsets(frequent),
        [(["a"], 20, False), (["c"], 21, True), (["a", "b"], 10, True)],
    )


def test_itemset_interest_metrics(frequent):
    assert_same_rows(
        itemset_interest(frequent, len(EXAMPLE_BASKETS)), [(["a", "b"], 10, 1.6, 0.5)]
    )


def test_rules_recommend_only_items_not_in_basket(baskets, rules):
    expected = [
        (basket_id, "b", 0.5, 1, 1)
        for basket_id, items in EXAMPLE_BASKETS.items()
        if items in ("ac", "ad")
    ]
    assert_same_rows(apply_rules(rules, baskets), expected)


def test_backtest_counts_only_baskets_with_antecedent_and_no_consequent(
    spark, baskets, rules
):
    holdout_df = baskets_of(
        spark, {"ac0": "b", "ad0": "b", "ab0": "b", "c0": "b", "ac1": "d"}
    )
    outcomes_df = backtest_rules(rules, baskets, holdout_df).select(
        "consequent", "n_open", "n_fulfilled"
    )
    assert_same_rows(outcomes_df, [("b", 10, 2), ("a", 0, 0)])


def test_single_basket_chunks_report_every_subset_as_candidate(baskets):
    expected = [(1, 1, 3, 0), (1, 2, 1, 0), (1000, 1, 4, 1), (1000, 2, 3, 2)]
    assert_same_rows(compare_chunkings(baskets, 10, [1000]), expected)


def test_colliding_infrequent_pairs_make_bucket_frequent_and_pairs_are_generated_once(
    baskets, monkeypatch
):
    ab, ac, ad = (
        int(hashlib.md5(pair).hexdigest()[:8], 16) for pair in (b"a,b", b"a,c", b"a,d")
    )
    n_buckets = abs(ac - ad)
    assert ac % n_buckets == ad % n_buckets != ab % n_buckets
    assert_same_rows(
        pair_buckets.bucket_counts(baskets, n_buckets),
        [(ab % n_buckets, 10), (ac % n_buckets, 10)],
    )

    calls = []
    original_tiled_pairs = pair_buckets.tiled_pairs
    monkeypatch.setattr(
        pair_buckets,
        "tiled_pairs",
        lambda *args: calls.append(args) or original_tiled_pairs(*args),
    )
    expected_candidates = [
        ("a", "b", ab % n_buckets, 10, 10),
        ("a", "c", ac % n_buckets, 10, 9),
    ]
    assert_same_rows(
        pair_buckets.count_candidate_pairs(baskets, 10, n_buckets), expected_candidates
    )
    comparison_df = pair_buckets.compare_hash_table_sizes(
        baskets, 10, [1, n_buckets, 2 * n_buckets, n_buckets + 1]
    )
    assert_same_rows(
        comparison_df,
        [
            (1, 1, 2, 2, 1),
            (n_buckets, 2, 2, 2, 1),
            (2 * n_buckets, 1, 2, 1, 0),
            (n_buckets + 1, 1, 2, 1, 0),
        ],
    )
    assert len(calls) == 2


def test_largest_baskets_reports_size_and_pair_share(spark):
    rows = [
        (basket_id, item)
        for basket_id, items in EXAMPLE_BASKETS.items()
        for item in items
    ] + [("c0", "c")]
    largest_df = largest_baskets(
        create_df(spark, "user_id string, business_id string", rows), k=1
    )
    assert_same_rows(
        largest_df,
        [
            ("business", 1, "c", 22, 21, 210, 210 / 445),
            ("user", 1, "ab0", 2, 2, 1, 1 / 20),
        ],
    )


def test_word_used_by_every_business_has_zero_tfidf(spark):
    texts = [
        ("cafe", "The tea, good tea!"),
        ("gym", "good"),
        ("silent", "the"),
        (None, "tea"),
    ]
    keywords_df = extract_keywords(
        create_df(spark, "business_id string, text string", texts),
        create_df(spark, "stopwords", [("the",)]),
    )
    expected = [
        ("cafe", 1, "tea", 2, 2 * math.log(2)),
        ("cafe", 2, "good", 1, 0.0),
        ("gym", 1, "good", 1, 0.0),
    ]
    assert_same_rows(keywords_df, expected)


def test_user_can_be_active_overall_but_not_in_any_single_year(spark):
    rows = [("r", "u", "b", 2.0, "2017-01-01", "")] * 6 + [
        ("s", "u", "b", 5.0, "2018-01-01", "")
    ] * 5
    businesses_df = create_df(
        spark, "businesses", [("b", "NV", None), ("b", "AZ", None)]
    )
    yearly_stats = [(2017, 6, 1, 0, 6), (2018, 5, 1, 0, 0)]
    expected = [
        (grain, state, *stats)
        for grain, state in [("state_year", "AZ"), ("year", None)]
        for stats in yearly_stats
    ]
    expected += [("state", "AZ", None, 11, 1, 1, 6), ("total", None, None, 11, 1, 1, 6)]
    assert_same_rows(
        summarize_by_state_and_year(create_df(spark, "reviews", rows), businesses_df),
        expected,
    )


def test_skew_join_matches_int_and_bigint_join_keys(spark):
    int_keys_df = spark.range(100).selectExpr("int(id) AS id")
    assert (
        skew_join(int_keys_df, spark.range(100), ["id"]).count()
        == skew_join(spark.range(100), int_keys_df, ["id"]).count()
        == 100
    )


def test_schema_discovery_handles_deeply_nested_json(spark):
    nested_array = "[" * 30_000 + "]" * 30_000
    lines_df = create_df(
        spark,
        "line string",
        [(f'{{"deep": {nested_array}}}',), (f'{{"cut": {nested_array[:-1]}',)],
    )
    assert_same_rows(discover_schema(lines_df), [("deep", "array", 1, 0)])


def test_duplicate_rows_do_not_affect_near_duplicate_detection(spark):
    rows = [
        (f"r{n}", " ".join(f"w{word}" for word in range(n, n + 18))) for n in range(60)
    ]
    input_dfs = (
        create_df(spark, "id string, text string", rows * n_copies)
        for n_copies in (1, 80)
    )
    baseline_index, duplicated_index = (
        index_texts(df, "id").materialized() for df in input_dfs
    )
    assert baseline_index.banding == duplicated_index.banding
    assert_same_rows(
        find_near_duplicates(duplicated_index),
        collect_rows(find_near_duplicates(baseline_index)),
    )
