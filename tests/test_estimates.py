"""Compare sketches and samples with exact counts, on inputs large enough to force approximation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from basketloom.operators import sketches
from basketloom.operators.mining.studies import estimate_itemsets
from basketloom.queries import estimates
from basketloom.queries.catalog import sql_of
from tests.helpers import (
    assert_same_rows,
    create_df,
    generate_random_sets,
    collect_rows,
    run_sql,
    brute_force_supports,
)


def test_distinct_counts_are_exact_within_sketch_capacity(spark, each_dir):
    exact = run_sql(each_dir, estimates.EXACT_DISTINCT_COUNTS_SQL)[1]
    assert_same_rows(estimates.approx_distinct_counts(spark, each_dir), exact)


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    reviews = spark.range(300_000).selectExpr(
        "string(id % 100003) AS user_id",
        "string(id % 50000) AS business_id",
        "IF(id < 200000, '2018-01', NULL) AS date",
    )
    estimated = {
        row[0]: row[2:] for row in sketches.estimate_distinct_counts(reviews).collect()
    }
    assert estimated == {
        "2018": pytest.approx((50_000, 100_003, 200_000), rel=0.03),
        "all": pytest.approx((50_000, 100_003, 300_000), rel=0.03),
    }
    shuffled = reviews.union(reviews).repartition(3)
    assert {
        row[0]: row[2:] for row in sketches.estimate_distinct_counts(shuffled).collect()
    } == estimated


def test_frequent_words_meet_error_bounds_when_counters_are_exhausted(spark):
    # Rare words come first, so the counters are exhausted before the frequent words are processed.
    words = [
        f"w{rank}"
        for rank in sorted(np.random.default_rng(0).zipf(1.2, 100_000), reverse=True)
    ]
    counts = Counter(words)
    threshold = len(words) / 50
    result = sketches.estimate_frequent_words(
        create_df(spark, "word string", [(word,) for word in words]).coalesce(3),
        one_in=50,
    )
    estimated = {
        word: estimate
        for word, estimate, total in collect_rows(result)
        if total == len(words)
    }
    assert {word for word, n in counts.items() if n >= threshold} <= set(estimated)
    assert all(
        counts[word] >= threshold / 2 and 0 <= n - counts[word] <= threshold / 4
        for word, n in estimated.items()
    )
    assert any(n != counts[word] for word, n in estimated.items())


def test_audience_overlap_is_exact_within_sketch_capacity(spark, each_dir):
    exact = run_sql(each_dir, estimates.EXACT_AUDIENCE_OVERLAP_SQL)[1]
    assert_same_rows(estimates.category_audience_overlap(spark, each_dir), exact)


def test_audience_overlap_is_within_tolerance_above_sketch_capacity(spark):
    reviews = spark.range(90_000).selectExpr(
        "string(id) AS user_id", "string(id DIV 30000) AS business_id"
    )
    reviews = reviews.union(
        create_df(
            spark, "user_id string, business_id string", [("0", "tiny"), (None, "0")]
        )
    )
    business_rows = [
        ("0", "", "A, Twin"),
        ("1", "", "A, B, Twin"),
        ("2", "", "B, C"),
        ("tiny", "", "D"),
    ]
    businesses = create_df(spark, "businesses", business_rows)
    estimated = {
        row[:2]: row[4]
        for row in sketches.estimate_audience_overlap(reviews, businesses).collect()
    }
    disjoint = {("A", "C"): 0, ("C", "Twin"): 0}
    exact = {
        ("A", "B"): 1 / 3,
        ("A", "Twin"): 1,
        ("B", "C"): 0.5,
        ("B", "Twin"): 1 / 3,
        **disjoint,
    }
    assert estimated == pytest.approx(exact, abs=0.03)


def test_sampled_supports_are_within_tolerance(spark):
    sets = generate_random_sets(0, n_sets=40_000, max_size=5)
    threshold = 1000
    reviews = create_df(
        spark,
        "user_id string, business_id string",
        [(u, b) for u, items in sets.items() for b in items],
    )
    exact = brute_force_supports(sets.values())
    estimated = dict(collect_rows(estimate_itemsets(reviews, threshold)))
    assert {
        items for items, support in exact.items() if support >= 1.5 * threshold
    } <= set(estimated)
    assert all(
        abs(estimate - exact[items]) <= exact[items] / 4
        for items, estimate in estimated.items()
    )
    assert any(estimate != exact[items] for items, estimate in estimated.items())


def test_sampled_itemsets_are_exact_for_small_tables(spark, each_dir):
    exact = run_sql(
        each_dir,
        f"SELECT itemset, size, support FROM ({sql_of('frequent_business_sets')})",
    )[1]
    assert_same_rows(estimates.sampled_itemsets(spark, each_dir), exact)


def test_frequent_words_are_exact_within_counter_capacity(spark, messy_dir):
    totals_sql = f"SELECT word, n_occurrences AS n, (sum(n) OVER ())::BIGINT AS total FROM ({sql_of('word_counts')})"
    exact = run_sql(messy_dir, f"{totals_sql} QUALIFY 1000 * n >= total")[1]
    assert_same_rows(estimates.approx_frequent_words(spark, str(messy_dir)), exact)
