"""Tests for similarity joins, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import batched, combinations
from unittest.mock import patch

import numpy as np
import pytest

from basketloom.operators.similarity import minhash, prefix_filter
from basketloom.operators.similarity.baskets import (
    find_nearest_items,
    find_similar_baskets_lsh,
    similar_baskets,
)
from basketloom.operators.similarity.minhash import Banding, compute_signatures
from basketloom.operators.similarity.prefix_filter import (
    generate_candidates_within,
    build_set_prefixes,
    find_shared_members,
)
from basketloom.operators.similarity.texts import (
    index_texts,
    query_text_index,
    find_near_duplicates,
)
from basketloom.operators.similarity.tuning import compare_bandings
from basketloom.operators.similarity.twins import deduplicate_baskets
from basketloom.queries import similarity
from tests.helpers import (
    assert_same_rows,
    baskets_of,
    create_df,
    jaccard,
    generate_random_sets,
    collect_rows,
    run_sql,
)

# Enough single-row bands that, in practice, no overlapping pair is missed.
HIGH_RECALL_BANDING = Banding(bands=40, rows=1)


def brute_force_similar_pairs(sets, threshold):
    return [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            len(sets[a] & sets[b]),
            jaccard(sets[a], sets[b]),
        )
        for a, b in combinations(sorted(sets), 2)
        if jaccard(sets[a], sets[b]) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_exact_join_finds_all_pairs_including_duplicate_sets(spark, threshold):
    sets = generate_random_sets(1, n_sets=120, n_items=20, max_size=18)
    assert_same_rows(
        similar_baskets(baskets_of(spark, sets), threshold),
        brute_force_similar_pairs(sets, threshold),
    )


def test_large_sets_are_matched_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "LARGE_SET", 6)
    sets = generate_random_sets(4, n_sets=120, n_items=20, max_size=18)
    eligible_sets = {name: items for name, items in sets.items() if len(items) > 2}
    assert_same_rows(
        similar_baskets(baskets_of(spark, sets), 0.5, larger_than=2),
        brute_force_similar_pairs(eligible_sets, 0.5),
    )


@pytest.mark.parametrize(("crowded_bucket", "n_exact_joins"), [(3, 1), (1000, 0)])
def test_oversized_buckets_fall_back_to_exact_join_without_losing_pairs(
    spark, crowded_bucket, n_exact_joins
):
    isolated_cluster = {"x": set("pqr"), "y": set("pqr"), "z": set("pqrs")}
    sets = (
        generate_random_sets(2, n_sets=100, n_items=20, max_size=18) | isolated_cluster
    )
    with patch(
        "basketloom.operators.similarity.baskets.similar_baskets", wraps=similar_baskets
    ) as exact_join_spy:
        pairs_df = find_similar_baskets_lsh(
            baskets_of(spark, sets),
            0.5,
            banding=HIGH_RECALL_BANDING,
            crowded_bucket=crowded_bucket,
        )
    assert_same_rows(pairs_df, brute_force_similar_pairs(sets, 0.5))
    assert exact_join_spy.call_count == n_exact_joins


def test_item_common_to_all_sets_generates_no_candidates(spark):
    sets = {str(n): {"hot", f"a{n}", f"b{n}", f"c{n}"} for n in range(5000)}
    prefixes = build_set_prefixes(
        find_shared_members(deduplicate_baskets(baskets_of(spark, sets)).members),
        0.5,
        largest=4,
    )
    assert generate_candidates_within(prefixes, 0.5).count() == 0


def test_duplicates_exceeding_block_size_are_all_paired(spark):
    sets = {**{f"x{n}": "abcd" for n in range(700)}, "near": "abce", "far": "axyz"}
    pairs_df = similar_baskets(baskets_of(spark, sets), 0.5)
    assert (
        pairs_df.count()
        == pairs_df.filter("owner_a < owner_b").distinct().count()
        == 701 * 700 // 2
    )


@pytest.mark.parametrize(
    ("long_basket", "min_common"), [(10, 2), (10, 1), (2, 3), (1000, 2)]
)
def test_nearest_items_are_exact_with_overlapping_long_baskets(
    spark, long_basket, min_common
):
    rng = random.Random(5)
    items = [f"i{n}" for n in range(90)]
    sets = {
        f"s{n}": set(rng.sample(items, size))
        for n, size in enumerate([90, 70, 50, 30, *[1, 2, 3, 4] * 20])
    }
    item_baskets = {
        item: {name for name in sets if item in sets[name]} for item in items
    }
    expected = []
    for item in items:
        scored = [
            (
                -jaccard(item_baskets[item], item_baskets[other]),
                -len(item_baskets[item] & item_baskets[other]),
                other,
            )
            for other in items
        ]
        neighbors = sorted(
            row for row in scored if row[2] != item and -row[1] >= min_common
        )[:3]
        expected += [
            (item, position, other, -n, -score)
            for position, (score, n, other) in enumerate(neighbors, start=1)
        ]
    assert_same_rows(
        find_nearest_items(
            baskets_of(spark, sets, long_basket=long_basket), 3, min_common
        ),
        expected,
    )


def _create_texts_df(spark, word_sets):
    rows = [(name, " ".join(words).upper() + "!") for name, words in word_sets.items()]
    return create_df(spark, "id string, text string", rows * 2)


def _generate_word_sets(seed):
    rng = random.Random(seed)
    return {
        f"t{seed}-{n}": {f"w{word}" for word in rng.sample(range(9), rng.randint(3, 9))}
        for n in range(60)
    }


@pytest.mark.parametrize("crowded_bucket", [12, 1000])
def test_text_index_self_join_and_lookup_match_brute_force(spark, crowded_bucket):
    corpus, queries = _generate_word_sets(1), _generate_word_sets(2)
    index = index_texts(
        _create_texts_df(spark, corpus),
        "id",
        threshold=0.8,
        more_than=3,
        banding=HIGH_RECALL_BANDING,
    ).materialized()
    matches_df = query_text_index(
        _create_texts_df(spark, queries), "id", index, crowded_bucket
    )
    corpus, queries = (
        {name: words for name, words in sets.items() if len(words) > 3}
        for sets in (corpus, queries)
    )
    assert_same_rows(
        find_near_duplicates(index, crowded_bucket),
        [(*pair[:2], pair[-1]) for pair in brute_force_similar_pairs(corpus, 0.8)],
    )
    cross_pairs = [
        (a, b, jaccard(queries[a], corpus[b])) for a in queries for b in corpus
    ]
    assert_same_rows(matches_df, [pair for pair in cross_pairs if pair[2] >= 0.8])


def test_row_and_array_signatures_estimate_jaccard(spark):
    rng = random.Random(3)
    sets = {
        f"s{n}": set(map(str, rng.sample(range(60), rng.randint(5, 55))))
        for n in range(50)
    }
    arrays_df = create_df(
        spark,
        "basket string, items array<string>",
        [(name, list(items)) for name, items in sets.items()],
    )
    row_signatures_df = compute_signatures(
        baskets_of(spark, sets).entries, "basket"
    ).select("basket", "signature")
    array_signatures_df = arrays_df.select(
        "basket", Banding(bands=128, rows=1).buckets_of_array("items")
    )
    for signatures in (
        dict(collect_rows(row_signatures_df)),
        dict(collect_rows(array_signatures_df)),
    ):
        estimates = {
            (a, b): np.mean(np.equal(signatures[a], signatures[b]))
            for a, b in combinations(sets, 2)
        }
        errors = [
            abs(estimate - jaccard(sets[a], sets[b]))
            for (a, b), estimate in estimates.items()
        ]
        assert np.quantile(errors, 0.99) < 0.15


def test_superset_signature_values_never_exceed_subset_values(spark):
    signatures_df = compute_signatures(
        baskets_of(spark, {"part": "abc", "same": "cba", "whole": "abcdef"}).entries,
        "basket",
    )
    signatures = dict(collect_rows(signatures_df.select("basket", "signature")))
    assert signatures["part"] == signatures["same"] != signatures["whole"]
    assert len(signatures["part"]) == 128 and np.all(
        np.less_equal(signatures["whole"], signatures["part"])
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.5, 0.8, 1.0])
def test_selected_banding_meets_target_recall(threshold):
    banding = Banding.for_threshold(threshold, recall=0.99)
    assert 1 - (1 - threshold**banding.rows) ** banding.bands >= 0.99


def test_banding_cost_and_recall_metrics_match_brute_force(spark):
    sets = generate_random_sets(6, n_sets=80, n_items=20, max_size=18)
    baskets = baskets_of(spark, sets)
    signatures = dict(
        collect_rows(
            compute_signatures(baskets.entries, "basket", 12).select(
                "basket", "signature"
            )
        )
    )
    similar_pairs = brute_force_similar_pairs(sets, 0.5)
    expected = []
    for rows_per_band in (1, 5):
        bands = {
            name: set(zip(range(12 // rows_per_band), batched(values, rows_per_band)))
            for name, values in signatures.items()
        }
        n_collisions = sum(len(bands[a] & bands[b]) for a, b in combinations(sets, 2))
        max_bucket_size = max(
            Counter(
                band for basket_bands in bands.values() for band in basket_bands
            ).values()
        )
        n_found = sum(bool(bands[a] & bands[b]) for a, b, *_ in similar_pairs)
        expected.append(
            (
                rows_per_band,
                12 // rows_per_band,
                float(n_collisions),
                max_bucket_size,
                len(similar_pairs),
                n_found,
            )
        )
    assert_same_rows(compare_bandings(baskets, 0.5, (1, 5), n_hashes=12), expected)


def test_rows_per_band_grow_with_corpus_size_at_fixed_recall():
    bandings = [
        Banding.for_texts(0.8, n_texts) for n_texts in (0, 10**4, 10**8, 10**12)
    ]
    assert [banding.rows for banding in bandings] == [1, 5, 10, 14]
    assert all(
        (1 - 0.8**banding.rows) ** banding.bands <= 0.005 for banding in bandings
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (similarity.similar_businesses_approx, similarity.ALL_SIMILAR_BUSINESSES_SQL),
        (similarity.similar_reviewers_approx, similarity.ALL_SIMILAR_USERS_SQL),
        (similarity.similar_review_texts, similarity.ALL_SIMILAR_TEXTS_SQL),
        (similarity.feed_similar_review_lookup, similarity.ALL_COPIED_FEED_LINES_SQL),
    ],
    ids=["businesses", "users", "texts", "feed"],
)
def test_approximate_queries_have_high_recall_and_no_false_positives(
    spark, each_dir, query, sql
):
    actual = collect_rows(query(spark, each_dir))
    expected = set(run_sql(each_dir, sql)[1])
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize("sees_hot_buckets", [False, True])
def test_singleton_buckets_are_dropped_before_join(
    spark, monkeypatch, sees_hot_buckets
):
    rows = [
        (f"o{n:02}", 5, [100 + n, 200 + n, 0 if n < 10 else n // 2]) for n in range(20)
    ]
    if sees_hot_buckets:
        monkeypatch.setattr(minhash, "_ONE_OWNER_IN", 1)
    with patch.object(
        minhash, "bucket_sizes", wraps=minhash.bucket_sizes
    ) as bucket_sizes_spy:
        pairs_df, oversized_bucket_owners = minhash.generate_lsh_candidates(
            create_df(spark, "owner string, size long, buckets array<long>", rows), 1
        )
    assert (
        oversized_bucket_owners is None
        and bucket_sizes_spy.call_args.args[0].count() == 20
    )
    assert_same_rows(
        pairs_df,
        [(a[0], b[0], 5, 5) for a, b in combinations(rows, 2) if set(a[2]) & set(b[2])],
    )
