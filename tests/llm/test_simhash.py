"""Test SimHash clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from basketloom.llm.simhash import drop_near_duplicates, ring_chains, cluster_by_simhash
from tests.llm.corpora import (
    create_documents_df,
    compute_component_ids,
    make_edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chains():
    """Generate chains of documents in which each differs from the previous one by a single word."""
    rng, rows = random.Random(5), []
    for chain_id in range(4):
        words = prose(400, chain_id).split()
        for _ in range(40):
            words[rng.randrange(len(words))] = prose(1, rng.random())
            rows.append((len(rows) * 61 % 163, " ".join(words)))
    return rows


def compute_expected_clusters(rows, max_distance):
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = compute_component_ids(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), component_ids))


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(2, 512), (2, 2), (0, 512), (4, 5)]
)
def test_clusters_match_brute_force(spark, max_distance, block_size):
    rows = make_near_duplicate_chains() + make_edge_case_documents()
    expected = compute_expected_clusters(rows, max_distance)
    result_df = cluster_by_simhash(
        with_conflicting_columns(create_documents_df(spark, rows)),
        3,
        max_distance,
        block_size,
    )
    assert collect_multiset(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        *make_near_duplicate_chains(),
        *make_edge_case_documents(),
        *[(5000, prose(9, "twice"))] * 2,
        *[(None, prose(9, "no id"))] * 2,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    # Number the rows in ID order, because two clusters may have the same minimum ID.
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    representative_indices = {
        component_id
        for _, _, component_id in compute_expected_clusters(
            [(i, text) for i, (_, text) in enumerate(rows)], 2
        )
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        rows[i] for i in representative_indices
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_by_simhash(create_documents_df(spark, [])).count()
        == drop_near_duplicates(create_documents_df(spark, [])).count()
        == 0
    )


def passes_chain_filter(chain, diff_bits):
    within_budgets = all(
        (diff_bits & mask).bit_count() <= budget for mask, budget in chain.prefixes
    )
    return not diff_bits & chain.key and within_budgets


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_pairs_within_max_distance_pass_at_least_one_chain_filter(max_distance):
    chains = ring_chains(max_distance)
    for bits in combinations(range(64), max_distance):
        assert any(
            passes_chain_filter(chain, sum(1 << bit for bit in bits))
            for chain in chains
        )


def test_prefix_budgets_prune_pairs_with_same_key():
    chain = ring_chains(2)[0]
    non_key_bits = [
        bit for bit in range(64) if (chain.prefixes[-1][0] & ~chain.key) >> bit & 1
    ]
    assert passes_chain_filter(chain, 1 << non_key_bits[0]) and not passes_chain_filter(
        chain, 1 << non_key_bits[0] | 1 << non_key_bits[1]
    )
