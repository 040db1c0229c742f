"""Test one-permutation MinHash against exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pytest

from basketloom.llm.fingerprints import MinHashScheme, densify, fingerprint_documents
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def jaccard(text_a, text_b):
    a, b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (text_a, text_b)
    )
    return len(a & b) / len(a | b)


def likeness(spark, pairs, scheme=MinHashScheme()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "n_words", [12, 60, 3000], ids=["mostly empty bins", "half empty", "full"]
)
@pytest.mark.parametrize("n_bits", [1, 4])
def test_similarity_estimates_jaccard_without_bias(spark, n_words, n_bits):
    shared_prefixes = [prose(n_words * 3 // 4, seed) for seed in range(150)]
    pairs = [
        tuple(f"{text} {prose(n_words // 4, text + side)}" for side in "ab")
        for text in shared_prefixes
    ]
    errors = np.array(likeness(spark, pairs, MinHashScheme(n_bits=n_bits))) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.07 if n_bits == 1 else 0.04)


def test_similarity_of_equivalent_and_disjoint_texts(spark):
    long_text = prose(20_000, 1)
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("A b", "a  B"),
        (long_text, long_text),
    ]
    similarities = likeness(
        spark,
        [*equivalent_pairs, ("", "word"), ("a b", "b a"), (long_text, prose(900, 2))],
    )
    assert similarities[:4] == [1.0] * 4 and all(
        0 <= value < 0.06 for value in similarities[4:]
    )


def test_long_text_is_not_truncated(spark):
    prefix = prose(20_000, 1)
    assert likeness(spark, [(prefix, f"{prefix} {prose(20_000, 2)}")]) == [
        pytest.approx(0.5, abs=0.1)
    ]


def test_null_fingerprint_returns_null_similarity(spark):
    pairs_df = spark.createDataFrame([(None, bytes(128))], "a binary, b binary")
    assert pairs_df.select(MinHashScheme().likeness("a", "b")).first()[0] is None


def test_fingerprints_depend_only_on_text(spark):
    rows = fingerprint_documents(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_documents() * 2)
        )
    ).collect()
    assert len(rows) == 2 * len(make_edge_case_documents()) and {
        len(row.fingerprint) for row in rows
    } == {128}
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_densify_fills_empty_bins_evenly_when_source_bins_are_adjacent():
    minima = np.full((1, 256), np.iinfo(np.uint32).max, np.uint32)
    minima[0, :2] = [5, 6]
    values, counts = np.unique(densify(minima), return_counts=True)
    assert values.tolist() == [5, 6] and counts.min() > 100
