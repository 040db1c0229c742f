"""Test passage and byte-string deduplication against a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import hashing, substring_dedup, suffix_dedup
from basketloom.llm.anchors import AnchorScheme
from basketloom.llm.substring_dedup import remove_repeated_passages
from basketloom.llm.suffix_dedup import multikey_quicksort, remove_repeated_strings
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)


def doc_id_sort_key(doc_id):
    return math.inf if doc_id is None else doc_id


def brute_force_repeats(rows, tokenize, width, within_document):
    """Yield (doc_id, retained tokens, per-token removal mask) for each row."""
    tokenized = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    first_occurrences = {}
    for doc_id, tokens in sorted(tokenized, key=lambda row: doc_id_sort_key(row[0])):
        for start in range(len(tokens) - width + 1):
            first_occurrences.setdefault(
                tokens[start : start + width],
                (doc_id_sort_key(doc_id), start * within_document),
            )
    for doc_id, tokens in tokenized:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if first_occurrences[tokens[start : start + width]] < (
                doc_id_sort_key(doc_id),
                start * within_document,
            ):
                removal_mask[start : start + width] = [True] * width
        yield doc_id, [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ], removal_mask


def count_runs(flags):
    return sum(flag for flag, _ in groupby(flags))


def check_passages(spark, rows, k):
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), k
    )
    expected = Counter(
        (
            doc_id,
            b" ".join(retained_words).decode(),
            len(removal_mask),
            sum(removal_mask),
            count_runs(removal_mask),
            "mine",
        )
        for doc_id, retained_words, removal_mask in brute_force_repeats(
            rows, lambda text: tuple(text.split()), k, within_document=False
        )
    )
    actual_df = result_df.selectExpr(
        "doc_id", "text", "n_words", "n_removed", "size(removed_spans)", "rank"
    )
    assert collect_multiset(actual_df, "*") == expected


def check_strings(spark, rows, length, **options):
    result_df = remove_repeated_strings(
        with_conflicting_columns(create_documents_df(spark, rows)), length, **options
    )
    expected = Counter(
        (
            doc_id,
            bytes(retained_bytes),
            len(removal_mask),
            sum(removal_mask),
            count_runs(removal_mask),
            "mine",
        )
        for doc_id, retained_bytes, removal_mask in brute_force_repeats(
            rows, bytes, length, within_document=True
        )
    )
    actual_df = result_df.selectExpr(
        "doc_id", "kept_bytes", "n_bytes", "n_removed", "size(removed_spans)", "spans"
    )
    assert collect_multiset(actual_df, "*") == expected


def make_overlapping_documents(n_documents):
    """Build documents from overlapping slices of one source, so repeats diverge and reconverge. A third share one passage."""
    rng = random.Random(1)
    source_words = prose(300, "source").split()
    shared_passage = prose(30, "common")
    rows = []
    for n in range(n_documents):
        first_slice, second_slice = (
            " ".join(source_words[start : start + rng.randrange(8, 40)])
            for start in rng.sample(range(280), 2)
        )
        rows.append(
            (
                n * 37 % 101,
                "\n".join(
                    [
                        first_slice,
                        prose(3, n),
                        shared_passage * (n % 3 == 0),
                        second_slice,
                    ]
                ),
            )
        )
    return rows


def make_small_alphabet_documents(separator):
    rng = random.Random(2)
    rows = [
        (doc_id, separator.join(rng.choices("ab\x00", [5, 5, 1], k=rng.randrange(90))))
        for doc_id in range(40)
    ]
    return [
        *rows,
        (50, separator.join("a" * 200)),
        (51, separator.join("a" * 30)),
        (52, separator.join("ab" * 50)),
    ]


@pytest.mark.parametrize(
    ("rows", "k"),
    [
        (make_overlapping_documents(90) + make_edge_case_documents(), 13),
        (make_small_alphabet_documents(" "), 7),
        (make_small_alphabet_documents(" "), 1),
        ([], 13),
    ],
)
def test_passages_match_brute_force(spark, rows, k):
    check_passages(spark, rows, k)


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "sliding",
        lambda values, k: hashing.sliding(values, k) * np.uint64(0),
    )
    check_passages(spark, make_overlapping_documents(30), 13)


@pytest.mark.parametrize(
    ("rows", "length", "bucket_size"),
    [
        (make_overlapping_documents(90) + make_edge_case_documents(), 100, 100_000),
        (make_overlapping_documents(90) + make_small_alphabet_documents(""), 100, 25),
        (make_small_alphabet_documents(""), 9, 60),
        (make_small_alphabet_documents(""), 1, 500),
        ([], 100, 100),
    ],
)
def test_strings_match_brute_force_across_bucket_sizes(
    spark, rows, length, bucket_size
):
    check_strings(spark, rows, length, bucket_size=bucket_size)


@pytest.mark.parametrize(
    ("rows", "length"),
    [
        (make_overlapping_documents(90) + make_edge_case_documents(), 100),
        (make_small_alphabet_documents(""), 9),
    ],
)
def test_multi_bucket_range_is_searched_one_bucket_at_a_time(
    spark, monkeypatch, rows, length
):
    def sort_one_bucket(strings):
        if len(strings) > 20:
            raise MemoryError(f"{len(strings)} suffixes at once")
        return multikey_quicksort(strings)

    monkeypatch.setattr(suffix_dedup, "_MAX_RANGES", 2)
    monkeypatch.setattr(suffix_dedup, "multikey_quicksort", sort_one_bucket)
    check_strings(spark, rows, length, bucket_size=20)


def test_default_minimum_repeat_length_is_100_bytes(spark):
    passage = prose(40, 3).replace("é", "e")[:100]
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[:99]})")]
    result_df = remove_repeated_strings(create_documents_df(spark, rows))
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        [rows[0], (2, "[]"), rows[2]]
    )


def test_split_multibyte_character_leaves_valid_utf8_text(spark):
    # "é" and "è" share their first byte.
    passage = prose(40, 4)
    result_df = remove_repeated_strings(
        create_documents_df(spark, [(1, f"{passage}é"), (2, f"{passage}è!")])
    ).filter("doc_id = 2")
    assert collect_multiset(result_df, "text", "kept_bytes") == Counter(
        [("!", b"\xa8!")]
    )


def byte_rows(width):
    return st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=width, max_size=width),
        min_size=1,
    )


@given(st.integers(0, 20).flatmap(byte_rows))
@settings(deadline=None)
def test_multikey_quicksort_matches_builtin_sort(strings):
    assert [
        strings[i] for i in multikey_quicksort(np.array(strings, np.uint8))
    ] == sorted(strings)


@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 12),
    st.integers(0, 9),
    st.integers(1, 200),
)
@settings(deadline=None)
def test_each_window_selects_one_anchor_determined_by_content(
    texts, anchor_length, slack, windows_per_batch
):
    scheme = AnchorScheme(
        hashing.byte_tokens, anchor_length + slack, anchor_length, windows_per_batch
    )
    anchors = scheme.pick(scheme.tokenize(pa.array(texts, pa.binary())))
    joined_text = "".join(texts)
    window_anchor_pairs = [
        (joined_text[start : start + scheme.window], position - start)
        for position, first, last in zip(anchors.position, anchors.first, anchors.last)
        for start in range(first, last + 1)
    ]
    assert len(window_anchor_pairs) == sum(
        max(len(text) - scheme.window + 1, 0) for text in texts
    )
    assert len(set(window_anchor_pairs)) == len(dict(window_anchor_pairs))
