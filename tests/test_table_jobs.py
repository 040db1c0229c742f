"""Tests for table load, merge and refresh jobs: outputs, idempotency and failure recovery."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import explode

from basketloom.jobs import derived_tables, loads, merges
from basketloom.jobs.itemset_store import ItemsetStore
from basketloom.sources.versioned import VersionedTable
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_rows,
    brute_force_supports,
)
from tests.messy import make_messy_tables

TABLES = make_messy_tables()


def read_versioned_table(spark, path):
    return VersionedTable(spark, path).read()


def test_load_is_idempotent_and_quarantines_raw_invalid_lines(spark, tmp_path):
    feed_df = create_df(spark, "review_feed", TABLES["review_feed"])
    loads.load_review_lines(feed_df, str(tmp_path))
    statuses = dict(
        collect_rows(
            loads.load_review_lines(feed_df, str(tmp_path)).select("line_id", "status")
        )
    )
    assert read_versioned_table(spark, tmp_path / "rows").count() == list(
        statuses.values()
    ).count("ok")
    assert_same_rows(
        read_versioned_table(spark, tmp_path / "quarantine").select(
            "line_id", "status", "line"
        ),
        [
            (n, statuses[n], line)
            for n, _, line in TABLES["review_feed"]
            if statuses[n] in ("malformed", "incomplete")
        ],
    )


def test_non_header_pair_lines_are_counted_or_quarantined(spark, tmp_path):
    lines = TABLES["pair_lines"]
    headers = {file_id: line for file_id, line_no, line in lines if line_no == 1}
    data_rows = [row for row in lines if row[2] != headers[row[0]]]
    pairs_df = loads.load_pair_lines(
        create_df(spark, "pair_lines", lines), str(tmp_path)
    )
    assert_same_rows(
        read_versioned_table(spark, tmp_path / "quarantine").drop("status"),
        [row for row in data_rows if "," not in row[2]],
    )
    assert sum(row["n_lines"] for row in pairs_df.collect()) == sum(
        "," in line for _, _, line in data_rows
    )


@pytest.mark.parametrize(
    ("merge", "table", "feed"),
    [
        (merges.merge_review_feed, "reviews", "review_feed"),
        (merges.merge_business_feed, "businesses", "business_feed"),
    ],
)
def test_merge_is_independent_of_batching_and_redelivery(
    spark, tmp_path, merge, table, feed
):
    initial_df = create_df(spark, table, TABLES[table])
    lines = sorted(TABLES[feed], key=lambda line: line[1], reverse=True)
    single_batch_df = merge(
        initial_df, create_df(spark, feed, lines), str(tmp_path / "once")
    )
    midpoint = len(lines) // 2
    for batch in (lines[:midpoint], lines[midpoint:], lines[midpoint // 2 :]):
        multi_batch_df = merge(
            initial_df, create_df(spark, feed, batch), str(tmp_path / "batches")
        )
    assert_same_rows(multi_batch_df, single_batch_df)
    assert_same_rows(
        *(
            read_versioned_table(spark, tmp_path / name / "quarantine")
            for name in ("once", "batches")
        )
    )


def test_business_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    initial_df = create_df(
        spark,
        "businesses",
        [("a", "NV", "X"), ("a", "AZ", "Y"), ("b", "NV", "X"), ("b", "NV", "X")],
    )
    records = [
        {"business_id": business_id, "state": state}
        for business_id, state in [("a", "old"), ("a", 5), ("c", "CA")]
    ]
    feed_df = create_df(
        spark,
        "business_feed",
        [(n, datetime(2020, 1, 1), json.dumps(r)) for n, r in enumerate(records)],
    )
    expected = [
        ("a", None, None, "updated"),
        *[("b", "NV", "X", "stored")] * 2,
        ("c", "CA", None, "inserted"),
    ]
    assert_same_rows(
        merges.merge_business_feed(initial_df, feed_df, str(tmp_path)), expected
    )


def test_itemset_store_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def create_reviews_df(baskets):
        return create_df(
            spark,
            "user_id string, business_id string",
            [(u, b) for u, items in baskets.items() for b in items],
        )

    def compute_expected_rows(before, after):
        previous_supports = brute_force_supports(before.values())
        return [
            (items, previous_supports.get(items, 0), support)
            for items, support in brute_force_supports(after.values(), 2).items()
        ]

    baskets_v1 = {"u1": "abc", "u2": "ab", "u3": "xy", "u4": "xya", "u5": "c"}
    baskets_v2 = {**baskets_v1, "u2": "abc", "u6": "dx", "u7": "d"}
    baskets_v3 = {**baskets_v2, "u3": "xyd"}
    store = ItemsetStore(spark, str(tmp_path), min_support=2).create(
        create_reviews_df(baskets_v1)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.itemsets, "upsert", lambda *args: 1 / 0)
        store.add(create_reviews_df(baskets_v2))

    restarted_store = ItemsetStore(spark, str(tmp_path), min_support=2).create(
        create_reviews_df(baskets_v1)
    )
    assert_same_rows(
        restarted_store.add(create_reviews_df(baskets_v2))
        .add(create_reviews_df(baskets_v2))
        .read(),
        compute_expected_rows(baskets_v1, baskets_v2),
    )
    assert_same_rows(
        restarted_store.add(create_reviews_df(baskets_v3)).read(),
        compute_expected_rows(baskets_v2, baskets_v3),
    )
    with pytest.raises(ValueError, match="were mined with"):
        ItemsetStore(spark, str(tmp_path), min_support=3)


def test_user_review_lookup_uses_partition_pruning(spark, tmp_path):
    derived_tables.write_reviews_by_user(
        create_df(spark, "reviews", TABLES["reviews"]), str(tmp_path), n_partitions=7
    )
    assert_same_rows(
        read_versioned_table(spark, tmp_path).drop("partition_id"), TABLES["reviews"]
    )
    user_reviews_df = derived_tables.read_reviews_of_user(spark, str(tmp_path), "u,2")
    assert_same_rows(
        user_reviews_df.drop("partition_id"),
        [row for row in TABLES["reviews"] if row[1] == "u,2"],
    )
    assert "PartitionFilters: [isnotnull(partition_id" in get_final_plan(
        user_reviews_df
    )


@pytest.mark.parametrize(
    ("write", "table", "keys", "items"),
    [
        (derived_tables.write_user_baskets, "reviews", ["user_id"], "business_ids"),
        (
            derived_tables.write_business_baskets,
            "visit_lines",
            ["year", "business_id"],
            "user_ids",
        ),
    ],
)
def test_splitting_baskets_preserves_all_items(
    spark, tmp_path, write, table, keys, items
):
    source_df = create_df(spark, table, TABLES[table])
    unsplit_df = write(source_df, str(tmp_path / "whole"))
    split_df = write(source_df, str(tmp_path / "parts"), part_size=3)
    assert (
        max(collect_rows(split_df.select("size")))
        < (12,)
        < max(collect_rows(unsplit_df.select("size")))
    )
    assert_same_rows(
        split_df.select(*keys, explode(items)), unsplit_df.select(*keys, explode(items))
    )


def test_signatures_ignore_duplicates_and_record_parameters(spark, tmp_path):
    reviews_df = create_df(spark, "reviews", TABLES["reviews"])
    signatures_df = derived_tables.write_audience_signatures(
        reviews_df, str(tmp_path / "once"), n_hashes=8, seed=3
    )
    duplicated_df = create_df(spark, "reviews", TABLES["reviews"][::-1] * 2)
    assert_same_rows(
        derived_tables.write_audience_signatures(
            duplicated_df, str(tmp_path / "twice"), 8, 3
        ),
        signatures_df,
    )
    user_counts = Counter(
        business_id
        for _, business_id in {
            row[1:3] for row in TABLES["reviews"] if None not in row[1:3]
        }
    )
    assert (
        dict(collect_rows(signatures_df.select("business_id", "n_users")))
        == user_counts
    )
    metadata = VersionedTable(spark, tmp_path / "once").latest().note
    assert (metadata["n_hashes"], metadata["seed"]) == (8, 3)


def test_chunk_report_lists_proportional_support_thresholds(spark, tmp_path):
    derived_tables.write_chunk_candidates(
        create_df(spark, "reviews", TABLES["reviews"]), str(tmp_path), 30, n_chunks=3
    )
    chunks = json.loads((tmp_path / "chunks.json").read_text())["chunks"]
    n_baskets = len({row[1] for row in TABLES["reviews"] if None not in row[1:3]})
    assert [chunk["chunk"] for chunk in chunks] == [0, 1, 2]
    assert sum(chunk["n_baskets"] for chunk in chunks) == n_baskets
    assert all(
        chunk["threshold"] - 1
        < 30 * chunk["n_baskets"] / n_baskets
        <= chunk["threshold"]
        for chunk in chunks
    )
