"""Tests for topic modeling: per-iteration shuffles and consistent results across word join strategies."""

from __future__ import annotations

import random

from basketloom.operators.learning.topics import business_topics
from basketloom.plans import skew
from tests.helpers import assert_same_rows, create_df, settings, written_plans


def test_iterations_avoid_shuffling_documents_and_include_rare_words(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = [
        " ".join([f"only{n}", *(f"{n % 2}w{rng.randrange(30)}" for _ in range(9))])
        for n in range(200)
    ]
    reviews_df = create_df(
        spark,
        "reviews",
        [
            (f"r{n}", "u", f"b{n % 20}", 5.0, "2018", text)
            for n, text in enumerate(texts)
        ],
    )
    stopwords_df = create_df(spark, "stopwords", [])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        expected = business_topics(reviews_df, stopwords_df, 2).collect()
    aggregation_plans = [
        plan for plan in plans if "HashAggregate(keys=[word" in plan and "topic" in plan
    ]
    assert aggregation_plans and all(
        "Bucketed: true" in plan and "SortMergeJoin" not in plan
        for plan in aggregation_plans
    )
    assert not spark.catalog.listTables(pattern="scratch_*")
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 40)
    assert_same_rows(business_topics(reviews_df, stopwords_df, 2), expected)
