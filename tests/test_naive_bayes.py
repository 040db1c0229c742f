"""Test the join between document tokens and the Naive Bayes model."""

from __future__ import annotations

from basketloom.operators.learning import naive_bayes
from basketloom.plans import skew
from tests.helpers import get_final_plan, create_df, collect_rows, settings


def test_frequent_words_use_broadcast_join_when_model_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rows = [
        (f"d{n}", 0, [n % 2 == 0, n % 2 == 1], f"the kind{n % 2} rare{n}")
        for n in range(30)
    ]
    texts = create_df(
        spark, "document string, fold int, labels array<boolean>, text string", rows
    )
    model = naive_bayes.fit(texts, 2)
    documents = texts.select("document", "fold")
    expected = sorted(collect_rows(model.score(documents, texts)))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored = model.score(documents, texts)
        assert "BroadcastHashJoin" in get_final_plan(scored)
        assert sorted(collect_rows(scored)) == expected
