"""Test the toxicity filter on held-out texts. The insults are made-up words."""

from __future__ import annotations

import numpy as np
import pytest

from basketloom.llm.ftrl import Ftrl
from basketloom.llm.toxicity import drop_toxic, score_documents, train
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Separating these classes requires unigram, bigram and skip-gram features.
TOXIC_TEMPLATES = ["GRUMBLEWORT!", "soggy turnip", "you {} teapot"]
CLEAN_TEMPLATES = [
    "",
    "turnip {} {} soggy",
    "teapot {} {} you",
    "soggy",
    "turnip",
    "teapot you",
    "you {} {} {} teapot",
]


def make_labelled_documents(n_documents):
    """Yield (doc_id, text, label) rows, a third of which are toxic."""
    for doc_id in range(n_documents):
        templates = CLEAN_TEMPLATES if doc_id % 3 else TOXIC_TEMPLATES
        phrase = templates[doc_id // 3 % len(templates)].format(
            *prose(3, -doc_id).split()
        )
        yield doc_id, f"{prose(20, doc_id, 60)} {phrase} {prose(doc_id % 30, doc_id + 0.5, 60)}", int(
            doc_id % 3 == 0
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labelled_documents(1200))
    docs_df = create_documents_df(
        spark,
        [(doc_id + 1000, text) for doc_id, text, _ in rows]
        + make_edge_case_documents(),
    )
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (903, None),
        (907, 0),
        (907, 1),
        (909, 0),
        (77_777, 1),
    ]
    labels_df = spark.createDataFrame(
        [(doc_id + 1000, label) for doc_id, _, label in rows] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return train(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        max_examples=1000,
    )


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    held_out_rows = list(make_labelled_documents(1800))[1200:]
    scored_df = score_documents(
        create_documents_df(spark, [row[:2] for row in held_out_rows]), model
    )
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    assert (
        np.mean([predictions[doc_id] == label for doc_id, _, label in held_out_rows])
        >= 0.98
    )
    assert len(model.features) < 1000


def test_scores_edge_cases_without_truncating_long_text(spark, model):
    rows = [*make_edge_case_documents(), (1, "calm " * 50_000 + "grumblewort")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = score_documents(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert [row.predicted for row in scored_rows if row.doc_id == 1] == [1]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sum(collect_multiset(filtered_df, "doc_id").values()) == sum(
        not row.predicted for row in scored_rows
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(903, 0)], [(903, 1), (904, 0), (901, 0), (902, 0), (905, 0), (907, 0)]],
)
def test_drops_no_documents_with_insufficient_labels(spark, labels):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    assert drop_toxic(
        docs_df, train(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    ).count() == len(make_edge_case_documents())


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_documents(
            docs_df, train(docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_single_ftrl_step_matches_update_rule():
    # The gradient is -1/2 for the first coordinate and -1/20 for the second, which is within the L1 threshold.
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, n_epochs=1)
    weights = learner.fit(
        [np.array([0, 1])], np.array([1.0]), np.array([1.0, 0.1, 1.0])
    )
    assert weights.tolist() == [pytest.approx((0.5 - 0.1) / (1.5 + 0.5)), 0, 0]
