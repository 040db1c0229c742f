"""Test the predefined corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from basketloom.llm import queries
from basketloom.llm.vocabulary import DEFAULT_FILE
from basketloom.plans.materialize import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    collect_multiset,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def encoded(data_dir, library):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {
        row["doc_id"]: (
            row["text"],
            library.encode(row["text"], add_special_tokens=False).ids,
        )
        for row in rows
    }


def test_repeated_passages_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall())
    assert collect_multiset(queries.repeated_passages(spark, data_dir), "*") == expected


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests_match_reference_tokenizer(spark, data_dir, encoded):
    assert collect_multiset(queries.token_round_trip(spark, data_dir), "*") == Counter(
        (doc_id, len(ids), sha256_hex(np.array(ids, "<u4")), sha256_hex(text.encode()))
        for doc_id, (text, ids) in encoded.items()
    )


def test_sample_packing_is_lossless_and_near_optimal(spark, data_dir, encoded):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    for chunk in chunks:
        ids = [*encoded[chunk.doc_id][1], 2][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    n_tokens = sum(len(ids) + 1 for _, ids in encoded.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.02 * n_tokens / 1024


def test_held_out_toxic_documents_score_higher(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.85


def test_articles_exclude_markup_and_footers(spark, data_dir):
    rows = queries.page_articles(spark, data_dir).collect()
    assert len(rows) == pq.read_metadata(f"{data_dir}/pages.parquet").num_rows
    assert all(
        row.n_chars == len(row.text) > 0
        and "©" not in row.text
        and "<p>" not in row.text
        for row in rows
    )


@pytest.fixture
def planted_dir(spark, tmp_path):
    """Write a corpus where IDs below 40 contain a made-up insult, 201 duplicates 200, and 202 quotes 200."""
    rows = [
        (doc_id, prose(30, doc_id) + " grumblewort" * (doc_id < 40))
        for doc_id in range(200)
    ]
    rows += [(200, prose(300, "x")), (201, prose(300, "x").replace(" ", "\n"))]
    rows += [(202, prose(40, "x") + "|" + prose(200, "y"))]
    create_documents_df(spark, rows).withColumn(
        "n_chars", length("text")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(10, 150).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_output_sequences_reflect_every_pipeline_stage(spark, planted_dir, library):
    token_ids_by_doc = {}
    for chunk in (
        corpus_pipeline.run(spark, planted_dir).orderBy("doc_id", "piece").collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(chunk.token_ids)
    expected = {doc_id: prose(30, doc_id) for doc_id in range(40, 200)} | {
        200: prose(300, "x"),
        202: "|" + prose(200, "y"),
    }
    assert {
        doc_id: library.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, planted_dir, rows):
    docs_df = input_df = with_conflicting_columns(
        create_documents_df(spark, rows)
    ).withColumn("n_chars", length("text").cast("long"))
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.filter("NOT n_chars <=> length(text)").count() == 0
    assert collect_multiset(
        final_stage(spark, docs_df, planted_dir).filter("piece = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")
