"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from basketloom.llm.batches import small_batches
from basketloom.llm.packing import chunk_and_pack
from basketloom.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_LENGTH,
    train_toxicity_model,
)
from basketloom.llm.simhash import drop_near_duplicates
from basketloom.llm.suffix_dedup import remove_repeated_strings
from basketloom.llm.tables import repartition_if_small
from basketloom.llm.toxicity import drop_toxic
from basketloom.llm.vocabulary import Vocabulary
from basketloom.plans.materialize import materialize, release
from basketloom.session import get_session
from basketloom.sources.tables import table_path


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Each row is scored solely on its full text, with null treated as empty. Without labels, all rows are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group of SimHash near-duplicates.

    Exact duplicates share a group, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings from each text and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with nothing removed are unchanged, including nulls.
    """
    cleaned = remove_repeated_strings(
        docs.select("doc_id", "text", struct("*").alias("row")), length=100
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(
        when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ``token_ids`` and sequence position.

    Every row yields at least one chunk. For null or empty text, it contains only the end-of-document token.
    """
    with small_batches(spark):
        return chunk_and_pack(docs, Vocabulary(), END_OF_DOCUMENT, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    materialized = []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
        release(*materialized)
        materialized = [docs]
    _, last_stage = STAGES[-1]
    return last_stage(spark, repartition_if_small(docs), sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_path
    )
