"""Queries that run the corpus operators with standard parameters, given a session and a directory of Parquet tables.

Where an operator returns text or token ids, its query returns their digests, which are cheap to
store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from basketloom.llm import bpe, packing, toxicity
from basketloom.llm.batches import small_batches
from basketloom.llm.embedding_dedup import cluster_embeddings
from basketloom.llm.html_extraction import extract_articles
from basketloom.llm.simhash import cluster_by_simhash
from basketloom.llm.substring_dedup import remove_repeated_passages
from basketloom.llm.suffix_dedup import remove_repeated_strings
from basketloom.llm.tables import load
from basketloom.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set for model evaluation. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train(docs, load(spark, data_dir, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = load(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that appear in an earlier document."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"), k=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n_words FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, n_words = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(load(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 100-byte substrings."""
    return remove_repeated_strings(
        load(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of same-label neighbors with cosine similarity >= 0.98."""
    clusters = cluster_embeddings(load(spark, data_dir, "embeddings"), threshold=0.98)
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a 1,024-token training sequence."""
    docs = load(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, Vocabulary(), END_OF_DOCUMENT, SEQUENCE_LENGTH, with_bytes=True
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("id_bytes")).drop(
        "token_ids", "id_bytes"
    )
    with small_batches(spark):
        return packing.pack_sequences(checksummed, SEQUENCE_LENGTH)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking fingerprints within a Hamming distance of 2."""
    clusters = cluster_by_simhash(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    vocabulary = Vocabulary()
    encoded = bpe.encode(
        load(spark, data_dir, "documents"), vocabulary, with_bytes=True
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2("id_bytes", 256),
        }
    )
    decoded = bpe.decode(encoded.drop("id_bytes"), vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )
