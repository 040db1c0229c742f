"""A persisted index of review texts for near-duplicate detection on incoming reviews."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from basketloom.operators.similarity.minhash import Banding
from basketloom.operators.similarity.texts import (
    EXPECTED_TEXTS,
    TextIndex,
    index_texts,
    query_text_index,
)
from basketloom.sources.feeds import get_valid_records, parse_review_feed
from basketloom.sources.versioned import VersionedTable, publish


def write_review_index(
    reviews: DataFrame,
    path: str,
    threshold: float = 0.8,
    more_than: int = 10,
    expected_texts: int = EXPECTED_TEXTS,
) -> None:
    """Index reviews whose distinct word count exceeds ``more_than``, overwriting any existing index.

    The MinHash LSH bands are sized for a corpus of about ``expected_texts`` documents.
    """
    index = index_texts(
        reviews,
        "review_id",
        threshold,
        more_than,
        Banding.for_texts(threshold, expected_texts),
    )
    settings = {
        "threshold": threshold,
        "more_than": more_than,
        "banding": asdict(index.banding),
    }
    VersionedTable(reviews.sparkSession, path).replace(index.rows, note=settings)


def read_review_index(spark: SparkSession, path: str) -> TextIndex:
    """Load the stored index with the settings used to build it."""
    table = VersionedTable(spark, path)
    index_df = table.read()
    settings = table.latest().note
    return TextIndex(
        index_df,
        settings["threshold"],
        settings["more_than"],
        Banding(**settings["banding"]),
    )


def find_near_duplicate_reviews(feed: DataFrame, index_path: str) -> DataFrame:
    """Find valid feed records that are near-duplicates of an indexed review with a different ID.

    Returns the columns ``line_id, review_id, jaccard``.
    """
    index = read_review_index(feed.sparkSession, index_path)
    matches_df = query_text_index(
        get_valid_records(parse_review_feed(feed)),
        struct("line_id", "review_id"),
        index,
    )
    near_duplicates_df = matches_df.filter("owner_a.review_id != owner_b")
    return near_duplicates_df.selectExpr(
        "owner_a.line_id", "owner_b AS review_id", "jaccard"
    )


def write_copied_reviews(feed: DataFrame, index_path: str, path: str) -> DataFrame:
    """Write the near-duplicate matches between a raw feed and the indexed reviews."""
    return publish(find_near_duplicate_reviews(feed, index_path), path)
