"""Streaming queries, each run by replaying a full table in several micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.materialize import create_scratch_folder
from basketloom.queries.baskets import FREQUENT_PAIRS_SQL, WATCH_SET_SUPPORT_SQL
from basketloom.queries.common import (
    CATEGORY_RATINGS_CTE,
    DAY_SQL,
    FEED_REVIEWS_CTE,
    YEAR_SQL,
    words_of,
)
from basketloom.queries.reports import PROLIFIC_REVIEWERS_REPORT_SQL
from basketloom.sources import export
from basketloom.sources.tables import load, table_path
from basketloom.streaming import baskets, feeds, reviews
from basketloom.streaming.runner import read_stream

N_BATCHES = 3


def _replay_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, using a repartitioned copy if it has fewer than ``N_BATCHES`` files."""
    df = load(spark, data_dir, table)
    path = table_path(data_dir, table)
    n_files = len(df.inputFiles())
    if n_files < N_BATCHES:
        n_files = N_BATCHES * max(df.rdd.getNumPartitions(), 1)
        path = export.write_parquet_files(df, n_files)
    return read_stream(
        spark, path, table, files_per_batch=math.ceil(n_files / N_BATCHES)
    )


def stream_yearly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count reviews, two-star reviews and distinct businesses per year.

    Rows are not deduplicated, and reviews without a year are grouped under null.
    """
    return reviews.yearly_counts(
        _replay_as_stream(spark, data_dir, "reviews"), create_scratch_folder(spark)
    ).catch_up()


STREAM_YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT {YEAR_SQL} AS year, count(*) AS n_reviews, count(*) FILTER (stars = 2) AS n_two_star,
    count(DISTINCT business_id) AS n_businesses
FROM reviews GROUP BY ALL
"""


def stream_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally rank the top 50 categories by average rating.

    The final ranking matches the batch report regardless of micro-batch order.
    """
    stream = _replay_as_stream(spark, data_dir, "reviews")
    businesses = load(spark, data_dir, "businesses")
    return reviews.category_ranking(
        stream, businesses, create_scratch_folder(spark)
    ).catch_up()


STREAM_CATEGORY_RANKING_SQL = f"""
WITH {CATEGORY_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY avg(stars) DESC, category)::INTEGER AS position, category,
    count(*) AS n_ratings, avg(stars) AS avg_stars
FROM ratings GROUP BY category QUALIFY position <= 50
"""


def stream_prolific_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track users who have reviewed more than 10 distinct businesses.

    User-business pairs are deduplicated across the full stream history.
    """
    return reviews.prolific_user_tracker(
        _replay_as_stream(spark, data_dir, "reviews"), create_scratch_folder(spark)
    ).catch_up()


STREAM_PROLIFIC_REVIEWERS_SQL = PROLIFIC_REVIEWERS_REPORT_SQL


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track the 10 most frequent words per arrival day in the raw feed.

    Shows trending topics. Every valid line is counted, including duplicates and edits.
    """
    stream = _replay_as_stream(spark, data_dir, "review_feed")
    stopwords = load(spark, data_dir, "stopwords")
    return feeds.daily_top_words(
        stream, stopwords, create_scratch_folder(spark)
    ).catch_up()


STREAM_TOP_WORDS_SQL = f"""
WITH {FEED_REVIEWS_CTE}, {words_of("feed_reviews")}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::INTEGER AS position, word,
    count(*) AS n_occurrences
FROM (SELECT received_at::DATE AS day, word FROM words) GROUP BY day, word QUALIFY position <= 10
"""


def stream_state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated feed reviews of NV businesses to CSV files.

    Builds the regional extract incrementally. Redelivered lines and text edits add no rows.
    """
    stream = _replay_as_stream(spark, data_dir, "review_feed")
    businesses = load(spark, data_dir, "businesses")
    extract = feeds.state_extract(
        stream, businesses, create_scratch_folder(spark)
    ).catch_up()
    return extract.select("review_id", "user_id", "business_id")


STREAM_STATE_EXTRACT_SQL = f"""
WITH {FEED_REVIEWS_CTE}
SELECT DISTINCT review_id, user_id, business_id FROM feed_reviews JOIN businesses USING (business_id) WHERE state = 'NV'
"""


def stream_daily_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by business and review date from a feed with late, duplicate and edited reviews.

    Only the latest version of each review is used. ``n_late`` counts those received over a week after the review date.
    """
    return feeds.daily_ratings(
        _replay_as_stream(spark, data_dir, "review_feed"), create_scratch_folder(spark)
    ).catch_up()


STREAM_DAILY_BUSINESS_RATINGS_SQL = f"""
WITH {FEED_REVIEWS_CTE},
latest AS (
    SELECT *, {DAY_SQL} AS day FROM feed_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1)
SELECT business_id, day, count(*) AS n_reviews, avg(stars) AS avg_stars,
    count(*) FILTER (received_at::DATE - day > 7) AS n_late
FROM latest WHERE day IS NOT NULL GROUP BY ALL
"""


def stream_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track business pairs that co-occur in at least 10 baskets.

    A basket spans all micro-batches, so reviews that arrive years apart still form a pair.
    """
    return baskets.pair_tracker(
        _replay_as_stream(spark, data_dir, "reviews"), create_scratch_folder(spark)
    ).catch_up()


STREAM_FREQUENT_PAIRS_SQL = (
    f"SELECT business_a, business_b, support FROM ({FREQUENT_PAIRS_SQL})"
)


def stream_watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track watch sets with a support of at least 10 users.

    Shows analysts when a watched itemset becomes frequent. Each user is counted once, in the first
    micro-batch where their basket contains the whole set.
    """
    stream = _replay_as_stream(spark, data_dir, "reviews")
    watch_sets = load(spark, data_dir, "watch_sets")
    return baskets.watch_set_tracker(
        stream, watch_sets, create_scratch_folder(spark)
    ).catch_up()


STREAM_WATCH_SET_SUPPORT_SQL = (
    f"SELECT set_id, size, support FROM ({WATCH_SET_SUPPORT_SQL}) WHERE frequent"
)
