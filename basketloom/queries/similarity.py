"""Similarity queries for businesses, users and review texts.

The approximate joins may miss a few pairs, so their reference SQL returns the exact result set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import derived_tables, text_index
from basketloom.operators.baskets import Baskets
from basketloom.operators.similarity import baskets, texts, tuning
from basketloom.plans.materialize import create_scratch_folder
from basketloom.queries.common import (
    BASKETS_CTE,
    FEED_REVIEWS_CTE,
    PROLIFIC_USER_THRESHOLD,
    load_review_baskets,
    words_of,
)
from basketloom.sources.tables import load, load_repartitioned


def _load_business_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.of(load(spark, data_dir, "reviews"), "business")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-value MinHash signature for each business's user set.

    The fraction of matching values in two signatures estimates Jaccard similarity without reading the user sets.
    """
    return derived_tables.write_audience_signatures(
        load(spark, data_dir, "reviews"), create_scratch_folder(spark)
    )


def minhash_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six LSH band sizes by cost and by the number of similar businesses they would find."""
    return tuning.compare_bandings(
        _load_business_baskets(spark, data_dir), 0.5, (1, 2, 3, 4, 6, 8), larger_than=5
    )


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs with more than 5 users each and a Jaccard similarity of at least 0.5.

    Identifies close competitors and duplicate listings, with no false negatives.
    """
    pairs = baskets.similar_baskets(
        _load_business_baskets(spark, data_dir), 0.5, larger_than=5
    )
    return pairs.toDF(
        "business_a", "business_b", "n_users_a", "n_users_b", "n_common", "jaccard"
    )


_AUDIENCE_OVERLAPS = f"""{BASKETS_CTE},
shared AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, a.n_users AS n_users_a, b.n_users AS n_users_b,
        count(*) AS n_common, count(*) / (a.n_users + b.n_users - count(*)) AS jaccard
    FROM baskets a JOIN baskets b USING (user_id) WHERE a.business_id <> b.business_id GROUP BY 1, 2, 3, 4)"""

SIMILAR_BUSINESSES_EXACT_SQL = f"""
WITH {_AUDIENCE_OVERLAPS}
FROM shared WHERE business_a < business_b AND least(n_users_a, n_users_b) > 5 AND jaccard >= 0.5
"""


def similar_businesses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all business pairs with more than 5 users each and a Jaccard similarity of at least 0.3.

    Because the threshold is low, candidates come from MinHash LSH. Each returned pair is verified exactly.
    """
    pairs = baskets.find_similar_baskets_lsh(
        _load_business_baskets(spark, data_dir), 0.3, larger_than=5
    )
    return pairs.selectExpr(
        "owner_a AS business_a", "owner_b AS business_b", "n_common", "jaccard"
    )


ALL_SIMILAR_BUSINESSES_SQL = f"""
WITH {_AUDIENCE_OVERLAPS}
SELECT business_a, business_b, n_common, jaccard
FROM shared WHERE business_a < business_b AND least(n_users_a, n_users_b) > 5 AND jaccard >= 0.3
"""


def similar_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs of prolific users whose baskets have a Jaccard similarity of at least 0.5.

    Identifies likely companions and duplicate accounts. Each returned pair is verified exactly.
    """
    pairs = baskets.find_similar_baskets_lsh(
        load_review_baskets(spark, data_dir), 0.5, larger_than=PROLIFIC_USER_THRESHOLD
    )
    return pairs.selectExpr(
        "owner_a AS user_a", "owner_b AS user_b", "n_common", "jaccard"
    )


ALL_SIMILAR_USERS_SQL = f"""
WITH {BASKETS_CTE}, prolific AS (FROM baskets WHERE n_businesses > 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
    count(*) / (a.n_businesses + b.n_businesses - count(*)) AS jaccard
FROM prolific a JOIN prolific b USING (business_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n_businesses, b.n_businesses HAVING jaccard >= 0.5
"""


def similar_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all review pairs with more than 10 distinct words each and a Jaccard similarity of at least 0.8.

    Detects near-duplicate reviews. Stopwords are included, and identical word sets are never missed.
    """
    index = texts.index_texts(
        load_repartitioned(spark, data_dir, "reviews"), "review_id"
    ).materialized()
    return texts.find_near_duplicates(index).toDF("review_a", "review_b", "jaccard")


def _word_sets_sql(table: str, ids: str) -> str:
    return f"""(
    WITH {words_of(table, without_stopwords=False)}
    SELECT *, count(*) OVER (PARTITION BY {ids}) AS size
    FROM (SELECT DISTINCT {ids}, word FROM words) QUALIFY size > 10)"""


ALL_SIMILAR_TEXTS_SQL = f"""
WITH stored AS {_word_sets_sql("reviews", "review_id")}
SELECT a.review_id AS review_a, b.review_id AS review_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM stored a JOIN stored b USING (word) WHERE a.review_id < b.review_id AND a.size / b.size BETWEEN 0.8 AND 1.25
GROUP BY a.review_id, b.review_id, a.size, b.size HAVING jaccard >= 0.8
"""


def feed_similar_review_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed lines that are near-duplicates of another stored review, using a persisted index.

    The index is independent of the feed, so it can be reused across feeds. An edit does not match its own review.
    """
    index_path = create_scratch_folder(spark)
    text_index.write_review_index(
        load_repartitioned(spark, data_dir, "reviews"), index_path
    )
    return text_index.find_near_duplicate_reviews(
        load_repartitioned(spark, data_dir, "review_feed"), index_path
    )


ALL_COPIED_FEED_LINES_SQL = f"""
WITH {FEED_REVIEWS_CTE}
SELECT line_id, b.review_id, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM {_word_sets_sql("feed_reviews", "line_id, review_id")} a JOIN {_word_sets_sql("reviews", "review_id")} b USING (word)
WHERE a.review_id <> b.review_id GROUP BY line_id, b.review_id, a.size, b.size HAVING jaccard >= 0.8
"""


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's five nearest neighbours by Jaccard similarity, among those sharing at least two users.

    Supports "people also reviewed" recommendations. Businesses with no qualifying neighbour are omitted.
    """
    return baskets.find_nearest_items(load_review_baskets(spark, data_dir)).selectExpr(
        "item AS business_id",
        "position",
        "partner AS neighbour_id",
        "n_common",
        "jaccard",
    )


NEAREST_BUSINESSES_SQL = f"""
WITH {_AUDIENCE_OVERLAPS}
SELECT business_a AS business_id,
    row_number() OVER (PARTITION BY business_a ORDER BY jaccard DESC, n_common DESC, business_b)::INTEGER AS position,
    business_b AS neighbour_id, n_common, jaccard
FROM shared WHERE n_common >= 2 QUALIFY position <= 5
"""
