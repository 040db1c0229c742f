"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import sketches
from basketloom.operators.mining.studies import estimate_itemsets
from basketloom.operators.mining.support import RelativeSupport
from basketloom.operators.words import tokenize
from basketloom.queries.common import (
    BASKETS_CTE,
    CATEGORIES_CTE,
    YEAR_SQL,
    format_itemsets,
)
from basketloom.sources.tables import load, load_repartitioned


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise audience overlap of categories reviewed by at least 0.1% of users.

    Audience sizes are exact; Jaccard similarity is estimated from one small sketch per category.
    """
    return sketches.estimate_audience_overlap(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
    )


EXACT_AUDIENCE_OVERLAP_SQL = f"""
WITH {BASKETS_CTE}, {CATEGORIES_CTE},
audiences AS (
    SELECT category, list(DISTINCT user_id) AS users FROM baskets JOIN listed USING (business_id)
    GROUP BY category HAVING 1000 * len(users) >= (SELECT count(DISTINCT user_id) FROM reviews))
SELECT a.category AS category_a, b.category AS category_b, len(a.users) AS n_users_a, len(b.users) AS n_users_b,
    len(list_intersect(a.users, b.users)) / list_unique(a.users || b.users) AS jaccard
FROM audiences a JOIN audiences b ON a.category < b.category
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of businesses, users and user-business pairs, per year and overall.

    Profiles the data in a single scan, without shuffling the ids. ``n_reviews`` is exact.
    """
    return sketches.estimate_distinct_counts(load(spark, data_dir, "reviews"))


EXACT_DISTINCT_COUNTS_SQL = f"""
SELECT period, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses, count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, business_id)) AS n_pairs
FROM (SELECT *, unnest(['all', CASE WHEN {YEAR_SQL} IS NOT NULL THEN date[:4] END]) AS period FROM reviews)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND period IS NOT NULL GROUP BY period
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of all tokens, with estimated counts.

    Finds the heavy hitters in a single scan, without shuffling the vocabulary.
    """
    words_df = tokenize(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "stopwords"),
    )
    return sketches.estimate_frequent_words(words_df)


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent business itemsets from a sample of users, at a minimum support of about 0.5%.

    Gives a quick preview of a full mining run. Sampling is deterministic, and small datasets are used in full.
    """
    estimates_df = estimate_itemsets(
        load(spark, data_dir, "reviews"), RelativeSupport(one_in=200, at_least=10)
    )
    return format_itemsets(estimates_df, "support_estimate")
