"""Approximate aggregations that merge fixed-size sketches across tasks instead of shuffling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from basketloom.functions.dates import extract_year_string
from basketloom.operators.categories import join_categories
from basketloom.plans.materialize import materialize_with_count
from basketloom.plans.skew import tiled_pairs

# Theta sketches retain 2 ** n hashes. The standard error is 0.8% for counts and at most 0.016 for overlaps.
COUNT_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 10

_SKETCHES_PER_TILE = 32

# Salt for a two-stage merge, so that no single task receives the sketches of all input tasks.
_MERGE_SALT_EXPR = "spark_partition_id() % 256 AS lane"


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews exactly and estimate distinct businesses, users and pairs, per year and overall (``all``)."""
    keys_by_metric = {
        "n_businesses": ["business_id"],
        "n_users": ["user_id"],
        "n_pairs": ["user_id", "business_id"],
    }
    yearly_sketches = (
        reviews.dropna(subset=["user_id", "business_id"])
        .groupBy(extract_year_string("date").alias("year"), expr(_MERGE_SALT_EXPR))
        .agg(
            count("*").alias("n_reviews"),
            *[
                theta_sketch_agg(xxhash64(*keys), COUNT_SKETCH_BITS).alias(name)
                for name, keys in keys_by_metric.items()
            ],
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", expr("explode(array_compact(array(year, 'all')))")
        )
        .groupBy("period")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            *[
                theta_sketch_estimate(theta_union_agg(name, COUNT_SKETCH_BITS)).alias(
                    name
                )
                for name in keys_by_metric
            ],
        )
    )


def estimate_frequent_words(words: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in``, with ``n_estimate`` and ``n_total``.

    Each task maintains a Misra-Gries sketch (Anderson et al., "A high-performance algorithm for
    identifying frequent items in data streams", 2017). Estimates never undercount, and overcount by
    less than a quarter of the threshold, so words slightly below the threshold may also be returned.
    """
    # With n counters, the error is at most 2.625 / n of the total row count.
    n_counters = 11 * one_in
    partial_sketches = words.groupBy(expr(_MERGE_SALT_EXPR)).agg(
        expr(f"approx_top_k_accumulate(word, {n_counters}) AS sketch"),
        count("*").alias("n"),
    )
    # Spark cannot combine zero sketches. Group by a constant key so that empty input yields no rows.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    top_words_sql = (
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, n_estimate)"
    )
    estimates = merged.selectExpr(top_words_sql, "n_total")
    return estimates.filter(col("n_estimate") * one_in >= col("n_total"))


def _estimate_jaccard(sketch_a: str, sketch_b: str) -> Column:
    intersection_size = theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))
    # Size the union to hold both sketches, so it has the same hash cutoff (theta) as the intersection.
    union_size = theta_sketch_estimate(
        theta_union(sketch_a, sketch_b, AUDIENCE_SKETCH_BITS + 1)
    )
    return least(intersection_size / union_size, lit(1.0))


def estimate_audience_overlap(
    reviews: DataFrame, businesses: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Estimate the Jaccard similarity between the user sets of each pair of large categories.

    A category is large if at least ``1 / one_in`` of all users reviewed it. This bounds the number of
    large categories at ``one_in`` times the average categories per user, regardless of the row count.
    """
    user_reviews = reviews.filter("user_id IS NOT NULL").select(
        "user_id", "business_id"
    )
    n_users = user_reviews.select("user_id").distinct().count()
    audiences, n_large = materialize_with_count(
        join_categories(user_reviews, businesses)
        .select("category", "user_id")
        .distinct()
        .groupBy("category")
        .agg(
            count("*").alias("n_users"),
            theta_sketch_agg(xxhash64("user_id"), AUDIENCE_SKETCH_BITS).alias("sketch"),
        )
        .filter(col("n_users") * one_in >= n_users)
    )
    category_sketches = audiences.select(
        struct("category", "n_users", "sketch").alias("value"), lit(n_large).alias("n")
    )
    return tiled_pairs(category_sketches, [], "value", "n", _SKETCHES_PER_TILE).select(
        col("first.category").alias("category_a"),
        col("second.category").alias("category_b"),
        col("first.n_users").alias("n_users_a"),
        col("second.n_users").alias("n_users_b"),
        _estimate_jaccard("first.sketch", "second.sketch").alias("jaccard_estimate"),
    )
