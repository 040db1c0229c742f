"""Ratings by business category.

Means are weighted by review. Each review counts once per matching business row, so a duplicate
business, or a category repeated in its list, counts twice. Both sides are reduced before the join
to avoid skew: even a hot business has its reviews pre-aggregated into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, zeroifnull

from basketloom.functions.dates import extract_year
from basketloom.functions.text import split_categories
from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize, materialize_with_count
from basketloom.plans.ranking import top, top_per_group
from basketloom.plans.skew import skew_join, with_join_hint


def business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct ``business_id, category`` rows."""
    return businesses.select(
        "business_id", explode(split_categories("categories")).alias("category")
    ).distinct()


def join_categories(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join each row to every distinct ``category`` of its business. Counts the lookup table to pick a join hint."""
    return skew_join(
        df,
        with_join_hint(*materialize_with_count(business_categories(businesses))),
        ["business_id"],
    )


def category_baskets(businesses: DataFrame) -> Baskets:
    """Build one basket per business, with its categories as items."""
    return Baskets(materialize(business_categories(businesses).toDF("basket", "item")))


def category_totals(
    reviews: DataFrame,
    businesses: DataFrame,
    review_keys: Sequence[str] = (),
    business_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``n_ratings`` and ``sum_stars`` by category and any extra grouping keys from either table."""
    ratings = (
        reviews.filter("stars IS NOT NULL")
        .groupBy("business_id", *review_keys)
        .agg(count("*").alias("n_ratings"), F.sum("stars").alias("sum_stars"))
    )
    listings = businesses.filter("categories IS NOT NULL").select(
        "business_id", "categories", *business_keys
    )
    business_ratings = skew_join(listings, ratings, ["business_id"])
    category_ratings = business_ratings.withColumn(
        "category", explode(split_categories("categories"))
    )
    return merge_rating_totals(
        category_ratings, [*business_keys, "category", *review_keys]
    )


def merge_rating_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial ``n_ratings`` and ``sum_stars`` by the keys, and derive ``avg_stars``."""
    merged = totals.groupBy(*keys).agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_stars").alias("sum_stars")
    )
    return merged.withColumn("avg_stars", expr("sum_stars / n_ratings"))


def rank_by_avg_stars(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories by mean rating, breaking ties by name in ascending order."""
    return top(totals, [desc("avg_stars"), "category"], k).select(
        "position", "category", "n_ratings", "avg_stars"
    )


def top_categories(reviews: DataFrame, businesses: DataFrame, k: int = 50) -> DataFrame:
    """Return ``position, category, avg_stars`` for the ``k`` best-rated categories."""
    return rank_by_avg_stars(category_totals(reviews, businesses), k).drop("n_ratings")


def top_categories_by_state(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, count_threshold: int = 10
) -> DataFrame:
    """Return each state's ``k`` best-rated categories with more than ``count_threshold`` ratings in that state."""
    totals = category_totals(
        reviews, businesses.filter("state IS NOT NULL"), business_keys=["state"]
    )
    eligible = totals.filter(col("n_ratings") > count_threshold)
    ranked = top_per_group(eligible, ["state"], [desc("avg_stars"), "category"], k)
    return ranked.select("state", "position", "category", "n_ratings", "avg_stars")


def yearly_trend(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each category's rating count and mean per year, along with the previous calendar year's values."""
    dated_reviews = reviews.withColumn("year", extract_year("date")).filter(
        "year IS NOT NULL"
    )
    prev_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return category_totals(dated_reviews, businesses, review_keys=["year"]).select(
        "category",
        "year",
        "n_ratings",
        "avg_stars",
        zeroifnull(F.max("n_ratings").over(prev_year_window)).alias("prev_n_ratings"),
        F.max("avg_stars").over(prev_year_window).alias("prev_avg_stars"),
    )
