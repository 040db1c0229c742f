"""Streaming versions of the review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketloom.functions.dates import extract_year
from basketloom.operators.baskets import to_entries
from basketloom.operators.categories import (
    merge_rating_totals,
    rank_by_avg_stars,
    category_totals,
)
from basketloom.plans.skew import count_by_keys
from basketloom.sources.versioned import VersionedTable
from basketloom.streaming.dedup import deduplicate_stream
from basketloom.streaming.runner import StreamJob


def yearly_counts(reviews: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts reviews, two-star reviews and exact distinct businesses per year (null if unknown)."""
    schema = "year int, n_reviews bigint, n_two_star bigint, n_businesses bigint"
    result = VersionedTable(reviews.sparkSession, f"{output_dir}/result", schema=schema)
    reviews_with_year = reviews.select(
        extract_year("date").alias("year"), "business_id", "stars"
    )
    # Streaming does not support distinct aggregations, so count the first occurrence of each value instead.
    business_years = deduplicate_stream(
        reviews_with_year.filter("business_id IS NOT NULL").select(
            "year", "business_id"
        )
    )
    events = reviews_with_year.selectExpr("year", "true AS is_review", "stars").union(
        business_years.selectExpr("year", "false", "NULL")
    )
    counts = events.groupBy("year").agg(
        expr("count_if(is_review) AS n_reviews"),
        expr("count_if(stars = 2) AS n_two_star"),
        expr("count_if(NOT is_review) AS n_businesses"),
    )
    return StreamJob(counts, "complete", result.replace, output_dir, result)


def category_ranking(
    reviews: DataFrame, businesses: DataFrame, output_dir: str, k: int = 50
) -> StreamJob:
    """Build a job that tracks the ``k`` top-rated categories. Totals are kept for all, so any can enter the top k."""
    spark = reviews.sparkSession
    totals = VersionedTable(
        spark,
        f"{output_dir}/totals",
        schema="category string, n_ratings bigint, sum_stars double, avg_stars double",
    )
    result = VersionedTable(
        spark,
        f"{output_dir}/result",
        schema="position int, category string, n_ratings bigint, avg_stars double",
    )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        partial_totals = category_totals(batch, businesses).unionByName(
            totals.read(before=batch_id)
        )
        totals.replace(merge_rating_totals(partial_totals, ["category"]), batch_id)
        result.replace(rank_by_avg_stars(totals.read(), k), batch_id)

    return StreamJob(
        reviews.select("business_id", "stars"),
        "append",
        update_rankings,
        output_dir,
        result,
    )


def prolific_user_tracker(
    reviews: DataFrame, output_dir: str, more_than: int = 10
) -> StreamJob:
    """Build a job that tracks users with over ``more_than`` distinct businesses, upserting only changed users."""
    result = VersionedTable(
        reviews.sparkSession,
        f"{output_dir}/result",
        schema="user_id string, n_businesses bigint",
    )

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        result.upsert(updated_counts, ["user_id"], batch_id)

    basket_sizes = count_by_keys(
        deduplicate_stream(to_entries(reviews)), ["basket"], "size"
    ).filter(col("size") > more_than)
    return StreamJob(
        basket_sizes.toDF("user_id", "n_businesses"),
        "update",
        upsert_batch,
        output_dir,
        result,
    )
