"""Clustering users by their star rating distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from basketloom.operators.reviews import star_histogram
from basketloom.plans.materialize import materialize, materialize_with_count


def segment_users(
    reviews: DataFrame, n_segments: int = 5, count_threshold: int = 10, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``segment`` to each user with more than ``count_threshold`` whole-star ratings.

    A user's profile is the share of each star value. Many users have the same profile, so the
    model is fitted on the distinct profiles, weighted by their number of users.
    """
    shares_sql = ", ".join(f"n_{stars} / n_ratings" for stars in range(1, 6))
    users, n_users = materialize_with_count(
        reviews.filter("user_id IS NOT NULL AND stars IN (1, 2, 3, 4, 5)")
        .groupBy("user_id")
        .agg(count("*").alias("n_ratings"), *star_histogram())
        .filter(col("n_ratings") > count_threshold)
        .selectExpr("user_id", "n_ratings", f"array({shares_sql}) AS profile")
    )
    if n_users == 0:
        return users.selectExpr("user_id", "n_ratings", "0 AS segment")
    features = array_to_vector(col("profile"))
    profiles = materialize(users.groupBy("profile").count().orderBy("profile"))
    # maxIter is effectively unlimited, so training runs until it converges within the tolerance.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=2**31 - 1,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment",
    )
    model = kmeans.fit(profiles.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).select(
        "user_id", "n_ratings", "segment"
    )
