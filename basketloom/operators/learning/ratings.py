"""Baseline rating prediction from user and business biases (Koren, 2008)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from basketloom.functions.dates import extract_year
from basketloom.plans.materialize import materialize, materialize_with_metrics
from basketloom.plans.skew import skew_join

MIN_STARS, MAX_STARS = 1.0, 5.0


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating, with tables of per-user and per-business biases."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Unseen users and businesses get a bias of zero."""
        with_biases = skew_join(
            skew_join(df, self.users, ["user_id"], "left"),
            self.businesses,
            ["business_id"],
            "left",
        )
        estimate = self.mean + zeroifnull("user_bias") + zeroifnull("business_bias")
        clipped = greatest(lit(MIN_STARS), least(lit(MAX_STARS), estimate))
        return with_biases.select(*df.columns, clipped.alias("predicted_stars"))


def fit_ratings(
    ratings: DataFrame, n_iterations: int = 2, shrinkage: float = 2.0
) -> RatingModel:
    """Fit both biases by alternating ridge regression; ``shrinkage`` is a pseudo-count of zero-residual ratings."""
    ratings, metrics = materialize_with_metrics(
        ratings.select("user_id", "business_id", "stars"), mean=avg("stars")
    )
    mean = metrics["mean"] or (MIN_STARS + MAX_STARS) / 2

    def fit_biases(df: DataFrame, side: str, fixed_side: str) -> DataFrame:
        residual = col("stars") - mean - col(f"{fixed_side}_bias")
        bias = F.sum(residual) / (count("*") + shrinkage)
        return materialize(df.groupBy(f"{side}_id").agg(bias.alias(f"{side}_bias")))

    with_user_bias = ratings.withColumn("user_bias", lit(0.0))
    for _ in range(max(n_iterations, 1)):
        business_biases = fit_biases(with_user_bias, "business", "user")
        user_biases = fit_biases(
            skew_join(ratings, business_biases, ["business_id"]), "user", "business"
        )
        with_user_bias = skew_join(ratings, user_biases, ["user_id"])
    return RatingModel(mean, user_biases, business_biases)


def predict_later_ratings(reviews: DataFrame, split_year: int) -> DataFrame:
    """Train on reviews before ``split_year`` and predict the rating of each review from that year on."""
    valid_reviews = (
        reviews.filter(col("stars").between(MIN_STARS, MAX_STARS))
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            extract_year("date").alias("year"),
        )
        .dropna()
        .distinct()
    )
    model = fit_ratings(valid_reviews.filter(col("year") < split_year))
    return model.predict(valid_reviews.filter(col("year") >= split_year).drop("year"))
