"""Machine learning queries for prediction, recommendation, segmentation and topic modeling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.dates import extract_year
from basketloom.operators.baskets import Baskets
from basketloom.operators.learning.ratings import predict_later_ratings
from basketloom.operators.learning.recommend import recommend
from basketloom.operators.learning.segments import segment_users
from basketloom.operators.learning.text_models import (
    predict_categories,
    score_later_sentiment,
)
from basketloom.operators.learning.topics import business_topics
from basketloom.queries.common import HOLDOUT_START_YEAR
from basketloom.sources.tables import load, load_repartitioned


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each review from 2019 onward, training on earlier ratings.

    The actual rating is returned alongside the prediction so that the error can be measured.
    """
    return predict_later_ratings(load(spark, data_dir, "reviews"), HOLDOUT_START_YEAR)


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new businesses to each user based on pre-2019 baskets.

    Recommendations are the most popular businesses in the user's community. Later reviews are held out for evaluation.
    """
    train_baskets = Baskets.of(
        load(spark, data_dir, "reviews").filter(
            extract_year("date") < HOLDOUT_START_YEAR
        )
    )
    return recommend(train_baskets).toDF("user_id", "position", "business_id")


def sentiment_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each review from 2019 onward is positive, using only its text.

    The model is trained on earlier reviews. Neutral and invalid ratings are excluded from training and scoring.
    """
    return score_later_sentiment(load(spark, data_dir, "reviews"), HOLDOUT_START_YEAR)


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from review text which of the 10 most common categories apply to each business.

    Useful for imputing missing categories. No business is scored by a model trained on its own labels.
    """
    return predict_categories(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "businesses"),
    )


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with more than 10 ratings into five segments by rating distribution.

    Separates harsh from generous raters, for example. Segment IDs are arbitrary.
    """
    return segment_users(load(spark, data_dir, "reviews"))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's distribution over 12 topics, with the top words of each topic.

    Topics are learned from review text without labels. Each business's topic weights sum to 1.
    """
    return business_topics(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "stopwords")
    )
