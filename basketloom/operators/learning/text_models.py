"""Text classifiers that predict review sentiment and business category from review text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    desc,
    element_at,
    expr,
    lit,
    transform,
)

from basketloom.functions.dates import extract_year
from basketloom.functions.hashing import fast_bucket
from basketloom.operators.categories import business_categories
from basketloom.operators.learning import naive_bayes
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import skew_join


def score_later_sentiment(reviews: DataFrame, split_year: int) -> DataFrame:
    """Train a sentiment classifier on reviews before ``split_year`` and score the reviews from that year on.

    ``score`` is the probability of 4 or 5 stars rather than 1 or 2; other ratings are excluded.
    """
    valid_reviews = materialize(
        reviews.filter("text IS NOT NULL AND stars IN (1, 2, 4, 5)")
        .select(
            "review_id",
            "text",
            expr("stars >= 4 AS is_high"),
            (extract_year("date") >= split_year).alias("later"),
        )
        .filter("later IS NOT NULL")
        .distinct()
    ).selectExpr(
        "*",
        "review_id AS document",
        "0 AS fold",
        "array(NOT is_high, is_high) AS labels",
    )
    model = naive_bayes.fit(valid_reviews.filter("NOT later"), 2)
    holdout = valid_reviews.filter("later")
    return model.score(
        holdout.select("document", "fold", "is_high"), holdout
    ).selectExpr(
        "document AS review_id",
        "is_high",
        "1 / (1 + exp(scores[0] - scores[1])) AS score",
    )


def predict_categories(
    reviews: DataFrame, businesses: DataFrame, n_targets: int = 10, n_folds: int = 5
) -> DataFrame:
    """Classify each listed business into one of the ``n_targets`` most common categories using only its reviews.

    Predictions are out-of-fold, so the results for ``labelled`` businesses give a cross-validated
    estimate of the accuracy on unlabelled ones.
    """
    categories = materialize(business_categories(businesses))
    category_counts = (
        categories.groupBy("category").count().orderBy(desc("count"), "category")
    )
    targets = [row["category"] for row in category_counts.take(n_targets)]
    target_array = lit(targets or [None]).cast("array<string>")

    target_categories = categories.filter(col("category").isin(targets))
    business_labels = target_categories.groupBy("business_id").agg(
        collect_set("category").alias("own")
    )
    texts = reviews.filter("text IS NOT NULL").selectExpr(
        "business_id AS document", "text"
    )
    documents = materialize(
        businesses.select("business_id")
        .distinct()
        .join(business_labels, "business_id", "left")
        .select(
            col("business_id").alias("document"),
            fast_bucket(n_folds, "business_id").alias("fold"),
            col("own").isNotNull().alias("labelled"),
            transform(
                target_array, lambda category: array_contains("own", category)
            ).alias("labels"),
        )
        .join(texts.select("document").distinct(), "document")
    )
    texts = skew_join(texts, documents, ["document"])
    scored = naive_bayes.fit(texts, max(len(targets), 1), n_folds).score(
        documents, texts
    )
    prediction = element_at(
        target_array, expr("int(array_position(scores, array_max(scores)))")
    )
    return scored.select(
        col("document").alias("business_id"),
        "labelled",
        prediction.alias("predicted_category"),
    )
