"""Test model accuracy on held-out reviews and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketloom.operators.learning.ratings import predict_later_ratings
from basketloom.operators.learning.recommend import recommend
from basketloom.operators.learning.segments import segment_users
from basketloom.operators.learning.text_models import (
    predict_categories,
    score_later_sentiment,
)
from basketloom.operators.learning.topics import business_topics
from basketloom.queries import learning
from basketloom.queries.common import CATEGORIES_CTE, YEAR_SQL
from tests.helpers import baskets_of, create_df, collect_rows, run_sql


def test_rating_prediction_beats_mean_baseline(spark, data_dir):
    rows = learning.rating_prediction(spark, data_dir).toPandas()
    ((mean,),) = run_sql(
        data_dir, f"SELECT avg(stars) FROM reviews WHERE {YEAR_SQL} < 2019"
    )[1]
    assert (
        len(rows) > 500
        and rows.review_id.is_unique
        and rows.predicted_stars.between(1, 5).all()
    )
    assert np.linalg.norm(rows.stars - rows.predicted_stars) < 0.9 * np.linalg.norm(
        rows.stars - mean
    )


def test_held_out_ratings_do_not_leak_and_cold_start_uses_mean(spark):
    schema = "review_id string, user_id string, business_id string, stars double, date string"
    train_rows = [
        ("1", "u", "good", 5.0, "2018"),
        ("2", "u", "bad", 1.0, "2018"),
        ("3", "u", "bad", 0.0, "2018"),
    ]
    test_rows = [
        ("4", "u", "good", 1.0, "2019"),
        ("5", "u", "good", 2.0, "2020"),
        ("6", "new", "new", 5.0, "2019"),
    ]
    predictions = predict_later_ratings(
        create_df(spark, schema, train_rows + train_rows[:1] + test_rows * 2), 2019
    )
    stars = [
        row["predicted_stars"] for row in predictions.orderBy("review_id").collect()
    ]
    assert len(stars) == 3 and stars[0] == stars[1] > stars[2] == 3.0


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    sql = f"SELECT DISTINCT user_id, business_id, {YEAR_SQL} >= 2019 FROM reviews"
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, business, is_test in (
        row for row in run_sql(data_dir, sql)[1] if None not in row
    ):
        (test_items if is_test else train_items)[user].add(business)
    popularity_ranking = [
        business
        for business, _ in Counter(
            b for seen in train_items.values() for b in seen
        ).most_common()
    ]
    recommendations = defaultdict(set)
    for user, _, business in collect_rows(
        learning.business_recommendations(spark, data_dir)
    ):
        recommendations[user].add(business)

    assert set(recommendations) == set(train_items) and all(
        len(recommendations[user] - train_items[user]) == 10 for user in train_items
    )
    model_hits = sum(
        bool(recommendations[user] & test_items[user]) for user in train_items
    )
    baseline_hits = sum(
        bool(
            set([b for b in popularity_ranking if b not in seen][:10])
            & test_items[user]
        )
        for user, seen in train_items.items()
    )
    assert model_hits > 1.25 * baseline_hits


def test_recommends_all_unseen_items_when_fewer_than_k_remain(spark):
    items = [f"i{n:04}" for n in range(2500)]
    recommendations = recommend(
        baskets_of(spark, {"greedy": items, "modest": ["i0000", "y", "z"]}), k=3
    )
    assert sorted(collect_rows(recommendations.where("basket = 'greedy'"))) == [
        ("greedy", 1, "y"),
        ("greedy", 2, "z"),
    ]


def test_sentiment_ranks_positive_reviews_above_negative(spark, data_dir):
    rows = learning.sentiment_from_text(spark, data_dir).toPandas()
    positive_scores = rows.score[rows.is_high].to_numpy()
    negative_scores = rows.score[~rows.is_high].to_numpy()
    assert (
        len(rows) > 500 and rows.review_id.is_unique and rows.score.between(0, 1).all()
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85


def test_sentiment_depends_only_on_text(spark):
    train_rows = [
        (f"e{n}", None, None, *[(5.0, "2018", "lovely"), (1.0, "2018", "awful")][n % 2])
        for n in range(40)
    ]
    texts = [
        (1.0, "Lovely!"),
        (5.0, "lovely"),
        (5.0, ""),
        (1.0, "unheard"),
        (5.0, "awful"),
        (3.0, "x"),
        (5.0, None),
    ]
    test_rows = [
        (f"l{n}", None, None, stars, "2019", text)
        for n, (stars, text) in enumerate(texts)
    ]
    scored = score_later_sentiment(
        create_df(spark, "reviews", train_rows + test_rows * 2), 2019
    ).orderBy("review_id")
    positive_variant, positive, blank, unknown, negative = (
        row["score"] for row in scored.collect()
    )
    assert positive_variant == positive > blank == unknown == 0.5 > negative


def test_category_predictions_meet_accuracy_threshold(spark, data_dir):
    true_categories = set(run_sql(data_dir, f"WITH {CATEGORIES_CTE} FROM listed")[1])
    predictions = collect_rows(learning.category_from_text(spark, data_dir))
    hits = [
        (business, prediction) in true_categories
        for business, labelled, prediction in predictions
        if labelled
    ]
    assert 300 < len(hits) < len(predictions) and np.mean(hits) > 0.75


def test_category_prediction_has_no_label_leakage(spark):
    businesses = [(f"b{n}", "NV", "AB"[n % 2]) for n in range(100)]
    reviews = [
        (f"r{n}-{copy}", "u", f"b{n}", 5.0, "2018", f"only{n}")
        for n in range(100)
        for copy in range(30)
    ]
    predictions = collect_rows(
        predict_categories(
            create_df(spark, "reviews", reviews),
            create_df(spark, "businesses", businesses),
        )
    )
    assert len(predictions) == 100
    assert (
        np.mean(
            [
                prediction == "AB"[int(business[1:]) % 2]
                for business, _, prediction in predictions
            ]
        )
        <= 0.6
    )


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    shares = ", ".join(f"avg((stars = {stars})::INTEGER)" for stars in range(1, 6))
    sql = f"""SELECT user_id, [{shares}] FROM reviews WHERE stars IN (1, 2, 3, 4, 5)
        GROUP BY user_id HAVING count(user_id) > 10"""
    profiles = dict(run_sql(data_dir, sql)[1])
    rows = learning.reviewer_segments(spark, data_dir).toPandas()
    assert sorted(rows.user_id) == sorted(profiles) and set(rows.segment) == set(
        range(5)
    )
    points = np.array([profiles[user] for user in rows.user_id])
    centroids = np.array(
        [points[rows.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.98
    assert (
        distances.min(axis=1).sum() < 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("habits", [(1, 2, 3, 4, 5), (1, 5)])
def test_users_with_same_dominant_rating_share_a_segment(spark, habits):
    ratings = {
        f"{rating}-{n}": [rating] * (10 + n) + [3, 0, 3.5, None]
        for rating in habits
        for n in range(4)
    }
    ratings |= {"ten only": [5] * 10 + [3.5], None: [5] * 20}
    rows = [
        (user, stars)
        for user, user_ratings in ratings.items()
        for stars in user_ratings
    ]
    segmented = collect_rows(
        segment_users(
            create_df(spark, "user_id string, stars double", rows),
            n_segments=len(habits),
        )
    )
    assert sorted(row[:2] for row in segmented) == [
        (f"{rating}-{n}", 11 + n) for rating in habits for n in range(4)
    ]
    segments = {(user[0], segment) for user, _, segment in segmented}
    assert len(segments) == len({segment for _, segment in segments}) == len(habits)


def test_topics_separate_synthetic_business_categories(spark):
    rng = random.Random(0)
    reviews = [
        (
            f"r{n}",
            "u",
            f"b{n % 90}",
            5.0,
            "2018",
            "The " + " ".join(f"{n % 3}w{rng.randrange(20)}" for _ in range(12)),
        )
        for n in range(900)
    ]
    stopwords = create_df(spark, "stopwords", [("the",)])
    rows = business_topics(
        create_df(spark, "reviews", reviews), stopwords, n_topics=6
    ).toPandas()
    assert rows.groupby("business_id").share.sum().to_list() == pytest.approx([1] * 90)
    for row in rows.loc[rows.groupby("business_id").share.idxmax()].itertuples():
        assert {word[0] for word in row.top_words} == {
            str(int(row.business_id[1:]) % 3)
        }


def test_topics_support_large_vocabulary(spark):
    rng = random.Random(1)
    reviews = [
        (
            f"r{n}",
            "u",
            f"b{n % 60}",
            5.0,
            "2018",
            " ".join(f"{n % 2}w{rng.randrange(1500)}" for _ in range(60)),
        )
        for n in range(1200)
    ]
    rows = business_topics(
        create_df(spark, "reviews", reviews),
        create_df(spark, "stopwords", []),
        2,
        n_words=5000,
    ).collect()
    assert len({word for row in rows for word in row.top_words}) == 3000
    for row in rows:
        [category] = {word[0] for word in row.top_words}
        assert row.share == pytest.approx(
            float(int(category) == int(row.business_id[1:]) % 2)
        )
