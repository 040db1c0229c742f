"""Jobs that build JSON reports from review and business files. Each also returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.categories import top_categories
from basketloom.operators.layout import describe_partitions, repartition_by_key
from basketloom.operators.reviews import find_prolific_users, summarize_reviews
from basketloom.plans.materialize import materialize
from basketloom.sources.json_lines import read_businesses, read_reviews, read_stopwords
from basketloom.sources.reports import RowList, json_tuple, write_report

# Three scalar metrics plus one row for every possible four-digit year.
_MAX_NON_WORD_SUMMARY_ROWS = 3 + 10_000


def write_summary(
    spark: SparkSession,
    review_path: str,
    stopword_path: str,
    output_path: str,
    more_than: int = 10,
    stars: float = 2,
    n_words: int = 10,
    year: int = 2018,
) -> DataFrame:
    """Report businesses reviewed, active users, reviews per year, reviews with a given rating and top words.

    The report format is ``{"A": n, "B": n, "C": [[year, n], ...], "D": n, "E": [word, ...]}``:

    A: the number of distinct businesses.
    B: the number of users whose review count exceeds ``more_than``.
    C: the review count per year, sorted by count descending.
    D: the number of reviews with a rating equal to ``stars``.
    E: the ``n_words`` most frequent words in ``year``, excluding stopwords.
    """
    reviews_df = read_reviews(spark, review_path)
    stopwords = read_stopwords(spark, stopword_path)
    summary_df = materialize(
        summarize_reviews(reviews_df, stopwords, more_than, stars, n_words, year)
    )
    report = {"A": 0, "B": 0, "C": [], "D": 0, "E": []}
    for row in summary_df.orderBy("position").take(
        _MAX_NON_WORD_SUMMARY_ROWS + n_words
    ):
        if row["section"] == "C":
            report["C"].append([int(row["label"]), row["value"]])
        elif row["section"] == "E":
            report["E"].append(row["label"])
        else:
            report[row["section"]] = row["value"]
    write_report(spark, output_path, report)
    return summary_df


def write_top_categories(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    n_categories: int = 50,
) -> DataFrame:
    """Report the categories with the highest average star rating.

    The report format is ``{"result": [[category, mean], ...]}``, sorted by rating descending.
    """
    ratings_df = read_reviews(spark, review_path, fields=["business_id", "stars"])
    ranking_df = materialize(
        top_categories(ratings_df, read_businesses(spark, business_path), n_categories)
    )
    top_rows = ranking_df.orderBy("position").take(n_categories)
    write_report(
        spark,
        output_path,
        {"result": [[row["category"], row["avg_stars"]] for row in top_rows]},
    )
    return ranking_df


def write_prolific_users(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    more_than: int = 10,
    n_partitions: int | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Report the users who reviewed many businesses and their distribution across partitions.

    The report format is ``{"n_partitions": n, "n_items": [rows, ...], "result": [[user, n], ...]}``. If
    ``n_partitions`` is set, users are hash-partitioned by ID; otherwise Spark's default partitioning is
    reported. The returned rows include their ``partition_id`` and that partition's ``n_items``.
    The report is written as a single file. Set ``in_parts`` to keep the executors' part files instead.
    """
    users_df = find_prolific_users(
        read_reviews(spark, review_path, fields=["user_id", "business_id"]), more_than
    )
    if n_partitions is not None:
        users_df = repartition_by_key(users_df, "user_id", n_partitions)
    users_df, n_items = describe_partitions(users_df, n_partitions or 0)
    result = RowList(users_df, json_tuple("user_id", "n_businesses"))
    write_report(
        spark,
        output_path,
        {"n_partitions": len(n_items), "n_items": n_items, "result": result},
        in_parts,
    )
    return users_df.drop("position")
