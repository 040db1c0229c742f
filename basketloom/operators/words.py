"""Word statistics over review texts. See ``functions.text`` for the tokenization rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    ln,
    rint,
    sort_array,
)

from basketloom.functions.dates import extract_year
from basketloom.functions.text import is_blank, pieces
from basketloom.operators.baskets import Baskets
from basketloom.operators.categories import join_categories
from basketloom.plans.materialize import materialize
from basketloom.plans.ranking import top_per_group
from basketloom.plans.skew import with_group_size


def _filter_words(df: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    words = df.filter(~is_blank(col("word")))
    return words if stopwords is None else words.join(stopwords, "word", "left_anti")


def tokenize(
    reviews: DataFrame,
    stopwords: DataFrame | None,
    keep_cols: Sequence[Column | str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Explode each text into one row per ``word``, retaining ``keep_cols``. ``distinct`` deduplicates words per text."""
    tokens = array_distinct(pieces("text")) if distinct else pieces("text")
    texts = reviews.select(*keep_cols, "text")
    # Use explode_outer so the optimizer does not tokenize each text again just to filter out empty arrays.
    return _filter_words(
        texts.withColumn("word", explode_outer(tokens)).drop("text"), stopwords
    )


def count_words(
    reviews: DataFrame, stopwords: DataFrame | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each word as ``n_occurrences``, grouped by ``group_cols``."""
    return (
        tokenize(reviews, stopwords, group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n_occurrences"))
    )


def get_top_words(counts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per group, breaking ties lexicographically."""
    ranked = top_per_group(counts, [group_col], [desc("n_occurrences"), "word"], k)
    return ranked.select(group_col, "position", "word", "n_occurrences")


def build_vocabulary(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute each word's total count (``n_occurrences``) and document frequency (``n_reviews``) in one shuffle."""
    sorted_words = reviews.select(sort_array(pieces("text")).alias("words"))
    flagged_words = sorted_words.selectExpr(
        "words", "posexplode_outer(words) AS (index, word)"
    ).selectExpr(
        "word", "word IS DISTINCT FROM get(words, index - 1) AS first_in_review"
    )
    return (
        _filter_words(flagged_words, stopwords)
        .groupBy("word")
        .agg(
            count("*").alias("n_occurrences"),
            count_if("first_in_review").alias("n_reviews"),
        )
    )


def get_top_words_by_year(
    reviews: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words per year, with their ``share`` of that year's word count."""
    dated_reviews = reviews.withColumn("year", extract_year("date")).filter(
        "year IS NOT NULL"
    )
    counts = materialize(count_words(dated_reviews, stopwords, ["year"]))
    totals = counts.groupBy("year").agg(F.sum("n_occurrences").alias("total"))
    ranked = get_top_words(counts, "year", k).join(totals, "year")
    return ranked.withColumn("share", expr("n_occurrences / total")).drop("total")


def get_top_words_by_category(
    reviews: DataFrame, businesses: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent words per category. Counts are pre-aggregated by business before the join."""
    counts = (
        join_categories(count_words(reviews, stopwords, ["business_id"]), businesses)
        .groupBy("category", "word")
        .agg(F.sum("n_occurrences").alias("n_occurrences"))
    )
    return get_top_words(counts, "category", k)


def compute_rating_polarity(
    reviews: DataFrame, stopwords: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Compute each word's smoothed likelihood ratio between high-rated (>= 4) and low-rated (<= 2) reviews."""
    is_high = col("stars") >= 4
    is_low = col("stars") <= 2
    rating_aggs = [count_if(is_high).alias("n_high"), count_if(is_low).alias("n_low")]
    total_high, total_low = reviews.agg(*rating_aggs).first()
    return (
        tokenize(reviews.filter(is_high | is_low), stopwords, ["stars"], distinct=True)
        .groupBy("word")
        .agg(*rating_aggs)
        .filter(expr("n_high + n_low") >= min_reviews)
        .withColumn(
            "polarity",
            ((col("n_high") + 1) / (total_high + 2))
            / ((col("n_low") + 1) / (total_low + 2)),
        )
    )


def extract_keywords(
    reviews: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words per business by TF-IDF ``score``, treating each business as one document."""
    counts = materialize(
        count_words(
            reviews.filter("business_id IS NOT NULL"), stopwords, ["business_id"]
        )
    )
    n_businesses = counts.select("business_id").distinct().count()
    scored = with_group_size(counts, ["word"], "n_using").withColumn(
        "score", col("n_occurrences") * ln(n_businesses / col("n_using"))
    )
    # Compare scores at six decimal places so that floating-point error in the logarithm does not break ties.
    ranked = top_per_group(
        scored, ["business_id"], [rint(col("score") * 1e6).desc(), "word"], k
    )
    return ranked.select("business_id", "position", "word", "n_occurrences", "score")


def build_word_baskets(reviews: DataFrame, stopwords: DataFrame) -> Baskets:
    """Build one basket per review, with its distinct words as items."""
    texts = reviews.select("review_id", "text").distinct()
    words = tokenize(texts, stopwords, ["review_id"], distinct=True)
    return Baskets(materialize(words.selectExpr("review_id AS basket", "word AS item")))
