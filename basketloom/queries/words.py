"""Word statistics for review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import words
from basketloom.queries.common import CATEGORIES_CTE, YEAR_SQL, words_of
from basketloom.sources.tables import load, load_repartitioned


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences and the reviews containing it, excluding stopwords.

    Useful for building stopword lists and text models. Rows are not deduplicated.
    """
    return words.build_vocabulary(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "stopwords"),
    )


WORD_COUNTS_SQL = f"""
WITH {words_of("reviews")}
SELECT word, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_reviews FROM words GROUP BY word
"""


def top_words_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words per year, with their share of that year's word count.

    Shows how word usage changes over time. Reviews without a year are excluded.
    """
    return words.get_top_words_by_year(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "stopwords"),
    )


TOP_WORDS_PER_YEAR_SQL = f"""
WITH {words_of("reviews")}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word)::INTEGER AS position, word,
    count(*) AS n_occurrences, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (SELECT {YEAR_SQL} AS year, word FROM words) WHERE year IS NOT NULL GROUP BY year, word QUALIFY position <= 10
"""


def top_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent review words per business category.

    Shows common topics in each category. A review counts once for each distinct category of its business.
    """
    reviews = load_repartitioned(spark, data_dir, "reviews")
    businesses = load(spark, data_dir, "businesses")
    return words.get_top_words_by_category(
        reviews, businesses, load(spark, data_dir, "stopwords")
    )


TOP_WORDS_PER_CATEGORY_SQL = f"""
WITH {words_of("reviews")}, {CATEGORIES_CTE}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word)::INTEGER AS position, word,
    count(*) AS n_occurrences
FROM words JOIN listed USING (business_id) GROUP BY category, word QUALIFY position <= 10
"""


def word_rating_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's association with high ratings, for words in at least 10 high- or low-rated reviews.

    Produces a sentiment lexicon. ``polarity`` is a ratio of smoothed rates, so 1 is neutral.
    """
    return words.compute_rating_polarity(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "stopwords"),
    )


WORD_RATING_POLARITY_SQL = f"""
WITH {words_of("reviews")}
SELECT *, ((n_high + 1) / (SELECT count(*) + 2 FROM reviews WHERE stars >= 4))
        / ((n_low + 1) / (SELECT count(*) + 2 FROM reviews WHERE stars <= 2)) AS polarity
FROM (SELECT word, count(DISTINCT row_no) FILTER (stars >= 4) AS n_high,
          count(DISTINCT row_no) FILTER (stars <= 2) AS n_low
      FROM words GROUP BY word)
WHERE n_high + n_low >= 10
"""


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top 10 keywords from each business's reviews by TF-IDF score.

    The keywords serve as a short description. A word shared by all businesses scores 0.
    """
    return words.extract_keywords(
        load_repartitioned(spark, data_dir, "reviews"),
        load(spark, data_dir, "stopwords"),
    )


BUSINESS_KEYWORDS_SQL = f"""
WITH {words_of("reviews")},
counts AS (SELECT business_id, word, count(*) AS n_occurrences FROM words WHERE business_id IS NOT NULL GROUP BY ALL),
scored AS (
    SELECT *, n_occurrences
        * ln((SELECT count(DISTINCT business_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts)
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY round(score, 6) DESC, word)::INTEGER AS position,
    word, n_occurrences, score
FROM scored QUALIFY position <= 10
"""
