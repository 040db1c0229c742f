"""Rating and count aggregations by user, business, category, state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import categories, reviews
from basketloom.queries.common import CATEGORY_RATINGS_CTE, YEAR_SQL
from basketloom.sources.tables import load


def user_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, average rating and first and last review year for each user-business pair.

    This is the user-item interaction table for recommenders. Duplicate reviews are counted once.
    """
    return reviews.aggregate_pair_ratings(load(spark, data_dir, "reviews"))


USER_BUSINESS_RATINGS_SQL = f"""
SELECT user_id, business_id, count(*) AS n_reviews, avg(stars) AS avg_stars,
    min({YEAR_SQL}) AS first_year, max({YEAR_SQL}) AS last_year
FROM (SELECT DISTINCT * FROM reviews) WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL
"""


def business_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, user count, average rating and rating histogram for each reviewed business.

    The histogram shows patterns the average does not, such as polarized ratings. Ratings other than the integers
    1 to 5 are included in the average but not in the histogram.
    """
    return reviews.build_rating_profiles(load(spark, data_dir, "reviews"))


BUSINESS_RATING_PROFILE_SQL = """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS avg_stars,
    count(*) FILTER (stars = 1) AS n_1, count(*) FILTER (stars = 2) AS n_2, count(*) FILTER (stars = 3) AS n_3,
    count(*) FILTER (stars = 4) AS n_4, count(*) FILTER (stars = 5) AS n_5
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""


def top_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 10 categories by average rating, among those with more than 10 ratings.

    The threshold prevents a category from ranking on a single good review. State values are not normalized.
    """
    return categories.top_categories_by_state(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
    )


TOP_CATEGORIES_PER_STATE_SQL = f"""
WITH {CATEGORY_RATINGS_CTE}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY avg(stars) DESC, category)::INTEGER AS position,
    category, count(*) AS n_ratings, avg(stars) AS avg_stars
FROM ratings WHERE state IS NOT NULL GROUP BY state, category HAVING n_ratings > 10 QUALIFY position <= 10
"""


def category_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average rating per category and year, alongside the previous year's values.

    Shows which categories are growing or declining. If the previous year has no ratings, its count is 0 and its
    average is null.
    """
    return categories.yearly_trend(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
    )


CATEGORY_YEARLY_TREND_SQL = f"""
WITH {CATEGORY_RATINGS_CTE},
yearly AS (
    SELECT category, year, count(*) AS n_ratings, avg(stars) AS avg_stars
    FROM ratings WHERE year IS NOT NULL GROUP BY ALL)
SELECT this.*, coalesce(prev.n_ratings, 0) AS prev_n_ratings, prev.avg_stars AS prev_avg_stars
FROM yearly this LEFT JOIN yearly prev ON prev.category = this.category AND prev.year = this.year - 1
"""


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review summary counts per state and year, with state subtotals, year subtotals and a grand total.

    ``grain`` identifies each row's aggregation level. Business and active user counts are distinct counts computed
    at each level, so they are not additive.
    """
    return reviews.summarize_by_state_and_year(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
    )


STATE_YEAR_SUMMARY_SQL = f"""
WITH facts AS (
    SELECT user_id, business_id, stars, state, {YEAR_SQL} AS year
    FROM reviews JOIN (SELECT business_id, min(state) AS state FROM businesses GROUP BY ALL) USING (business_id)
    WHERE state IS NOT NULL AND year IS NOT NULL),
grains AS (
    SELECT 'state_year' AS grain, * FROM facts
    UNION ALL SELECT 'state', * REPLACE (NULL AS year) FROM facts
    UNION ALL SELECT 'year', * REPLACE (NULL AS state) FROM facts
    UNION ALL SELECT 'total', * REPLACE (NULL AS state, NULL AS year) FROM facts)
SELECT grain, state, year, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
    count(DISTINCT user_id) FILTER (by_user > 10) AS n_active_users, count(*) FILTER (stars = 2) AS n_two_star
FROM (SELECT *, count(*) OVER (PARTITION BY grain, state, year, user_id) AS by_user FROM grains) GROUP BY ALL
"""
