"""Review counts and ratings by user, business, year and state. Activity thresholds are exclusive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode_outer,
    row_number,
    when,
)

from basketloom.functions.dates import in_year, extract_year, extract_year_string
from basketloom.functions.text import is_blank, pieces
from basketloom.plans.materialize import materialize_with_metrics
from basketloom.plans.ranking import top
from basketloom.plans.skew import skew_join


def summarize_reviews(
    reviews: DataFrame,
    stopwords: DataFrame,
    more_than: int = 10,
    stars: float = 2,
    n_words: int = 10,
    year: int = 2018,
) -> DataFrame:
    """Compute five statistics in one pass over the reviews, as ``section, position, label, value`` rows.

    Sections:
        A: Number of distinct businesses.
        B: Number of users whose review count exceeds ``more_than``.
        C: Review count per year, ranked by count and then year, both descending.
        D: Number of reviews with the given ``stars`` rating.
        E: The ``n_words`` most frequent words in ``year``.
    """
    # Each review yields one label for each of sections A to D, followed by its words for section E.
    base_labels = array(
        "business_id",
        "user_id",
        extract_year_string("date"),
        when(col("stars") == stars, ""),
    )
    words = coalesce(when(in_year("date", year), pieces("text")), array())
    labels = reviews.select(
        posexplode_outer(concat(base_labels, words)).alias("index", "label")
    ).selectExpr("substring('ABCDE', least(index, 4) + 1, 1) AS section", "label")
    counts, totals = materialize_with_metrics(
        labels.filter("label IS NOT NULL")
        .groupBy("section", "label")
        .agg(count("*").alias("value")),
        A=expr("count_if(section = 'A')"),
        B=count_if((col("section") == "B") & (col("value") > more_than)),
        D=expr("coalesce(sum(IF(section = 'D', value, 0)), 0)"),
    )
    scalar_stats = reviews.sparkSession.range(1, numPartitions=1).select(
        explode(map_from_arrays(lit(list(totals)), lit(list(totals.values())))).alias(
            "section", "value"
        ),
        lit(1).alias("position"),
    )
    # Years have four digits, so this window holds at most 10,000 rows.
    rank_by_count = row_number().over(
        Window.partitionBy("section").orderBy(desc("value"), desc("label"))
    )
    yearly_counts = counts.filter("section = 'C'").withColumn("position", rank_by_count)
    word_counts = counts.filter((col("section") == "E") & ~is_blank(col("label"))).join(
        stopwords.selectExpr("word AS label"), "label", "left_anti"
    )
    return (
        yearly_counts.unionByName(top(word_counts, [desc("value"), "label"], n_words))
        .unionByName(scalar_stats, allowMissingColumns=True)
        .select("section", "position", "label", "value")
    )


def find_prolific_users(reviews: DataFrame, more_than: int = 10) -> DataFrame:
    """Return users whose count of distinct reviewed businesses, ``n_businesses``, exceeds ``more_than``."""
    pairs = reviews.select("user_id", "business_id").filter(
        "user_id IS NOT NULL AND business_id IS NOT NULL"
    )
    counts = pairs.distinct().groupBy("user_id").agg(count("*").alias("n_businesses"))
    return counts.filter(col("n_businesses") > more_than)


def get_pairs_in_state(
    reviews: DataFrame, businesses: DataFrame, state: str
) -> DataFrame:
    """``user_id, business_id`` of each review, once for every listing of its business in the state."""
    listing_counts = (
        businesses.filter(col("state") == state).groupBy("business_id").count()
    )
    matched = skew_join(
        reviews.select("user_id", "business_id"), listing_counts, ["business_id"]
    )
    return matched.withColumn("listing", expr("explode(sequence(1, count))")).select(
        "user_id", "business_id"
    )


def aggregate_pair_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the review count, average rating, and first and last year for each user-business pair."""
    deduplicated = (
        reviews.dropna(subset=["user_id", "business_id"])
        .select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            extract_year("date").alias("year"),
        )
        .distinct()
    )
    return deduplicated.groupBy("user_id", "business_id").agg(
        count("*").alias("n_reviews"),
        avg("stars").alias("avg_stars"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def star_histogram() -> list[Column]:
    """Return aggregate expressions ``n_1`` to ``n_5``, each counting rows with exactly that star rating."""
    return [
        count_if(col("stars") == stars).alias(f"n_{stars}") for stars in range(1, 6)
    ]


def build_rating_profiles(reviews: DataFrame) -> DataFrame:
    """Compute the review count, distinct user count, average rating and star histogram per business."""
    return (
        reviews.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("user_id").alias("n_users"),
            avg("stars").alias("avg_stars"),
            *star_histogram(),
        )
    )


def summarize_by_state_and_year(
    reviews: DataFrame, businesses: DataFrame, more_than: int = 10
) -> DataFrame:
    """Compute exact review, business, active-user and two-star counts per state and year, with all subtotals.

    A business listed in several states is assigned to the first one alphabetically.
    """
    states = (
        businesses.filter("state IS NOT NULL")
        .groupBy("business_id")
        .agg(F.min("state").alias("state"))
    )
    dated_reviews = reviews.select(
        "user_id", "business_id", "stars", extract_year("date").alias("year")
    ).filter("year IS NOT NULL")
    # Pre-aggregate users and businesses together, so the cube expands only the aggregated rows.
    entity_counts = (
        skew_join(dated_reviews, states, ["business_id"])
        .selectExpr(
            "state",
            "year",
            "stars",
            "stack(2, true, user_id, false, business_id) AS (is_user, id)",
        )
        .filter("id IS NOT NULL")
        .groupBy("state", "year", "is_user", "id")
        .agg(count("*").alias("n"), count_if(col("stars") == 2).alias("n_two"))
    )
    counts_by_grain = entity_counts.selectExpr(
        "stack(4, 'state_year', state, year, 'state', state, NULL, 'year', NULL, year, 'total', NULL, NULL)"
        " AS (grain, state, year)",
        "is_user",
        "id",
        "n",
        "n_two",
    )
    return (
        counts_by_grain.groupBy("grain", "state", "year", "is_user", "id")
        .agg(F.sum("n").alias("n"), F.sum("n_two").alias("n_two"))
        .groupBy("grain", "state", "year")
        .agg(
            expr("sum(n) FILTER (WHERE NOT is_user)").alias("n_reviews"),
            count_if(~col("is_user")).alias("n_businesses"),
            count_if(col("is_user") & (col("n") > more_than)).alias("n_active_users"),
            expr("sum(n_two) FILTER (WHERE NOT is_user)").alias("n_two_star"),
        )
    )
