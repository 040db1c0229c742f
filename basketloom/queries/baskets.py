"""Queries on baskets, item support and item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.jobs import derived_tables
from basketloom.operators import baskets, watch_sets
from basketloom.operators.mining import pair_buckets, pairs
from basketloom.plans.materialize import create_scratch_folder
from basketloom.queries.common import (
    ACTIVE_USER_THRESHOLD,
    BASKETS_CTE,
    MIN_SUPPORT,
    VISITS_CTE,
    WATCH_SETS_CTE,
    YEAR_SQL,
    portable_hash_sql,
    load_review_baskets,
)
from basketloom.sources.tables import load

_AS_BUSINESSES = {"item": "business_id", "item_a": "business_a", "item_b": "business_b"}


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted business ids of each user who reviewed more than 5 businesses.

    This is the basket table for tools that expect one row per user.
    """
    return derived_tables.write_user_baskets(
        load(spark, data_dir, "reviews"),
        create_scratch_folder(spark),
        ACTIVE_USER_THRESHOLD,
    )


USER_BASKETS_SQL = f"""
WITH {BASKETS_CTE}
SELECT user_id, count(*)::INTEGER AS size, list(business_id ORDER BY business_id) AS business_ids
FROM baskets WHERE n_businesses > 5 GROUP BY user_id
"""


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted user ids for each business and year in the visit files.

    This is the inverted basket table, partitioned by year.
    """
    return derived_tables.write_business_baskets(
        load(spark, data_dir, "visit_lines"), create_scratch_folder(spark)
    )


BUSINESS_BASKETS_SQL = f"""
WITH {VISITS_CTE}
SELECT year::INTEGER AS year, business_id, count(*)::INTEGER AS size, list(user_id ORDER BY user_id) AS user_ids
FROM (SELECT DISTINCT f[1] AS year, f[2] AS user_id, f[3] AS business_id FROM visits WHERE len(f) >= 3)
WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY ALL
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users and top 20 businesses by basket size, with their share of all pairs.

    The number of pairs is quadratic in basket size, so these hot keys dominate the cost of pair counting.
    """
    return baskets.largest_baskets(load(spark, data_dir, "reviews"))


_KEYS = """known AS (FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
keys AS (
    SELECT 'user' AS side, user_id AS key_id, count(*) AS n_rows, count(DISTINCT business_id) AS s
    FROM known GROUP BY ALL
    UNION ALL SELECT 'business', business_id, count(*), count(DISTINCT user_id) FROM known GROUP BY ALL)"""

HOT_KEY_REPORT_SQL = f"""
WITH {_KEYS}
SELECT side, row_number() OVER (PARTITION BY side ORDER BY s DESC, key_id)::INTEGER AS position, key_id, n_rows,
    s AS basket_size, n_pairs, n_pairs / nullif(sum(n_pairs) OVER (PARTITION BY side), 0) AS pair_share
FROM (SELECT *, s * (s - 1) // 2 AS n_pairs FROM keys) QUALIFY position <= 20
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user and business baskets by size, along with how much data each size threshold would retain.

    Useful for choosing the activity filter and minimum support before mining.
    """
    return baskets.size_distribution(load(spark, data_dir, "reviews"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_KEYS}
SELECT h.side, size, n_baskets, count(s) AS n_larger, coalesce(sum(s), 0)::BIGINT AS n_entries_larger
FROM (SELECT side, s AS size, count(*) AS n_baskets FROM keys GROUP BY ALL) h
LEFT JOIN keys ON keys.side = h.side AND s > size GROUP BY ALL
"""


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by the number of active users' baskets that contain them.

    This is the first level of any mining run; it shows how many businesses meet a given support threshold.
    """
    return baskets.rank_items(
        load_review_baskets(spark, data_dir, ACTIVE_USER_THRESHOLD)
    ).withColumnsRenamed(_AS_BUSINESSES)


ITEM_SUPPORT_SQL = f"""
WITH {BASKETS_CTE}, active AS (FROM baskets WHERE n_businesses > 5)
SELECT business_id, count(*) AS support, count(*) / (SELECT count(DISTINCT user_id) FROM active) AS share,
    row_number() OVER (ORDER BY count(*) DESC, business_id) AS position
FROM active GROUP BY business_id
"""


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs with at least 10 reviewers in common, along with their lift.

    A lift of 1 means the overlap is what would be expected from their popularity alone.
    """
    review_baskets = load_review_baskets(spark, data_dir)
    return pairs.with_lift(
        pairs.frequent_pairs(review_baskets, MIN_SUPPORT), review_baskets.count
    ).withColumnsRenamed(_AS_BUSINESSES)


FREQUENT_PAIRS_SQL = f"""
WITH {BASKETS_CTE}
SELECT *, support * (SELECT count(DISTINCT user_id) FROM baskets) / (support_a * support_b) AS lift
FROM (SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS support,
          a.n_users AS support_a, b.n_users AS support_b
      FROM baskets a JOIN baskets b USING (user_id) WHERE a.business_id < b.business_id GROUP BY ALL)
WHERE support >= 10
"""


def pair_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all pairs in active users' baskets into 30 million buckets and count the pairs per bucket.

    A bucket below the minimum support cannot contain a frequent pair, so these counts prune most pairs.
    """
    counts_df = pair_buckets.bucket_counts(
        load_review_baskets(spark, data_dir, ACTIVE_USER_THRESHOLD)
    )
    return counts_df.withColumn("frequent", col("pair_count") >= MIN_SUPPORT)


_HASHED_PAIRS = f"""{BASKETS_CTE},
active AS (SELECT *, count(*) OVER (PARTITION BY business_id) >= 10 AS common FROM baskets WHERE n_businesses > 5),
pairs AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, a.common AND b.common AS eligible,
        {portable_hash_sql("a.business_id || ',' || b.business_id")} AS h, count(*) AS support
    FROM active a JOIN active b USING (user_id) WHERE a.business_id < b.business_id GROUP BY ALL)"""

PAIR_BUCKET_COUNTS_SQL = f"""
WITH {_HASHED_PAIRS}
SELECT h % 30000000 AS bucket, sum(support)::BIGINT AS pair_count, sum(support) >= 10 AS frequent
FROM pairs GROUP BY ALL
"""


def pair_bucket_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs that pass both the item and hash-bucket (PCY) filters, with their exact support.

    Candidates with support below 10 are false positives from hash collisions. There are no false negatives.
    """
    candidates_df = pair_buckets.count_candidate_pairs(
        load_review_baskets(spark, data_dir, ACTIVE_USER_THRESHOLD), MIN_SUPPORT
    )
    return candidates_df.withColumnsRenamed(_AS_BUSINESSES)


PAIR_BUCKET_SURVIVORS_SQL = f"""
WITH {_HASHED_PAIRS}
SELECT business_a, business_b, h % 30000000 AS bucket,
    (sum(support) OVER (PARTITION BY h % 30000000))::BIGINT AS bucket_count, support
FROM pairs QUALIFY eligible AND bucket_count >= 10
"""


def pair_bucket_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives of the hash-bucket filter for four hash table sizes.

    Useful for choosing the smallest hash table that still filters well.
    """
    table_sizes = (1009, 100_000, 1_000_000, 30_000_000)
    return pair_buckets.compare_hash_table_sizes(
        load_review_baskets(spark, data_dir, ACTIVE_USER_THRESHOLD),
        MIN_SUPPORT,
        table_sizes,
    )


PAIR_BUCKET_SIZING_SQL = f"""
WITH {_HASHED_PAIRS},
sizes AS (SELECT unnest([1009, 100000, 1000000, 30000000])::BIGINT AS n_buckets),
placed AS (
    SELECT *, sum(support) OVER (PARTITION BY n_buckets, h % n_buckets) >= 10 AS passes
    FROM (SELECT *, unnest((SELECT list(n_buckets) FROM sizes)) AS n_buckets FROM pairs))
SELECT n_buckets, count(DISTINCT h % n_buckets) FILTER (passes) AS n_frequent_buckets,
    count(*) FILTER (eligible) AS n_pairs, count(*) FILTER (eligible AND passes) AS n_survivors,
    count(*) FILTER (eligible AND passes AND support < 10) AS n_false
FROM sizes LEFT JOIN placed USING (n_buckets) GROUP BY n_buckets
"""


def watch_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of users who reviewed every business in each watch set.

    Lets analysts check specific itemsets, however rare, without mining. Support is 0 for a set
    that is empty or contains an unknown id.
    """
    support_df = watch_sets.compute_watch_set_support(
        load(spark, data_dir, "watch_sets"), load_review_baskets(spark, data_dir)
    )
    return support_df.withColumn("frequent", col("support") >= MIN_SUPPORT)


def watch_set_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who reviewed every business in a watch set, and the year they completed it.

    The year is null if the user has no dated review of one of the businesses.
    """
    return watch_sets.find_watch_set_matches(
        load(spark, data_dir, "watch_sets"), load(spark, data_dir, "reviews")
    )


WATCH_SET_MATCHES_SQL = f"""
WITH {WATCH_SETS_CTE},
firsts AS (SELECT user_id, business_id, min({YEAR_SQL}) AS year FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT set_id, user_id, CASE WHEN count(year) = size THEN max(year) END AS completed_year
FROM watched JOIN firsts USING (business_id) GROUP BY set_id, user_id, size HAVING count(*) = size
"""

WATCH_SET_SUPPORT_SQL = f"""
SELECT set_id, coalesce(list_unique(business_ids), 0)::INTEGER AS size, count(user_id) AS support,
    count(user_id) >= 10 AS frequent
FROM watch_sets LEFT JOIN ({WATCH_SET_MATCHES_SQL}) USING (set_id) GROUP BY ALL
"""
