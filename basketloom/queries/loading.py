"""Queries for ingestion, upserts, data quality checks and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit

from basketloom.jobs import derived_tables, loads, merges
from basketloom.operators import layout, quality
from basketloom.plans.materialize import create_scratch_folder
from basketloom.queries.common import (
    FEED_REVIEWS_CTE,
    PAIR_LINES_CTE,
    VISITS_CTE,
    WHITE_SPACE,
    YEAR_SQL,
    portable_hash_sql,
    json_objects_sql,
    json_strings_sql,
)
from basketloom.sources.tables import load


def review_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw review JSON lines, returning each line's status and, if valid, its six fields.

    Invalid lines are excluded from the typed table and quarantined with their raw text.
    """
    return loads.load_review_lines(
        load(spark, data_dir, "review_feed"), create_scratch_folder(spark)
    )


REVIEW_JSON_LOAD_SQL = f"""
WITH {FEED_REVIEWS_CTE}
SELECT line_id,
    CASE WHEN NOT regexp_matches(l.line, '[^{WHITE_SPACE}]') THEN 'blank' WHEN l.j IS NULL THEN 'malformed'
         WHEN r.review_id IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
    r.review_id, r.user_id, r.business_id, r.stars, r.date, r.text
FROM feed_lines l LEFT JOIN feed_reviews r USING (line_id)
"""


def business_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the business feed's schema, returning each field path with its type, occurrence count and null count.

    Helps define an explicit schema for the feed. All lines are scanned, so even a field that occurs once is found.
    """
    return quality.discover_schema(load(spark, data_dir, "business_feed"))


BUSINESS_SCHEMA_DISCOVERY_SQL = f"""
WITH RECURSIVE fields AS (
    SELECT NULL::VARCHAR AS path, j::JSON AS value FROM {json_objects_sql("business_feed")}
    UNION ALL
    SELECT concat_ws('.', path, name), json_extract(value, '/' || name)
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM fields))
SELECT path,
    CASE WHEN bool_and(kind LIKE '%INT') THEN 'long' WHEN bool_and(kind LIKE '%INT' OR kind = 'DOUBLE') THEN 'double'
         WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'OBJECT') THEN 'struct'
         WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS inferred_type,
    count(*) AS n_present, count(*) - count(kind) AS n_null
FROM (SELECT path, nullif(json_type(value), 'NULL') AS kind FROM fields WHERE path IS NOT NULL) GROUP BY path
"""


def visit_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the visit CSV files, returning the status and three fields of each line after the header.

    Lines with fewer than three fields are quarantined. Field values are preserved verbatim.
    """
    return loads.load_visit_lines(
        load(spark, data_dir, "visit_lines"), create_scratch_folder(spark)
    )


VISIT_CSV_LOAD_SQL = f"""
WITH {VISITS_CTE}
SELECT file_id, line_no, 'ok' AS status, f[1] AS year, f[2] AS user_id, f[3] AS business_id
FROM visits WHERE len(f) >= 3
UNION ALL
SELECT file_id, line_no, 'short', NULL, NULL, NULL FROM visits WHERE len(f) < 3
"""


def pair_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct user-business pairs from the pair CSV files, with line and file counts for each pair.

    Every occurrence of a file's header in that file is dropped. Lines without a comma are quarantined.
    """
    return loads.load_pair_lines(
        load(spark, data_dir, "pair_lines"), create_scratch_folder(spark)
    )


PAIR_CSV_LOAD_SQL = f"""
WITH {PAIR_LINES_CTE}
SELECT user_id, business_id, count(*) AS n_lines, count(DISTINCT file_id) AS n_files FROM pairs GROUP BY ALL
"""


def review_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and edited reviews from the feed into the review table and return the result.

    The most recently received version is kept. ``origin`` marks each review as stored, updated or inserted.
    """
    reviews = load(spark, data_dir, "reviews")
    feed = load(spark, data_dir, "review_feed")
    return merges.merge_review_feed(reviews, feed, create_scratch_folder(spark))


REVIEW_FEED_UPSERT_SQL = f"""
WITH {FEED_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, date, text,
    IF(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS origin
FROM feed_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, line_id DESC) = 1
UNION ALL
SELECT DISTINCT *, 'stored' FROM reviews ANTI JOIN feed_reviews USING (review_id)
"""


def business_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed record for each business into the business table and return the result.

    A feed record replaces all existing rows for its business. Businesses absent from the feed keep their rows,
    including duplicates.
    """
    businesses = load(spark, data_dir, "businesses")
    feed = load(spark, data_dir, "business_feed")
    return merges.merge_business_feed(businesses, feed, create_scratch_folder(spark))


BUSINESS_FEED_MERGE_SQL = f"""
WITH records AS (
    FROM (SELECT *, {json_strings_sql("business_id", "state", "categories")} FROM {json_objects_sql("business_feed")})
    WHERE business_id IS NOT NULL)
SELECT business_id, state, categories,
    IF(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted') AS origin
FROM records QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at DESC, line_id DESC) = 1
UNION ALL
SELECT *, 'stored' FROM businesses ANTI JOIN records USING (business_id)
"""


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in reviews and businesses that would distort the reports.

    Run this before relying on a report. Returns one row per check; an input row may fail several checks.
    """
    return quality.run_quality_checks(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
    )


INPUT_QUALITY_AUDIT_SQL = f"""
SELECT 'review_rows' AS check_name, count(*) AS n FROM reviews
UNION ALL SELECT 'repeated_reviews', count(*) - count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'null_user', count(*) FROM reviews WHERE user_id IS NULL
UNION ALL SELECT 'null_business', count(*) FROM reviews WHERE business_id IS NULL
UNION ALL SELECT 'unknown_business', count(business_id) FROM reviews ANTI JOIN businesses USING (business_id)
UNION ALL SELECT 'bad_stars', count(*) FROM reviews WHERE stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)
UNION ALL SELECT 'bad_year', count(*) FROM reviews WHERE {YEAR_SQL} IS NULL
UNION ALL SELECT 'null_text', count(*) FROM reviews WHERE text IS NULL
UNION ALL SELECT 'business_rows', count(*) FROM businesses
UNION ALL SELECT 'repeated_businesses', count(*) - count(DISTINCT business_id) FROM businesses
UNION ALL SELECT 'null_categories', count(*) FROM businesses WHERE categories IS NULL
UNION ALL SELECT 'bad_state', count(*) FROM businesses WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z][A-Z]')
UNION ALL SELECT 'conflicting_businesses', count(*)
    FROM (SELECT business_id FROM (SELECT DISTINCT * FROM businesses) GROUP BY business_id HAVING count(*) > 1)
UNION ALL SELECT 'unreviewed_businesses', count(DISTINCT business_id)
    FROM businesses ANTI JOIN reviews USING (business_id)
"""


def reviews_laid_out_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table in 20 hash partitions by user and return per-partition statistics.

    With this layout, looking up a user's reviews reads a single partition. Null user IDs go to partition 0.
    """
    return derived_tables.write_reviews_by_user(
        load(spark, data_dir, "reviews"), create_scratch_folder(spark)
    )


REVIEWS_LAID_OUT_BY_USER_SQL = f"""
WITH users AS (SELECT user_id, coalesce({portable_hash_sql("user_id")} % 20, 0) AS part, count(*) AS n FROM reviews GROUP BY ALL)
SELECT part::INTEGER AS partition_id, coalesce(sum(n), 0)::BIGINT AS n_items, count(user_id) AS n_users,
    coalesce(max(n) FILTER (user_id IS NOT NULL), 0) AS largest_user
FROM range(20) parts(part) LEFT JOIN users USING (part) GROUP BY part
"""


def partition_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile skew across 20 partitions when reviews are keyed by user, by business and by both.

    Helps choose a partition key before repartitioning. Null IDs are treated as empty strings.
    """
    user_key = coalesce("user_id", lit(""))
    business_key = coalesce("business_id", lit(""))
    partition_keys = {
        "user": user_key,
        "business": business_key,
        "pair": concat_ws(",", user_key, business_key),
    }
    return layout.compare_layouts(load(spark, data_dir, "reviews"), partition_keys, 20)


PARTITION_SKEW_PROFILE_SQL = f"""
WITH placed AS (
    SELECT *, {portable_hash_sql("k")} % 20 AS part FROM (
        SELECT 'user' AS layout, coalesce(user_id, '') AS k FROM reviews
        UNION ALL SELECT 'business', coalesce(business_id, '') FROM reviews
        UNION ALL SELECT 'pair', concat(user_id, ',', business_id) FROM reviews))
SELECT layout, part::INTEGER AS partition_id, count(k) AS n_items, count(DISTINCT k) AS n_keys,
    count(k) / (SELECT nullif(count(*), 0) / 20 FROM reviews) AS load_factor
FROM (SELECT unnest(['user', 'business', 'pair']) AS layout, part FROM range(20) parts(part))
LEFT JOIN placed USING (layout, part) GROUP BY layout, part
"""
