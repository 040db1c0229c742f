"""Queries that run jobs end to end, from input files to written reports."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import itemset_reports, review_reports, state_extract
from basketloom.operators.mining.support import RelativeSupport
from basketloom.plans.materialize import create_scratch_folder
from basketloom.queries.common import (
    BASKETS_CTE,
    CATEGORY_RATINGS_CTE,
    PAIR_LINES_CTE,
    VISITS_CTE,
    YEAR_SQL,
    portable_hash_sql,
    itemsets_cte,
    format_itemsets,
    words_of,
)
from basketloom.sources import export
from basketloom.sources.tables import load


def _export_json_files(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    return [export.write_json_lines(load(spark, data_dir, table)) for table in tables]


def _create_report_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark)}/report.json"


def review_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an overview report of a review dataset and return one row per report entry.

    Covers reviewed businesses, users with more than 10 reviews, reviews per year, two-star reviews and the top words
    of 2018. Input rows are not deduplicated.
    """
    (reviews_path,) = _export_json_files(spark, data_dir, "reviews")
    stopwords_path = export.write_text_lines(load(spark, data_dir, "stopwords"))
    return review_reports.write_summary(
        spark, reviews_path, stopwords_path, _create_report_path(spark)
    )


REVIEW_SUMMARY_REPORT_SQL = f"""
WITH {words_of("reviews")}
SELECT 'A' AS section, 1 AS position, NULL::VARCHAR AS label, count(DISTINCT business_id) AS value FROM reviews
UNION ALL
SELECT 'B', 1, NULL, count(user_id) FROM (SELECT user_id FROM reviews GROUP BY user_id HAVING count(*) > 10)
UNION ALL
SELECT 'C', row_number() OVER (ORDER BY count(*) DESC, date[:4] DESC)::INTEGER, date[:4], count(*)
FROM reviews WHERE {YEAR_SQL} IS NOT NULL GROUP BY date[:4]
UNION ALL
SELECT 'D', 1, NULL, count(*) FROM reviews WHERE stars = 2
UNION ALL
SELECT 'E', row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS place, word, count(*)
FROM words WHERE date LIKE '2018%' GROUP BY word QUALIFY place <= 10
"""


def top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 50 categories by average rating.

    The average is taken over reviews, so businesses with more reviews carry more weight.
    """
    reviews_path, businesses_path = _export_json_files(
        spark, data_dir, "reviews", "businesses"
    )
    return review_reports.write_top_categories(
        spark, reviews_path, businesses_path, _create_report_path(spark)
    )


TOP_CATEGORIES_REPORT_SQL = f"""
WITH {CATEGORY_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY avg(stars) DESC, category)::INTEGER AS position, category, avg(stars) AS avg_stars
FROM ratings GROUP BY category QUALIFY position <= 50
"""


def prolific_reviewers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users who reviewed more than 10 distinct businesses.

    Identifies users whose baskets are large enough to mine. Multiple reviews of the same business are counted once.
    """
    (reviews_path,) = _export_json_files(spark, data_dir, "reviews")
    return review_reports.write_prolific_users(
        spark, reviews_path, _create_report_path(spark)
    ).select("user_id", "n_businesses")


PROLIFIC_REVIEWERS_REPORT_SQL = f"""
WITH {BASKETS_CTE}
SELECT DISTINCT user_id, n_businesses FROM baskets WHERE n_businesses > 10
"""


def prolific_reviewers_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the users who reviewed more than 10 distinct businesses, in 20 hash partitions by user.

    Shows the partition skew of the result; ``n_items`` is the row count of the user's partition.
    """
    (reviews_path,) = _export_json_files(spark, data_dir, "reviews")
    return review_reports.write_prolific_users(
        spark, reviews_path, _create_report_path(spark), n_partitions=20
    )


PROLIFIC_REVIEWERS_PARTITIONED_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY partition_id) AS n_items
FROM (SELECT *, ({portable_hash_sql("user_id")} % 20)::INTEGER AS partition_id FROM ({PROLIFIC_REVIEWERS_REPORT_SQL}))
"""


def state_pairs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user-business pair of every review of an NV business to CSV and read it back.

    Produces a single-state input for mining. Rows are not deduplicated, and the state must match exactly.
    """
    reviews_path, businesses_path = _export_json_files(
        spark, data_dir, "reviews", "businesses"
    )
    return state_extract.write_state_pairs(
        spark, reviews_path, businesses_path, create_scratch_folder(spark)
    )


STATE_PAIRS_EXTRACT_SQL = """
SELECT user_id, business_id FROM reviews JOIN businesses USING (business_id) WHERE state = 'NV'
"""


def _mine_yearly_itemsets(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    visits_path = export.write_csv_files(load(spark, data_dir, "visit_lines"))
    itemsets = itemset_reports.write_yearly_itemsets(
        spark, visits_path, _create_report_path(spark), **options
    )
    return format_itemsets(itemsets, "position", "support")


_NUMBERED_ITEMSETS = """
SELECT itemset, size, row_number() OVER (PARTITION BY size ORDER BY items) AS position, support FROM itemsets"""


def yearly_business_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets visited by at least 10 users in 2017.

    Shows which businesses share customers. IDs are strings, so ``10`` sorts before ``2``.
    """
    return _mine_yearly_itemsets(spark, data_dir, side="user")


YEARLY_BUSINESS_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
{itemsets_cte("SELECT DISTINCT 0, f[2], f[3], 10 FROM visits WHERE len(f) >= 3 AND f[1] = '2017'")}
{_NUMBERED_ITEMSETS}
"""


def yearly_user_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of users who visited at least 10 of the same businesses in 2017.

    Same as ``yearly_business_itemsets``, but with businesses as baskets and users as items.
    """
    return _mine_yearly_itemsets(spark, data_dir, side="business")


YEARLY_USER_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
{itemsets_cte("SELECT DISTINCT 0, f[3], f[2], 10 FROM visits WHERE len(f) >= 3 AND f[1] = '2017'")}
{_NUMBERED_ITEMSETS}
"""


def son_apriori_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets visited by at least 20 users in 2017, using SON with Apriori on two chunks.

    Unlike the default method, this also reports candidates that are frequent within a chunk but not globally.
    """
    return _mine_yearly_itemsets(
        spark, data_dir, min_support=20, n_chunks=2, method="apriori"
    )


SON_APRIORI_ITEMSETS_SQL = f"""
WITH RECURSIVE {VISITS_CTE},
{itemsets_cte("SELECT DISTINCT 0, f[2], f[3], 20 FROM visits WHERE len(f) >= 3 AND f[1] = '2017'")}
{_NUMBERED_ITEMSETS}
"""


def _mine_active_user_itemsets(
    spark: SparkSession, data_dir: str, at_least: int, **options: Any
) -> DataFrame:
    pairs_path = export.write_csv_files(load(spark, data_dir, "pair_lines"))
    itemsets = itemset_reports.write_active_user_itemsets(
        spark,
        pairs_path,
        _create_report_path(spark),
        min_support=RelativeSupport(one_in=100, at_least=at_least),
        **options,
    )
    return format_itemsets(itemsets, "position", "support")


_ACTIVE_PAIRS = f"""{PAIR_LINES_CTE},
active AS (FROM (SELECT DISTINCT user_id, business_id FROM pairs) QUALIFY count(*) OVER (PARTITION BY user_id) > 5)"""


def active_user_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine business itemsets shared by at least 1% of active users, with a support floor of 10.

    Active users have more than 5 distinct businesses. Other users provide little affinity signal, so they are
    filtered out before the minimum support is computed.
    """
    return _mine_active_user_itemsets(spark, data_dir, at_least=10)


ACTIVE_USER_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ACTIVE_PAIRS},
{itemsets_cte("SELECT 0, *, (SELECT greatest(10, ceil(count(DISTINCT user_id) / 100)) FROM active) FROM active")}
{_NUMBERED_ITEMSETS}
"""


def son_pcy_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent business itemsets among active users, using SON with PCY on two chunks.

    Minimum support is 1% of active users, with a floor of 20. The hash-bucket filter prunes most infrequent pairs
    before counting; the resulting itemsets are the same as with any other method.
    """
    return _mine_active_user_itemsets(
        spark, data_dir, at_least=20, n_chunks=2, method="pcy"
    )


SON_PCY_ITEMSETS_SQL = f"""
WITH RECURSIVE {_ACTIVE_PAIRS},
{itemsets_cte("SELECT 0, *, (SELECT greatest(20, ceil(count(DISTINCT user_id) / 100)) FROM active) FROM active")}
{_NUMBERED_ITEMSETS}
"""


def state_extract_to_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent business itemsets among the active users in the NV extract.

    Chains the extract and mining steps so that a restart can reuse the extract. Empty user IDs are ignored.
    """
    reviews_path, businesses_path = _export_json_files(
        spark, data_dir, "reviews", "businesses"
    )
    itemsets = itemset_reports.write_state_itemsets(
        spark, reviews_path, businesses_path, create_scratch_folder(spark)
    )
    return format_itemsets(itemsets, "support")


STATE_EXTRACT_TO_ITEMSETS_SQL = f"""
WITH RECURSIVE active AS (
    FROM (SELECT DISTINCT * FROM ({STATE_PAIRS_EXTRACT_SQL}) WHERE user_id <> '')
    QUALIFY count(*) OVER (PARTITION BY user_id) > 5),
{itemsets_cte("SELECT 0, *, 10 FROM active")}
SELECT itemset, size, support FROM itemsets
"""
