"""Input loaders, output formatting and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from basketloom.operators.baskets import Baskets
from basketloom.sources.tables import load

MIN_SUPPORT = 10

# Users are active, or prolific, if they reviewed more than this many businesses.
ACTIVE_USER_THRESHOLD = 5
PROLIFIC_USER_THRESHOLD = 10

# Models and rules are trained on reviews before this year and evaluated on reviews from this year onward.
HOLDOUT_START_YEAR = 2019


def load_review_baskets(
    spark: SparkSession, data_dir: str, larger_than: int = 0
) -> Baskets:
    """Load user baskets with more than ``larger_than`` items from the full review history."""
    return Baskets.of(load(spark, data_dir, "reviews")).larger_than(larger_than)


def format_itemsets(
    itemsets_df: DataFrame, *columns: str, separator: str = ","
) -> DataFrame:
    """Select ``itemset`` as a delimited string and its ``size``, followed by the given columns."""
    itemset_str = array_join("itemset", separator)
    return itemsets_df.select(
        itemset_str.alias("itemset"), size("itemset").alias("size"), *columns
    )


WHITE_SPACE = r"\s\x0b\x1c-\x1f\x85\p{Z}"
YEAR_SQL = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}') THEN CAST(date[:4] AS INTEGER) END"
)
DAY_SQL = """CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date[:4] <> '0000'
    THEN TRY_CAST(date[:10] AS DATE) END"""

BASKETS_CTE = """baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_businesses, count(*) OVER (PARTITION BY business_id) AS n_users
    FROM (SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL))"""

CATEGORIES_CTE = """listed AS (
    SELECT DISTINCT * FROM (SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM businesses))"""

CATEGORY_RATINGS_CTE = f"""ratings AS (
    SELECT state, {YEAR_SQL} AS year, stars, unnest(string_split(categories, ', ')) AS category
    FROM reviews JOIN businesses USING (business_id) WHERE stars IS NOT NULL)"""

WATCH_SETS_CTE = """watched AS (
    SELECT *, count(*) OVER (PARTITION BY set_id) AS size
    FROM (SELECT DISTINCT * FROM (SELECT set_id, unnest(business_ids) AS business_id FROM watch_sets))
    WHERE business_id IS NOT NULL)"""

VISITS_CTE = f"""visits AS (
    SELECT file_id, line_no,
        string_split(regexp_replace(line, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), ',') AS f
    FROM visit_lines WHERE line_no > 1)"""

PAIR_LINES_CTE = """pairs AS (
    SELECT file_id, string_split(line, ',')[1] AS user_id, string_split(line, ',')[2] AS business_id
    FROM pair_lines ANTI JOIN (FROM pair_lines WHERE line_no = 1) USING (file_id, line) WHERE contains(line, ','))"""


def json_objects_sql(feed_table: str) -> str:
    """Build a subquery that adds column ``j`` to a feed: the line if it is a JSON object, otherwise null."""
    return f"""(SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN line END AS j FROM {feed_table})"""


def json_strings_sql(*fields: str) -> str:
    """Build SQL that extracts the given fields from ``j``, returning null for non-string values."""
    return ", ".join(
        f"IF(json_type(j, '{name}') = 'VARCHAR', j ->> '{name}', NULL) AS {name}"
        for name in fields
    )


FEED_REVIEWS_CTE = f"""feed_lines AS (
    SELECT *, {json_strings_sql("review_id", "user_id", "business_id", "date", "text")},
        CASE WHEN json_type(j, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> 'stars')::DOUBLE END AS stars
    FROM {json_objects_sql("review_feed")}),
feed_reviews AS (
    FROM feed_lines WHERE COLUMNS(['review_id', 'user_id', 'business_id', 'stars', 'date', 'text']) IS NOT NULL)"""


def portable_hash_sql(expr: str) -> str:
    """Build SQL for the portable hash of a string expression."""
    return f"CAST('0x' || md5({expr})[:8] AS BIGINT)"


def words_of(table: str, without_stopwords: bool = True) -> str:
    """Build a ``words`` CTE that tokenizes ``text``: one row per ``word``, with ``row_no`` and the other columns."""
    return f"""words AS (
    FROM (SELECT * EXCLUDE (text), unnest(string_split(lower(translate(text, '(),.!?:;[]', '')), ' ')) AS word
          FROM (SELECT *, row_number() OVER () AS row_no FROM {table}))
    WHERE regexp_matches(word, '[^{WHITE_SPACE}]') {"AND word NOT IN (FROM stopwords)" if without_stopwords else ""})"""


def itemsets_cte(entries_sql: str) -> str:
    """Build recursive SQL that mines frequent itemsets into the CTE ``itemsets(grp, items, itemset, size, support)``.

    ``entries_sql`` must select distinct rows of group, basket, item and the group's support threshold.
    """
    return f"""entries(grp, basket, item, needed) AS MATERIALIZED ({entries_sql}),
kept AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY grp, item) AS n FROM entries QUALIFY n >= needed),
grown AS (
    SELECT grp, basket, [item] AS items, n AS support FROM kept
    UNION ALL
    SELECT grp, basket, list_append(items, item), count(*) OVER (PARTITION BY grp, items, item) AS together
    FROM grown JOIN kept USING (grp, basket) WHERE item > items[-1] QUALIFY together >= needed),
itemsets AS MATERIALIZED (
    SELECT DISTINCT grp, items, array_to_string(items, ',') AS itemset, len(items)::INTEGER AS size, support
    FROM grown)"""


BUSINESS_ITEMSETS_CTE = f"""{BASKETS_CTE},
{itemsets_cte("SELECT 0, user_id, business_id, 10 FROM baskets")}"""
