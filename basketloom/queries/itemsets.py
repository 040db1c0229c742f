"""Frequent itemset queries over businesses, categories and words, and analyses derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from basketloom.functions.dates import extract_year
from basketloom.jobs import derived_tables
from basketloom.jobs.itemset_store import refresh_itemsets
from basketloom.operators.baskets import Baskets
from basketloom.operators.categories import category_baskets
from basketloom.operators.mining import (
    candidates,
    chunked,
    rules,
    sequences,
    studies,
    top,
)
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.support import RelativeSupport
from basketloom.operators.words import build_word_baskets
from basketloom.plans.materialize import materialize, create_scratch_folder
from basketloom.queries.common import (
    ACTIVE_USER_THRESHOLD,
    BASKETS_CTE,
    BUSINESS_ITEMSETS_CTE,
    CATEGORIES_CTE,
    DAY_SQL,
    FEED_REVIEWS_CTE,
    HOLDOUT_START_YEAR,
    MIN_SUPPORT,
    YEAR_SQL,
    portable_hash_sql,
    itemsets_cte,
    load_review_baskets,
    format_itemsets,
    words_of,
)
from basketloom.sources.tables import load


def frequent_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business itemsets reviewed by at least 10 users, partitioned by size, and return them.

    Association rules, closed itemsets and recommendations can all be derived from this table.
    """
    itemsets = derived_tables.write_frequent_sets(
        load(spark, data_dir, "reviews"), create_scratch_folder(spark), MIN_SUPPORT
    )
    return format_itemsets(itemsets, "support", "share")


FREQUENT_BUSINESS_SETS_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE}
SELECT itemset, size, support, support / (SELECT count(DISTINCT user_id) FROM baskets) AS share FROM itemsets
"""


def next_level_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate itemsets of three or more businesses whose proper subsets are all frequent.

    A level-wise algorithm has to count all of these. The result includes the infrequent candidates (the negative
    border), which would be the first to qualify at a lower minimum support.
    """
    baskets = load_review_baskets(spark, data_dir)
    candidate_counts = candidates.count_candidates(
        materialize(frequent_itemsets(baskets, MIN_SUPPORT)), baskets
    )
    return format_itemsets(candidate_counts, "support", "frequent")


NEXT_LEVEL_CANDIDATES_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE},
merged AS (
    SELECT list_append(a.items, b.items[-1]) AS items FROM itemsets a JOIN itemsets b ON a.items[:-2] = b.items[:-2]
    WHERE a.size > 1 AND a.items[-1] < b.items[-1]),
members AS (SELECT items, unnest(items) AS business_id FROM merged),
possible AS (
    SELECT m.* FROM members m JOIN itemsets s ON s.items = list_filter(m.items, lambda x: x <> business_id)
    QUALIFY count(*) OVER (PARTITION BY m.items) = len(m.items)),
held AS (SELECT items, user_id FROM possible JOIN baskets USING (business_id) GROUP BY ALL HAVING count(*) = len(items))
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS size, count(user_id) AS support,
    count(user_id) >= 10 AS frequent
FROM (SELECT DISTINCT items FROM possible) LEFT JOIN held USING (items) GROUP BY items
"""


def chunk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets that are locally frequent in any of four chunks, flagging the globally frequent ones.

    Shows both passes of the SON algorithm. Minimum support is 0.5% of baskets, with a floor of 20.
    """
    reviews = load(spark, data_dir, "reviews")
    min_support = RelativeSupport(one_in=200, at_least=20)
    candidate_counts = derived_tables.write_chunk_candidates(
        reviews, create_scratch_folder(spark), min_support, n_chunks=4
    )
    return format_itemsets(candidate_counts, "n_chunks", "support", "frequent")


CHUNK_CANDIDATES_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
chunked AS (SELECT {portable_hash_sql("user_id")} % 4 AS chunk, user_id, business_id FROM baskets),
chunks AS (
    SELECT *, greatest(20, (total + 199) // 200) AS t
    FROM (SELECT chunk, count(DISTINCT user_id) AS n, sum(n) OVER () AS total FROM chunked GROUP BY chunk)),
{itemsets_cte("SELECT chunked.*, (t * n + total - 1) // total FROM chunked JOIN chunks USING (chunk)")},
members AS (
    SELECT *, unnest(items) AS business_id FROM (SELECT items, count(*) AS n_chunks FROM itemsets GROUP BY items)),
held AS (
    SELECT items, n_chunks, user_id FROM members JOIN baskets USING (business_id)
    GROUP BY ALL HAVING count(*) = len(items))
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS size, n_chunks::INTEGER AS n_chunks,
    count(*) AS support, count(*) >= (SELECT max(t) FROM chunks) AS frequent
FROM held GROUP BY items, n_chunks
"""


def chunk_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and false positives when mining in 1, 2 or 4 chunks, to help tune the chunk count."""
    min_support = RelativeSupport(one_in=200, at_least=20)
    return chunked.compare_chunkings(
        load_review_baskets(spark, data_dir), min_support, (1, 2, 4)
    )


CHUNK_COUNT_SWEEP_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
chunked AS (
    SELECT [k, {portable_hash_sql("user_id")} % k] AS chunk, user_id, business_id
    FROM (SELECT *, unnest([1, 2, 4]) AS k FROM baskets)),
chunks AS (
    SELECT chunk, count(DISTINCT user_id) AS n, sum(n) OVER (PARTITION BY chunk[1]) AS total,
        greatest(20, (total + 199) // 200) AS t
    FROM chunked GROUP BY chunk),
{itemsets_cte("SELECT chunked.*, (t * n + total - 1) // total FROM chunked JOIN chunks USING (chunk)")}
SELECT grp[1]::INTEGER AS n_chunks, size, count(DISTINCT items) AS n_candidates,
    count(DISTINCT items) FILTER (frequent IS NULL) AS n_false
FROM itemsets LEFT JOIN (SELECT items, true AS frequent FROM itemsets WHERE grp[1] = 1) USING (items) GROUP BY ALL
"""


def _mine_association_rules(baskets: Baskets) -> DataFrame:
    return rules.association_rules(
        materialize(frequent_itemsets(baskets, MIN_SUPPORT)), baskets.count
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between reviewed businesses with a confidence of at least 0.5.

    The antecedent and consequent must co-occur in at least 10 baskets. ``lift`` adjusts for the consequent's
    overall popularity.
    """
    return _mine_association_rules(load_review_baskets(spark, data_dir)).withColumn(
        "antecedent", array_join("antecedent", ",")
    )


_RULES = """rules AS (
    SELECT a.items, a.itemset AS antecedent, consequent, s.support, s.support / a.support AS confidence
    FROM (SELECT items, support, unnest(items) AS consequent FROM itemsets) s
    JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> consequent) WHERE 2 * s.support >= a.support)"""

ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE}, {_RULES}
SELECT antecedent, consequent, rules.support, confidence,
    confidence / (c.support / (SELECT count(DISTINCT user_id) FROM baskets)) AS lift
FROM rules JOIN itemsets c ON c.items = [consequent]
"""


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three businesses each user has not reviewed, using the rules that match their basket.

    Every recommendation is explained by at least one rule and is ranked by its highest-confidence rule.
    """
    baskets = load_review_baskets(spark, data_dir)
    return rules.apply_rules(
        materialize(_mine_association_rules(baskets)), baskets
    ).selectExpr(
        "basket AS user_id", "position", "item AS business_id", "confidence", "n_rules"
    )


RULE_RECOMMENDATIONS_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE}, {_RULES},
applying AS (
    SELECT user_id, consequent AS business_id, confidence
    FROM (SELECT *, unnest(items) AS member FROM rules) JOIN baskets ON business_id = member
    GROUP BY user_id, items, consequent, confidence HAVING count(*) = len(items))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY max(confidence) DESC, business_id)::INTEGER AS position,
    business_id, max(confidence) AS confidence, count(*) AS n_rules
FROM applying ANTI JOIN baskets USING (user_id, business_id) GROUP BY user_id, business_id QUALIFY position <= 3
"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules mined from pre-2019 reviews by counting the matched users who later reviewed the consequent.

    High confidence on the training data does not guarantee that a rule is predictive; this shows which ones are.
    """
    reviews = load(spark, data_dir, "reviews")
    train_baskets = Baskets.of(
        reviews.filter(extract_year("date") < HOLDOUT_START_YEAR)
    )
    holdout_baskets = Baskets.of(
        reviews.filter(extract_year("date") >= HOLDOUT_START_YEAR)
    )
    backtest_results = rules.backtest_rules(
        materialize(_mine_association_rules(train_baskets)),
        train_baskets,
        holdout_baskets,
    )
    return backtest_results.withColumn(
        "antecedent", array_join("antecedent", ",")
    ).drop("lift")


RULE_BACKTEST_SQL = f"""
WITH RECURSIVE firsts AS (
    SELECT user_id, business_id, min({YEAR_SQL}) AS year FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL),
{itemsets_cte("SELECT 0, user_id, business_id, 10 FROM firsts WHERE year < 2019")}, {_RULES},
applying AS (
    SELECT user_id, items, consequent
    FROM (SELECT *, unnest(items) AS business_id FROM rules) JOIN firsts USING (business_id)
    WHERE year < 2019 GROUP BY ALL HAVING count(*) = len(items))
SELECT antecedent, consequent, support, confidence,
    count(a.user_id) FILTER (year IS NULL OR year >= 2019) AS n_open, count(*) FILTER (year >= 2019) AS n_fulfilled
FROM rules LEFT JOIN applying a USING (items, consequent)
LEFT JOIN firsts f ON f.user_id = a.user_id AND f.business_id = consequent GROUP BY ALL
"""


def itemset_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum lift and all-confidence to distinguish correlated itemsets from popularity-driven ones."""
    baskets = load_review_baskets(spark, data_dir)
    interest_metrics = rules.itemset_interest(
        materialize(frequent_itemsets(baskets, MIN_SUPPORT)), baskets.count
    )
    return format_itemsets(interest_metrics, "support", "min_lift", "all_confidence")


ITEMSET_INTEREST_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE}
SELECT s.itemset, s.size, s.support,
    s.support * (SELECT count(DISTINCT user_id) FROM baskets) / max(rest.support * one.support) AS min_lift,
    s.support / max(one.support) AS all_confidence
FROM (SELECT *, unnest(items) AS item FROM itemsets) s JOIN itemsets one ON one.items = [item]
JOIN itemsets rest ON rest.items = list_filter(s.items, lambda x: x <> item) GROUP BY s.itemset, s.size, s.support
"""


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent business itemsets, flagging the maximal ones.

    This is a lossless summary: every frequent itemset has the same support as its most frequent closed superset.
    """
    itemsets = materialize(
        frequent_itemsets(load_review_baskets(spark, data_dir), MIN_SUPPORT)
    )
    return format_itemsets(rules.closed_itemsets(itemsets), "support", "maximal")


CLOSED_AND_MAXIMAL_ITEMSETS_SQL = f"""
WITH RECURSIVE {BUSINESS_ITEMSETS_CTE}
SELECT s.itemset, s.size, s.support, count(wider.size) = 0 AS maximal
FROM itemsets s LEFT JOIN itemsets wider ON wider.size > s.size AND list_has_all(wider.items, s.items)
GROUP BY ALL HAVING coalesce(max(wider.support), 0) < s.support
"""


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 itemsets of two or more businesses by support.

    Useful when no suitable minimum support is known. Ties are broken by size, then by IDs, both ascending.
    """
    ranked_itemsets = format_itemsets(
        top.top_itemsets(load_review_baskets(spark, data_dir), 100),
        "position",
        "support",
    )
    return ranked_itemsets.select("position", "itemset", "size", "support")


# Recursion can stop at size 6: an itemset ranks below all its proper subsets of size 2+, and a 7-itemset has over 100.
TOP_ITEMSETS_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
pairs AS (
    SELECT user_id, [a.business_id, b.business_id] AS items
    FROM baskets a JOIN baskets b USING (user_id) WHERE a.business_id < b.business_id),
best AS MATERIALIZED (SELECT items FROM pairs GROUP BY items ORDER BY count(*) DESC, items LIMIT 100),
steps AS MATERIALIZED (FROM pairs SEMI JOIN best USING (items)),
grown AS (
    FROM steps
    UNION ALL
    SELECT g.user_id, list_append(g.items, s.items[2])
    FROM grown g JOIN steps s ON s.user_id = g.user_id AND s.items[1] = g.items[-1] WHERE len(g.items) < 6)
SELECT row_number() OVER (ORDER BY count(*) DESC, len(items), items)::INTEGER AS position,
    array_to_string(items, ',') AS itemset, len(items)::INTEGER AS size, count(*) AS support
FROM grown GROUP BY items QUALIFY position <= 100
"""


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size across three basket size filters and four support thresholds.

    Helps tune both parameters in one run instead of twelve.
    """
    sweep = studies.threshold_sweep(
        load_review_baskets(spark, data_dir), (0, 5, 10), (10, 20, 50, 100)
    )
    return sweep.withColumnRenamed("n_items", "n_businesses")


SUPPORT_THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
filtered AS (FROM (SELECT *, unnest([0, 5, 10]) AS f FROM baskets) WHERE n_businesses > f),
{itemsets_cte("SELECT f, user_id, business_id, 10 FROM filtered")}
SELECT grp AS basket_filter, min_support, size, n_baskets, count(*) AS n_itemsets,
    list_unique(flatten(list(items)))::BIGINT AS n_businesses, max(support) AS max_support
FROM (SELECT *, unnest([10, 20, 50, 100]) AS min_support FROM itemsets)
JOIN (SELECT f AS grp, count(DISTINCT user_id) AS n_baskets FROM filtered GROUP BY f) USING (grp)
WHERE support >= min_support GROUP BY ALL
"""


def itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent business itemsets among each state's active users.

    Each user has one basket per state and is active in that state if it contains more than 5 businesses.
    """
    reviews = load(spark, data_dir, "reviews")
    businesses = load(spark, data_dir, "businesses")
    itemsets = studies.itemsets_by_state(
        reviews, businesses, ACTIVE_USER_THRESHOLD, MIN_SUPPORT
    )
    formatted_itemsets = format_itemsets(itemsets, "state", "support", "n_baskets")
    return formatted_itemsets.select("state", "itemset", "size", "support", "n_baskets")


ITEMSETS_PER_STATE_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
active AS (
    FROM (SELECT DISTINCT state, user_id, business_id FROM baskets JOIN businesses USING (business_id))
    WHERE state IS NOT NULL QUALIFY count(*) OVER (PARTITION BY state, user_id) > 5),
{itemsets_cte("SELECT *, 10 FROM active")}
SELECT state, itemset, size, support, n_baskets
FROM itemsets JOIN (SELECT state, count(DISTINCT user_id) AS n_baskets FROM active GROUP BY state) ON state = grp
"""


def itemset_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify frequent business itemsets as ``emerging``, ``fading`` or ``lasting`` from 2017 to 2018.

    Support is exact for both years, even when an itemset is infrequent in one of them.
    """
    comparison = studies.compare_years(
        load(spark, data_dir, "reviews"), 2017, 2018, MIN_SUPPORT
    )
    trends = comparison.withColumnsRenamed(
        {"support_earlier": "support_2017", "support_later": "support_2018"}
    )
    return format_itemsets(trends, "support_2017", "support_2018", "trend")


ITEMSET_YEAR_CHANGE_SQL = f"""
WITH RECURSIVE dated AS (
    SELECT DISTINCT date[:4] AS year, user_id, business_id FROM reviews
    WHERE date[:4] IN ('2017', '2018') AND user_id IS NOT NULL AND business_id IS NOT NULL),
{itemsets_cte("SELECT *, 10 FROM dated")},
members AS (SELECT *, unnest(items) AS business_id FROM (SELECT DISTINCT items FROM itemsets)),
held AS (
    SELECT items, year, user_id FROM members JOIN dated USING (business_id) GROUP BY ALL HAVING count(*) = len(items))
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS size,
    count(*) FILTER (year = '2017') AS support_2017, count(*) FILTER (year = '2018') AS support_2018,
    CASE WHEN support_2017 < 10 THEN 'emerging' WHEN support_2018 < 10 THEN 'fading' ELSE 'lasting' END AS trend
FROM held GROUP BY items
"""


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category itemsets shared by at least 0.1% of businesses, with a support floor of 3.

    Shows which categories overlap or imply each other. Category names are not normalized.
    """
    baskets = category_baskets(load(spark, data_dir, "businesses"))
    min_support = RelativeSupport(one_in=1000, at_least=3)
    return format_itemsets(
        frequent_itemsets(baskets, min_support), "support", separator=", "
    )


CATEGORY_ITEMSETS_SQL = f"""
WITH RECURSIVE {CATEGORIES_CTE},
{itemsets_cte("SELECT 0, *, (SELECT greatest(3, ceil(count(DISTINCT business_id) / 1000)) FROM listed) FROM listed")}
SELECT array_to_string(items, ', ') AS itemset, size, support FROM itemsets
"""


def word_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine word itemsets that occur in at least 0.5% of reviews, with a support floor of 10.

    Finds common phrases and themes regardless of word order. Duplicate reviews are counted once.
    """
    baskets = build_word_baskets(
        load(spark, data_dir, "reviews"), load(spark, data_dir, "stopwords")
    )
    min_support = RelativeSupport(one_in=200, at_least=10)
    return format_itemsets(
        frequent_itemsets(baskets, min_support), "support", separator=" "
    )


WORD_ITEMSETS_SQL = f"""
WITH RECURSIVE {words_of("reviews")},
used AS (SELECT DISTINCT review_id, word FROM words),
{itemsets_cte("SELECT 0, *, (SELECT greatest(10, ceil(count(DISTINCT review_id) / 200)) FROM used) FROM used")}
SELECT array_to_string(items, ' ') AS itemset, size, support FROM itemsets
"""


def itemsets_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored business itemsets from the review feed, returning old and new support.

    Only businesses in baskets with new items are recounted, and only changed itemsets are written. Edited reviews
    never remove items from a basket.
    """
    reviews = load(spark, data_dir, "reviews")
    feed = load(spark, data_dir, "review_feed")
    return format_itemsets(
        refresh_itemsets(reviews, feed, create_scratch_folder(spark), MIN_SUPPORT),
        "old_support",
        "support",
    )


ITEMSETS_INCREMENTAL_REFRESH_SQL = f"""
WITH RECURSIVE {BASKETS_CTE}, {FEED_REVIEWS_CTE},
merged AS (SELECT user_id, business_id FROM baskets UNION SELECT user_id, business_id FROM feed_reviews),
{itemsets_cte("SELECT 0, *, 10 FROM merged")},
held AS (
    SELECT items, user_id FROM (SELECT items, unnest(items) AS business_id FROM itemsets)
    JOIN baskets USING (business_id) GROUP BY ALL HAVING count(*) = len(items))
SELECT itemset, size, count(user_id) AS old_support, support FROM itemsets LEFT JOIN held USING (items) GROUP BY ALL
"""


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of businesses shared by at least 10 users, ordered by first review date.

    Unlike in itemsets, order matters. Gaps are allowed, and businesses first reviewed on the same day are unordered.
    """
    patterns = sequences.frequent_sequences(
        sequences.first_visits(load(spark, data_dir, "reviews")), MIN_SUPPORT
    )
    return patterns.selectExpr(
        "array_join(route, ',') AS route", "size(route) AS size", "support"
    )


VISIT_SEQUENCES_SQL = f"""
WITH RECURSIVE firsts AS MATERIALIZED (
    SELECT user_id, business_id, min({DAY_SQL}) AS day FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL),
walked AS (
    SELECT user_id, [business_id] AS stops, day, 0::BIGINT AS support FROM firsts
    UNION ALL
    SELECT user_id, list_append(stops, business_id), firsts.day, count(*) OVER (PARTITION BY stops, business_id) AS n
    FROM walked JOIN firsts USING (user_id) WHERE firsts.day > walked.day QUALIFY n >= 10)
SELECT DISTINCT array_to_string(stops, ',') AS route, len(stops)::INTEGER AS size, support
FROM walked WHERE len(stops) > 1
"""
