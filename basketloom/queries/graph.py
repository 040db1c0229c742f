"""Queries on the bipartite graph of users and the businesses they reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.graph.communities import item_communities
from basketloom.operators.graph.components import cluster_similar_baskets
from basketloom.operators.graph.core import dense_core
from basketloom.operators.graph.walk_rank import walk_rank
from basketloom.queries.common import (
    BASKETS_CTE,
    PROLIFIC_USER_THRESHOLD,
    load_review_baskets,
)
from basketloom.queries.similarity import ALL_SIMILAR_USERS_SQL


def dense_review_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the 5-core: the largest subgraph in which every user and business has degree 5 or more.

    This is standard input for recommenders, which cannot learn from users and businesses with few interactions.
    """
    core_df = dense_core(
        load_review_baskets(spark, data_dir), min_items=5, min_baskets=5
    )
    return core_df.toDF("user_id", "business_id", "n_businesses", "n_users")


DENSE_REVIEW_CORE_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
peeled AS (
    SELECT *, min(least(n_businesses, n_users)) OVER () AS weakest FROM baskets
    UNION ALL
    SELECT *, min(least(per_user, per_business)) OVER ()
    FROM (SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS per_user,
              count(*) OVER (PARTITION BY business_id) AS per_business
          FROM peeled WHERE weakest < 5 AND n_businesses >= 5 AND n_users >= 5))
SELECT user_id, business_id, n_businesses, n_users FROM peeled WHERE weakest >= 5
"""


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prolific users into connected components, linking users whose basket similarity is at least 0.5.

    Rings can indicate coordinated reviewing. A ring's id is its smallest user id. Unlinked users are omitted.
    """
    rings_df = cluster_similar_baskets(
        load_review_baskets(spark, data_dir), 0.5, larger_than=PROLIFIC_USER_THRESHOLD
    )
    return rings_df.withColumnRenamed("basket", "user_id")


REVIEWER_RINGS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({ALL_SIMILAR_USERS_SQL}),
arcs AS (SELECT user_a AS user_id, user_b AS other FROM links UNION ALL SELECT user_b, user_a FROM links),
reach AS (FROM arcs UNION SELECT reach.user_id, arcs.other FROM reach JOIN arcs ON arcs.user_id = reach.other)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size, n_links
FROM reach JOIN (SELECT user_id, count(*) AS n_links FROM arcs GROUP BY user_id) USING (user_id) GROUP BY ALL
"""


def business_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank over 20 iterations on the user-business graph.

    Unlike a plain user count, this splits each user's weight across all the businesses they reviewed.
    """
    return walk_rank(load_review_baskets(spark, data_dir)).toDF(
        "business_id", "n_users", "score"
    )


BUSINESS_WALK_RANK_SQL = f"""
WITH RECURSIVE {BASKETS_CTE},
arcs AS MATERIALIZED (
    SELECT 'u' || user_id AS node, 'b' || business_id AS other, n_businesses AS degree FROM baskets
    UNION ALL SELECT 'b' || business_id, 'u' || user_id, n_users FROM baskets),
scores AS (
    SELECT 0 AS step, node, count(*) OVER () AS n_nodes, 1 / count(*) OVER () AS score FROM arcs GROUP BY node
    UNION ALL
    SELECT step + 1, other, n_nodes, 0.15 / n_nodes + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (node) WHERE step < 20 GROUP BY step, other, n_nodes)
SELECT DISTINCT business_id, n_users, score FROM baskets JOIN scores ON node = 'b' || business_id WHERE step = 20
"""


def business_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reviewed business to a community based on shared reviewers.

    Reveals neighborhoods and commonly co-visited businesses without address data. A community's id is
    that of its most reviewed business.
    """
    communities_df = item_communities(load_review_baskets(spark, data_dir))
    return communities_df.toDF(
        "business_id", "n_users", "community_id", "community_size"
    )
