"""Sequential pattern mining over first visits, by prefix projection (Pei et al., "PrefixSpan", 2001)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketloom.functions.dates import parse_date
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.levelwise import mine_frequent_paths
from basketloom.plans.materialize import materialize


def first_visits(reviews: DataFrame) -> Baskets:
    """Build one basket per user, with the earliest ``day`` the user reviewed each business."""
    entries = reviews.select(
        col("user_id").alias("basket"),
        col("business_id").alias("item"),
        parse_date("date").alias("day"),
    )
    return Baskets(
        materialize(
            entries.dropna().groupBy("basket", "item").agg(F.min("day").alias("day"))
        )
    )


def frequent_sequences(visits: Baskets, min_support: int) -> DataFrame:
    """Return every frequent sequence (``route``) of two or more items visited on strictly increasing days."""
    return (
        mine_frequent_paths(visits, min_support, rank="day")
        .filter("size(path) > 1")
        .withColumnRenamed("path", "route")
    )
