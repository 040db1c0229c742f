"""Frequent itemset analyses: per-state mining, threshold sweeps, year comparisons and sampled estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit, when

from basketloom.functions.dates import in_year
from basketloom.functions.hashing import fast_bucket
from basketloom.operators.baskets import Baskets, to_entries
from basketloom.operators.mining.containment import with_support
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.support import RelativeSupport, validate_support
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join

# Samples are sized so that an itemset at the threshold has this expected support in the sample.
# A 25% error in its estimate then corresponds to four standard deviations.
SAMPLE_SUPPORT = 256

_SAMPLE_SLOTS = 1 << 30


def itemsets_by_state(
    reviews: DataFrame, businesses: DataFrame, larger_than: int, min_support: int
) -> DataFrame:
    """Mine each state's frequent business itemsets in a single run, adding the state's ``n_baskets``."""
    states = (
        businesses.filter("state IS NOT NULL").select("business_id", "state").distinct()
    )
    reviews_with_state = skew_join(
        reviews.select("user_id", "business_id"), states, ["business_id"]
    )
    baskets = Baskets.of(reviews_with_state, group=["state"]).larger_than(larger_than)
    basket_counts = count_by_keys(baskets.census.sizes, ["state"], "n_baskets")
    return skew_join(
        frequent_itemsets(baskets, min_support), basket_counts, ["state"], "left"
    )


def threshold_sweep(
    baskets: Baskets, basket_filters: Sequence[int], supports: Sequence[int]
) -> DataFrame:
    """Count frequent itemsets by size for each combination of basket size filter and minimum support.

    All filters are mined in one run at the lowest support; higher supports only filter that result.
    """

    def explode_by_filter(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "basket_filter", explode(lit(list(basket_filters)))
        ).filter("size > basket_filter")

    filtered = baskets.regrouped(
        explode_by_filter(materialize(baskets.sized_entries())).drop("size"),
        ["basket_filter"],
    )
    basket_counts = count_by_keys(
        explode_by_filter(baskets.census.sizes), ["basket_filter"], "n_baskets"
    )
    group_cols = ["basket_filter", "min_support", "size"]
    summary = (
        frequent_itemsets(filtered, min(supports))
        .withColumn("min_support", explode(lit(list(supports))))
        .filter("support >= min_support")
        .selectExpr(
            "*", "size(itemset) AS size", "posexplode(itemset) AS (index, item)"
        )
        .groupBy(*group_cols)
        .agg(
            count_if(col("index") == 0).alias("n_itemsets"),
            count_distinct("item").alias("n_items"),
            F.max("support").alias("max_support"),
        )
    )
    summary = summary.join(basket_counts, "basket_filter")
    return summary.select(
        *group_cols, "n_baskets", "n_itemsets", "n_items", "max_support"
    )


def compare_years(
    reviews: DataFrame, earlier: int, later: int, min_support: int
) -> DataFrame:
    """Return the itemsets frequent in either year, with ``support_earlier``, ``support_later`` and ``trend``."""
    year = when(in_year("date", earlier), earlier).otherwise(later)
    reviews_with_year = reviews.filter(
        in_year("date", earlier) | in_year("date", later)
    ).withColumn("year", year)
    baskets = Baskets.of(reviews_with_year, group=["year"])
    frequent = materialize(frequent_itemsets(baskets, min_support))

    other_year = frequent.select(
        (earlier + later - col("year")).alias("year"), "itemset"
    )
    infrequent = with_support(
        materialize(other_year.join(frequent, ["year", "itemset"], "left_anti")),
        baskets,
    )
    trend = (
        when(col("support_earlier") < min_support, "emerging")
        .when(col("support_later") < min_support, "fading")
        .otherwise("lasting")
    )
    return (
        frequent.unionByName(infrequent)
        .groupBy("itemset")
        .agg(
            F.max(when(col("year") == earlier, col("support"))).alias(
                "support_earlier"
            ),
            F.max(when(col("year") == later, col("support"))).alias("support_later"),
        )
        .withColumn("trend", trend)
    )


def estimate_itemsets(
    reviews: DataFrame,
    min_support: int | RelativeSupport,
    seed: int = 0,
    sample_support: int = SAMPLE_SUPPORT,
) -> DataFrame:
    """Estimate frequent itemsets from a deterministic sample of users, with their ``support_estimate``.

    With a relative threshold the sample stops growing once the data is large enough.
    """
    if isinstance(min_support, RelativeSupport):
        min_support = min_support.of(
            to_entries(reviews).select("basket").distinct().count()
        )
    threshold = validate_support(min_support)
    n_sampled_buckets = math.ceil(min(1.0, sample_support / threshold) * _SAMPLE_SLOTS)
    fraction = n_sampled_buckets / _SAMPLE_SLOTS
    sample = Baskets.of(
        reviews.filter(
            fast_bucket(_SAMPLE_SLOTS, "user_id", lit(seed)) < n_sampled_buckets
        )
    )
    return frequent_itemsets(sample, math.ceil(threshold * fraction)).select(
        "itemset",
        F.round(col("support") / fraction).cast("long").alias("support_estimate"),
    )
