"""Support counts for watch sets: sets of businesses that analysts supply as ``set_id, business_ids`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from basketloom.functions.dates import extract_year
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.containment import containing_baskets, with_support
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import tiled_join

# Greater than any four-digit year, so a missing year for any business makes the set's completion year null.
_MISSING_YEAR_SENTINEL = 10_000


def to_itemsets(watch_sets: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its distinct non-null business IDs as a sorted, possibly empty ``itemset``."""
    return watch_sets.selectExpr(
        "set_id",
        "sort_array(array_distinct(array_compact(coalesce(business_ids, array())))) AS itemset",
    )


def compute_watch_set_support(watch_sets: DataFrame, baskets: Baskets) -> DataFrame:
    """Compute the ``size`` and exact ``support`` of each watch set. Identical sets are evaluated only once."""
    return with_support(to_itemsets(watch_sets), baskets).selectExpr(
        "set_id", "size(itemset) AS size", "support"
    )


def find_watch_set_matches(watch_sets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the users who reviewed every business in a watch set, with the year they completed it."""
    entries = materialize(
        reviews.dropna(subset=["user_id", "business_id"])
        .groupBy(col("user_id").alias("basket"), col("business_id").alias("item"))
        .agg(
            coalesce(F.min(extract_year("date")), lit(_MISSING_YEAR_SENTINEL)).alias(
                "year"
            )
        )
    )
    itemsets = to_itemsets(watch_sets)
    matches = materialize(containing_baskets(itemsets, Baskets(entries), since="year"))
    return tiled_join(matches, itemsets, ["itemset"]).selectExpr(
        "set_id",
        "basket AS user_id",
        f"nullif(year, {_MISSING_YEAR_SENTINEL}) AS completed_year",
    )
