"""Baskets: the set of items that belongs to a key, such as the businesses that a user reviewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    try_divide,
    zeroifnull,
)

from basketloom.functions.hashing import fast_bucket
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from basketloom.plans.ranking import top_per_group, with_position
from basketloom.plans.skew import block_count, count_by_keys, skew_join, with_join_hint

# The basket column and the item column for each way of forming baskets.
Side = Literal["user", "business"]
SIDES = {"user": ("user_id", "business_id"), "business": ("business_id", "user_id")}

# Above this size, miners never collect a basket into one row or generate all of its item pairs.
LONG_BASKET = 1000


def to_entries(
    df: DataFrame, side: Side = "user", group: Sequence[str] = ()
) -> DataFrame:
    """Project a batch or streaming DataFrame to ``basket, item`` entries, dropping rows with a null id."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {sorted(SIDES)}, not {side!r}")
    basket_col, item_col = SIDES[side]
    entries = df.selectExpr(*group, f"{basket_col} AS basket", f"{item_col} AS item")
    return entries.filter("basket IS NOT NULL AND item IS NOT NULL")


def distinct_entries(
    df: DataFrame, side: Side = "user", group: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated result of ``to_entries``."""
    return to_entries(df, side, group).distinct()


class BasketSizeStats(NamedTuple):
    """A materialized table of each basket's ``size``, with the basket count and the maximum size."""

    sizes: DataFrame
    n_baskets: int
    largest: int

    @classmethod
    def take(cls, sizes: DataFrame) -> BasketSizeStats:
        """Materialize the sizes and collect their statistics in the same pass."""
        table, metrics = materialize_with_metrics(
            sizes, n_baskets=F.count("*"), largest=F.max("size")
        )
        return cls(table, metrics["n_baskets"], metrics["largest"] or 0)


@dataclass
class Baskets:
    """Baskets stored as one row per item, so that a basket of any size can be distributed across the cluster.

    Attributes:
        entries: Distinct ``basket, item`` rows. They are read several times, so they should come
            from a stored or materialized table.
        group: Non-null grouping columns that separate independent collections of baskets in one
            table, such as one collection per state.
        long_basket: The size above which a basket counts as long. None assumes there are no long
            baskets, which avoids computing their sizes.
    """

    entries: DataFrame
    group: Sequence[str] = ()
    long_basket: int | None = LONG_BASKET

    @classmethod
    def of(
        cls, df: DataFrame, side: Side = "user", group: Sequence[str] = ()
    ) -> Baskets:
        """Build user or business baskets from rows with ``user_id`` and ``business_id``."""
        return cls(materialize(distinct_entries(df, side, group)), group)

    @property
    def basket_key(self) -> list[str]:
        """The columns that identify a basket."""
        return [*self.group, "basket"]

    @property
    def item_key(self) -> list[str]:
        """The columns that identify an item."""
        return [*self.group, "item"]

    @cached_property
    def census(self) -> BasketSizeStats:
        """Basket size statistics, computed on first access."""
        return BasketSizeStats.take(
            count_by_keys(self.entries, self.basket_key, "size")
        )

    @property
    def count(self) -> int:
        """The number of baskets."""
        return self.census.n_baskets

    def has_long(self, among: float = math.inf) -> bool:
        """Return whether any basket can be long when restricted to a set of ``among`` distinct items."""
        return (
            self.long_basket is not None
            and among > self.long_basket
            and self.census.largest > self.long_basket
        )

    @cached_property
    def long(self) -> DataFrame:
        """The long baskets and their ``size``, with a hint for joining them to entries."""
        return with_join_hint(
            *materialize_with_count(
                self.census.sizes.filter(col("size") > self.long_basket)
            )
        )

    def larger_than(self, size: int) -> Baskets:
        """Return the baskets with more than ``size`` items."""
        if size < 1:
            return self
        stats = BasketSizeStats.take(
            count_by_keys(self.entries, self.basket_key, "size").filter(
                col("size") > size
            )
        )
        filtered = replace(
            self,
            entries=materialize(
                skew_join(self.entries, stats.sizes, self.basket_key, "left_semi")
            ),
        )
        filtered.census = stats
        return filtered

    def regrouped(self, entries: DataFrame, group: Sequence[str]) -> Baskets:
        """Build baskets from regrouped entries. Each new basket must be a subset of an existing one."""
        return Baskets(entries, group, self.long_basket if self.has_long() else None)

    def sized_entries(self) -> DataFrame:
        """Return the entries with the ``size`` of their basket."""
        return skew_join(self.entries, self.census.sizes, self.basket_key)

    def supports(self) -> DataFrame:
        """Return each item's ``support``: the number of baskets that contain it."""
        return count_by_keys(self.entries, self.item_key, "support")


def rank_items(baskets: Baskets) -> DataFrame:
    """Return every item with its ``support``, its ``share`` of the baskets and its ``position`` by support."""
    ranked = with_position(baskets.supports(), [desc("support"), "item"])
    return ranked.select(
        "item",
        "support",
        try_divide("support", lit(baskets.count)).alias("share"),
        "position",
    )


def to_arrays(entries: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Aggregate entries into one row per basket, with its ``size`` and its sorted distinct ``items``.

    Each basket is collected in a single task, so use this only for baskets known to be short.
    """
    baskets = entries.groupBy(*group, "basket").agg(
        sort_array(collect_set("item")).alias("items")
    )
    return baskets.select(*group, "basket", F.size("items").alias("size"), "items")


def to_large_arrays(baskets: Baskets) -> DataFrame:
    """Like ``to_arrays``, but supports any basket that fits in a row.

    A long basket's items are range-partitioned and sorted in parallel. The final task only concatenates the runs.
    """
    if not baskets.has_long():
        return to_arrays(baskets.entries, baskets.group)
    basket_key = baskets.basket_key
    short, long = (
        skew_join(baskets.entries, baskets.long, basket_key, how)
        for how in ("left_anti", "left_semi")
    )
    runs = sorted_runs(long, basket_key).groupBy(*basket_key)
    concatenated = runs.agg(
        expr("flatten(sort_array(collect_list((run, items))).items) AS items")
    )
    return to_arrays(short, baskets.group).unionByName(
        concatenated.withColumn("size", F.size("items"))
    )


def sorted_runs(entries: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Split each basket's ``items`` into sorted arrays that cover consecutive ranges, ordered by ``run``."""
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = entries.repartitionByRange(
        n_partitions, *basket_key, "item"
    ).withColumn("run", spark_partition_id())
    return partitioned.groupBy(*basket_key, "run").agg(
        sort_array(collect_list("item")).alias("items")
    )


def to_array_parts(baskets: Baskets, part_size: int) -> DataFrame:
    """Like ``to_arrays``, but splits baskets of any size into rows of about ``part_size`` items, keyed by ``part``."""
    bucketed = baskets.sized_entries().withColumn(
        "part", fast_bucket(block_count("size", part_size), "item")
    )
    return to_arrays(bucketed, [*baskets.group, "part"])


def _aggregate_by_side(reviews: DataFrame) -> DataFrame:
    pair_counts = (
        reviews.dropna(subset=["user_id", "business_id"])
        .groupBy("user_id", "business_id")
        .count()
    )
    return (
        pair_counts.selectExpr(
            "stack(2, 'user', user_id, 'business', business_id) AS (side, key_id)",
            "count",
        )
        .groupBy("side", "key_id")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("basket_size"))
    )


def size_distribution(reviews: DataFrame) -> DataFrame:
    """Return a histogram of basket sizes per side, with basket and entry counts for all larger sizes."""
    histogram = (
        _aggregate_by_side(reviews)
        .groupBy("side", col("basket_size").alias("size"))
        .agg(F.count("*").alias("n_baskets"))
    )
    # n entries allow at most sqrt(2n) distinct sizes, so the window stays small.
    larger_sizes = (
        Window.partitionBy("side")
        .orderBy(desc("size"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return histogram.select(
        "*",
        zeroifnull(F.sum("n_baskets").over(larger_sizes)).alias("n_larger"),
        zeroifnull(F.sum(expr("n_baskets * size")).over(larger_sizes)).alias(
            "n_entries_larger"
        ),
    )


def largest_baskets(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` largest baskets per side, with their share of all item pairs on that side.

    ``n_pairs`` is null for a basket of over four billion items, whose pair count overflows a bigint.
    """
    n_pairs_expr = "CAST(basket_size AS DECIMAL(16)) * CAST(basket_size - 1 AS DECIMAL(16)) / 2 AS n_pairs"
    key_stats = materialize(_aggregate_by_side(reviews))
    totals = key_stats.groupBy("side").agg(
        expr("sum(basket_size * (basket_size - 1D) / 2) AS all_pairs")
    )
    return (
        top_per_group(key_stats, ["side"], [desc("basket_size"), "key_id"], k)
        .selectExpr("side", "position", "key_id", "n_rows", "basket_size", n_pairs_expr)
        .join(totals, "side")
        .withColumns(
            {
                "n_pairs": col("n_pairs").try_cast("long"),
                "pair_share": try_divide("n_pairs", "all_pairs"),
            }
        )
        .drop("all_pairs")
    )
