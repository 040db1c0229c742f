"""Preprocessing for every miner: drop infrequent items, sort the rest, and handle oversized baskets.

Short baskets are collected into arrays, where pair generation has a bounded cost per entry. Long
baskets are paired once with a tiled self-join. If a few *oversized* baskets dominate and the cost
estimate favors it, they are only *probed* for candidate pairs. No frequent pair is missed: if a pair
occurs in ``t`` baskets, then either one of them is not oversized, or the shortest of them is, for
both items, not among the ``t - 1`` longest baskets containing the item.

Pairs far outnumber entries, so items are shuffled as numeric codes rather than as their ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    struct,
)

from basketloom.functions.hashing import set_digest
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.support import Support, to_threshold_column
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from basketloom.plans.ranking import top_per_group
from basketloom.plans.skew import (
    explode_pairs,
    skew_join,
    with_join_hint,
    tiled_join,
    tiled_pairs,
    with_group_size,
)

# Number of longest baskets per group to consider for probing. All others are fully expanded into pairs.
_CONTENDERS = 200


@dataclass(frozen=True)
class OrderedBaskets:
    """Baskets filtered to their frequent items, with each item encoded as a sortable value.

    Attributes:
        items: The frequent items with their ``support`` and ``code``.
        short: One row per short basket with at least two items, in a sorted array ``items``.
        long_pairs: ``first`` < ``second`` for each candidate pair in each long basket.
        n_pairs: The number of rows that ``pairs`` returns.
    """

    items: DataFrame
    short: DataFrame
    long_pairs: DataFrame | None
    n_pairs: int

    def pairs(self) -> DataFrame:
        """Return one row per basket and item pair. Every occurrence of a frequent pair is included."""
        short_pairs = explode_pairs(self.short, "items")
        return (
            short_pairs
            if self.long_pairs is None
            else short_pairs.unionByName(self.long_pairs)
        )


def with_code(items: DataFrame) -> DataFrame:
    """Add a unique ``code`` to each row, whose high-order bits increase with its ``support``.

    Codes are nondeterministic across evaluations, so materialize the result before using it.
    """
    return items.selectExpr(
        "*",
        "shiftleft(floor(8 * log2(support)), 54) + monotonically_increasing_id() AS code",
    )


def order_baskets(
    baskets: Baskets,
    min_support: Support,
    value_expr: str = "code",
    for_top: int | None = None,
) -> OrderedBaskets:
    """Drop infrequent items and sort the rest within each basket.

    Args:
        baskets: The baskets to order.
        min_support: The minimum support threshold for items and pairs.
        value_expr: A SQL expression that encodes an entry from its columns and its item's ``code``.
            The default sorts each basket from its rarest item to its most common.
        for_top: If set to k, allows pruning pairs that provably are not among the top k neighbors of
            either item; see ``pairs.top_k_neighbors``.
    """
    threshold = to_threshold_column(min_support, baskets)
    by_basket = baskets.basket_key
    if not baskets.has_long():
        items, n_items = materialize_with_count(
            with_code(baskets.supports().filter(col("support") >= threshold))
        )
        return _order_short_baskets(baskets, items, n_items, value_expr)

    # After this join, size is non-null only for entries of long baskets.
    entries = skew_join(baskets.entries, baskets.long, by_basket, "left")
    item_supports = entries.groupBy(*baskets.item_key).agg(
        count("*").alias("support"), count("size").alias("n_long")
    )
    items, metrics = materialize_with_metrics(
        with_code(item_supports.filter(col("support") >= threshold)),
        n_items=count("*"),
        n_in_long=count_if(col("n_long") > 0),
    )
    if not baskets.has_long(among=metrics["n_in_long"]):
        return _order_short_baskets(
            baskets, items.drop("n_long"), metrics["n_items"], value_expr
        )

    frequent = skew_join(
        entries, with_join_hint(items, metrics["n_items"]), baskets.item_key
    )
    also_in_long = expr(
        "sort_array(collect_list(IF(n_long > 0, code, NULL))) AS also_in_long"
    )
    short, n_pairs = _collect_basket_items(
        frequent.filter("size IS NULL"), by_basket, value_expr, also_in_long
    )
    long = frequent.filter("size IS NOT NULL").selectExpr(
        *by_basket, "item", "support", "code", f"{value_expr} AS value"
    )
    long_pairs, n_long_pairs = _long_basket_pairs(
        materialize(long), short.drop("items"), baskets, threshold, for_top
    )
    return OrderedBaskets(
        items.drop("n_long"),
        short.drop("also_in_long"),
        long_pairs,
        n_pairs + n_long_pairs,
    )


def _order_short_baskets(
    baskets: Baskets, items: DataFrame, n_items: int, value_expr: str
) -> OrderedBaskets:
    frequent = skew_join(
        baskets.entries, with_join_hint(items, n_items), baskets.item_key
    )
    short, n_pairs = _collect_basket_items(frequent, baskets.basket_key, value_expr)
    return OrderedBaskets(items, short, None, n_pairs)


def _long_basket_pairs(
    long: DataFrame,
    short: DataFrame,
    baskets: Baskets,
    threshold: Column,
    for_top: int | None,
) -> tuple[DataFrame, int]:
    """Return all pairs from regular long baskets plus candidate pairs from oversized ones, and the row count."""
    by_basket = baskets.basket_key
    flagged, metrics = materialize_with_metrics(
        _flag_oversized_baskets(long, short, baskets, threshold, for_top),
        n_giants=count_if("is_giant"),
        n_pairs=expr("zeroifnull(sum(IF(is_giant, 0, size * (size - 1) DIV 2)))"),
    )
    long = skew_join(long, flagged, by_basket)
    regular = long.filter("NOT is_giant")
    regular_pairs = tiled_pairs(regular, by_basket, "value", "size")
    if not metrics["n_giants"]:
        return regular_pairs, metrics["n_pairs"]

    oversized, oversized_metrics = materialize_with_metrics(
        with_group_size(long.filter("is_giant"), ["code"], "n_long"), n=F.max("n_long")
    )
    overlapping_pairs = tiled_pairs(
        skew_join(regular, oversized.select("code"), ["code"], "left_semi"),
        by_basket,
        "code",
        "size",
    )
    occurrences = (
        explode_pairs(short, "also_in_long")
        .unionByName(overlapping_pairs)
        .selectExpr("*", "true AS counted")
    )
    occurrences = occurrences.unionByName(
        _oversized_basket_pairs(oversized, threshold, by_basket, for_top).selectExpr(
            "*", "false AS counted"
        )
    )
    candidates = (
        occurrences.groupBy(threshold.alias("needed"), "first", "second")
        .agg(count_if("counted").alias("n_counted"))
        .selectExpr("first", "second", "needed - n_counted AS missing")
        .filter(col("missing") <= oversized_metrics["n"])
    )
    probed, n_probed = materialize_with_count(
        _probe(materialize(candidates), oversized, by_basket)
    )
    return regular_pairs.unionByName(probed), metrics["n_pairs"] + n_probed


def _with_size_rank(giants: DataFrame) -> DataFrame:
    """Rank each item's baskets by descending size. Each window partition has at most ``_CONTENDERS`` rows."""
    return giants.withColumn(
        "place",
        row_number().over(Window.partitionBy("code").orderBy(desc("size"), "basket")),
    )


def _flag_oversized_baskets(
    long: DataFrame,
    short: DataFrame,
    baskets: Baskets,
    threshold: Column,
    for_top: int | None,
) -> DataFrame:
    """Return each long basket with its frequent item count (``size``) and an oversized flag (``is_giant``).

    Flags as many of a group's longest baskets as minimizes the estimated row count, often none. The estimate
    assumes each pair still generated may be probed in every oversized basket containing one of its items.
    """

    def count_pairs(size_col: str) -> Column:
        return expr(f"{size_col} * ({size_col} - 1D) / 2")

    group = list(baskets.group)
    by_basket = baskets.basket_key
    # A constant key lets ungrouped baskets use the same code path.
    by_group = [*group, "anywhere"]
    constant_key = pmod(F.hash("basket"), lit(1)).alias("anywhere")
    sizes = materialize(
        long.groupBy(*by_basket, constant_key).agg(count("*").alias("size"))
    )
    all_sizes = sizes.unionByName(
        short.select(*by_basket, constant_key, size("also_in_long").alias("size"))
    )
    totals = all_sizes.groupBy(by_group).agg(
        F.sum(count_pairs("size")).alias("all_pairs")
    )

    longest_baskets = top_per_group(
        sizes, by_group, [desc("size"), "basket"], _CONTENDERS
    )
    is_seed = (col("place") >= threshold) & lit(for_top is None)
    overlaps = (
        _with_size_rank(skew_join(long, longest_baskets, by_basket))
        .groupBy(*by_group, "basket", "size", "position")
        .agg(count_if(is_seed).alias("n_seeds"), expr("sum(2 * place - 1) AS n_probes"))
    )
    group_window = Window.partitionBy(by_group)
    running_window = Window.partitionBy(by_group).orderBy("position")
    n_remaining_pairs = col("all_pairs") - F.sum(
        count_pairs("size") - count_pairs("n_seeds")
    ).over(running_window)
    oversized = (
        overlaps.join(totals, by_group)
        .withColumn(
            "cost",
            n_remaining_pairs
            * (
                2
                + F.sum("n_probes").over(running_window)
                / F.sum("size").over(running_window)
            ),
        )
        .withColumn("best", F.min(struct("cost", "position")).over(group_window))
        .filter("best.cost < all_pairs AND position <= best.position")
        .selectExpr(*by_basket, "true AS is_giant")
    )
    return (
        sizes.drop("anywhere")
        .join(oversized, by_basket, "left")
        .fillna(False, ["is_giant"])
    )


def _collect_basket_items(
    entries: DataFrame, by_basket: Sequence[str], value_expr: str, *extra_aggs: Column
) -> tuple[DataFrame, int]:
    """Return one row per basket with at least two items, and the total pair count. The baskets must be short."""
    basket_arrays = entries.groupBy(*by_basket).agg(
        expr(f"sort_array(collect_list({value_expr})) AS items"), *extra_aggs
    )
    short, metrics = materialize_with_metrics(
        basket_arrays.filter("size(items) > 1"),
        n_pairs=expr("sum(size(items) * (size(items) - 1L) DIV 2)"),
    )
    return short, metrics["n_pairs"] or 0


def _oversized_basket_pairs(
    giants: DataFrame, threshold: Column, by_basket: Sequence[str], for_top: int | None
) -> DataFrame:
    """Generate the candidate pairs that could reach the threshold from oversized baskets alone."""
    eligible = giants.filter(col("n_long") >= threshold)
    seeds = materialize(
        _with_size_rank(eligible)
        .filter(col("place") >= threshold)
        .select(*by_basket, "code")
    )
    if for_top is None:
        return tiled_pairs(
            with_group_size(seeds, by_basket, "n_seeds"), by_basket, "code", "n_seeds"
        )

    # Items in exactly the same oversized baskets have equal co-occurrence counts there, so the rarest
    # items with each signature rank highest. Keep one extra because an item is not its own neighbor.
    signatures = eligible.groupBy("code", "item", "support").agg(
        set_digest("basket").alias("kind")
    )
    top_items = top_per_group(signatures, ["kind"], ["support", "item"], for_top + 1)
    top_seeds = materialize(
        skew_join(seeds, top_items, ["code"], "left_semi").withColumnRenamed(
            "code", "leader"
        )
    )
    pairs = tiled_join(seeds, top_seeds, by_basket).filter("code != leader")
    return pairs.selectExpr(
        *by_basket, "least(code, leader) AS first", "greatest(code, leader) AS second"
    )


def _probe(
    candidates: DataFrame, giants: DataFrame, by_basket: Sequence[str]
) -> DataFrame:
    """Look up each pair in the oversized baskets with its rarer item, if they can cover the ``missing`` support."""
    first_entries = giants.selectExpr(
        *by_basket, "code AS first", "n_long", "value AS a"
    )
    second_entries = giants.selectExpr("basket", "code AS second", "value AS b")
    first_matches = skew_join(candidates, first_entries, ["first"]).filter(
        "missing <= n_long"
    )
    pair_matches = skew_join(first_matches, second_entries, ["basket", "second"])
    return pair_matches.selectExpr(
        *by_basket, "least(a, b) AS first", "greatest(a, b) AS second"
    )
