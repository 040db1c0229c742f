"""Set containment join between baskets and itemsets, using only equi-joins. Neither side has to be small.

Items are ordered from rarest to most common, so a popular item is the leading join key only if the
itemset has nothing rarer. Each basket suffix is joined to itemset prefixes one item at a time, and
itemsets with a common prefix share that work. After a few joins, few false positives remain, and
the rest of each itemset is checked with a row-level filter.

The itemsets are read several times, so they should come from a stored or materialized table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size, zeroifnull

from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.ordering import with_code
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from basketloom.plans.skew import count_by_keys, skew_join, with_join_hint

# Columns holding the leading items of an itemset. Shorter itemsets are padded with their last item.
_PREFIX_COLUMNS = ("first", "second", "third")


def _encode_itemsets(
    members: DataFrame, items: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return the distinct itemsets with their ``codes`` and prefix columns, dropping any with an unknown item."""
    prefix_exprs = [
        f"element_at(codes, least({n}, size(codes))) AS {column}"
        for n, column in enumerate(_PREFIX_COLUMNS, start=1)
    ]
    return (
        skew_join(members, items, baskets.item_key)
        .groupBy(*baskets.group, "itemset")
        .agg(expr("sort_array(collect_set(code)) AS codes"))
        .filter("size(codes) = size(itemset)")
        .selectExpr("*", *prefix_exprs)
    )


def _short_basket_suffixes(entries: DataFrame, baskets: Baskets) -> DataFrame:
    """Return each entry's code (``first``), the basket suffix starting at it (``tail``) and that suffix's ``times``."""
    basket_arrays = entries.groupBy(*baskets.basket_key).agg(
        expr("sort_array(collect_list((code, since))) AS held")
    )
    return basket_arrays.selectExpr(
        "basket", "held", "posexplode(held.code) AS (index, first)"
    ).selectExpr(
        "basket",
        "first",
        "slice(held.code, index + 1, size(held)) AS tail",
        "slice(held.since, index + 1, size(held)) AS times",
    )


def _match_long_baskets(
    entries: DataFrame, itemsets: DataFrame, n_codes: int, baskets: Baskets
) -> DataFrame:
    """Join itemsets to long baskets on their rarest item, then verify all items without building basket arrays."""
    candidates = materialize(
        skew_join(
            entries.selectExpr("basket", "code AS first"),
            with_join_hint(itemsets, n_codes),
            ["first"],
        )
    )
    probes = candidates.selectExpr(
        *baskets.basket_key, "itemset", "explode(codes) AS code"
    )
    return (
        probes.join(
            entries.select("basket", "code", "since").hint("merge"), ["basket", "code"]
        )
        .groupBy(*baskets.group, "itemset", "basket")
        .agg(count("*").alias("n_held"), F.max("since").alias("since"))
        .filter("n_held = size(itemset)")
        .drop("n_held")
    )


def _match_short_baskets(
    entries: DataFrame, itemsets: DataFrame, n_codes: int, baskets: Baskets
) -> DataFrame:
    suffixes = _short_basket_suffixes(entries, baskets)
    for depth in range(1, len(_PREFIX_COLUMNS)):
        prefixes = with_join_hint(
            itemsets.select(*_PREFIX_COLUMNS[: depth + 1]).distinct(), n_codes
        )
        suffixes = skew_join(suffixes, prefixes, _PREFIX_COLUMNS[:depth]).filter(
            f"array_contains(tail, {_PREFIX_COLUMNS[depth]})"
        )
    matches = skew_join(
        suffixes, with_join_hint(itemsets, n_codes), _PREFIX_COLUMNS
    ).filter("forall(codes, code -> array_contains(tail, code))")
    completed_at = "array_max(transform(codes, code -> element_at(times, int(array_position(tail, code)))))"
    return matches.selectExpr(
        *baskets.group, "itemset", "basket", f"{completed_at} AS since"
    )


def containing_baskets(
    itemsets: DataFrame, baskets: Baskets, since: str | None = None
) -> DataFrame:
    """Return one row per distinct non-empty ``itemset`` and ``basket`` of the same group that contains it.

    ``since`` optionally names a non-null entry column recording when each item was added to its basket.
    The result then includes that column, set to the time the basket first contained the whole itemset.
    """
    members = itemsets.selectExpr(*baskets.group, "itemset", "explode(itemset) AS item")
    # Both sides are already partitioned by item, so a sort-merge join needs no extra shuffle.
    required_items = members.select(*baskets.item_key).distinct().hint("merge")
    items, n_items = materialize_with_count(
        with_code(baskets.supports().join(required_items, baskets.item_key))
    )
    items = with_join_hint(items, n_items)
    encoded_itemsets, metrics = materialize_with_metrics(
        _encode_itemsets(members, items, baskets), n_codes=F.sum(size("codes"))
    )
    n_codes = metrics["n_codes"] or 0

    entries = skew_join(baskets.entries, items, baskets.item_key)
    entries = entries.selectExpr(*baskets.basket_key, "code", f"{since or 0} AS since")
    if baskets.has_long(among=n_items):
        short, long = (
            skew_join(entries, baskets.long, baskets.basket_key, how)
            for how in ("left_anti", "left_semi")
        )
        long_matches = _match_long_baskets(
            materialize(long), encoded_itemsets, n_codes, baskets
        )
        matches = _match_short_baskets(
            short, encoded_itemsets, n_codes, baskets
        ).unionByName(long_matches)
    else:
        matches = _match_short_baskets(entries, encoded_itemsets, n_codes, baskets)
    return matches.withColumnRenamed("since", since) if since else matches.drop("since")


def with_support(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    """Add the exact ``support`` to every row of ``itemsets``. The empty itemset gets a support of 0."""
    itemset_key = [*baskets.group, "itemset"]
    counts = count_by_keys(
        containing_baskets(itemsets, baskets), itemset_key, "n_holding"
    )
    joined = skew_join(itemsets, counts.hint("merge"), itemset_key, "left")
    return joined.select(*itemsets.columns, zeroifnull("n_holding").alias("support"))
