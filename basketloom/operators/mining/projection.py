"""The default miner: frequent itemsets by prefix projection.

Items are ordered by ascending support. Each basket is split at each item into a *prefix* and the
remaining suffix, or *tail*, and the tails are shuffled by prefix. All frequent itemsets that start
with a prefix can be mined from its tails alone, and the most frequent items have the shortest tails.

A prefix whose tails exceed the task budget is repeatedly projected one item deeper. If one of its
tails is long, they all stay in exploded form and are mined as conditional baskets. This bounds each
task's input by a fixed budget, and no list of items or itemsets is ever collected to the driver.
See Zaki, "Scalable algorithms for association mining" (2000), and Li et al., "PFP" (2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, expr, sort_array

from basketloom.functions.evaluation import evaluate_once
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.ordering import OrderedBaskets, order_baskets
from basketloom.operators.mining.support import Support, to_threshold_column
from basketloom.plans.materialize import materialize, materialize_with_count
from basketloom.plans.skew import (
    repartition_for_fan_out,
    count_by_keys,
    skew_join,
    with_join_hint,
)
from basketloom.plans.tasks import map_batches

# Maximum number of tail items, across all baskets, that a task may load for one prefix.
TASK_BUDGET = 500_000

_ITEMSETS_PER_BATCH = 10_000

# Maximum number of frequent extension items per prefix to collect into one row for tail pruning.
_MAX_FOLLOWERS = 2000


def project(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Split each ``prefix, tail`` row at every tail item, appending that item to the prefix."""
    return rows.selectExpr(
        *keep_cols, "prefix", "tail", "posexplode(tail) AS (index, item)"
    ).selectExpr(
        *keep_cols,
        "concat(prefix, array(item)) AS prefix",
        "slice(tail, index + 2, size(tail)) AS tail",
        "size(tail) - index - 1 AS tail_size",
    )


def to_initial_projection(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert baskets with an ``items`` array to ``prefix, tail`` rows with an empty prefix."""
    return baskets.selectExpr(
        *keep_cols, "slice(items, 1, 0) AS prefix", "items AS tail"
    )


def frequent_itemsets(
    baskets: Baskets, min_support: Support, task_budget: int = TASK_BUDGET
) -> DataFrame:
    """Return every non-empty ``itemset``, of any size, whose ``support`` meets the threshold."""
    threshold = to_threshold_column(min_support, baskets)
    ordered = order_baskets(baskets, threshold)
    if ordered.n_pairs <= task_budget:
        supersets = _mine_locally(
            _single_item_projections(ordered, threshold), ordered.n_pairs
        )
    else:
        supersets = reduce(
            DataFrame.unionByName,
            _mine_in_parts(ordered, threshold, baskets.long_basket, task_budget),
        )
    singletons = ordered.items.selectExpr(
        *baskets.group, "array(item) AS itemset", "support"
    )
    return singletons.unionByName(
        _decode_itemsets(supersets, ordered.items, baskets.group)
    )


def _single_item_projections(
    ordered: OrderedBaskets, threshold: Column, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the non-empty tails of single-item prefixes.

    Tails of long baskets contain only candidate extension items. Item codes are unique across
    groups, so the support threshold ``needed`` replaces the group columns from here on.
    Any ``prefix`` in ``exclude`` is dropped before its long tails are collected into arrays.
    """
    min_support = threshold.cast("long")
    tails = project(
        to_initial_projection(
            ordered.short.withColumn("needed", min_support), "needed"
        ),
        "needed",
    ).filter("tail_size > 0")
    if ordered.long_pairs is None:
        return tails
    pairs = ordered.long_pairs.select(
        min_support.alias("needed"), "basket", array("first").alias("prefix"), "second"
    )
    if exclude is not None:
        tails, pairs = (
            skew_join(df, exclude, ["prefix"], "left_anti") for df in (tails, pairs)
        )
    long_tails = pairs.groupBy("needed", "basket", "prefix").agg(
        sort_array(collect_list("second")).alias("tail"), count("*").alias("tail_size")
    )
    return tails.unionByName(long_tails.drop("basket"))


def _mine_in_parts(
    ordered: OrderedBaskets,
    threshold: Column,
    long_basket: int | None,
    task_budget: int,
) -> Iterator[DataFrame]:
    """Yield ``codes, support`` for frequent itemsets of size 2+ when the total tail size exceeds the task budget."""
    conditional_prefixes = None
    if ordered.long_pairs is not None:
        # Only the sizes are read here, so column pruning avoids collecting the tails.
        by_prefix = _single_item_projections(ordered, threshold).groupBy("prefix")
        loads = by_prefix.agg(
            F.sum("tail_size").alias("load"), F.max("tail_size").alias("longest")
        )
        oversized, n_oversized = materialize_with_count(
            loads.filter(f"load > {task_budget} AND longest > {long_basket}")
        )
        if n_oversized:
            conditional_prefixes = with_join_hint(
                oversized.select("prefix"), n_oversized
            )
            yield _mine_conditional_baskets(
                ordered, conditional_prefixes, threshold, long_basket, task_budget
            )
    yield from _cut_until_they_fit(
        _single_item_projections(ordered, threshold, conditional_prefixes),
        ordered.n_pairs,
        task_budget,
    )


def _mine_conditional_baskets(
    ordered: OrderedBaskets,
    prefixes: DataFrame,
    threshold: Column,
    long_basket: int,
    task_budget: int,
) -> DataFrame:
    """Return ``codes, support`` for frequent proper supersets of single-item prefixes, mining tails as baskets."""
    pairs = ordered.pairs().select(
        threshold.alias("needed"), array("first").alias("prefix"), "basket", "second"
    )
    entries = skew_join(pairs, prefixes, ["prefix"], "left_semi")
    entries = materialize(
        entries.selectExpr("needed", "prefix[0] AS stem", "basket", "second AS item")
    )
    itemsets = frequent_itemsets(
        Baskets(entries, ["needed", "stem"], long_basket), col("needed"), task_budget
    )
    return itemsets.selectExpr("array_prepend(itemset, stem) AS codes", "support")


def _cut_until_they_fit(
    tails: DataFrame, work: int, task_budget: int
) -> Iterator[DataFrame]:
    """Yield ``codes, support`` for frequent proper supersets of prefixes, re-projecting any over the task budget."""
    tails = tails.selectExpr("*", "1L AS copies")
    while True:
        loads = tails.groupBy("prefix").agg(expr("sum(tail_size * copies) AS load"))
        oversized, n_oversized = materialize_with_count(
            loads.filter(col("load") > task_budget)
        )
        within_budget = (
            skew_join(tails, oversized, ["prefix"], "left_anti")
            if n_oversized
            else tails
        )
        yield _mine_locally(
            within_budget.selectExpr("*", "explode(sequence(1, copies))"), work
        )
        if not n_oversized:
            return

        tails = skew_join(tails, oversized, ["prefix"], "left_semi")
        tail_items = tails.selectExpr(
            "needed", "prefix", "copies", "explode(tail) AS item"
        )
        item_counts = tail_items.groupBy("needed", "prefix", "item").agg(
            F.sum("copies").alias("support")
        )
        extensions, n_extensions = materialize_with_count(
            item_counts.filter("support >= needed")
        )
        yield extensions.selectExpr("concat(prefix, array(item)) AS codes", "support")

        # Tails of high-support items are mostly duplicates, so deduplicate them and keep a count.
        grouped = (
            _prune_suffixes(tails, extensions, n_extensions)
            .filter("size(tail) > 1")
            .groupBy("needed", "prefix", "tail")
        )
        deduplicated = materialize(grouped.agg(F.sum("copies").alias("copies")))
        tails = project(deduplicated, "needed", "copies").filter("tail_size > 0")


def _prune_suffixes(
    tails: DataFrame, extensions: DataFrame, n_extensions: int
) -> DataFrame:
    """Remove items that are infrequent for a prefix from each of its tails.

    Such items are also infrequent for every longer prefix. This is only an optimization: tails
    are left unpruned when their prefix has too many frequent extensions to collect.
    """
    extension_lists = (
        skew_join(
            extensions,
            count_by_keys(extensions, ["prefix"], "n_followers").hint("merge"),
            ["prefix"],
        )
        .groupBy("prefix")
        .agg(
            expr(
                f"collect_list(IF(n_followers <= {_MAX_FOLLOWERS}, item, NULL)) AS followers"
            )
        )
    )
    pruned_tail = evaluate_once(
        expr("IF(size(followers) > 0, array_intersect(tail, followers), tail)")
    )
    joined = skew_join(tails, with_join_hint(extension_lists, n_extensions), ["prefix"])
    return joined.select("needed", "prefix", "copies", pruned_tail.alias("tail"))


def _decode_itemsets(
    itemsets: DataFrame, items: DataFrame, group: Sequence[str]
) -> DataFrame:
    exploded = itemsets.selectExpr("codes", "support", "explode(codes) AS code")
    return (
        skew_join(exploded, items.select(*group, "code", "item"), ["code"], "left")
        .groupBy(*group, "codes", "support")
        .agg(expr("sort_array(collect_list(item)) AS itemset"))
        .drop("codes")
    )


def _mine_locally(tails: DataFrame, work: int) -> DataFrame:
    """Return ``codes, support`` for all frequent proper supersets of prefixes whose tails fit in one task."""
    prefixes = (
        repartition_for_fan_out(tails, "prefix", work=work)
        .groupBy("prefix", "needed")
        .agg(collect_list("tail").alias("tails"))
        .filter("size(tails) >= needed")
    )
    return map_batches(
        prefixes, _extend_prefixes, "codes array<bigint>, support bigint"
    )


def _extend_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"codes": pa.list_(pa.int64()), "support": pa.int64()})
    itemsets = (
        itemset
        for batch in batches
        for prefix, min_support, tails in zip(
            batch["prefix"].to_pylist(), batch["needed"].to_pylist(), batch["tails"]
        )
        for itemset in _frequent_supersets(
            tuple(prefix), _build_bitsets(tails.values, min_support), min_support
        )
    )
    while chunk := list(islice(itemsets, _ITEMSETS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _build_bitsets(tails: pa.ListArray, min_support: int) -> list[tuple[int, int]]:
    """Return each frequent item's code and a bitset of the tails containing it, by ascending support."""
    codes = tails.flatten().to_numpy()
    order = np.argsort(codes)
    tail_indices = pc.list_parent_indices(tails).to_numpy()[order]
    unique_codes, starts, counts = np.unique(
        codes[order], return_index=True, return_counts=True
    )
    bitsets = []
    for index in sorted(np.flatnonzero(counts >= min_support), key=counts.__getitem__):
        mask = np.zeros(len(tails), dtype=bool)
        mask[tail_indices[starts[index] : starts[index] + counts[index]]] = True
        bitsets.append((int(unique_codes[index]), int.from_bytes(np.packbits(mask))))
    return bitsets


def _frequent_supersets(
    prefix: tuple[int, ...], bitsets: list[tuple[int, int]], min_support: int
) -> Iterator[tuple[tuple[int, ...], int]]:
    for index, (code, bits) in enumerate(bitsets):
        itemset = (*prefix, code)
        yield itemset, bits.bit_count()
        intersections = (
            (other_code, bits & other_bits)
            for other_code, other_bits in bitsets[index + 1 :]
        )
        yield from _frequent_supersets(
            itemset,
            [entry for entry in intersections if entry[1].bit_count() >= min_support],
            min_support,
        )
