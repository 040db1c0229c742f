"""Prune infrequent pairs using hash bucket counts (PCY; Park, Chen and Yu, 1995).

Bucket counts include every pair in every basket, frequent or not, so the cost is inherently
quadratic in basket size. Large baskets are split into tiles distributed across the cluster. To
find frequent pairs without that cost, use ``pairs.frequent_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from basketloom.functions.evaluation import evaluate_once
from basketloom.functions.hashing import portable_bucket, portable_hash
from basketloom.operators.baskets import Baskets
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join, tiled_pairs

DEFAULT_BUCKETS = 30_000_000


def _all_pairs(sized_entries: DataFrame) -> DataFrame:
    """Return ``first, second`` for each pair in each basket, with its hash key ``text``."""
    pairs = tiled_pairs(sized_entries, ["basket"], "item", "size")
    return pairs.selectExpr("first", "second", "concat_ws(',', first, second) AS text")


def _count_pairs_by_slot(baskets: Baskets, min_support: int, slot: Column) -> DataFrame:
    """Generate all pairs once and count occurrences ``n`` by ``slot``, an expression over ``text``.

    Pairs of two frequent items are counted individually, keyed by ``first`` and ``second``. Those
    keys are null for all other pairs, so their counts are aggregated per slot before the shuffle.
    """
    frequent_items = materialize(
        baskets.supports().filter(col("support") >= min_support)
    )
    entries = skew_join(baskets.sized_entries(), frequent_items, ["item"], "left")
    flagged = entries.selectExpr(
        "basket", "size", "(item, support IS NOT NULL AS frequent) AS entry"
    )
    pairs = tiled_pairs(flagged, ["basket"], "entry", "size").selectExpr(
        "concat_ws(',', first.item, second.item) AS text",
        *[
            f"IF(first.frequent AND second.frequent, {name}.item, NULL) AS {name}"
            for name in ("first", "second")
        ],
    )
    return count_by_keys(
        pairs.withColumn("slot", slot), ["slot", "first", "second"], "n"
    )


def _with_bucket(pairs: DataFrame, n_buckets: int) -> DataFrame:
    return pairs.withColumn(
        "bucket", evaluate_once(portable_bucket("text", n_buckets).cast("long"))
    )


def bucket_counts(baskets: Baskets, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Return the ``pair_count`` of each non-empty ``bucket``."""
    return count_by_keys(
        _with_bucket(_all_pairs(baskets.sized_entries()), n_buckets),
        ["bucket"],
        "pair_count",
    )


def filter_by_buckets(
    rows: DataFrame, buckets: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose ``bucket`` appears in ``buckets`` for the same group.

    Buckets are packed into a bitmap of 64 per row, so Spark can broadcast even 30 million of them
    and filter the rows before a shuffle.
    """
    word_index = expr("bucket DIV 64")
    bit_mask = expr("shiftleft(1L, CAST(bucket % 64 AS INT))")
    bitmap = materialize(
        buckets.groupBy(*group, word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    same_group = [expr(f"pair.{name} = bitmap.{name}") for name in group]
    bit_is_set = [word_index == col("_word"), col("_bits").bitwiseAND(bit_mask) != 0]
    return rows.alias("pair").join(
        bitmap.alias("bitmap"), same_group + bit_is_set, "left_semi"
    )


def count_candidate_pairs(
    baskets: Baskets, min_support: int, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the pairs of frequent items that hash to a frequent bucket, with their exact ``support``."""
    pair_counts = materialize(
        _count_pairs_by_slot(
            baskets, min_support, portable_bucket("text", n_buckets).cast("long")
        )
    )
    buckets = (
        pair_counts.groupBy("slot")
        .agg(F.sum("n").alias("bucket_count"))
        .filter(col("bucket_count") >= min_support)
    )
    return skew_join(
        pair_counts.filter("first IS NOT NULL"), buckets, ["slot"]
    ).selectExpr(
        "first AS item_a",
        "second AS item_b",
        "slot AS bucket",
        "bucket_count",
        "n AS support",
    )


def _roll_up_slots(slots: DataFrame, table_sizes: Column) -> DataFrame:
    """Aggregate slot counts into buckets for each hash table size."""
    return (
        slots.withColumn("size", explode(table_sizes.cast("array<bigint>")))
        .groupBy(col("size").alias("n_buckets"), expr("slot % size AS slot"))
        .agg(*[F.sum(name).alias(name) for name in ("n", "n_eligible", "n_rare")])
    )


def compare_hash_table_sizes(
    baskets: Baskets, min_support: int, table_sizes: Sequence[int]
) -> DataFrame:
    """For each table size, count the pairs of frequent items that pass the filter and the false positives.

    Pairs are generated and hashed once. A table whose size divides another's is rolled up from the larger one.
    """
    hash_counts = _count_pairs_by_slot(
        baskets, min_support, portable_hash("text")
    ).selectExpr(
        "slot",
        "n",
        "int(first IS NOT NULL) AS n_eligible",
        f"int(first IS NOT NULL AND n < {min_support}) AS n_rare",
    )
    # A zero-count placeholder ensures every table size has a row even when there are no baskets.
    placeholder = baskets.entries.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L", "0L", "0", "0"
    )
    source_by_size = {
        size: max(other for other in table_sizes if other % size == 0)
        for size in table_sizes
    }
    source_buckets = _roll_up_slots(
        hash_counts.union(placeholder), lit(sorted(set(source_by_size.values())))
    )
    target_sizes = [
        when(col("n_buckets") == source, size)
        for size, source in source_by_size.items()
    ]
    buckets = _roll_up_slots(source_buckets, array_compact(array(target_sizes)))
    is_frequent = col("n") >= min_support
    return buckets.groupBy("n_buckets").agg(
        count_if(is_frequent).alias("n_frequent_buckets"),
        F.sum("n_eligible").alias("n_pairs"),
        F.sum(when(is_frequent, col("n_eligible")).otherwise(0)).alias("n_survivors"),
        F.sum(when(is_frequent, col("n_rare")).otherwise(0)).alias("n_false"),
    )
