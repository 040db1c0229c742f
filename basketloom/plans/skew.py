"""Joins and pair generation that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    try_divide,
)

from basketloom.functions.hashing import fast_bucket
from basketloom.plans.materialize import materialize, materialize_with_count

# Rows per side of one tile, so a tile yields about a quarter of a million combinations.
TILE_SIDE = 512

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000

# Below this row count, a task is not worth its scheduling overhead.
_MIN_ROWS_PER_TASK = 30_000

# A task can sort or aggregate this many narrow rows in a few hundred megabytes.
_MAX_ROWS_PER_TASK = 3_000_000


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for narrow rows: one per core, fewer for small inputs and more for large ones."""
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        1 + n_rows // _MIN_ROWS_PER_TASK,
        n_cores * (1 + n_rows // (n_cores * _MAX_ROWS_PER_TASK)),
    )


def repartition_for_fan_out(
    rows: DataFrame, *keys: Column | str, work: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into the configured number of shuffle partitions before a fan-out step.

    Adaptive query execution (AQE) coalesces partitions by input size, a poor proxy for the cost of
    a fan-out, but respects an explicit partition count. If ``work`` is given as a row count, fewer
    partitions are used for small workloads, and more if they would otherwise be oversized.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if work is not None:
        n_partitions = max(
            min(n_partitions, 1 + work // _MIN_ROWS_PER_TASK),
            work // _MAX_ROWS_PER_TASK,
        )
    return rows.repartition(n_partitions, *keys)


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a join hint to a narrow table of ``n_rows``: broadcast if it is small, sort-merge otherwise.

    Either hint prevents the other side from being broadcast. Use it when joining to exploded rows,
    whose size Spark estimates from the input before the explode.
    """
    return df.hint("broadcast" if n_rows <= BROADCAST_ROWS else "merge")


def _with_routing_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_route", expr(f"hash({', '.join(keys)})"))


def _align_key_types(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast mismatched join keys to a common type, because equal values of different types hash differently."""
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    mismatched_keys = [
        key for key in keys if left_types.get(key) != right_types.get(key)
    ]
    if not mismatched_keys:
        return rows, lookup_df
    common_schema = (
        rows.select(mismatched_keys).union(lookup_df.select(mismatched_keys)).schema
    )
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    return rows.withColumns(casts), lookup_df.withColumns(casts)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if its measured size allows, and otherwise splits skewed
    partitions across tasks. It can only split when both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain join to a table aggregated by the same
    key fails both conditions; adding a derived join key restores them.

    An inner join may broadcast either side, so apply ``with_join_hint`` to a table joined to exploded rows.
    """
    rows, lookup_df = _align_key_types(rows, lookup_df, keys)
    return (
        _with_routing_hash(rows, keys)
        .join(_with_routing_hash(lookup_df, keys), [*keys, "_route"], how)
        .drop("_route")
    )


def skew_join_by_frequency(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Inner join to a materialized table, such as a vocabulary, whose most frequent keys match nearly all rows.

    Up to ``BROADCAST_ROWS`` lookup rows with the highest ``frequency_col`` are broadcast. Only rows with
    other keys are shuffled, using ``skew_join``. ``rows`` is read twice unless the whole table is broadcast.
    """
    tier = floor(8 * log2(greatest(frequency_col, lit(1))))
    tier_counts = sorted(
        lookup_df.groupBy(tier.alias("tier")).count().collect(), reverse=True
    )
    running_totals = accumulate(n_keys for _, n_keys in tier_counts)
    cutoff_tier = next(
        (
            row["tier"]
            for row, total in zip(tier_counts, running_totals)
            if total > BROADCAST_ROWS
        ),
        None,
    )
    if cutoff_tier is None:
        return rows.join(broadcast(lookup_df), list(keys))
    frequent_df = lookup_df.filter(tier > cutoff_tier)
    rare_df = lookup_df.filter(tier <= cutoff_tier)
    unmatched_df = rows.join(
        broadcast(frequent_df.select(*keys)), list(keys), "left_anti"
    )
    return rows.join(broadcast(frequent_df), list(keys)).unionByName(
        skew_join(unmatched_df, rare_df.hint("merge"), keys)
    )


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by key, splitting skewed keys across tasks. See ``skew_join`` for the routing hash."""
    return _with_routing_hash(rows, keys).hint("rebalance", "_route").drop("_route")


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df`` on all columns of ``keys_df``.

    The distinct keys are materialized first, so Spark knows their size when planning the join
    and avoids shuffling ``rows`` if they are small enough to broadcast.
    """
    return skew_join(
        rows, materialize(keys_df.distinct()), keys_df.columns, "left_semi"
    )


def count_by_keys(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the rows per key, as column ``name``."""
    return rows.groupBy(*keys).agg(expr(f"count(*) AS {name}"))


def with_group_size(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each group's row count as ``name``. Unlike a window, this does not force a group into one task."""
    return skew_join(rows, materialize(count_by_keys(rows, keys, name)), keys)


def block_count(size: Column | str, block_size: int) -> Column:
    """Return the number of blocks needed for a group of ``size`` rows."""
    return ceil(try_divide(size, lit(block_size))).cast("int")


def explode_blocks(n_blocks: Column) -> Column:
    """Generate one row per block index from 0 to ``n_blocks - 1``."""
    return explode(sequence(lit(0), n_blocks - 1))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIDE
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. ``right`` is read more than once.

    Keys with few rows on the right use a plain ``skew_join``. For hot keys, each side is salted into
    blocks of about ``tile_side`` rows, and every pair of blocks is joined independently.
    """
    hot_keys_df, n_hot_keys = materialize_with_count(
        count_by_keys(right, keys, "_n_right").filter(f"_n_right > {tile_side}")
    )
    if not n_hot_keys:
        return skew_join(left, right, keys)

    left = materialize(left)
    key_counts_df = materialize(
        count_by_keys(
            skew_join(left, hot_keys_df, keys), [*keys, "_n_right"], "_n_left"
        )
    )
    n_left_blocks = block_count("_n_left", tile_side)
    n_right_blocks = block_count("_n_right", tile_side)
    tile_keys = [*keys, "_row", "_column"]
    salted_left_df = skew_join(left, key_counts_df, keys).select(
        *left.columns,
        fast_bucket(n_left_blocks, *left.columns).alias("_row"),
        explode_blocks(n_right_blocks).alias("_column"),
    )
    salted_right_df = skew_join(right, key_counts_df, keys).select(
        *right.columns,
        explode_blocks(n_left_blocks).alias("_row"),
        fast_bucket(n_right_blocks, *right.columns).alias("_column"),
    )
    hot_joined_df = (
        repartition_for_fan_out(salted_left_df, *tile_keys)
        .join(repartition_for_fan_out(salted_right_df, *tile_keys), tile_keys)
        .drop("_row", "_column")
    )
    return skew_join(
        left, skew_join(right, hot_keys_df, keys, "left_anti"), keys
    ).unionByName(hot_joined_df)


def explode_pairs(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array into pairs ``first`` < ``second``. The array length must be bounded."""
    return (
        rows.selectExpr("*", f"posexplode({array_col}) AS (_index, first)")
        .selectExpr(
            "*", f"explode(slice({array_col}, _index + 2, size({array_col}))) AS second"
        )
        .drop(array_col, "_index")
    )


def tiled_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    size: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Generate all pairs of each group's distinct values, as columns ``first`` < ``second``.

    ``size`` names the column holding the group's row count. Large groups are split into tiles that
    are distributed across tasks, so a task holds at most two blocks of a group. The output is still
    quadratic in group size: callers should prune first unless they need every pair.
    """
    n_blocks = block_count(size, tile_side)
    replicated_df = rows.select(
        *keys,
        value,
        fast_bucket(n_blocks, value).alias("_own"),
        explode_blocks(n_blocks).alias("_other"),
    ).selectExpr("*", "least(_own, _other) AS _low", "greatest(_own, _other) AS _high")
    tiles_df = (
        repartition_for_fan_out(replicated_df, *keys, "_low", "_high")
        .groupBy(*keys, "_low", "_high")
        .agg(
            expr(f"collect_list(IF(_own = _low, {value}, NULL)) AS _lows"),
            expr(f"collect_list(IF(_own = _high, {value}, NULL)) AS _highs"),
        )
    )
    return (
        tiles_df.withColumn("_a", explode("_lows"))
        .withColumn("_b", explode("_highs"))
        .filter("_low < _high OR _a < _b")
        .selectExpr(*keys, "least(_a, _b) AS first", "greatest(_a, _b) AS second")
    )
