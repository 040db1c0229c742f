"""Partitioning rows by key and measuring partition skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    try_divide,
)

from basketloom.functions.hashing import portable_bucket, portable_hash
from basketloom.plans.ranking import NumberedRows, long_array, number_rows


def repartition_by_key(
    df: DataFrame,
    key: str,
    n_partitions: int,
    hash_of: Callable[[Column], Column] = portable_hash,
) -> DataFrame:
    """Hash-partition rows by ``hash_of(key)`` into exactly ``n_partitions``. Nulls go to partition 0.

    All rows with the same key go to one task, so use this on aggregated results rather than raw, skewed rows.
    """
    partition_id = coalesce(pmod(hash_of(col(key)), lit(n_partitions)), lit(0))
    return df.repartitionById(n_partitions, partition_id.cast("int"))


def describe_partitions(df: DataFrame, n_partitions: int = 0) -> NumberedRows:
    """Count the rows in each existing partition, including empty ones, and add that count as ``n_items``.

    Pass ``n_partitions`` if it was set explicitly: an empty result may have no partitions at all in Spark.
    """
    numbered, counts = number_rows(df)
    counts += [0] * (n_partitions - len(counts))
    return NumberedRows(
        numbered.withColumn("n_items", long_array(counts)[col("partition_id")]), counts
    )


def _all_partitions(spark: SparkSession, n_partitions: int) -> DataFrame:
    return spark.range(n_partitions, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS partition_id"
    )


def user_partition_profile(partitioned: DataFrame, n_partitions: int) -> DataFrame:
    """Return the row count, user count and maximum rows per user for every ``partition_id``, including empty ones."""
    profile = (
        partitioned.groupBy("partition_id", "user_id")
        .count()
        .groupBy("partition_id")
        .agg(
            F.sum("count").alias("n_items"),
            count("user_id").alias("n_users"),
            expr("max(count) FILTER (WHERE user_id IS NOT NULL)").alias("largest_user"),
        )
    )
    return (
        _all_partitions(partitioned.sparkSession, n_partitions)
        .join(profile, "partition_id", "left")
        .fillna(0)
    )


def compare_layouts(
    df: DataFrame, layouts: dict[str, Column], n_partitions: int
) -> DataFrame:
    """Compute the partition sizes that each named key expression would produce, without repartitioning the rows.

    ``load_factor`` is a partition's row count divided by the mean, so 1 is perfectly balanced.
    """
    keys_by_layout = map_from_arrays(lit(list(layouts)), array(*layouts.values()))
    profile = (
        df.select(explode(keys_by_layout).alias("layout", "key"))
        .groupBy("layout", "key")
        .count()
        .groupBy("layout", portable_bucket("key", n_partitions).alias("partition_id"))
        .agg(F.sum("count").alias("n_items"), count("*").alias("n_keys"))
    )
    grid = _all_partitions(df.sparkSession, n_partitions).withColumn(
        "layout", explode(lit(list(layouts)))
    )
    avg_partition_size = (
        F.sum("n_items").over(Window.partitionBy("layout")) / n_partitions
    )
    full_profile = grid.join(profile, ["layout", "partition_id"], "left").fillna(0)
    return full_profile.withColumn(
        "load_factor", try_divide("n_items", avg_partition_size)
    )
