"""Ranking helpers that avoid sorting a large table or group in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, get, lit, row_number

from basketloom.plans.materialize import checkpoint_partitions, materialize_with_count

# Maximum row count for which row numbers are assigned in a single task.
ONE_TASK_ROWS = 100_000

# The lower 33 bits of this id hold the 0-based row index within the partition.
_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


def top(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)


class NumberedRows(NamedTuple):
    """Rows with ``partition_id`` and ``position`` columns, plus the row count of each partition."""

    rows: DataFrame
    per_partition: list[int]


def long_array(values: Iterable[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` literal from the values."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>)")


def number_rows(rows: DataFrame, level: str | None = None) -> NumberedRows:
    """Assign 1-based row numbers in the existing order, without shuffling the rows.

    The rows are checkpointed, and only per-partition counts are collected to compute offsets.
    ``level`` optionally names the leading sort column, which must hold small non-negative
    integers; numbering then restarts at each level.
    """
    checkpointed_df = checkpoint_partitions(
        rows.selectExpr(
            "*",
            "spark_partition_id() AS partition_id",
            f"{_INDEX_IN_PARTITION} AS _index",
        )
    )
    level_col = col(level) if level else lit(0)
    partition_counts = [0] * checkpointed_df.rdd.getNumPartitions()
    level_counts = Counter()
    for partition_id, row_level, n_rows in (
        checkpointed_df.groupBy("partition_id", level_col.alias("_level"))
        .count()
        .collect()
    ):
        partition_counts[partition_id] += n_rows
        level_counts[row_level] += n_rows
    partition_offsets = long_array(accumulate(partition_counts, initial=0))
    level_offsets = long_array(
        accumulate(
            (level_counts[i] for i in range(max(level_counts, default=0))), initial=0
        )
    )
    position = (
        partition_offsets[col("partition_id")]
        + col("_index")
        - get(level_offsets, level_col)
        + 1
    )
    return NumberedRows(
        checkpointed_df.select(
            *rows.columns, "partition_id", position.alias("position")
        ),
        partition_counts,
    )


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    level: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Sort the rows and add a 1-based ``position``, either globally or within each ``level``.

    Pass ``max_rows`` if the rows are already materialized and their count has a known upper bound.
    """
    if max_rows is None:
        rows, max_rows = materialize_with_count(rows)
    level_cols = [level] if level else []
    if max_rows > ONE_TASK_ROWS:
        return number_rows(rows.orderBy(*level_cols, *order), level).rows.drop(
            "partition_id"
        )
    position = (
        row_number().over(Window.partitionBy(*level_cols).orderBy(*order)).cast("long")
    )
    return (
        rows.coalesce(1)
        .withColumn("position", position)
        .sortWithinPartitions(*level_cols, *order)
    )
