"""Helpers for building document keys and adding result columns to DataFrames of any schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["rank", "variant"]

_NULL_ID_RANK = 2**63 - 1


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return the key columns: ``rank`` is ``doc_id`` with nulls last; ``variant`` distinguishes texts sharing an id."""
    return {
        "rank": coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK)),
        "variant": xxhash64(utf8()),
    }


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and the given columns."""
    return docs.select(
        [expr.alias(name) for name, expr in (document_key() | columns).items()]
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_added"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = temp_column_name(df)
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def join_lookup_struct(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as a single struct column, and return the result and that column's name.

    ``join_keys`` maps columns of ``lookup_df``, which must be unique on those columns, to expressions
    over ``df``. Adaptive query execution can split skewed partitions in this join.
    """
    name = temp_column_name(df)
    conditions = [expr == col(name)[field] for field, expr in join_keys.items()]
    return df.join(lookup_df.select(struct("*").alias(name)), conditions, "left"), name


def with_lookup_fields(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Add the fields of ``build_struct(match)`` to each row, where ``match`` is its ``lookup_df`` row or null."""
    joined, name = join_lookup_struct(df, join_keys, lookup_df)
    return with_fields(joined, build_struct(col(name))).drop(name)
