"""Jobs that upsert raw feeds into the review and business tables.

The target table tracks when each row arrived. A row is only replaced by a record that arrived later,
so merges are idempotent and independent of batching and delivery order. Each merge writes only the
changed rows, in a single commit. ``origin`` is ``stored``, ``updated`` or ``inserted``, relative to
the table's initial snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from basketloom.plans.materialize import materialize
from basketloom.sources.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    get_valid_records,
    get_latest_records,
    parse_business_feed,
    parse_review_feed,
    get_rejected_records,
)
from basketloom.sources.versioned import VersionedTable


def _merge(
    initial_df: DataFrame, parsed_df: DataFrame, merge_key: str, output_dir: str
) -> DataFrame:
    spark = initial_df.sparkSession
    null_arrival_cols = [
        lit(None).cast(parsed_df.schema[name].dataType).alias(name)
        for name in ARRIVAL_ORDER_COLUMNS
    ]
    target = VersionedTable(spark, f"{output_dir}/rows")
    target.replace(
        initial_df.select("*", lit("stored").alias("origin"), *null_arrival_cols),
        version=0,
    )

    parsed_df = materialize(parsed_df)
    VersionedTable(spark, f"{output_dir}/quarantine").upsert(
        get_rejected_records(parsed_df), ["line_id"]
    )

    latest_df = materialize(get_latest_records(get_valid_records(parsed_df), merge_key))
    arrival_order = struct(*ARRIVAL_ORDER_COLUMNS)
    existing_df = (
        target.read(matching=latest_df.select(merge_key))
        .groupBy(merge_key)
        .agg(
            F.max(arrival_order).alias("_arrival"),
            expr("any(origin != 'inserted') AS _was_stored"),
        )
    )
    changes_df = (
        latest_df.join(existing_df, merge_key, "left")
        .filter(col("_arrival").isNull() | (arrival_order > col("_arrival")))
        .selectExpr(
            *initial_df.columns,
            "IF(_was_stored, 'updated', 'inserted') AS origin",
            *ARRIVAL_ORDER_COLUMNS,
        )
    )
    return target.upsert(changes_df, [merge_key]).read().drop(*ARRIVAL_ORDER_COLUMNS)


def merge_review_feed(
    reviews: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert new and edited reviews into ``<output_dir>/rows`` and return that table.

    The first run initializes the table from the deduplicated ``reviews``; later runs do not read them.
    """
    return _merge(reviews.distinct(), parse_review_feed(feed), "review_id", output_dir)


def merge_business_feed(
    businesses: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert new and updated businesses into ``<output_dir>/rows`` and return that table.

    Works like ``merge_review_feed``. Each record fully replaces all rows for its business, including
    overwriting existing values with nulls.
    """
    return _merge(businesses, parse_business_feed(feed), "business_id", output_dir)
