"""Parsers for raw feeds: tables or streams of ``line_id, received_at, line`` with one JSON record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, when

from basketloom.functions.evaluation import evaluate_once
from basketloom.functions.json import (
    FieldReaders,
    number_value,
    parse_object,
    string_value,
)
from basketloom.functions.text import is_blank

REVIEW_FIELDS: FieldReaders = {
    "review_id": string_value,
    "user_id": string_value,
    "business_id": string_value,
    "stars": number_value,
    "date": string_value,
    "text": string_value,
}
BUSINESS_FIELDS: FieldReaders = {
    "business_id": string_value,
    "state": string_value,
    "categories": string_value,
}

# Sort key for the versions of a record; the highest value is the latest version.
ARRIVAL_ORDER_COLUMNS = ("received_at", "line_id")


def _parse_feed(
    feed: DataFrame, field_readers: FieldReaders, required: Sequence[str]
) -> DataFrame:
    parsed_feed = feed.withColumn(
        "_record", evaluate_once(parse_object("line", field_readers))
    ).select("*", "_record.*")
    status = (
        when(
            col("_record").isNull(),
            when(is_blank(col("line")), "blank").otherwise("malformed"),
        )
        .when(expr(" OR ".join(f"`{name}` IS NULL" for name in required)), "incomplete")
        .otherwise("ok")
    )
    return parsed_feed.withColumn("status", status).selectExpr(
        "line_id",
        "received_at",
        "IF(status = 'ok', NULL, line) AS line",
        "status",
        *[f"IF(status = 'ok', `{name}`, NULL) AS `{name}`" for name in field_readers],
    )


def parse_review_feed(feed: DataFrame) -> DataFrame:
    """Parse each line into a ``status``, plus the six review fields if it is ``ok`` or the raw line otherwise.

    The status is ``blank``, ``malformed`` (not exactly one JSON object), ``incomplete`` (a field
    is missing or has the wrong JSON type) or ``ok``.
    """
    return _parse_feed(feed, REVIEW_FIELDS, required=list(REVIEW_FIELDS))


def parse_business_feed(feed: DataFrame) -> DataFrame:
    """Parse business records with the same rules as ``parse_review_feed``. Only ``business_id`` is required."""
    return _parse_feed(feed, BUSINESS_FIELDS, required=["business_id"])


def get_valid_records(parsed_feed: DataFrame) -> DataFrame:
    """Return the valid records from a parsed feed."""
    return parsed_feed.filter("status = 'ok'").drop("status", "line")


def get_rejected_records(parsed_feed: DataFrame) -> DataFrame:
    """Return the invalid lines from a parsed feed, with their raw text and status."""
    return parsed_feed.filter("status != 'ok'").select(
        "line_id", "received_at", "status", "line"
    )


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key by arrival order. Partial aggregation reduces duplicates before the shuffle."""
    value_columns = [name for name in records.columns if name != key]
    latest_record = max_by(struct(*value_columns), struct(*ARRIVAL_ORDER_COLUMNS))
    return records.groupBy(key).agg(latest_record.alias("_last")).select(key, "_last.*")
