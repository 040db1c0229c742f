"""Jobs that load raw lines into typed tables.

Each job overwrites ``<output_dir>/rows`` and ``<output_dir>/quarantine``, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from basketloom.plans.materialize import materialize
from basketloom.sources.csv_lines import (
    PAIR_FIELDS,
    parse_pair_lines,
    parse_visit_lines,
)
from basketloom.sources.feeds import parse_review_feed, get_rejected_records
from basketloom.sources.versioned import publish


def _select_short_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status = 'short'").select(
        "file_id", "line_no", "status", "line"
    )


def load_review_lines(feed: DataFrame, output_dir: str) -> DataFrame:
    """Load the valid reviews, quarantine malformed and incomplete lines, and skip blank ones.

    Returns every line's status and fields.
    """
    parsed_df = materialize(parse_review_feed(feed))
    publish(
        get_rejected_records(parsed_df).filter("status != 'blank'"),
        f"{output_dir}/quarantine",
    )
    publish(
        parsed_df.filter("status = 'ok'").drop("status", "line"), f"{output_dir}/rows"
    )
    return parsed_df.drop("received_at", "line")


def load_visit_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load visits and quarantine lines with too few fields. Returns every line's status and fields."""
    parsed_df = parse_visit_lines(lines)
    quarantined_df = publish(_select_short_lines(parsed_df), f"{output_dir}/quarantine")
    valid_df = publish(
        parsed_df.filter("status = 'ok'").drop("line"), f"{output_dir}/rows"
    )
    return valid_df.unionByName(quarantined_df.drop("line"), allowMissingColumns=True)


def load_pair_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load distinct pairs with ``n_lines`` and ``n_files`` counts, and quarantine lines with too few fields."""
    parsed_df = parse_pair_lines(lines)
    publish(_select_short_lines(parsed_df), f"{output_dir}/quarantine")
    pairs_df = (
        parsed_df.filter("status = 'ok'")
        .groupBy(*PAIR_FIELDS)
        .agg(count("*").alias("n_lines"), count_distinct("file_id").alias("n_files"))
    )
    return publish(pairs_df, f"{output_dir}/rows")
