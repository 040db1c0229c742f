"""Schemas and loaders for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
_FEED_LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, line string"

SCHEMAS = {
    "reviews": "review_id string, user_id string, business_id string, stars double, date string, text string",
    "businesses": "business_id string, state string, categories string",
    "stopwords": "word string",
    "visit_lines": _FILE_LINES_SCHEMA,
    "pair_lines": _FILE_LINES_SCHEMA,
    "review_feed": _FEED_LINES_SCHEMA,
    "business_feed": _FEED_LINES_SCHEMA,
    "watch_sets": "set_id bigint, business_ids array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table for expensive per-row work, repartitioning it if it would use fewer than half the cores."""
    df = load(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df
