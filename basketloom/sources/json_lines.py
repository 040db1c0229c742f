"""Readers for review and business JSON Lines files and the stopword list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from basketloom.functions.evaluation import evaluate_once
from basketloom.functions.json import STANDARD_JSON, require_object
from basketloom.sources.tables import SCHEMAS


def _read_json_lines(
    spark: SparkSession,
    path: str,
    table: str,
    infer_schema: bool,
    fields: Sequence[str],
) -> DataFrame:
    fields_by_name = {field.name: field for field in StructType.fromDDL(SCHEMAS[table])}
    if infer_schema:
        fields_by_name |= {
            field.name: field
            for field in spark.read.options(mode="FAILFAST", **STANDARD_JSON)
            .json(path)
            .schema
        }
    schema = StructType([fields_by_name[name] for name in fields or fields_by_name])
    # Spark's JSON reader ignores content after a line's first value, and stops parsing a line
    # once a pushed-down filter rejects it.
    lines = spark.read.text(path).filter(col("value").rlike(r"[^ \t]"))
    records = lines.select(
        evaluate_once(require_object("value", schema)).alias("record")
    )
    return records.select([col("record")[name].alias(name) for name in schema.names])


def read_reviews(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Read reviews, failing on any non-blank line that is not exactly one JSON object. Missing fields are null.

    Schema inference requires an extra scan and keeps every field found in the files. Passing
    ``fields`` skips converting the other fields, but each line is still validated in full.
    """
    return _read_json_lines(spark, path, "reviews", infer_schema, fields)


def read_businesses(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Read businesses with the same rules as ``read_reviews``."""
    return _read_json_lines(spark, path, "businesses", infer_schema, fields)


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``word`` per line, verbatim. Entries containing uppercase letters or spaces never match a word."""
    return spark.read.text(path).select(col("value").alias("word"))
