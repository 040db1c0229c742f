"""Readers for basket exports: comma-separated lines with positional fields.

These files have no quoting. Quotes are literal characters, an empty field is the empty string,
and extra fields and header names are ignored. There are two formats:

* visits (year, user, business): lines are stripped, and only a file's first line is its header;
* pairs (user, business): lines are not stripped, and the header may be repeated anywhere.

Both can be read from files or from a table of numbered lines (``file_id, line_no, line``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from basketloom.functions.evaluation import evaluate_once
from basketloom.functions.text import strip
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import skew_join
from basketloom.sources.csv_folder import read_status

VISIT_FIELDS = ("year", "user_id", "business_id")
PAIR_FIELDS = ("user_id", "business_id")


def _split_fields(
    lines: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    has_all_fields = size("_fields") >= len(field_names)
    return lines.withColumn(
        "_fields", evaluate_once(split(text, ",", len(field_names) + 1))
    ).select(
        *lines.columns,
        when(has_all_fields, "ok").otherwise("short").alias("status"),
        *[
            when(has_all_fields, get("_fields", index)).alias(name)
            for index, name in enumerate(field_names)
        ],
    )


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into the three visit fields and a ``status`` (ok or short), skipping each file's header."""
    return _split_fields(lines.filter("line_no > 1"), strip("line"), VISIT_FIELDS)


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into the two pair fields and a ``status``, skipping any that match their file's header."""
    headers = lines.filter("line_no = 1").select("file_id", "line")
    return _split_fields(_drop_headers(lines, headers), col("line"), PAIR_FIELDS)


def _drop_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    # Materialize the headers so their size is known. If small, they are broadcast, which avoids shuffling the lines.
    return skew_join(lines, materialize(headers), ["file_id", "line"], "left_anti")


def _read_lines_and_headers(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return all input lines and the first line of each file. Large files are read in parallel splits."""
    source = spark.read.text(path)
    if not source.inputFiles() or not read_status(spark, path).get("finished", True):
        raise FileNotFoundError(f"no finished files at {path}")
    lines = source.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start = 0 AS in_first_split",
        "value AS line",
    )
    headers = (
        lines.filter("in_first_split")
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(min_by("line", "serial").alias("line"))
    )
    return lines.drop("in_first_split"), headers


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read visit files: each distinct ``year, user_id, business_id`` with its ``n_lines``.

    Short lines are skipped. A filter on the fields is applied before the lines are shuffled.
    """
    lines, headers = _read_lines_and_headers(spark, path)
    # Each header has weight -1, which cancels exactly one matching line regardless of its input split.
    weighted_lines = lines.selectExpr("line", "1 AS n_lines").union(
        headers.selectExpr("line", "-1")
    )
    visits = _split_fields(weighted_lines, strip("line"), VISIT_FIELDS).filter(
        "status = 'ok'"
    )
    return (
        visits.groupBy(*VISIT_FIELDS)
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter("n_lines > 0")
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read pair files: ``user_id, business_id`` for each line. Short lines are skipped."""
    data_lines = _drop_headers(*_read_lines_and_headers(spark, path))
    return (
        _split_fields(data_lines, col("line"), PAIR_FIELDS)
        .filter("status = 'ok'")
        .select(*PAIR_FIELDS)
    )
