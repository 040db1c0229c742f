"""Data quality checks and schema discovery for profiling input before running reports."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
)

from basketloom.functions.dates import extract_year_string
from basketloom.plans.tasks import map_batches

# One bit flag per JSON type, so the types observed at a path combine into a single bitmask.
_NULL, _STRING, _LONG, _DOUBLE, _BOOLEAN, _STRUCT, _ARRAY = (
    1 << bit for bit in range(7)
)
_TYPE_FLAGS = {
    type(None): _NULL,
    str: _STRING,
    int: _LONG,
    float: _DOUBLE,
    bool: _BOOLEAN,
    dict: _STRUCT,
    list: _ARRAY,
}
_TYPE_NAMES = {
    _LONG: "long",
    _DOUBLE: "double",
    _LONG | _DOUBLE: "double",
    _BOOLEAN: "boolean",
    _STRUCT: "struct",
    _ARRAY: "array",
}


def _unpivot_checks(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], None, "check_name", "n").fillna(0)


def run_quality_checks(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one ``check_name, n`` row per data quality check, including checks with no violations."""
    review_checks = reviews.agg(
        expr("count(*) AS review_rows"),
        expr("count_if(user_id IS NULL) AS null_user"),
        expr("count_if(business_id IS NULL) AS null_business"),
        expr("count_if(stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)) AS bad_stars"),
        count_if(extract_year_string("date").isNull()).alias("bad_year"),
        expr("count_if(text IS NULL) AS null_text"),
    )
    duplicate_check = reviews.agg(
        expr("count(*) - count(DISTINCT review_id) AS repeated_reviews")
    )

    business_stats = (
        businesses.groupBy("business_id", "state", "categories")
        .count()
        .groupBy("business_id")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_versions"),
            expr("sum(count) FILTER (WHERE categories IS NULL) AS n_uncategorized"),
            expr(
                r"sum(count) FILTER (WHERE state IS NULL OR state NOT RLIKE r'\A[A-Z]{2}\z') AS n_bad_state"
            ),
        )
    )
    review_counts = (
        reviews.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(count("*").alias("n_reviews"))
    )
    business_checks = business_stats.join(review_counts, "business_id", "full").agg(
        expr("sum(n_reviews) FILTER (WHERE n_rows IS NULL) AS unknown_business"),
        expr("sum(n_rows) AS business_rows"),
        expr("sum(n_rows - 1) AS repeated_businesses"),
        expr("sum(n_uncategorized) AS null_categories"),
        expr("sum(n_bad_state) AS bad_state"),
        expr("count_if(n_versions > 1) AS conflicting_businesses"),
        expr("count_if(n_reviews IS NULL) AS unreviewed_businesses"),
    )
    return (
        _unpivot_checks(review_checks)
        .union(_unpivot_checks(duplicate_check))
        .union(_unpivot_checks(business_checks))
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Return every field ``path`` in the JSON objects of column ``line``, with its inferred type and frequency.

    Nested objects are traversed to any depth, but arrays are not. Lines are parsed in Python
    because Spark's JSON functions neither recurse nor preserve the format of numeric literals.
    """
    path_counts = map_batches(
        lines.select("line"), _count_paths, "path string, kinds int, n_lines bigint"
    )
    type_names = map_from_arrays(
        lit(list(_TYPE_NAMES)), lit(list(_TYPE_NAMES.values()))
    )
    return path_counts.groupBy("path").agg(
        coalesce(type_names[bit_or("kinds").bitwiseAND(~_NULL)], lit("string")).alias(
            "inferred_type"
        ),
        F.sum("n_lines").alias("n_present"),
        expr(f"sum(IF(kinds & {_NULL} != 0, n_lines, 0))").alias("n_null"),
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _paths(record: dict[str, Any]) -> Iterator[tuple[str, int]]:
    stack = [("", record)]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            yield prefix + name, _TYPE_FLAGS[type(value)]
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))


def _create_json_decoder() -> json.JSONDecoder:
    # Only a number's type matters, and Python raises an error when converting very long integers.
    return json.JSONDecoder(
        parse_constant=_reject_json_constant, parse_int=lambda digits: 0
    )


def _decode(line: str, decoder: json.JSONDecoder) -> Any:
    """Parse JSON of any depth, falling back to the pure-Python scanner if the C scanner hits the recursion limit."""
    try:
        return decoder.decode(line)
    except RecursionError:
        fallback_decoder = _create_json_decoder()
        original_limit = sys.getrecursionlimit()
    fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
    sys.setrecursionlimit(original_limit + 2 * len(line))
    try:
        return fallback_decoder.decode(line)
    finally:
        sys.setrecursionlimit(original_limit)


def _count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = _create_json_decoder()
    for batch in batches:
        counts: Counter[tuple[str, int]] = Counter()
        for line in batch["line"].drop_null().to_pylist():
            try:
                record = _decode(line, decoder)
            except ValueError:
                continue
            typed_paths = _paths(record) if isinstance(record, dict) else []
            type_masks: dict[str, int] = {}
            for path, type_flag in typed_paths:
                type_masks[path] = type_masks.get(path, 0) | type_flag
            counts.update(type_masks.items())
        yield pa.record_batch(
            {
                "path": pa.array(
                    [path.encode(errors="replace") for path, _ in counts], pa.string()
                ),
                "kinds": pa.array([type_mask for _, type_mask in counts], pa.int32()),
                "n_lines": pa.array(counts.values(), pa.int64()),
            }
        )
