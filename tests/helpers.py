"""Test data builders, result assertions and brute-force reference implementations of the miners."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations, takewhile
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.operators.baskets import Baskets
from basketloom.sources.tables import SCHEMAS


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def baskets_of(spark, items_by_basket, **options):
    """Create ``Baskets`` from a mapping of basket ID to items."""
    rows = [
        (basket, item)
        for basket, items in items_by_basket.items()
        for item in sorted(items)
    ]
    return Baskets(create_df(spark, "basket string, item string", rows), **options)


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_rows(result):
    """Return the rows of a DataFrame or list as nested tuples."""
    return list(_to_hashable(result if isinstance(result, list) else result.collect()))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""

    def sort_rows(rows):
        return sorted(
            collect_rows(rows),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark SQL settings."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans():
    """Capture the initial physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan):
        yield plans


def broadcasts_exploded_rows(plan):
    """Return whether the plan string contains an ``explode`` below a broadcast exchange."""
    nodes = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    return any(
        "Generate" in descendant
        for index, (depth, line) in enumerate(nodes)
        if "BroadcastExchange" in line
        for _, descendant in takewhile(lambda node: node[0] > depth, nodes[index + 1 :])
    )


def generate_random_sets(seed, n_sets=40, n_items=14, max_size=9):
    """Generate sets with skewed item frequencies. Some IDs are empty, non-ASCII or sort differently as numbers."""
    rng = random.Random(seed)
    items = [
        "",
        "10",
        "2",
        "a,b",
        "é",
        "ｚ",
        "\U0001f35c",
        *(f"i{n}" for n in range(n_items)),
    ][:n_items]
    rng.shuffle(items)
    weights = [1 / rank for rank in range(1, n_items + 1)]
    return {
        f"s{n}": set(rng.choices(items, weights, k=rng.randint(1, max_size)))
        for n in range(n_sets)
    }


def brute_force_supports(sets, min_support=1):
    """Count support by enumerating every non-empty subset of each set, keeping those that meet ``min_support``."""
    counts = Counter(
        subset
        for items in sets
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    return {
        subset: support for subset, support in counts.items() if support >= min_support
    }


def jaccard(a, b):
    return len(a & b) / len(a | b)
