"""Tests for every catalog query on sample, messy and empty tables, using reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketloom.plans.materialize import scratch_scope
from basketloom.queries.catalog import QUERIES, sql_of
from tests.helpers import assert_same_rows, run_sql

EXACT_QUERIES = [name for name in QUERIES if sql_of(name)]
INEXACT_QUERIES = [name for name in QUERIES if not sql_of(name)]


@pytest.fixture(scope="module")
def folders(data_dir, messy_dir, empty_dir):
    return {"sample": data_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future for each selected test case. Cases run concurrently because small jobs mostly wait."""

    def run_query(name, tables):
        with scratch_scope():
            result_df = QUERIES[name](spark, str(folders[tables]))
            return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    columns, rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(folders[tables], sql_of(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables == "empty"


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_query_handles_messy_and_empty_input(results, name, tables):
    _, rows = results[name, tables].result()
    assert bool(rows) == (tables == "messy")
    assert not any(value is None for row in rows for value in row)
