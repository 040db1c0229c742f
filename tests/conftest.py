"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from basketloom.session import get_session
from basketloom.sources.tables import SCHEMAS
from tests.helpers import write_parquet
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Fail any test whose join turns into a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = get_session("basketloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_tables(folder, tables):
    for table, rows in tables.items():
        write_parquet(folder / f"{table}.parquet", table, rows)
    return folder


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(params=["data_dir", "messy_dir"], ids=["sample", "messy"])
def each_dir(request):
    return str(request.getfixturevalue(request.param))
