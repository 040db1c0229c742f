"""Truncate lineage by writing intermediate results to the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and gives the optimizer
accurate size statistics, so Spark only broadcasts it if it is actually small.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from basketloom.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()
_writers_lock = threading.Lock()
# Per session: the number of active writer threads, and the original config value for the last writer to restore.
_active_writers: WeakKeyDictionary[SparkSession, tuple[int, str]] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a session in local mode may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="basketloom-")
            )
    return configured_dir or sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, f"{checkpoint_folder(spark).rstrip('/')}/scratch-")
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the checkpoint directory that lasts until the scratch scope or application exits."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Intended for long-lived sessions."""
    created_folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def passes() -> Iterator[Callable[..., None]]:
    """Track the tables materialized by an iterative algorithm.

    The yielded ``keep_only(*rows)`` deletes tables created in the block that the given DataFrames do not read.
    """
    created_folders: list[TemporaryFolder] = []

    def keep_only(*rows: DataFrame) -> None:
        in_use = {path.split("/")[-2] for df in rows for path in df.inputFiles()}
        for folder in [
            folder
            for folder in created_folders
            if folder.path.rpartition("/")[2] not in in_use
        ]:
            created_folders.remove(folder)
            folder.remove()

    parent_scope = _scratch_scope.get()
    token = _scratch_scope.set(created_folders)
    try:
        yield keep_only
    finally:
        _scratch_scope.reset(token)
        if parent_scope is not None:
            parent_scope += created_folders


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    with _writers_lock:
        n_writers, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _active_writers[spark] = n_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writers_lock:
            n_writers, original_value = _active_writers.pop(spark)
            if n_writers > 1:
                _active_writers[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back using ``spark``, which defaults to the DataFrame's session."""
    spark = spark or rows.sparkSession
    folder = _create_temp_folder(spark)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder.path, mode="append", compression="zstd")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``rows``, already repartitioned into ``n_buckets`` by ``keys``, as a bucketed table.

    Joins and aggregations on those keys do not shuffle the table. Its catalog entry is dropped after the write.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    folder = _create_temp_folder(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.bucketBy(n_buckets, *keys).saveAsTable(
            table_name, "parquet", path=folder.path, compression="zstd"
        )
    try:
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _materialized_folders[bucketed_df] = folder
    return bucketed_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again, such as earlier loop iterations."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and evaluate aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows so that their partition assignment is stable across later actions."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
