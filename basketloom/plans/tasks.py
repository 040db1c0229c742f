"""Run the package's Python helpers inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(
    rows: DataFrame,
    helper: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **arguments: Any,
) -> DataFrame:
    """Apply ``helper(batches, **arguments)`` to the Arrow batches of each partition.

    The helper's module is pickled by value, so executors do not need this package installed.
    The helper may depend on its own module, NumPy and Arrow, but on no other module in the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[helper.__module__])
    batch_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = partial(
        helper, **arguments
    )
    return rows.mapInArrow(batch_fn, schema)
