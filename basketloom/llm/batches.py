"""Utilities for running NumPy functions on Arrow batches inside Spark tasks.

This subpackage is pickled by value, so it does not need to be installed on executors. Mapped
functions may use any module in the subpackage, but no other part of the library.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Process text in chunks of about this many bytes so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 17


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int = 16 << 20) -> Iterator[None]:
    """Limit the Arrow batch size of jobs run in this context, for functions that expand their input."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _bind_arguments(
    func: Callable[..., Any], kwargs: dict[str, Any]
) -> Callable[..., Any]:
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return partial(func, **kwargs)


def map_columns(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    **kwargs: Any,
) -> Column:
    """Apply ``func(*arrays, **kwargs)`` as an Arrow UDF. Only the given columns are sent to Python."""
    bound_func = _bind_arguments(func, kwargs)

    def apply(*arrays):
        return bound_func(*arrays)

    apply.__name__ = func.__name__.lstrip("_")
    return arrow_udf(apply, result_type)(*columns)


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs: Any,
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to each partition."""
    return rows.mapInArrow(_bind_arguments(func, kwargs), schema)


def map_groups(
    groups: GroupedData, func: Callable[..., pa.Table], schema: str, **kwargs: Any
) -> DataFrame:
    """Apply ``func(table, **kwargs)`` to each group. Groups must be bounded in size."""
    bound_func = _bind_arguments(func, kwargs)
    return groups.applyInArrow(lambda table: bound_func(table), schema)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to about ``target_size``."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into slices of about ``SLICE_BYTES``, keeping each text intact."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array's buffer. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
