"""Deduplicate long byte substrings with a distributed suffix array.

The array is sparse: it only holds suffixes that start at a repeated anchor (see ``anchors``). Equal
substrings have their anchor at the same offset, so two substrings are equal if and only if enough
bytes match both after and before their anchors.

Suffixes are range-partitioned into buckets by their leading bytes, using sampled boundaries. Document
key and position break ties, so even a very common suffix is spread over many normal-sized buckets.
Each bucket is sorted with multikey quicksort and searched for duplicates locally. The few substrings
that match a bucket's first or last suffix may also occur in an adjacent bucket, and are compared
across buckets afterwards. All comparisons use bytes, not hashes.

Spark caps the sample size for range partitioning. When the sample is too small for the number of
buckets, each partition holds several buckets, which its task sorts on disk and processes one at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from basketloom.llm.anchors import AnchorScheme, map_docs_with_repeated_anchors
from basketloom.llm.batches import (
    map_batches,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from basketloom.llm.hashing import byte_tokens
from basketloom.llm.rows import DOCUMENT_KEY
from basketloom.llm.spans import SPANS_TYPE, Span, remove_spans, gap_slices, merge_spans
from basketloom.plans.materialize import materialize, release

# Substrings that select a suffix's anchor start between ``nearest`` and ``farthest`` bytes before it.
_SUFFIXES = "rank long, variant long, position int, nearest int, farthest int, ahead binary, behind binary"
# ``string`` is null for a confirmed duplicate span; otherwise it holds the bytes to compare across buckets.
_FINDINGS = "rank long, variant long, start int, stop int, string binary"
_RESULT = pa.struct(
    {
        "text": pa.string(),
        "kept_bytes": pa.binary(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPANS_TYPE,
    }
)

# Cap the batch size, because every position in a long run of the same byte is an anchor.
_SUFFIXES_AT_ONCE = 50_000

# Spark samples 100 rows per range partition, up to a total of one million.
_MAX_RANGES = 10_000


def _from_matrix(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    data, offsets = unpack_binary(values.combine_chunks())
    return data.reshape(len(values), offsets[1])


def _generate_suffixes(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes from each anchor on (``ahead``) and before it (``behind``, reversed), with unused bytes zeroed."""
    length = anchoring.window
    max_lookback = anchoring.window - anchoring.anchor
    for docs, tokens, all_anchors in anchoring.marked(batches):
        windows = sliding_window_view(
            np.pad(tokens.values, (max_lookback, length)), max_lookback + length
        )
        for start in range(0, len(all_anchors.row), _SUFFIXES_AT_ONCE):
            anchors = all_anchors.take(slice(start, start + _SUFFIXES_AT_ONCE))
            nearest = anchors.position - anchors.last
            farthest = anchors.position - anchors.first
            context = windows[anchors.position]
            ahead = context[:, max_lookback:] * (
                np.arange(length) < length - nearest[:, None]
            )
            behind = context[:, :max_lookback][:, ::-1] * (
                np.arange(max_lookback) < farthest[:, None]
            )
            offset_columns = np.array(
                [anchors.position - tokens.offsets[anchors.row], nearest, farthest],
                np.int32,
            )
            yield pa.record_batch(
                [
                    *docs.select(DOCUMENT_KEY).take(anchors.row).columns,
                    *offset_columns,
                    _from_matrix(ahead),
                    _from_matrix(behind),
                ],
                [*DOCUMENT_KEY, "position", "nearest", "farthest", "ahead", "behind"],
            )


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around a pivot digit, and only the equal partition advances to
    the next digit. A digit is eight bytes, and all unsorted ranges are partitioned in one vectorized step.
    """
    digits = (
        np.pad(strings, [(0, 0), (0, 8 - strings.shape[1] % 8)])
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(digits))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(digits)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < digits.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows, range_ids = order[concat_ranges(starts, sizes)], np.repeat(
            np.arange(len(sizes)), sizes
        )
        digit = digits[rows, depths[range_ids]]
        pivot = digits[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = (digit >= pivot).astype(np.uint8) + (digit > pivot)
        partition_sizes = (
            np.bincount(3 * range_ids + partition_ids, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        starts = (starts + partition_sizes.cumsum(axis=0) - partition_sizes).ravel()
        sizes = partition_sizes.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        order[concat_ranges(starts, sizes)] = np.concatenate(
            [rows[partition_ids == i] for i in range(3)]
        )
    return order


class _SortedStrings:
    """The sort rank of each string and the longest common prefix (LCP) length of each adjacent pair."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings)
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))
        mismatches = np.pad(
            strings[order[1:]] != strings[order[:-1]],
            [(0, 0), (0, 1)],
            constant_values=True,
        )
        self.common = mismatches.argmax(axis=1)

    def runs(self, rows: np.ndarray, n_bytes: int) -> tuple[np.ndarray, int]:
        """Group strings into runs by their first ``n_bytes``, and return the run IDs of ``rows`` and the last run ID."""
        run_ids = np.append(0, np.cumsum(self.common < n_bytes))
        return run_ids[self.places[rows]], run_ids[-1]


def _search_bucket(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans and the first occurrence of each substring that may also be in another bucket."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    bucket = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in [*DOCUMENT_KEY, "position"]]
    )
    batches.clear()
    keys = bucket.select(DOCUMENT_KEY).combine_chunks().to_batches()[0]
    position, nearest, farthest = (
        bucket[name].to_numpy() for name in ("position", "nearest", "farthest")
    )
    ahead = _to_matrix(bucket["ahead"])
    behind = _to_matrix(bucket["behind"])
    sorted_ahead = _SortedStrings(ahead)
    sorted_behind = _SortedStrings(behind)

    def build_batch(
        rows: np.ndarray, start: np.ndarray, stop: np.ndarray, strings: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*keys.take(rows).columns, start, stop, strings],
            [*DOCUMENT_KEY, "start", "stop", "string"],
        )

    # All substrings for a given suffix overlap, so the duplicates among them form a single span.
    starts = np.zeros_like(position)
    stops = np.zeros_like(position)
    for lookback in range(behind.shape[1] + 1):
        rows = np.flatnonzero((nearest <= lookback) & (lookback <= farthest))
        (run_ahead, last_run), (run_behind, _) = sorted_ahead.runs(
            rows, length - lookback
        ), sorted_behind.runs(rows, lookback)
        _, first_idx = np.unique(
            run_ahead * len(position) + run_behind, return_index=True
        )
        duplicates = np.delete(rows, first_idx)
        starts[duplicates] = position[duplicates] - lookback
        stops[duplicates] = np.maximum(stops[duplicates], starts[duplicates] + length)
        if len(
            boundary := rows[
                first_idx[
                    (run_ahead[first_idx] == 0) | (run_ahead[first_idx] == last_run)
                ]
            ]
        ):
            strings = np.hstack(
                [
                    behind[boundary, :lookback][:, ::-1],
                    ahead[boundary, : length - lookback],
                ]
            )
            yield build_batch(
                boundary,
                position[boundary] - lookback,
                position[boundary] - lookback + length,
                _from_matrix(strings),
            )
    span_rows = np.flatnonzero(stops)
    yield build_batch(
        span_rows,
        starts[span_rows],
        stops[span_rows],
        pa.nulls(len(span_rows), pa.binary()),
    )


def _search_range(
    batches: Iterable[pa.RecordBatch], length: int, bucket_size: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition in buckets of ``bucket_size``. Its suffixes must be sorted by their leading bytes."""
    bucket, remaining_capacity = [], bucket_size
    for batch in batches:
        while batch.num_rows >= remaining_capacity:
            yield from _search_bucket([*bucket, batch[:remaining_capacity]], length)
            batch = batch[remaining_capacity:]
            bucket = []
            remaining_capacity = bucket_size
        bucket.append(batch)
        remaining_capacity -= batch.num_rows
    yield from _search_bucket(bucket, length)


def _search_suffixes(suffixes: DataFrame, length: int, bucket_size: int) -> DataFrame:
    """Range-partition the suffixes and search every bucket. Bucket boundaries do not affect what is removed."""
    n_buckets = 1 + suffixes.count() // bucket_size
    partitioned = suffixes.repartitionByRange(
        min(n_buckets, _MAX_RANGES), "ahead", *DOCUMENT_KEY, "position"
    )
    if n_buckets <= _MAX_RANGES:
        return map_batches(partitioned, _search_bucket, _FINDINGS, length=length)
    sorted_suffixes = partitioned.sortWithinPartitions("ahead")
    return map_batches(
        sorted_suffixes,
        _search_range,
        _FINDINGS,
        length=length,
        bucket_size=bucket_size,
    )


def _resolve_repeats(search_results: DataFrame) -> DataFrame:
    """Union the duplicate spans within and across buckets. Each bucket emits a given substring at most once."""
    cross_bucket_duplicates = (
        search_results.filter("string IS NOT NULL")
        .withColumn(
            "occurrence",
            row_number().over(
                Window.partitionBy("string").orderBy(*DOCUMENT_KEY, "start")
            ),
        )
        .filter("occurrence > 1")
    )
    return (
        search_results.filter("string IS NULL")
        .unionByName(cross_bucket_duplicates.drop("occurrence"))
        .drop("string")
    )


def _remove_byte_spans(text: bytes, spans: list[Span]) -> tuple:
    chunks = [text[gap] for gap in gap_slices(spans)]
    kept_bytes = b"".join(chunks)
    return (
        "".join(chunk.decode(errors="ignore") for chunk in chunks),
        kept_bytes,
        len(text),
        len(text) - len(kept_bytes),
        spans,
    )


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, bucket_size: int = 100_000
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller ``doc_id``, or at a smaller offset in the same
    document, where the two may overlap. Substrings never span documents and are matched against the
    original input. Each task sorts about ``bucket_size`` suffixes, using roughly 1 KB of memory per suffix.

    ``kept_bytes`` holds the remaining bytes, and ``text`` is replaced by the same content without any
    partial UTF-8 characters. Also adds ``n_bytes`` (before removal), ``n_removed`` and ``removed_spans``,
    the merged spans as ``[start, stop)`` byte offsets.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as one
    document and get identical results; different texts with the same ID are ordered by hash. Texts are
    never truncated, and empty input produces empty output.
    """
    anchoring = AnchorScheme(
        byte_tokens, window=length, anchor=math.ceil(length * 0.32)
    )
    suffixes = map_docs_with_repeated_anchors(
        docs, anchoring, _generate_suffixes, _SUFFIXES
    )
    search_results = materialize(_search_suffixes(suffixes, length, bucket_size))
    duplicate_spans = merge_spans(_resolve_repeats(search_results))
    release(suffixes, search_results)
    return remove_spans(docs, duplicate_spans, _remove_byte_spans, _RESULT)
