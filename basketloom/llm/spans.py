"""Utilities for merging spans and removing them from documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_type

from basketloom.llm.batches import map_columns
from basketloom.llm.rows import DOCUMENT_KEY, document_key, utf8, with_lookup_fields
from basketloom.plans.materialize import materialize

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

Span = tuple[int, int]
SpanRemover = Callable[[bytes, list[Span]], tuple]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``stop`` rows and materialize one row of sorted ``spans`` per document."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "stop")
    return materialize(
        spans.withColumn(
            "reach",
            F.max("stop").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("run", count_if(col("start") > col("reach")).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def gap_slices(spans: list[Span]) -> Iterator[slice]:
    """Return slices for the gaps before, between and after the spans."""
    return map(
        slice, [0, *(stop for _, stop in spans)], [*(start for start, _ in spans), None]
    )


def _cut_each(
    texts: pa.Array, spans: pa.Array, cut: SpanRemover, fields: pa.DataType
) -> pa.Array:
    spans_per_doc = (
        [(span["start"], span["stop"]) for span in doc_spans or ()]
        for doc_spans in spans.to_pylist()
    )
    return pa.array(map(cut, (text.as_py() for text in texts), spans_per_doc), fields)


def remove_spans(
    docs: DataFrame, merged_spans: DataFrame, cut: SpanRemover, fields: pa.StructType
) -> DataFrame:
    """Add the ``fields`` returned by ``cut(text, spans)`` to every document, using the output of ``merge_spans``."""
    result_type = from_arrow_type(fields).simpleString()
    return with_lookup_fields(
        docs,
        document_key(),
        merged_spans,
        lambda matched: map_columns(
            _cut_each, result_type, utf8(), matched["spans"], cut=cut, fields=fields
        ),
    )
