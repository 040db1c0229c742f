"""Deduplicate passages across documents by compacting a de Bruijn graph of word k-mers.

Each k-mer is an edge from its first k-1 words to its last k-1. If two edges are each other's only
successor and predecessor, the path does not branch and they always occur together. Such paths are
compacted, so a thousand-word passage is checked once rather than a thousand times. Edges are only
hashes, so each occurrence is verified against the actual words at its position before removal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    posexplode,
    split,
    struct,
)

from basketloom.llm.anchors import AnchorScheme, map_docs_with_repeated_anchors
from basketloom.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from basketloom.llm.hashing import sliding, word_tokens
from basketloom.llm.rows import DOCUMENT_KEY
from basketloom.llm.spans import SPANS_TYPE, Span, remove_spans, gap_slices, merge_spans
from basketloom.plans.materialize import materialize, release
from basketloom.plans.skew import skew_join

_WALK = [*DOCUMENT_KEY, "origin"]
_RESULT = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPANS_TYPE,
    }
)


def _generate_walks(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the starting word offset, text and edges of each run of candidate duplicate k-mers in a document."""
    k = anchoring.window
    for docs, tokens, anchors in anchoring.marked(batches):
        is_boundary = anchors.first[1:] != anchors.last[:-1] + 1
        is_boundary |= anchors.row[1:] != anchors.row[:-1]
        run_starts, run_ends = anchors.take(np.append(True, is_boundary)), anchors.take(
            np.append(is_boundary, True)
        )
        origins, n_edges = (
            run_starts.first - tokens.offsets[run_starts.row],
            run_ends.last - run_starts.first + 1,
        )
        words = [text.split() for text in docs["text"].to_pylist()]
        passages = [
            b" ".join(words[row][start : start + n + k - 1])
            for row, start, n in zip(run_starts.row, origins, n_edges)
        ]
        edges = sliding(tokens.values, k)[
            concat_ranges(run_starts.first, n_edges)
        ].view(np.int64)
        columns = [
            origins.astype(np.int32),
            pa.array(passages, pa.binary()),
            to_list_array(sizes_to_offsets(n_edges), edges),
        ]
        yield pa.record_batch(
            [*docs.select(DOCUMENT_KEY).take(run_starts.row).columns, *columns],
            [*_WALK, "passage", "edges"],
        )


def _explode_walks(walks: DataFrame) -> DataFrame:
    return walks.select(*_WALK, "edges", posexplode("edges").alias("step", "edge"))


def _aggregate_edges(walks: DataFrame) -> DataFrame:
    """Return each ``edge`` with its count, whether multiple document IDs share it, and its unique predecessor if any."""
    # The first edge of a walk is treated as its own predecessor, so it always starts a new path.
    steps = _explode_walks(walks).withColumn(
        "previous", expr("edges[greatest(step - 1, 0)]")
    )
    return steps.groupBy("edge").agg(
        count("*").alias("n_occurrences"),
        expr("min(rank) < max(rank) AS shared"),
        expr(
            "IF(min(previous) = max(previous), nullif(min(previous), edge), NULL) AS previous"
        ),
    )


def _path_heads(edges: DataFrame) -> DataFrame:
    """Return the first edge of each maximal non-branching path."""
    predecessors = edges.selectExpr("edge AS previous", "n_occurrences")
    branch_heads = edges.filter("previous IS NOT NULL").join(
        predecessors, ["previous", "n_occurrences"], "left_anti"
    )
    return (
        edges.filter("previous IS NULL")
        .unionByName(branch_heads)
        .select("edge", "shared")
    )


def _path_occurrences(walks: DataFrame, heads: DataFrame, k: int) -> DataFrame:
    """Split walks at path heads and return the span and ``digest`` of each occurrence of a shared path."""
    # Heads and steps both scale with the corpus, so neither side is broadcast.
    split_points = (
        _explode_walks(walks)
        .drop("edges")
        .join(heads.hint("merge"), "edge")
        .withColumn(
            "next_step", lead("step").over(Window.partitionBy(_WALK).orderBy("step"))
        )
        .filter("shared")
        .groupBy(_WALK)
        .agg(collect_list(struct("step", "next_step")).alias("cuts"))
    )
    return (
        walks.selectExpr(*_WALK, "passage")
        .join(split_points, _WALK)
        .withColumn("words", split(col("passage").cast("string"), " "))
        .select(*_WALK, "words", inline("cuts"))
        .withColumn(
            "n_words", expr(f"coalesce(next_step + {k - 1}, size(words)) - step")
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "origin + step AS start",
            "origin + step + n_words AS stop",
            "unhex(sha2(array_join(slice(words, step + 1, n_words), ' '), 256)) AS digest",
        )
    )


def _remove_word_spans(text: bytes, spans: list[Span]) -> tuple:
    words = text.split()
    kept_words = (
        list(chain.from_iterable(words[gap] for gap in gap_slices(spans)))
        if spans
        else words
    )
    return (
        b" ".join(kept_words).decode(errors="replace"),
        len(words),
        len(words) - len(kept_words),
        spans,
    )


def remove_repeated_passages(docs: DataFrame, k: int = 13) -> DataFrame:
    """Remove every run of ``k`` consecutive words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched against the original input without normalization.
    ``text`` is replaced by the remaining words joined with single spaces. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans``, the merged spans as ``[start, stop)`` word offsets.

    Null text is treated as empty, and no words are removed from texts shorter than ``k`` words. Repeats
    within a document or across rows with the same ID are kept, so duplicate rows get identical results.
    Null IDs sort last. Texts are never truncated, and empty input produces empty output.
    """
    anchoring = AnchorScheme(word_tokens, window=k, anchor=k // 2 + 1)
    schema = "rank long, variant long, origin int, passage binary, edges array<long>"
    walks = map_docs_with_repeated_anchors(docs, anchoring, _generate_walks, schema)
    edges = materialize(_aggregate_edges(walks))
    heads = materialize(_path_heads(edges))
    release(edges)
    occurrences = materialize(_path_occurrences(walks, heads, k))
    release(walks, heads)
    first_occurrences = occurrences.groupBy("digest").agg(F.min("rank").alias("source"))
    duplicate_spans = merge_spans(
        skew_join(occurrences, first_occurrences, ["digest"]).filter("source < rank")
    )
    release(occurrences)
    return remove_spans(docs, duplicate_spans, _remove_word_spans, _RESULT)
