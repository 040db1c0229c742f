"""Byte-level BPE tokenization of a corpus using a lookup table of its distinct words.

Spark splits the texts into words, encodes each distinct word exactly once, and joins the token ids
back to each occurrence. A bounded set of the most frequent words uses a broadcast join. This removes
hot keys and leaves only a few percent of the words for the shuffle join. Decoding joins token ids to
the vocabulary's pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from basketloom.llm.batches import (
    map_batches,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from basketloom.llm.counts import most_frequent
from basketloom.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    join_lookup_struct,
    select_with_key,
)
from basketloom.llm.vocabulary import Vocabulary, id_columns, id_fields, split_words
from basketloom.plans.materialize import materialize, release

# Longer words are never broadcast, so the word count bounds the size of the broadcast table.
_MAX_BROADCAST_WORD_LENGTH = 32

# Words or ids packed into each row, since per-row overhead far exceeds the cost of a broadcast join probe.
_ELEMENTS_PER_ROW = 8


def _encode_words(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encode_batch = vocabulary.word_encoder()
    for batch in batches:
        yield batch.append_column("ids", encode_batch(batch["word"]))


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and its ``ids``, packed as ``vocabulary.id_type``."""
    counts = (
        docs.select(explode(split_words(vocabulary)).alias("word"))
        .groupBy("word")
        .count()
    )
    return map_batches(
        counts,
        _encode_words,
        "word string, count long, ids binary",
        vocabulary=vocabulary,
    )


def _lookup_rare_word_ids(
    docs: DataFrame, vocabulary: Vocabulary, words: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Return the ``ids`` of each document's rare words in position order, with the spare id as the word delimiter."""
    return (
        select_with_key(docs, text=col("text"))
        .select(
            *DOCUMENT_KEY, posexplode(split_words(vocabulary)).alias("position", "word")
        )
        .join(broadcast(frequent_words), "word", "left_anti")
        .join(words.hint("merge"), "word", "left")
        .select(*DOCUMENT_KEY, "position", "ids")
        .distinct()
        .groupBy(DOCUMENT_KEY)
        .agg(
            expr(
                f"listagg(ids, X'{vocabulary.spare_id.tobytes().hex()}') WITHIN GROUP (ORDER BY position) AS ids"
            )
        )
    )


def _broadcast_join_elements(
    rows: DataFrame,
    passthrough: Mapping[str, Column],
    elements: Column,
    lookup: DataFrame,
    missing: bytes,
) -> DataFrame:
    """Broadcast join each array element to its bytes in a bounded, two-column ``lookup`` table.

    Each output row holds a chunk of consecutive elements: its start ``position`` and its bytes as ``part``.
    Only the first chunk, which is emitted even for an empty array, populates the ``passthrough`` columns.
    These stay top-level because Spark measures the Arrow batch after every row, which is slow for structs.
    """
    chunks = rows.select(*passthrough.values(), elements).toDF(*passthrough, "elements")
    positions = expr(
        f"sequence(0, greatest(size(elements) - 1, 0), {_ELEMENTS_PER_ROW})"
    )
    chunks = chunks.withColumn("position", explode(positions))
    element_bytes = []
    for offset in range(_ELEMENTS_PER_ROW):
        index = col("position") + offset
        key = f"key_{offset}"
        value = f"value_{offset}"
        chunks = chunks.join(
            broadcast(lookup.toDF(key, value)),
            get("elements", index) == col(key),
            "left",
        )
        element_bytes.append(
            coalesce(
                value, when(index < size("elements"), lit(missing)).otherwise(lit(b""))
            )
        )
    first_chunk_columns = [
        expr(f"IF(position = 0, {name}, NULL) AS {name}") for name in passthrough
    ]
    return chunks.select(
        *first_chunk_columns, "position", concat(*element_bytes).alias("part")
    )


def _reassemble_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    """Reassemble ``_broadcast_join_elements`` output into passthrough columns, concatenated bytes and row offsets.

    No shuffle is needed because a broadcast join preserves partitioning and row order.
    """

    def merge_batches(
        row_batches: list[pa.RecordBatch],
    ) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        batch = pa.concat_batches(row_batches)
        positions = batch["position"].to_numpy()
        if (
            positions[0]
            or ((positions[1:] != 0) & (np.diff(positions) != _ELEMENTS_PER_ROW)).any()
        ):
            raise RuntimeError("the parts of a row arrived out of order")
        starts, (data, offsets) = np.flatnonzero(positions == 0), unpack_binary(
            batch["part"]
        )
        passthrough = {
            name: batch[name].take(starts)
            for name in batch.column_names
            if name not in ("position", "part")
        }
        return passthrough, data, offsets[np.append(starts, len(positions))]

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(starts) and (pending or starts[-1]):
            yield merge_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield merge_batches(pending)


def _merge_token_ids(
    batches: Iterable[pa.RecordBatch], spare_id: np.unsignedinteger, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each ``spare_id`` placeholder with the corresponding word's ids from the ``rare`` column."""
    for passthrough, data, offsets in _reassemble_rows(batches):
        ids = data.view(spare_id.dtype)
        offsets = offsets // spare_id.itemsize
        rare_ids = np.frombuffer(
            spare_id.tobytes().join(
                [*passthrough.pop("rare").drop_null().to_pylist(), b""]
            ),
            ids.dtype,
        )
        placeholder_indices = np.flatnonzero(ids == spare_id)
        sizes = np.ones(len(ids), np.int64)
        sizes[placeholder_indices] = (
            np.diff(np.flatnonzero(rare_ids == spare_id), prepend=-1) - 1
        )
        merged_ids = np.repeat(ids, sizes).astype(np.int32)
        merged_ids[merged_ids == spare_id] = rare_ids[rare_ids != spare_id]
        yield pa.record_batch(
            passthrough
            | id_columns(merged_ids, sizes_to_offsets(sizes)[offsets], with_bytes)
        )


def _decode_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for passthrough, data, offsets in _reassemble_rows(batches):
        texts = [
            text.decode(errors="replace")
            for text in pack_binary(data, offsets).to_pylist()
        ]
        yield pa.record_batch(passthrough | {"text": pa.array(texts, pa.string())})


class _ColumnReplacement:
    """Column mapping that replaces ``source_column`` with ``added_fields``.

    All other columns pass through under numbered aliases to avoid collisions with intermediate columns.
    """

    def __init__(
        self, rows: DataFrame, source_column: str, added_fields: StructType
    ) -> None:
        self._added = added_fields
        self._names = [
            name
            for name in rows.columns
            if name.lower() not in (source_column, *added_fields.names)
        ]
        self.carried = {
            f"kept_{i}": col(f"`{name.replace('`', '``')}`")
            for i, name in enumerate(self._names)
        }

    def reassemble(
        self, chunks: DataFrame, merge_func: Callable, **kwargs: Any
    ) -> DataFrame:
        """Merge chunks into complete rows with ``merge_func`` and restore the original column names."""
        schema = StructType(
            [*(chunks.schema[name] for name in self.carried), *self._added]
        )
        return map_batches(chunks, merge_func, schema, **kwargs).toDF(
            *self._names, *self._added.names
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_words: int = 500_000,
    with_bytes: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching the tokenizers library with no special tokens added.

    ``with_bytes`` adds ``id_bytes``: the same ids as little-endian unsigned 32-bit integers.
    ``max_broadcast_words`` affects only the query plan, not the ids. Null or empty text produces no ids.
    All rows are preserved, including those with a null or duplicate ``doc_id``. Texts are never
    truncated, and empty input returns an empty DataFrame.
    """
    words = materialize(build_word_table(docs, vocabulary))
    short_words = words.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_words = materialize(
        most_frequent(short_words, max_broadcast_words).select("word", "ids")
    )
    rare_ids = materialize(
        _lookup_rare_word_ids(docs, vocabulary, words, frequent_words)
    )
    release(words)

    joined_docs, lookup_column = join_lookup_struct(docs, document_key(), rare_ids)
    replacement = _ColumnReplacement(docs, "text", id_fields(with_bytes))
    passthrough = replacement.carried | {"rare": col(lookup_column)["ids"]}
    chunks = _broadcast_join_elements(
        joined_docs,
        passthrough,
        split_words(vocabulary),
        frequent_words,
        missing=vocabulary.spare_id.tobytes(),
    )
    return replacement.reassemble(
        chunks, _merge_token_ids, spare_id=vocabulary.spare_id, with_bytes=with_bytes
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens, without a shuffle.

    Invalid UTF-8 is replaced with U+FFFD, and null or unknown ids are skipped. A null or empty list decodes
    to an empty string. Rows are decoded independently, and empty input returns an empty DataFrame.
    """
    pieces = materialize(rows.sparkSession.createDataFrame(vocabulary.pieces()))
    replacement = _ColumnReplacement(
        rows, "token_ids", StructType.fromDDL("text string")
    )
    chunks = _broadcast_join_elements(
        rows, replacement.carried, col("token_ids"), pieces, missing=b""
    )
    return replacement.reassemble(chunks, _decode_texts)
