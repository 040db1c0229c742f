"""Find candidate positions for repeated token windows, with no false negatives.

Each token window selects an anchor: the shorter n-gram inside it with the minimum hash (a minimizer;
Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical
windows select identical anchors, and adjacent windows usually share one. Only anchors need to be
shuffled, and a window whose anchor occurs nowhere else is guaranteed to be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, count

from basketloom.llm.batches import map_batches, text_slices
from basketloom.llm.hashing import Tokens, combine, sliding
from basketloom.llm.rows import DOCUMENT_KEY, select_with_key, utf8
from basketloom.plans.materialize import materialize, release

_ANCHOR_SCHEMA = "rank long, variant long, route long, position int, settled boolean"


class Anchors(NamedTuple):
    """Anchors sorted by ``position``, each selected by the windows starting at ``first`` through ``last``.

    Positions are token offsets into the concatenated texts, and ``row`` is the index of the source text.
    """

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Anchors:
        """Return the anchors selected by a mask, index array or slice."""
        return self._make(field[selection] for field in self)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor selection settings: the tokenizer and the ``window`` and ``anchor`` lengths in tokens."""

    tokenize: Callable[[pa.Array], Tokens]
    window: int
    anchor: int
    windows_at_once: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                f"an anchor of {self.anchor} tokens does not fit a window of {self.window}"
            )

    def pick(self, tokens: Tokens) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        chunks = [
            self._pick_from(tokens, start)
            for start in range(0, len(tokens.values) + 1, self.windows_at_once)
        ]
        return Anchors(*map(np.concatenate, zip(*chunks)))

    def _pick_from(self, tokens: Tokens, start: int) -> Anchors:
        values = tokens.values[start : start + self.windows_at_once + self.window - 1]
        hashes = sliding(values.astype(np.uint64), self.anchor)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
        packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding(packed, self.window - self.anchor + 1, np.minimum).astype(
            np.int32
        )
        changes = np.flatnonzero(np.diff(minimizers, prepend=np.int32(-1)))
        position = start + minimizers[changes]
        row = np.searchsorted(tokens.offsets, position, "right") - 1
        first = np.maximum(start + changes, tokens.offsets[row])
        last = np.minimum(
            start + np.append(changes, len(minimizers))[1:] - 1,
            tokens.offsets[row + 1] - self.window,
        )
        return Anchors(row, position, first, last, hashes[minimizers[changes]]).take(
            first <= last
        )

    def marked(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Tokens, Anchors]]:
        """Yield document chunks with their tokens and repeated anchors, for use in ``map_docs_with_repeated_anchors``."""
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                docs = batch[chunk]
                tokens = self.tokenize(docs["text"])
                marks = docs["marks"]
                anchors = self.pick(tokens)
                marked_positions = (
                    np.repeat(tokens.offsets[:-1], marks.value_lengths().to_numpy())
                    + marks.flatten().to_numpy()
                )
                yield docs, tokens, anchors.take(
                    np.isin(anchors.position, marked_positions)
                )


def _generate_anchor_rows(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor, flagging duplicates within a batch as ``settled``.

    Only one row per hash and batch uses the hash as its shuffle key. The other keys are salted.
    """
    for batch in batches:
        anchor_chunks = []
        for chunk in text_slices(batch["text"]):
            tokens = anchoring.tokenize(batch["text"][chunk])
            anchors = anchoring.pick(tokens)
            anchor_chunks.append(
                (
                    anchors.row + chunk.start,
                    anchors.position - tokens.offsets[anchors.row],
                    anchors.hash,
                )
            )
        row, position, hashes = map(np.concatenate, zip(*anchor_chunks))
        unique_hashes, first_indices, inverse_indices, counts = np.unique_all(hashes)
        shuffle_keys = combine(hashes, np.arange(len(hashes), dtype=np.uint64))
        shuffle_keys[first_indices] = unique_hashes
        columns = [
            shuffle_keys.view(np.int64),
            position.astype(np.int32),
            counts[inverse_indices] > 1,
        ]
        yield pa.record_batch(
            [*batch.select(DOCUMENT_KEY).take(row).columns, *columns],
            [*DOCUMENT_KEY, "route", "position", "settled"],
        )


def map_docs_with_repeated_anchors(
    docs: DataFrame,
    anchoring: AnchorScheme,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func(batches, anchoring)`` to distinct documents with a repeated anchor and materialize the result.

    ``func`` reads its batches through ``anchoring.marked``. Hash collisions only cause false positives.
    Skew is bounded: however frequent an anchor is, only one row per Arrow batch is shuffled by its hash.
    """
    texts = select_with_key(docs, text=utf8())
    # Shuffle keys depend on batch contents, so sort to make batches deterministic across task retries.
    anchors = map_batches(
        texts.sortWithinPartitions(DOCUMENT_KEY),
        _generate_anchor_rows,
        _ANCHOR_SCHEMA,
        anchoring=anchoring,
    )
    marks = materialize(
        anchors.withColumn("n_batches", count("*").over(Window.partitionBy("route")))
        .filter("settled OR n_batches > 1")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("position").alias("marks"))
    )
    result = materialize(
        map_batches(
            texts.dropDuplicates(DOCUMENT_KEY).join(marks, DOCUMENT_KEY),
            func,
            schema,
            anchoring=anchoring,
        )
    )
    release(marks)
    return result
