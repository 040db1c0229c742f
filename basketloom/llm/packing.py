"""Pack documents into fixed-length training sequences without splitting those that fit.

Only documents longer than a sequence are chunked (Ding et al., "Fewer truncations improve language
modeling", 2024). Chunks are hash-partitioned into pools of bounded size, so each pool reflects the
corpus's length distribution. Local search moves and swaps chunks between a pool's underfull bins,
always increasing the sum of squared loads, which fills the fullest bins and empties the lightest.
It runs from two best-fit packings, one item-oriented and one bin-oriented, and keeps the better result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from basketloom.functions.hashing import fast_bucket
from basketloom.llm.batches import (
    to_list_array,
    map_batches,
    map_groups,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    slice_by_size,
    unpack_binary,
)
from basketloom.llm.rows import temp_column_name, with_lookup_fields
from basketloom.llm.vocabulary import Vocabulary, id_columns, id_fields, split_words
from basketloom.plans.materialize import materialize, materialize_with_metrics
from basketloom.plans.skew import repartition_for_fan_out

Bin = list[int]
_IdColumns = Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]

# Token ids use several times the memory of their text, so batches are encoded in slices of about this many words.
_WORDS_AT_ONCE = 200_000

# Each task caches the token ids of the first words it sees, until the cache reaches this size.
_REMEMBERED_BYTES = 16 << 20


def _memoize_encoder(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap an encoder of distinct words with a cache, to avoid re-encoding words from earlier calls."""
    cached_words, cached_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode_with_cache(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_ids
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0).cast(cached_words.type)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([cached_ids, encode(new_words)])
        if cached_words.nbytes + cached_ids.nbytes < _REMEMBERED_BYTES:
            cached_words, cached_ids = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(indices)

    return encode_with_cache


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, flattened token ids and per-document offsets for each slice of a batch."""
    encode = _memoize_encoder(vocabulary.word_encoder())
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        n_words = batch["words"].value_lengths().to_numpy()
        ids_by_word = encode(words.dictionary)
        starts = sizes_to_offsets(n_words)
        for rows in slice_by_size(n_words, _WORDS_AT_ONCE):
            data, byte_offsets = unpack_binary(
                ids_by_word.take(words.indices[starts[rows.start] : starts[rows.stop]])
            )
            offsets = (
                byte_offsets[sizes_to_offsets(n_words[rows])]
                // vocabulary.id_type.itemsize
            )
            yield batch["doc_id"][rows], data.view(vocabulary.id_type), offsets


def _to_list_columns(
    ids: np.ndarray, offsets: np.ndarray, with_bytes: bool
) -> dict[str, pa.Array]:
    return id_columns(ids.astype(np.int32), offsets, with_bytes)


def _to_binary_columns(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    return {"token_ids": pack_binary(ids, offsets)}


def _id_type(vocabulary: Vocabulary, end_id: int) -> np.dtype:
    return np.promote_types(vocabulary.id_type, np.min_scalar_type(end_id))


def _unpack_token_ids(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(batch["length"].to_numpy(), _WORDS_AT_ONCE):
            columns = dict(zip(batch.schema.names, batch[rows].columns))
            data, byte_offsets = unpack_binary(columns["token_ids"])
            ids = to_list_array(
                byte_offsets // id_type.itemsize, data.view(id_type).astype(np.int32)
            )
            yield pa.record_batch(columns | {"token_ids": ids})


def _chunk_batches(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    as_columns: _IdColumns,
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, offsets in _encode_batches(batches, vocabulary):
        ids = np.insert(ids.astype(_id_type(vocabulary, end_id)), offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        n_chunks = -(-n_ids // capacity)
        doc_idx = np.repeat(np.arange(len(n_ids)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_ids), n_chunks)
        stop = n_ids[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        metadata = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
        }
        yield pa.record_batch(
            metadata
            | {"length": stop - start}
            | as_columns(ids, sizes_to_offsets(stop - start))
        )


def _build_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    fields: StructType,
    as_columns: _IdColumns,
) -> DataFrame:
    metadata_fields = StructType.fromDDL("piece int, start long, length long")
    words = docs.select("doc_id", split_words(vocabulary).alias("words"))
    schema = StructType([words.schema[0], *metadata_fields, *fields])
    return map_batches(
        words,
        _chunk_batches,
        schema,
        vocabulary=vocabulary,
        capacity=capacity,
        end_id=end_id,
        as_columns=as_columns,
    )


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 1024,
    with_bytes: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity`` tokens; the first may be shorter.

    Returns one row per chunk, with only ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``token_ids``. There is no shuffle, so rows with
    null or duplicate ids are chunked like any other. Null or empty text yields only ``end_id``, and
    there is no limit on text length.
    ``with_bytes`` adds ``id_bytes``: the same token ids as little-endian unsigned 32-bit integers.
    """
    return _build_chunks(
        docs,
        vocabulary,
        end_id,
        capacity,
        id_fields(with_bytes),
        partial(_to_list_columns, with_bytes=with_bytes),
    )


class _BinIndex:
    """A multimap from small integer keys to bin indices, with a bitset of the keys in use."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, key: int, index: int) -> None:
        self._bins[key][index] = None
        self._in_use |= 1 << key

    def remove(self, key: int, index: int) -> None:
        del self._bins[key][index]
        if not self._bins[key]:
            self._in_use ^= 1 << key

    def pop(self, key: int) -> int:
        """Remove and return the bin index most recently added under ``key``."""
        index, _ = self._bins[key].popitem()
        if not self._bins[key]:
            self._in_use ^= 1 << key
        return index

    def at_least(self, key: int) -> int | None:
        """Return the smallest key in use that is >= ``key``, or None."""
        higher_bits = self._in_use >> key
        return (
            key + (higher_bits & -higher_bits).bit_length() - 1 if higher_bits else None
        )

    def at_most(self, key: int) -> int:
        """Return the largest key in use that is <= ``key``, or -1."""
        return (self._in_use & (2 << key) - 1).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the tightest bin that fits it."""
    bins: list[Bin] = []
    by_free_space = _BinIndex()
    for length in sorted(lengths, reverse=True):
        if (free_space := by_free_space.at_least(length)) is None:
            free_space, index = capacity, len(bins)
            bins.append([])
        else:
            index = by_free_space.pop(free_space)
        bins[index].append(length)
        by_free_space.add(free_space - length, index)
    return bins


def exact_fits(lengths: list[int], capacity: int) -> list[Bin]:
    """Start each bin with the longest remaining chunk, then fill it exactly with one or two more where possible.

    Frequent lengths are preferred, so chunks from a large group of duplicates are packed while
    complementary chunks are still available to fill their bins.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    bins = []
    # Treat a single chunk as a pair with length zero, whose count is high enough to win unless some length is hot.
    counts[0] = 8 * (1 + len(lengths) // capacity)
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            bins.append([])
            length, free_space = longest, capacity
            while length:
                bins[-1].append(length)
                counts[length], free_space = counts[length] - 1, free_space - length
                fit_counts = counts[: free_space + 1]
                n_pairs = fit_counts * (
                    fit_counts[::-1] - (2 * np.arange(free_space + 1) == free_space)
                )
                length = int(
                    free_space - n_pairs.argmax()
                    if n_pairs.any()
                    else np.flatnonzero(fit_counts)[-1]
                )
    return bins


def _swap_candidates(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Return single chunks and pairs, keyed by total length. A bin of n tokens has under sqrt(2n) distinct lengths."""
    distinct = sorted(set(lengths))
    equal_pairs = [(length, length) for length in distinct if lengths.count(length) > 1]
    return {
        sum(candidate): candidate
        for candidate in [*combinations(distinct, 2), *equal_pairs, *zip(distinct)]
    }


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply each bin's best swaps with emptier bins, fullest first. Return whether any swap was made."""
    bins.sort(key=sum, reverse=True)
    candidates = [_swap_candidates(lengths) for lengths in bins]
    by_total = _BinIndex()
    swapped = False
    for index, totals in enumerate(candidates):
        for total in totals:
            by_total.add(total, index)

    for index, receiver in enumerate(bins):
        for total in candidates[index]:
            by_total.remove(total, index)
        while receiver and (free_space := capacity - sum(receiver)):
            outgoing = {0: (), **_swap_candidates(receiver)}
            n_out = max(
                outgoing, key=lambda total: by_total.at_most(total + free_space) - total
            )
            if (n_in := by_total.at_most(n_out + free_space)) <= n_out:
                break
            donor = by_total.pop(n_in)
            by_total.add(n_in, donor)
            # The sum of squared loads increases if and only if the receiver ends up fuller than the donor was.
            if sum(receiver) + n_in - n_out <= sum(bins[donor]):
                break
            for src, dst, lengths in (bins[donor], receiver, candidates[donor][n_in]), (
                receiver,
                bins[donor],
                outgoing[n_out],
            ):
                for length in lengths:
                    src.remove(length)
                    dst.append(length)
            for total in candidates[donor]:
                by_total.remove(total, donor)
            candidates[donor], swapped = _swap_candidates(bins[donor]), True
            for total in candidates[donor]:
                by_total.add(total, donor)
    return swapped


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move or swap up to two chunks per side between underfull bins until a pass makes no improvement."""
    bins = [list(lengths) for lengths in bins]
    while _run_swap_pass(
        [lengths for lengths in bins if 0 < sum(lengths) < capacity], capacity
    ):
        bins = [lengths for lengths in bins if lengths]
    return bins


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("item", "ascending")])
    packings = (
        heuristic(pool["length"].to_pylist(), capacity)
        for heuristic in (best_fit_decreasing, exact_fits)
    )
    bins = min((improve_packing(packing, capacity) for packing in packings), key=len)
    lengths, sizes = np.concatenate(bins), [len(lengths) for lengths in bins]
    # Chunks of equal length are interchangeable, so they can fill that length's slots in any order.
    items = np.empty(len(lengths), np.int64)
    items[np.argsort(lengths, kind="stable")] = pool["item"].to_numpy()
    bin_starts = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    offsets = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "item": items,
            "sequence_id": items[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def pack_sequences(
    chunks: DataFrame, capacity: int = 1024, pool_size: int = 50_000
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of ``capacity``, heuristically minimizing the sequence count.

    Adds ``sequence_id`` (unique, but not consecutive) and ``offset`` (from 0, with no gaps between
    chunks). Each task packs about ``pool_size`` lengths at a time. Duplicate rows are packed
    separately, length ties are broken by input order, and an empty input returns an empty DataFrame.
    Rows whose length is null, below 1 or above ``capacity`` cannot be packed and get nulls.
    """
    id_col = temp_column_name(chunks)
    fits = col("length").between(1, capacity)
    # Materialize so the generated ids stay stable when downstream tasks are rerun.
    indexed, metrics = materialize_with_metrics(
        chunks.withColumn(id_col, monotonically_increasing_id()),
        n_pieces=count_if(fits),
    )
    pool = fast_bucket(1 + metrics["n_pieces"] // pool_size, id_col)
    items = indexed.filter(fits).select(
        col(id_col).alias("item"), col("length").cast("long"), pool.alias("pool")
    )
    pools = repartition_for_fan_out(items, "pool").groupBy("pool")
    assignments = materialize(
        map_groups(
            pools,
            _pack_pool,
            "item long, sequence_id long, offset long",
            capacity=capacity,
        )
    )
    return with_lookup_fields(
        indexed,
        {"item": col(id_col)},
        assignments,
        lambda match: match.dropFields("item"),
    ).drop(id_col)


def chunk_and_pack(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Chunk and pack documents, equivalent to ``chunk_documents`` followed by ``pack_sequences``.

    Until packing is done, each chunk's token ids are stored as one binary value using the narrowest
    dtype that fits, which is far cheaper to write, read and shuffle than an array.
    """
    chunks = _build_chunks(
        docs,
        vocabulary,
        end_id,
        capacity,
        StructType.fromDDL("token_ids binary"),
        _to_binary_columns,
    )
    packed = pack_sequences(chunks, capacity)
    schema = packed.withColumn("token_ids", lit(None).cast("array<int>")).schema
    return map_batches(
        packed, _unpack_token_ids, schema, id_type=_id_type(vocabulary, end_id)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, plus chunk ``doc_ids`` and ``offsets`` for masking."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
