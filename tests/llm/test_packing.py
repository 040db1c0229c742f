"""Test chunking and packing: no tokens are lost, sequences have no gaps, and local search improves the initial packing."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, chain, groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketloom.llm import packing
from basketloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    exact_fits,
    improve_packing,
    pack_sequences,
)
from basketloom.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def group_and_validate_sequences(rows, capacity):
    """Group rows by sequence, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(chunks) for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for chunks in sequences:
        *expected_offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert [
            chunk.offset for chunk in chunks
        ] == expected_offsets and total_length <= capacity
    return sequences


def test_documents_are_chunked_and_packed_without_loss(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    rows = [
        *make_edge_case_documents(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            expected[
                doc_id,
                chunk_index,
                max(stop - 64, 0),
                tuple(ids[max(stop - 64, 0) : stop]),
            ] += 1

    packed_df = pack_sequences(
        chunk_documents(
            with_conflicting_columns(create_documents_df(spark, rows)),
            Vocabulary(),
            2,
            64,
        ),
        64,
        700,
    )
    packed_rows = packed_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(row.token_ids))
            for row in packed_rows
        )
        == expected
    )
    assert all(row.length == len(row.token_ids) for row in packed_rows)
    assert dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    ) == {
        chunks[0].sequence_id: [
            token_id for chunk in chunks for token_id in chunk.token_ids
        ]
        for chunks in group_and_validate_sequences(packed_rows, 64)
    }


def test_small_pools_outperform_global_best_fit_on_skewed_lengths(spark):
    rng = random.Random(8)
    lengths = [rng.randrange(1, 700) for _ in range(6000)] + [300] * 3000
    lengths_df = with_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "n long")
    )
    packed_rows = pack_sequences(
        lengths_df.withColumn("length", lengths_df.n), pool_size=2000
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths) and {
        row.item for row in packed_rows
    } == {"mine"}
    n_sequences = len(group_and_validate_sequences(packed_rows, 1024))
    assert (
        n_sequences < len(best_fit_decreasing(lengths, 1024))
        and n_sequences <= 1.02 * sum(lengths) / 1024
    )


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_sequences(
        spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int"), capacity=10
    )
    assert dict(packed_df.select("length", "offset").collect()) == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_sequences(
            chunk_documents(create_documents_df(spark, []), Vocabulary(), 2)
        ).collect()
        == []
    )


def test_swaps_reduce_best_fit_bin_count():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


@given(
    st.lists(st.integers(1, 30), min_size=1, max_size=60),
    st.sampled_from([best_fit_decreasing, exact_fits]),
)
@settings(deadline=None)
def test_local_search_preserves_chunks_and_never_lowers_squared_fill(lengths, pack_fn):
    initial_bins = pack_fn(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        0 < sum(chunk_lengths) <= 30 for chunk_lengths in bins
    )
    assert sum(sum(chunk_lengths) ** 2 for chunk_lengths in bins) >= sum(
        sum(chunk_lengths) ** 2 for chunk_lengths in initial_bins
    )


def test_task_encodes_each_word_once_until_cache_is_full(monkeypatch):
    vocabulary, requested_words = Vocabulary(), []
    encode = vocabulary.word_encoder()
    vocabulary.word_encoder = lambda: lambda words: requested_words.extend(
        words.to_pylist()
    ) or encode(words)
    texts = [["tea", " and"], [" cake", "tea"], [], [" and", " cake"]]
    schema = pa.schema({"doc_id": pa.int64(), "words": pa.list_(pa.string())})
    batches = [pa.record_batch([[0], [words]], schema) for words in texts]
    expected = [
        b"".join(encode(pa.array(words, pa.string())).to_pylist()) for words in texts
    ]
    assert [
        ids.astype(vocabulary.id_type).tobytes()
        for _, ids, _ in packing._encode_batches(batches, vocabulary)
    ] == expected
    assert requested_words == ["tea", " and", " cake"]
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 1)
    assert [
        ids.tobytes() for _, ids, _ in packing._encode_batches(batches, vocabulary)
    ] == expected
    assert requested_words[3:] == ["tea", " and", " cake", " cake"]


def test_binary_and_array_token_ids_produce_same_chunks(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    vocabulary = Vocabulary()
    actual_df = packing.chunk_and_pack(docs_df, vocabulary, 2, 64)
    expected_df = pack_sequences(chunk_documents(docs_df, vocabulary, 2, 64), 64)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(map(repr, actual_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )
