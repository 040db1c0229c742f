"""Tests that compare BPE encoding and decoding with the reference ``tokenizers`` library."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from basketloom.llm import bpe
from basketloom.llm.vocabulary import DEFAULT_FILE, Vocabulary, split_words
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|",
        "|>",
        "'s",
        "'LL",
        "'ll",
        "'",
        "it",
        "The",
        "é",
        "e\u0301",
        "42",
        "½",
        "!?",
        "🙂",
        "世界",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u2028",
        "\u3000",
        "\u200b",
        "\x1c",
        "\x00",
        "\ufeff",
    ],
]


def make_tokenizer_edge_cases():
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(600)
    ]
    return [
        *enumerate([*random_texts, "x" * 20_000, "!" * 20_000, " " * 20_000 + "y"]),
        *make_edge_case_documents(),
    ]


@pytest.fixture
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.mark.parametrize(
    ("max_broadcast_words", "match_special"), [(500_000, True), (40, True), (0, False)]
)
def test_encode_matches_reference_and_round_trips(
    spark, library, max_broadcast_words, match_special
):
    rows = make_tokenizer_edge_cases()
    vocabulary = Vocabulary(match_special=match_special)
    library.encode_special_tokens = not match_special
    encoded = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, rows)),
        vocabulary,
        max_broadcast_words,
    )
    decoded = bpe.decode(
        encoded.withColumn("seen", encoded.token_ids), vocabulary
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.seen), row.text, row.word, row["a.b"]) for row in decoded
    ) == Counter(
        (
            doc_id,
            tuple(library.encode(text or "", add_special_tokens=False).ids),
            text or "",
            "mine",
            "mine",
        )
        for doc_id, text in rows
    )


def test_split_words_matches_reference_for_all_unicode(spark, library):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    actual = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", split_words(Vocabulary())
    )
    assert dict(actual.collect()) == {
        doc_id: [
            text[start:stop]
            for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        for doc_id, text in enumerate(texts)
    }


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(7)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 99_999], k=rng.randrange(9))
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [*enumerate([*id_lists, None, [None, 64]])], "at int, token_ids array<int>"
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert dict(bpe.decode(df, Vocabulary()).collect()) == dict(enumerate(expected))


def test_id_bytes_serializes_token_ids_and_overwrites_existing_column(spark):
    docs = create_documents_df(spark, make_edge_case_documents()).selectExpr(
        "*", "'mine' AS ID_BYTES", "'mine' AS kept_0", "1 AS rare"
    )
    encoded = bpe.encode(docs, Vocabulary(), with_bytes=True)
    assert encoded.columns == ["doc_id", "kept_0", "rare", "token_ids", "id_bytes"]
    for row in encoded.collect():
        assert row.id_bytes == b"".join(
            token.to_bytes(4, "little") for token in row.token_ids
        )
        assert (row.kept_0, row.rare) == ("mine", 1)


def test_decode_with_only_token_ids_column(spark):
    df = spark.createDataFrame([([64, 65],), ([],)], "token_ids array<int>")
    assert sorted(row.text for row in bpe.decode(df, Vocabulary()).collect()) == [
        "",
        "ab",
    ]


def test_word_table_has_one_row_per_distinct_word(spark):
    word_table = bpe.build_word_table(
        create_documents_df(spark, [(1, "to be or not to be"), (2, "to be")]),
        Vocabulary(),
    )
    words = [" not", " or", " to", "to", " be"]
    assert sorted(word_table.select("count", "word").collect()) == list(
        zip([1, 1, 1, 2, 3], words)
    )


def test_empty_input_returns_empty_output(spark):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), Vocabulary()), Vocabulary()
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
