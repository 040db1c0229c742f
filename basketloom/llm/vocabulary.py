"""A byte-level BPE vocabulary for pre-tokenizing text into words and encoding words as token IDs."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache
from itertools import batched, chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketloom.llm.batches import to_list_array, pack_binary

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files map these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_UNICODE)
}

# This byte never occurs in UTF-8, so BPE never merges it and it can delimit words within one tokenizer call.
_SEPARATOR = b"\xff"
_WORDS_PER_CALL = 32

# Code point ranges beyond Latin-1 in which Unicode assigns letters and numbers.
_SCRIPT_RANGES = (range(0x100, 0xD800), range(0xF900, 0x40000))


@cache
def _character_classes() -> tuple[str, str]:
    """Return Java regex character class bodies for letters and numbers, as the tokenizers library defines them.

    The library may support a newer Unicode version than the JVM, so its classification is used for
    code points that the JVM treats as unassigned.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    runs = [
        codes[start:stop]
        for codes in _SCRIPT_RANGES
        for _, (start, stop) in pre_tokenize("".join(map(chr, codes)))
    ]

    def build_char_class(sample_char: str) -> str:
        matching_runs = (
            run for run in runs if len(pre_tokenize(sample_char + chr(run[0]))) == 1
        )
        return (
            r"[\p{Cn}&&["
            + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in matching_runs)
            + "]]"
        )

    return r"\p{L}" + build_char_class("a"), r"\p{N}" + build_char_class("1")


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    separator = _SEPARATOR.decode("latin-1")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and [piece for piece in model["vocab"] if separator in piece] == [separator]
    )


class Vocabulary:
    """A byte-level BPE vocabulary without a normalizer, loaded from a ``tokenizers`` JSON file.

    The file is read on the driver and serialized with each task. ``path`` defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable. As in the
    library, special token strings are encoded as those tokens unless ``match_special`` is false.
    """

    def __init__(self, path: str | None = None, match_special: bool = True) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
        self._file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(self._file)
        if not _is_plain_byte_level(config):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        token_to_id = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        self.special = {
            token["content"]: token["id"]
            for token in added_tokens
            if match_special or not token["special"]
        }
        self._separator_id = token_to_id[_SEPARATOR.decode("latin-1")]
        vocab_size = 1 + max([*token_to_id.values(), *self.special.values()])
        # The smallest dtype that fits the token IDs, and a sentinel of that dtype that is not a valid ID.
        self.id_type = np.min_scalar_type(vocab_size)
        self.spare_id = self.id_type.type(vocab_size)

    def word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes each word as token IDs packed as ``id_type``. Runs on executors."""
        tokenize = Tokenizer.from_str(self._file).model.tokenize

        def tokenize_batch(words: tuple[str, ...]) -> list[int]:
            joined = b"".join([word.encode() + _SEPARATOR for word in words])
            return [
                token.id
                for token in tokenize(
                    joined.decode("latin-1").translate(_BYTE_TO_UNICODE)
                )
            ]

        def encode(words: pa.Array) -> pa.Array:
            word_batches = batched(
                words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
            ids = np.fromiter(
                chain.from_iterable(map(tokenize_batch, word_batches)), self.id_type
            )
            word_ends = np.flatnonzero(ids == self._separator_id)
            packed = pack_binary(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )
            special_ids = pa.array(
                [
                    self.id_type.type(token_id).tobytes()
                    for token_id in self.special.values()
                ],
                pa.binary(),
            )
            return pc.coalesce(
                special_ids.take(
                    pc.index_in(words, pa.array(list(self.special), words.type))
                ),
                packed,
            )

        return encode

    def pieces(self) -> pa.Table:
        """Return a table mapping each token ``id`` to its raw bytes (``piece``)."""
        config = json.loads(self._file)
        pieces = {
            token_id: piece.translate(_UNICODE_TO_BYTE).encode("latin-1")
            for piece, token_id in config["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.table(
            {
                "id": pa.array(pieces, pa.int32()),
                "piece": pa.array(pieces.values(), pa.binary()),
            }
        )


def id_fields(with_bytes: bool) -> StructType:
    """Return the schema for ``token_ids`` and, optionally, ``id_bytes``, the binary format that training code memory-maps."""
    return StructType.fromDDL(
        "token_ids array<int>, id_bytes binary"
        if with_bytes
        else "token_ids array<int>"
    )


def id_columns(
    ids: np.ndarray, offsets: np.ndarray, with_bytes: bool
) -> dict[str, pa.Array]:
    """Build the ``id_fields`` columns by splitting ``ids`` at ``offsets``. Runs on executors."""
    columns = {"token_ids": to_list_array(offsets, ids)}
    if with_bytes:
        columns["id_bytes"] = pack_binary(ids.astype("<u4"), offsets)
    return columns


def split_words(vocabulary: Vocabulary, column: str = "text") -> Column:
    """Pre-tokenize text in the JVM into words that are encoded independently. Null text gives an empty array."""
    letter, number = _character_classes()
    space = r"\p{IsWhite_Space}"
    special = (
        "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        or "(?!)"
    )
    patterns = [
        special,
        f" ?[{letter}]+",
        "'(?:s|t|re|ve|m|ll|d)",
        f" ?[{number}]+",
        f" ?(?:(?!{special})[^{space}{letter}{number}])++",
        rf"{space}+(?={space}|{special}|\z)",
        space,
    ]
    return regexp_extract_all(
        coalesce(col(column).cast("string"), lit("")), lit("|".join(patterns)), 0
    )
