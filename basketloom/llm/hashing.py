"""64-bit hashes of words and token n-grams, deterministic across processes and machines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from basketloom.llm.batches import sizes_to_offsets, unpack_binary

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Tokens(NamedTuple):
    """Flattened numeric tokens for a batch of texts, with the start offset of each text."""

    values: np.ndarray
    offsets: np.ndarray


def combine(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash ordered pairs of unsigned integers."""
    mixed = first * _STEP + second
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    return mixed


def hash_words(texts: Sequence[Sequence[bytes | str]]) -> Tokens:
    """Hash each word of pre-tokenized texts."""
    offsets = sizes_to_offsets([len(words) for words in texts])
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts))
    return Tokens(np.fromiter(hashes, np.uint64, offsets[-1]), offsets)


def word_tokens(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and return one hashed token per word."""
    return hash_words([text.split() for text in texts.to_pylist()])


def byte_tokens(texts: pa.Array) -> Tokens:
    """Return one token per byte."""
    return Tokens(*unpack_binary(texts))


def sliding(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by merging two subwindows that cover it. Hashes by default."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:])
        span = span + step
    return values
