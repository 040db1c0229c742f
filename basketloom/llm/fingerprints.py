"""Compact document fingerprints using one-permutation MinHash.

Each shingle is hashed once. Part of the hash selects a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). An empty bin probes the others in its own fixed random order and copies the
first non-empty one (Shrivastava, "Optimal densification for fast and accurate minwise hashing",
2017). Only the lowest bits of each bin are stored, and similarity estimates are corrected for the
resulting random collisions (Li and König, "b-bit minwise hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from basketloom.llm.batches import (
    map_columns,
    pack_binary,
    concat_ranges,
    text_slices,
    unpack_binary,
)
from basketloom.llm.hashing import combine, hash_words, sliding
from basketloom.llm.rows import utf8

_EMPTY_BIN = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters. Fingerprints are only comparable within one scheme, and take 128 bytes by default."""

    n_bins: int = 256
    n_bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.n_bins < 8
            or self.n_bins % 8
            or self.n_bits not in (1, 2, 4, 8)
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bins come in multiples of 8 and keep 1, 2, 4 or 8 bits; a shingle needs a word"
            )

    def fingerprint(self, column: str = "text") -> Column:
        """Return the binary fingerprint of the text's set of word shingles. Equal texts have equal fingerprints.

        ASCII letters are lowercased and the text is split on ASCII whitespace. A text with too few
        words forms a single shingle, so null, empty and blank texts match only each other.
        """
        return map_columns(_fingerprints, "binary", utf8(column), scheme=self)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        return map_columns(_likeness, "double", first, second, scheme=self)


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)


def _bin_minima(texts: pa.Array, scheme: MinHashScheme) -> np.ndarray:
    width = scheme.shingle_words
    word_lists = (text.lower().split() for text in texts.to_pylist())
    tokens = hash_words([words + [b""] * (width - len(words)) for words in word_lists])
    n_shingles = np.diff(tokens.offsets) - width + 1
    hashes = sliding(tokens.values, width)[
        concat_ranges(tokens.offsets[:-1], n_shingles)
    ]
    flat_indices = np.repeat(
        np.arange(len(texts)) * scheme.n_bins, n_shingles
    ) + _bin_index(hashes, scheme.n_bins)
    minima = np.full(len(texts) * scheme.n_bins, _EMPTY_BIN, np.uint32)
    np.minimum.at(minima, flat_indices, hashes.astype(np.uint32) >> 1)
    return minima.reshape(len(texts), scheme.n_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each row's empty bins from its non-empty ones. A bin uses the same probe sequence in every row."""
    n_bins, dense = minima.shape[1], minima.copy()
    seeds = combine(np.arange(n_bins, dtype=np.uint64), np.uint64(n_bins))
    rows, bins = np.nonzero(minima == _EMPTY_BIN)
    attempts = count()
    while len(rows):
        probes = _bin_index(
            combine(combine(seeds, np.uint64(next(attempts))), seeds), n_bins
        )
        probed_values = minima[rows, probes[bins]]
        found = probed_values != _EMPTY_BIN
        dense[rows[found], bins[found]] = probed_values[found]
        rows, bins = rows[~found], bins[~found]
    return dense


def _fingerprints(texts: pa.Array, scheme: MinHashScheme) -> pa.Array:
    dense = densify(
        np.vstack(
            [_bin_minima(texts[row_slice], scheme) for row_slice in text_slices(texts)]
        )
    )
    shifts = np.arange(0, 8, scheme.n_bits, dtype=np.uint8)
    # Short texts copy one value into many bins. Rehash with the bin index to keep random collisions independent.
    values = (
        combine(
            combine(dense.astype(np.uint64), np.arange(scheme.n_bins, dtype=np.uint64)),
            np.uint64(0),
        )
        >> 32
    )
    low_bits = (
        (values & (1 << scheme.n_bits) - 1).astype(np.uint8).reshape(-1, len(shifts))
    )
    packed = np.bitwise_or.reduce(low_bits << shifts, axis=1)
    return pack_binary(
        packed, np.arange(len(texts) + 1) * (scheme.n_bins // len(shifts))
    )


def _likeness(first: pa.Array, second: pa.Array, scheme: MinHashScheme) -> pa.Array:
    n_bytes = scheme.n_bins * scheme.n_bits // 8
    collision_prob = 2.0**-scheme.n_bits
    a, b = (
        unpack_binary(side.fill_null(bytes(n_bytes)))[0].reshape(len(side), n_bytes)
        for side in (first, second)
    )
    mismatches = (
        np.unpackbits(a ^ b, axis=1)
        .reshape(len(a), scheme.n_bins, scheme.n_bits)
        .any(axis=2)
    )
    estimate = np.maximum(1 - mismatches.mean(axis=1) / (1 - collision_prob), 0)
    return pa.array(
        estimate, mask=np.asarray(first.is_null()) | np.asarray(second.is_null())
    )


def fingerprint_documents(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle. Compare with ``scheme.likeness``.

    Rows are processed independently, so ids may be null or duplicated. Null text is treated as
    empty, long texts are never truncated, and an empty input returns an empty DataFrame.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint())
