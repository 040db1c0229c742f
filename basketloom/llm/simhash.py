"""Near-duplicate detection with SimHash, using the pigeonring principle to prune candidate pairs.

Split two fingerprints into a ring of m segments. If they differ in at most d bits, there is a starting
segment from which the first l segments differ in at most l * d / m bits for every l (Qin and Xiao,
"Pigeonring: a principle for faster thresholded similarity search", 2018). These thresholds force most
segments of the chain to match exactly, and the matching segments form the bucket key. Within a bucket,
pairs are filtered on the chain's prefix distances before the full Hamming distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, lower, lpad, posexplode, struct

from basketloom.functions.hashing import fast_bucket
from basketloom.llm.batches import map_batches, map_columns
from basketloom.llm.classes import local_connected_components, with_component_id
from basketloom.llm.rows import DOCUMENT_KEY, select_with_key, utf8
from basketloom.plans.materialize import materialize, materialize_with_count, release
from basketloom.plans.skew import (
    block_count,
    explode_blocks,
    repartition_for_fan_out,
    count_by_keys,
    with_join_hint,
)

_BITS = 64
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join([xxhash.xxh64_digest(shingle, _SEED) for shingle in shingles]),
        np.uint8,
    )
    bits = np.unpackbits(hashes).reshape(-1, _BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.as_py(), shingle_words) for text in texts
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def simhash(column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes (seed 42).

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` forms one shingle, and null or blank text hashes to zero.
    """
    return map_columns(_fingerprints, "long", utf8(column), shingle_words=shingle_words)


@dataclass(frozen=True)
class Chain:
    """A pigeonring filter: a pair must match on the ``key`` bitmask and stay within each prefix's distance threshold."""

    key: int
    prefixes: tuple[tuple[int, int], ...]


def ring_chains(max_distance: int) -> list[Chain]:
    """Build chains such that any two fingerprints within ``max_distance`` pass at least one.

    A distance of two bits gives ten chains, each over four of five segments, with keys of 38 or 39 bits.
    """
    n_segments = max_distance + 3
    segment_masks = [
        (1 << _BITS * (i + 1) // n_segments) - (1 << _BITS * i // n_segments)
        for i in range(n_segments)
    ]
    thresholds = [
        length * max_distance // n_segments for length in range(1, n_segments)
    ]
    chains = []
    for start in range(n_segments):
        segments = (segment_masks[start:] + segment_masks[:start])[: len(thresholds)]
        prefixes = tuple(
            (sum(segments[: i + 1]), threshold)
            for i, threshold in enumerate(thresholds)
            if threshold
        )
        for differing in combinations(range(len(segments)), thresholds[-1]):
            if all(n_before < thresholds[i] for n_before, i in enumerate(differing)):
                chains.append(
                    Chain(sum(segments) - sum(segments[i] for i in differing), prefixes)
                )
    return chains


def _tiles(nodes: DataFrame, chains: list[Chain], block_size: int) -> DataFrame:
    """Return the block pairs (``lows``, ``highs``) to compare for every bucket with multiple fingerprints."""
    masks = np.array([chain.key for chain in chains], np.uint64).view(np.int64).tolist()
    keys = array([col("node").bitwiseAND(lit(mask).cast("long")) for mask in masks])
    entries = nodes.select("node", posexplode(keys).alias("chain", "key"))
    bucket_cols = ["chain", "key"]
    bucket_sizes, n_buckets = materialize_with_count(
        count_by_keys(entries, bucket_cols, "size").filter("size > 1")
    )
    n_blocks = block_count("size", block_size)
    block_assignments = (
        entries.join(with_join_hint(bucket_sizes, n_buckets), bucket_cols)
        .select(
            *bucket_cols,
            "node",
            fast_bucket(n_blocks, "node").alias("own"),
            explode_blocks(n_blocks).alias("other"),
        )
        .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
    )
    return (
        repartition_for_fan_out(block_assignments, *bucket_cols, "low", "high")
        .groupBy(*bucket_cols, "low", "high")
        .agg(
            expr("collect_list(IF(own = low, node, NULL)) AS lows"),
            expr("collect_list(IF(own = high, node, NULL)) AS highs"),
        )
        .select("chain", "lows", "highs")
    )


def _link_tile(
    lows: np.ndarray, highs: np.ndarray, chain: Chain, max_distance: int
) -> np.ndarray:
    differences = (lows[:, None] ^ highs).view(np.uint64).ravel()
    candidates = np.flatnonzero(differences)
    for mask, threshold in chain.prefixes:
        candidates = candidates[
            np.bitwise_count(differences[candidates] & np.uint64(mask)) <= threshold
        ]
    low_idx, high_idx = np.divmod(
        candidates[np.bitwise_count(differences[candidates]) <= max_distance],
        len(highs),
    )
    nodes, endpoints = np.unique([lows[low_idx], highs[high_idx]], return_inverse=True)
    return np.array(
        [
            nodes,
            nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))],
        ]
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], chains: list[Chain], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _link_tile(
                lows.values.to_numpy(),
                highs.values.to_numpy(),
                chains[chain_idx.as_py()],
                max_distance,
            )
            for chain_idx, lows, highs in zip(*batch.columns)
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])


def _cluster_members(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, fingerprint (``node``) and cluster. Only distinct fingerprints are compared."""
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 16 bits"
        )
    members = materialize(
        select_with_key(docs, doc_id=col("doc_id"), node=simhash("text", shingle_words))
    )
    nodes = materialize(members.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    chains = ring_chains(max_distance)
    tiles = _tiles(nodes, chains, block_size)
    edges = map_batches(
        tiles,
        _link_tiles,
        "node long, other long",
        chains=chains,
        max_distance=max_distance,
    )
    components = with_component_id(nodes, edges)
    release(nodes)
    return members.join(components, "node", "left")


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row, with only ``doc_id``, ``fingerprint`` (16 hex digits; see ``simhash``)
    and ``component_id``, the cluster's minimum ``doc_id``. Text is never shuffled. No match is missed:
    buckets larger than ``block_size`` are split into blocks and compared pairwise in separate tasks.

    Null and blank texts hash to zero and are clustered like any other. Duplicate rows get identical
    results, and a shared ID alone does not link rows. ``component_id`` is null only if every ID in the
    cluster is null. Texts are never truncated, and empty input produces empty output.
    """
    hex_fingerprint = lpad(lower(F.hex("node")), _BITS // 4, "0").alias("fingerprint")
    return _cluster_members(docs, shingle_words, max_distance, block_size).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, preserving the input columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by text hash, and
    the choice among rows with the same ID and text is arbitrary.
    """
    members = _cluster_members(docs, shingle_words, max_distance, block_size)
    keys_to_keep = materialize(
        members.groupBy("component")
        .agg(F.min(struct(DOCUMENT_KEY)).alias("key"))
        .select("key.*")
    )
    distinct_docs = select_with_key(docs, row=struct("*")).dropDuplicates(DOCUMENT_KEY)
    return distinct_docs.join(keys_to_keep, DOCUMENT_KEY).select("row.*")
