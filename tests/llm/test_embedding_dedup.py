"""Test the embedding range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from basketloom.llm import embedding_dedup
from basketloom.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpora import (
    compute_component_ids,
    collect_multiset,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
]
EDGE_CASE_ROWS = [
    *((1000 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)),
    *[(1020, [1.0, 2.0], None), (1021, [1.0, 2.0], None)],
    *[
        (1022, [1.0, 2.0], 0),
        (1022, [1.0, 2.0], 0),
        (1022, [-1.0, 0.0], 0),
        (1023, [1.0, 2.0], 7),
    ],
    *[
        (1024, [1e300, 2e300], 0),
        (1025, [-1.0, -0.0], 0),
        (None, [2.0, 4.1], 0),
        (None, [0.0, -1.0], 0),
    ],
]


def make_clustered_embeddings(n_dimensions, n_centroids, noise):
    """Generate points around centroids, with many pairs just above or below the threshold. A third are duplicates."""
    rng = np.random.default_rng(n_dimensions)
    points = rng.normal(size=(n_centroids, n_dimensions))[
        rng.integers(n_centroids, size=450)
    ]
    points += noise * rng.normal(size=points.shape)
    points[::3] = points[1]
    return [(i * 7 % 451, point.tolist(), i % 2) for i, point in enumerate(points)]


def brute_force_dedup(rows, threshold):
    def normalize(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    ids = [row[0] for row in rows]
    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]

    def is_linked(a, b):
        is_comparable = (
            a != b
            and unit_vectors[a] is not None
            and unit_vectors[b] is not None
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return (
            is_comparable
            and rows[a][2] == rows[b][2]
            and bool(unit_vectors[a] @ unit_vectors[b] >= threshold)
        )

    n_links = [sum(is_linked(a, b) for b in range(len(rows))) for a in range(len(rows))]
    return Counter(
        (vec_id, n, component_id, vec_id == component_id)
        for vec_id, n, component_id in zip(
            ids, n_links, compute_component_ids(ids, is_linked)
        )
    )


@pytest.mark.parametrize(
    ("rows", "threshold", "options"),
    [
        (make_clustered_embeddings(64, 30, 0.14) + EDGE_CASE_ROWS, 0.98, {}),
        (
            make_clustered_embeddings(64, 30, 0.14) + EDGE_CASE_ROWS,
            0.98,
            {"cell_size": 4, "block_size": 3},
        ),
        (
            make_clustered_embeddings(3, 300, 0.3),
            0.98,
            {"cell_size": 5, "block_size": 4},
        ),
        (
            make_clustered_embeddings(5, 300, 0.3),
            0.9,
            {"cell_size": 2, "max_pivots": 50},
        ),
        ([], 0.98, {}),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, rows, threshold, options):
    result_df = cluster_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        threshold,
        **options,
    )
    assert collect_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_dedup(rows, threshold)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda df: tile_row_counts.append(original_tiles(df).count())
        or original_tiles(df),
    )
    points = np.vstack(
        [
            rng.normal(size=32) + 0.01 * rng.normal(size=(3000, 32)),
            rng.normal(size=(20, 32)),
        ]
    )
    embeddings_df = spark.createDataFrame(
        [(i, point.tolist(), 0) for i, point in enumerate(points)], SCHEMA
    )
    actual = collect_multiset(
        cluster_embeddings(embeddings_df, block_size=50), "n_links", "component_id"
    )
    assert actual == Counter([(2999, 0)] * 3000 + [(0, i) for i in range(3000, 3020)])
    assert tile_row_counts[0] < 3 * len(points)
