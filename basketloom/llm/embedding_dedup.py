"""Detect near-duplicate vectors with an exact range join in a metric space.

On the unit sphere, cosine similarity of at least t means Euclidean distance of at most r = sqrt(2 - 2t).
Each vector is assigned to the Voronoi cell of its nearest pivot. If two vectors in different cells are
within r, the segment between them crosses the hyperplane bisecting the two pivots, and by the triangle
inequality one of them is within r / 2 of it. Each vector is therefore replicated to the cells whose
hyperplane is that close, so cells can be joined independently. Pivots affect only cost, not the result.

By the same inequality, all vectors within r / 2 of their pivot match each other. Matches in this core
are counted without pairwise comparison, so the cost stays linear for large groups of near-duplicates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from basketloom.functions.hashing import fast_bucket
from basketloom.llm.batches import map_columns, map_groups
from basketloom.llm.classes import local_connected_components, with_component_id
from basketloom.llm.rows import with_lookup_fields
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from basketloom.plans.skew import (
    block_count,
    repartition_for_fan_out,
    count_by_keys,
    skew_join,
    with_join_hint,
)

_CELL = ["label", "n_dimensions", "cell"]
_PLACE = "home int, in_core boolean, visits array<int>"
_LINKS = "node long, other long, n_links long"

# Tolerance well above floating-point error, so rounding never excludes a vector from a required cell.
_SLACK = 1e-6

# Number of vectors compared against all pivots in each batch.
_VECTORS_AT_ONCE = 256


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    nodes: DataFrame, n_pivots: int, radius: float
) -> dict[int, np.ndarray]:
    """Sample pivots, keyed by dimension. Nearby samples are replaced by their centroid to avoid splitting a cluster."""
    sample = (
        nodes.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(n_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dims = sample.value_lengths().to_numpy()
    pivots = {}
    merge_threshold = max(1 - 2 * radius**2 - _SLACK, 0.5)
    for dim in np.unique(dims).tolist():
        points = _normalize_vectors(sample.filter(dims == dim))
        clusters = (
            np.flatnonzero(points @ point >= merge_threshold) for point in points
        )
        centroids = np.array(
            [
                points[members].sum(axis=0)
                for i, members in enumerate(clusters)
                if members[0] == i
            ]
        )
        pivots[dim] = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    return pivots


def _place(
    vectors: pa.ListArray,
    n_cells: pa.Array,
    pivots: dict[int, np.ndarray],
    radius: float,
) -> pa.Array:
    """Assign each vector to the nearest of the first ``n_cells`` pivots.

    Returns its primary cell (``home``), an ``in_core`` flag and the cells it is replicated to (``visits``).
    """
    dims = vectors.value_lengths().to_numpy()
    n_cells = n_cells.to_numpy()
    primary_cells = np.zeros(len(vectors), np.int32)
    in_core = np.zeros(len(vectors), bool)
    replica_cells = [[]] * len(vectors)
    for dim, all_points in pivots.items():
        matching_rows = np.flatnonzero(dims == dim)
        for start in range(0, len(matching_rows), _VECTORS_AT_ONCE):
            rows = matching_rows[start : start + _VECTORS_AT_ONCE]
            points = all_points[: n_cells[rows].max()]
            cosines = _normalize_vectors(vectors.take(rows)) @ points.T
            cosines[np.arange(len(points)) >= n_cells[rows, None]] = -np.inf
            primary_cells[rows] = cosines.argmax(axis=1)
            in_core[rows] = cosines.max(axis=1) >= 1 - radius**2 / 8 + _SLACK
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * points[primary_cells[rows]] @ points.T, 0)
            )
            near_boundary = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= pivot_distances * radius / 2 + _SLACK
            )
            near_boundary[np.arange(len(rows)), primary_cells[rows]] = False
            for row, cell_mask in zip(rows, near_boundary):
                replica_cells[row] = np.flatnonzero(cell_mask).tolist()
    replica_cells = pa.array(replica_cells, pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(
        [primary_cells, in_core, replica_cells], ["home", "in_core", "visits"]
    )


def _tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to its block's tiles. A cell's blocks are ordered: core, other primary entries, replicas.

    A tile pairs a ``low`` block with a ``high`` block. Core-core and replica-replica pairs are skipped.
    """
    n_core = col("core_blocks")
    n_outer = col("outer_blocks")
    n_replica = col("visitor_blocks")

    def select_by_kind(if_core: Column, if_outer: Column, if_replica: Column) -> Column:
        return (
            when(col("cell") != col("home"), if_replica)
            .when(col("in_core"), if_core)
            .otherwise(if_outer)
        )

    zero = lit(0)
    n_blocks = n_core + n_outer + n_replica
    block_id = select_by_kind(zero, n_core, n_core + n_outer) + fast_bucket(
        select_by_kind(n_core, n_outer, n_replica), "node"
    )
    start = select_by_kind(n_core, zero, zero)
    stop = select_by_kind(n_blocks, n_blocks, n_core + n_outer)
    return (
        entries.withColumn("block", block_id)
        .withColumn("other", explode(when(start < stop, sequence(start, stop - 1))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            *_CELL,
            "low",
            "high",
            "block",
            "node",
            "n_copies",
            "home",
            "visits",
            "vector",
        )
    )


def _join_cells(
    assigned_nodes: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return the edges for all tiles and cell cores, in the same schema as ``_join_tile``."""
    entries = assigned_nodes.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_primary = col("cell") == col("home")
    in_core = is_primary & col("in_core")
    cell_stats, n_cells = materialize_with_count(
        entries.groupBy(_CELL).agg(
            block_count(count_if(in_core), block_size).alias("core_blocks"),
            block_count(count_if(is_primary & ~in_core), block_size).alias(
                "outer_blocks"
            ),
            block_count(count_if(~is_primary), block_size).alias("visitor_blocks"),
            F.sum(when(in_core, col("n_copies"))).alias("core_copies"),
            F.min(when(in_core, col("node"))).alias("core_node"),
        )
    )
    entries = entries.join(with_join_hint(cell_stats, n_cells), _CELL)
    core_edges = entries.filter(in_core).selectExpr(
        "node", "core_node AS other", "core_copies - n_copies AS n_links"
    )
    tiles = repartition_for_fan_out(_tiles(entries), *_CELL, "low", "high").groupBy(
        *_CELL, "low", "high"
    )
    return map_groups(tiles, _join_tile, _LINKS, threshold=threshold).unionByName(
        core_edges
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched ``node`` in the tile with its matching row count and local component root (``other``)."""
    tile = tile.sort_by("node")
    node, weight, primary_cells, block = (
        tile[name].to_numpy() for name in ("node", "n_copies", "home", "block")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    low_rows = np.flatnonzero(block == low)
    high_rows = np.flatnonzero(block == high)
    points = _normalize_vectors(tile["vector"].combine_chunks())
    matches = points[low_rows] @ points[high_rows].T >= threshold
    if low == high:
        matches = np.triu(matches, 1)
    else:
        # Vectors replicated to each other's cells are compared twice. Count the pair only in the lower-numbered cell.
        for i in np.flatnonzero(matches.any(axis=1)):
            matches[i] &= (primary_cells[high_rows] > cell) | ~np.isin(
                primary_cells[high_rows], tile["visits"][low_rows[i]].as_py()
            )
    src, dst = np.nonzero(matches)
    src, dst = low_rows[src], high_rows[dst]
    n_links = (
        np.bincount(src, weight[dst], len(node))
        + np.bincount(dst, weight[src], len(node))
    ).astype(np.int64)
    edges = pa.table(
        {
            "node": node,
            "other": node[local_connected_components(len(node), src, dst)],
            "n_links": n_links,
        }
    )
    return edges.filter(n_links > 0)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 256,
    max_pivots: int = 8192,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum ``vec_id``
    in the row's connected component) and ``kept`` (whether that is the row's own id). Similarities use
    double precision, and no match is missed. Each label gets one cell per ``cell_size`` distinct
    vectors, up to ``max_pivots``; a task compares two blocks of about ``block_size`` vectors.

    Identical vectors, including duplicate rows, match each other and are deduplicated before comparison.
    A row has no matches if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths never match. A shared id does not imply a match, and
    ``component_id`` is null only if all ids in the component are null. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, not at {threshold}")
    radius = math.sqrt(2 - 2 * threshold)
    nodes = materialize(
        vectors.filter(col("label").isNotNull() & _is_valid_vector(col("embedding")))
        .groupBy("label", col("embedding").alias("vector"))
        .agg(count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"node": monotonically_increasing_id(), "n_dimensions": size("vector")}
        )
    )
    n_cells = least(block_count("size", cell_size), lit(max_pivots)).alias("n_cells")
    labels, metrics = materialize_with_metrics(
        count_by_keys(nodes, ["label"], "size").select("label", n_cells),
        most=F.max("n_cells"),
    )
    pivots = _choose_pivots(nodes, metrics["most"] or 1, radius)
    cell_assignment = map_columns(
        _place, _PLACE, "vector", "n_cells", pivots=pivots, radius=radius
    )
    assigned_nodes = materialize(
        skew_join(nodes, labels, ["label"])
        .withColumn("place", cell_assignment)
        .select("label", "n_dimensions", "node", "n_copies", "vector", "place.*")
    )
    edges = materialize(_join_cells(assigned_nodes, threshold, block_size))
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_id(nodes.join(degrees, "node", "left"), edges)
    release(nodes, labels, assigned_nodes, edges)

    def build_output_fields(lookup: Column) -> Column:
        n_links = coalesce(lookup["n_copies"] - 1, lit(0)) + coalesce(
            lookup["n_links"], lit(0)
        )
        component_id = coalesce(lookup["component_id"], col("vec_id"))
        is_representative = component_id.eqNullSafe(col("vec_id"))
        return struct(
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_representative.alias("kept"),
        )

    return with_lookup_fields(
        vectors,
        {"label": col("label"), "vector": col("embedding")},
        components,
        build_output_fields,
    )
