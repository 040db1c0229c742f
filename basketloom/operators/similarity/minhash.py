"""MinHash signatures (Broder, 1997) and candidate pair generation with LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from basketloom.operators.similarity.jaccard import meets_threshold
from basketloom.plans.materialize import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from basketloom.plans.skew import (
    explode_pairs,
    cluster_by_keys,
    count_by_keys,
    skew_join,
    with_join_hint,
    choose_partition_count,
)

# Buckets with more sets than this are oversized: they skip pair generation and fall back to the exact join.
CROWDED_BUCKET = 64

# Target probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
RECALL = 0.995

# Approximate baseline similarity of two unrelated texts, due to common words that nearly all texts share.
_UNRELATED_TEXTS = 0.15

# A bucket is hot if it occurs at least _HOT_SIGHTINGS times in a 1 / _ONE_OWNER_IN sample of owners.
_HOT_SIGHTINGS, _ONE_OWNER_IN = 8, 1024


def compute_signatures(
    members: DataFrame, key: str, n_hashes: int = 128, seed: int = 0
) -> DataFrame:
    """Compute the ``size`` and MinHash ``signature`` of each key's distinct ``item`` rows.

    Element ``i`` is the minimum ``xxhash64(xxhash64(seed, item), i)``. A partial signature is much
    larger than an item, so items are clustered by key before aggregation. That step splits hot keys
    across many tasks, so sets can be of any size.
    """
    min_hashes_sql = ", ".join(
        f"min(xxhash64(hashed, {index}))" for index in range(n_hashes)
    )
    return (
        cluster_by_keys(
            members.select(key, xxhash64(lit(seed), "item").alias("hashed")), [key]
        )
        .groupBy(key)
        .agg(
            count("*").alias("size"),
            expr(f"array({min_hashes_sql})").alias("signature"),
        )
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters.

    Two sets share a bucket if their signatures match on all ``rows`` of at least one of the ``bands``.
    Longer bands produce fewer false positives, but more bands are needed for the same recall.
    """

    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls,
        threshold: float,
        recall: float = RECALL,
        max_rows: int = 8,
        max_bands: int = 64,
    ) -> Banding:
        """Choose the banding with the most rows per band that achieves ``recall``, within both limits if possible."""

        def build_banding(rows: int) -> Banding:
            miss_probability = 1 - threshold**rows
            return cls(
                (
                    math.ceil(math.log(1 - recall, miss_probability))
                    if 0 < miss_probability < 1
                    else 1
                ),
                rows,
            )

        best = build_banding(1)
        while (
            best.rows < max_rows
            and (candidate := build_banding(best.rows + 1)).bands <= max_bands
        ):
            best = candidate
        return best

    @classmethod
    def for_texts(cls, threshold: float, n_texts: int) -> Banding:
        """Choose a banding that keeps false positives per text roughly constant as the corpus grows.

        With a fixed band length, random collisions would grow quadratically with the number of texts.
        """
        rows = round(math.log(max(n_texts, 1), 1 / _UNRELATED_TEXTS))
        return cls.for_threshold(threshold, max_rows=rows, max_bands=128)

    @property
    def n_hashes(self) -> int:
        """The signature length required by this banding."""
        return self.bands * self.rows

    def buckets_of_signature(self, signature_col: str) -> Column:
        """Build the ``buckets`` array, one bucket per band, from a column produced by ``compute_signatures``."""
        values = (f"{signature_col}[{index}]" for index in range(self.n_hashes))
        buckets = (
            f"xxhash64({band}, {', '.join(rows)})"
            for band, rows in enumerate(batched(values, self.rows))
        )
        return expr(f"array({', '.join(buckets)}) AS buckets")

    def buckets_of_array(self, items: str) -> Column:
        """Build the ``buckets`` array directly from a non-empty array of items, without a shuffle.

        This uses different hash functions from ``compute_signatures``, so their buckets are not compatible.
        """
        shape = (self.bands, self.rows, 2)
        permutations = np.random.RandomState(self.seed).randint(
            1 << 32, size=shape, dtype=np.uint32
        )

        @arrow_udf("array<bigint>")
        def compute_buckets(hashes: pa.Array) -> pa.Array:
            values = hashes.flatten().to_numpy().view(np.uint32)
            lengths = hashes.value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            keys = np.empty((len(permutations), len(hashes)), dtype=np.int64)
            for band, band_permutations in enumerate(permutations):
                keys[band] = band << 32
                for mask, factor in band_permutations:
                    # XOR with a mask and multiplication by an odd factor each permute the 32-bit integers.
                    min_hashes = np.minimum.reduceat(
                        (values ^ mask) * (factor | 1), starts
                    )
                    keys[band] = (keys[band] ^ min_hashes) * 0x5851F42D4C957F2D
            offsets = np.arange(len(hashes) + 1, dtype=np.int32) * len(permutations)
            return pa.ListArray.from_arrays(offsets, keys.T.ravel())

        return compute_buckets(expr(f"transform({items}, item -> hash(item))")).alias(
            "buckets"
        )


class Candidates(NamedTuple):
    """The result of LSH candidate generation.

    Attributes:
        pairs: Distinct ``owner_a, owner_b, size_a, size_b`` pairs that share a bucket, smaller set first.
        crowd: Every ``owner`` in an oversized bucket, or None if there are none. Pairs between these
            owners are excluded from ``pairs``; the caller finds them with the exact join.
    """

    pairs: DataFrame
    crowd: DataFrame | None


def explode_buckets(bucketed: DataFrame) -> DataFrame:
    """Explode ``buckets`` into one ``owner, size, bucket`` row per element."""
    return bucketed.selectExpr("owner", "size", "explode(buckets) AS bucket")


def _find_colliding_rows(bucketed: DataFrame) -> DataFrame:
    """Materialize the ``explode_buckets`` rows that share a bucket. Nearly all rows are in singleton buckets.

    Collisions are found in one shuffle, with each owner replaced by a 40-bit hash (``tag``). Owners
    with the same tag also get each other's buckets, which can only add candidates. Rows in hot
    buckets are already known to collide, so they skip the shuffle.
    """
    tagged = bucketed.withColumn("tag", shiftrightunsigned(xxhash64("owner"), 24))
    bucket_rows = tagged.selectExpr("explode(buckets) AS bucket", "tag")
    sample_counts = count_by_keys(
        bucket_rows.filter(col("tag") % _ONE_OWNER_IN == 0), ["bucket"], "n"
    )
    hot_buckets, n_hot = materialize_with_count(
        sample_counts.filter(col("n") >= _HOT_SIGHTINGS)
    )
    hot_rows, non_hot_rows = (
        skew_join(bucket_rows, with_join_hint(hot_buckets, n_hot), ["bucket"], how)
        for how in ("left_semi", "left_anti")
    )
    n_partitions = choose_partition_count(
        bucket_rows.sparkSession, bucketed.agg(F.sum(size("buckets"))).first()[0] or 0
    )
    colliding_rows = (
        (non_hot_rows if n_hot else bucket_rows)
        .repartition(n_partitions, "bucket")
        .withColumn("n", expr("count(*) OVER (PARTITION BY bucket)"))
        .filter("n > 1")
        .drop("n")
    )
    owners = tagged.select("tag", "owner", "size").distinct().hint("merge")
    with_owners = skew_join(
        colliding_rows.unionByName(hot_rows).distinct() if n_hot else colliding_rows,
        owners,
        ["tag"],
    )
    return materialize(with_owners.select("owner", "size", "bucket"))


def bucket_sizes(rows: DataFrame, crowded_bucket: int) -> tuple[DataFrame, bool]:
    """Return materialized ``n_sets`` counts for buckets with multiple rows, and whether any is oversized.

    Buckets above ``crowded_bucket`` are recounted by distinct owner, so duplicate rows cannot make
    a bucket oversized.
    """
    is_oversized = col("n_sets") > crowded_bucket
    shared_buckets = count_by_keys(rows, ["bucket"], "n_sets").filter("n_sets > 1")
    sizes, metrics = materialize_with_metrics(
        shared_buckets, n_crowded=count_if(is_oversized)
    )
    if metrics["n_crowded"]:
        owners = (
            skew_join(rows, sizes.filter(is_oversized), ["bucket"], "left_semi")
            .select("bucket", "owner")
            .distinct()
        )
        recounted = sizes.filter(~is_oversized).unionByName(
            count_by_keys(owners, ["bucket"], "n_sets")
        )
        sizes, metrics = materialize_with_metrics(
            recounted, n_crowded=count_if(is_oversized)
        )
    return sizes, metrics["n_crowded"] > 0


def generate_lsh_candidates(
    bucketed: DataFrame, threshold: float, crowded_bucket: int = CROWDED_BUCKET
) -> Candidates:
    """Generate candidate pairs from materialized ``owner, size, buckets`` rows, which may contain duplicates.

    Oversized buckets are caused by identical sets, or by otherwise dissimilar sets that share a hot item.
    """
    colliding_rows = _find_colliding_rows(bucketed)
    is_oversized = col("n_sets") > crowded_bucket
    sizes, has_oversized = bucket_sizes(colliding_rows, crowded_bucket)
    with_sizes = skew_join(colliding_rows, sizes.hint("merge"), ["bucket"])
    if has_oversized:
        with_sizes = materialize(with_sizes)
        fallback_owners = materialize(
            with_sizes.filter(is_oversized).select("owner").distinct()
        )
        small_bucket_rows = skew_join(
            with_sizes.filter(~is_oversized),
            fallback_owners.selectExpr("owner", "true AS in_crowd"),
            ["owner"],
            "left",
        )
    else:
        fallback_owners = None
        small_bucket_rows = with_sizes.selectExpr("*", "false AS in_crowd")

    sets_by_bucket = small_bucket_rows.groupBy("bucket").agg(
        expr("sort_array(collect_set((size, owner, in_crowd))) AS sets")
    )
    pairs = (
        explode_pairs(sets_by_bucket, "sets")
        .filter("(first.in_crowd AND second.in_crowd) IS NOT TRUE")
        .select("first.owner", "second.owner", "first.size", "second.size")
        .toDF("owner_a", "owner_b", "size_a", "size_b")
        .filter(meets_threshold("size_a", "size_a", "size_b", threshold))
    )
    return Candidates(pairs.distinct(), fallback_owners)
