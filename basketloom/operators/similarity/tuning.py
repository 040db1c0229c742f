"""Compare the cost and recall of MinHash LSH banding configurations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from basketloom.operators.baskets import Baskets
from basketloom.operators.similarity.baskets import similar_baskets
from basketloom.operators.similarity.minhash import compute_signatures
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import count_by_keys, skew_join


def _band_slice_sql(signature_col: str) -> str:
    return f"slice({signature_col}, band * band_rows + 1, band_rows)"


def compare_bandings(
    baskets: Baskets,
    threshold: float,
    band_rows: Sequence[int],
    n_hashes: int = 96,
    larger_than: int = 0,
) -> DataFrame:
    """Return one row of metrics per band length in ``band_rows``, with the ``n_bands`` that fit in a signature.

    Cost is measured by ``n_collisions``, the number of times two baskets share a bucket, and
    ``largest_bucket``. Both are derived from bucket sizes without generating pairs. Recall is
    ``n_found`` out of the ``n_similar`` pairs returned by the exact join.
    """
    signatures = materialize(
        compute_signatures(baskets.entries, "basket", n_hashes).filter(
            col("size") > larger_than
        )
    )
    banding_keys = ["band_rows", "n_bands"]
    band_indices_sql = "sequence(0, n_bands - 1)"

    def explode_bandings(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("band_rows", explode(lit(list(band_rows))))
        return exploded.selectExpr("*", f"int({n_hashes} DIV band_rows) AS n_bands")

    bands = explode_bandings(signatures).selectExpr(
        "*", f"explode({band_indices_sql}) AS band"
    )
    buckets = bands.selectExpr(
        *banding_keys, f"xxhash64(band, {_band_slice_sql('signature')}) AS bucket"
    )
    costs = (
        count_by_keys(buckets, buckets.columns, "n")
        .groupBy(*banding_keys)
        .agg(
            expr("sum(n * (n - 1D) / 2) AS n_collisions"),
            F.max("n").alias("largest_bucket"),
        )
    )

    exact_pairs = similar_baskets(baskets, threshold, larger_than)
    for side in ("a", "b"):
        side_signatures = signatures.selectExpr(
            f"basket AS owner_{side}", f"signature AS {side}"
        )
        exact_pairs = skew_join(exact_pairs, side_signatures, [f"owner_{side}"], "left")
    has_band_match = expr(
        f"exists({band_indices_sql}, band -> {_band_slice_sql('a')} = {_band_slice_sql('b')})"
    )
    recall_aggs = [
        count("*").alias("n_similar"),
        count_if(has_band_match).alias("n_found"),
    ]
    return costs.join(
        explode_bandings(exact_pairs).groupBy(*banding_keys).agg(*recall_aggs),
        banding_keys,
        "left",
    ).fillna(0)
