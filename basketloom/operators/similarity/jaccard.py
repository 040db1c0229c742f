"""Jaccard threshold checks, using integer arithmetic so that pairs exactly at the threshold are kept."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def meets_threshold(
    n_common: str, size_a: str, size_b: str, threshold: float
) -> Column:
    """Build a predicate that is true when the Jaccard similarity is at least ``threshold``.

    ``n_common``, ``size_a`` and ``size_b`` are SQL expressions for the intersection size and the set sizes.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return expr(
        f"({n_common}) * {ratio.denominator}L >= ({size_a} + {size_b} - ({n_common})) * {ratio.numerator}L"
    )


def filter_similar_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Filter rows with ``n_common, size_a, size_b`` by the threshold and add a ``jaccard`` column."""
    similar_pairs = pairs.filter(
        meets_threshold("n_common", "size_a", "size_b", threshold)
    )
    return similar_pairs.withColumn(
        "jaccard", expr("n_common / (size_a + size_b - n_common)")
    )


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``owner_a`` < ``owner_b``, swapping the sizes to match."""
    return pairs.selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "IF(owner_a < owner_b, size_a, size_b) AS size_a",
        "IF(owner_a < owner_b, size_b, size_a) AS size_b",
        "n_common",
        "jaccard",
    )
