"""Support thresholds. They are inclusive: an itemset whose support equals the threshold is frequent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from basketloom.operators.baskets import Baskets


@dataclass(frozen=True)
class RelativeSupport:
    """A support threshold of ``1 / one_in`` of the basket count, with a lower bound of ``at_least``."""

    one_in: int
    at_least: int = 1

    def of(self, n_baskets: int) -> int:
        """Return the absolute threshold for ``n_baskets`` baskets, rounded up."""
        return max(self.at_least, (n_baskets + self.one_in - 1) // self.one_in)


# An absolute basket count, a fraction of all baskets, or an expression over the group columns.
Support = int | RelativeSupport | Column


def validate_support(min_support: int) -> int:
    """Return ``min_support``, rejecting values below 1, which even zero-support itemsets would meet."""
    if min_support < 1:
        raise ValueError(f"the minimum support must be at least 1, not {min_support}")
    return min_support


def absolute_support(min_support: int | RelativeSupport, baskets: Baskets) -> int:
    """Resolve the threshold to an absolute basket count."""
    return validate_support(
        min_support.of(baskets.count)
        if isinstance(min_support, RelativeSupport)
        else min_support
    )


def to_threshold_column(min_support: Support, baskets: Baskets) -> Column:
    """Convert the threshold to a column expression."""
    return (
        min_support
        if isinstance(min_support, Column)
        else lit(absolute_support(min_support, baskets))
    )
