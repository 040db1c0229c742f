"""Select a bounded number of the most frequent items from a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, floor, log2


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of a materialized table, each with a higher ``count`` than any excluded row.

    Avoids sorting the table by collecting only a log-scale histogram of the counts, which has at most
    a few hundred rows.
    """
    bucket, n_rows = floor(8 * log2("count")), 0
    for row in sorted(
        counts.groupBy(bucket.alias("level")).agg(count("*").alias("n_rows")).collect(),
        reverse=True,
    ):
        if (n_rows := n_rows + row.n_rows) > limit:
            return counts.filter(bucket > row.level)
    return counts
