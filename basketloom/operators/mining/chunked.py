"""Two-pass mining over chunks of baskets: SON (Savasere, Omiecinski and Navathe, 1995).

A set that is frequent overall reaches its share of the threshold in at least one chunk. A chunk is
a column here, not a partition: each one is itself mined across the cluster, so the number of
chunks has nothing to do with parallelism. Keep it well below the threshold, because a chunk whose
share falls to 1 reports every subset of every basket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from basketloom.functions.hashing import portable_bucket
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.containment import with_support
from basketloom.operators.mining.levelwise import apriori, pcy
from basketloom.operators.mining.pair_buckets import DEFAULT_BUCKETS
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.support import (
    RelativeSupport,
    Support,
    absolute_support,
)
from basketloom.plans.materialize import materialize

Miner = Callable[[Baskets, Support], DataFrame]
Method = Literal["projection", "apriori", "pcy"]


def get_miner(method: Method, n_buckets: int = DEFAULT_BUCKETS) -> Miner:
    """The miner of that name. All find the same sets; ``n_buckets`` is for PCY."""
    miners = {
        "projection": frequent_itemsets,
        "apriori": apriori,
        "pcy": partial(pcy, n_buckets=n_buckets),
    }
    if method not in miners:
        raise ValueError(f"method must be one of {sorted(miners)}, not {method!r}")
    return miners[method]


class Chunk(NamedTuple):
    """A non-empty chunk and its share of the support threshold."""

    chunk: int
    n_baskets: int
    threshold: int


@dataclass(frozen=True)
class ChunkedMiningResult:
    """``candidates`` has ``itemset, n_chunks, support, frequent`` for each set frequent in some chunk."""

    min_support: int
    chunks: list[Chunk]
    candidates: DataFrame


def _basket_chunk_id(n_chunks: int) -> Column:
    return portable_bucket(col("basket").cast("string"), n_chunks).alias("chunk")


def _plan_chunks(baskets: Baskets, needed: int, n_chunks: int) -> list[Chunk]:
    """The non-empty chunks, each with its share of the support ``needed``, rounded up."""
    total = baskets.count
    per_chunk = baskets.census.sizes.groupBy(_basket_chunk_id(n_chunks)).count()
    sizes = [(0, total)] if n_chunks == 1 else per_chunk.take(n_chunks)
    return [
        Chunk(number, size, (needed * size + total - 1) // total)
        for number, size in sorted(sizes)
        if size
    ]


def _chunk_threshold(chunks: Sequence[Chunk]) -> Column:
    numbers = lit([c.chunk for c in chunks])
    thresholds = lit([c.threshold for c in chunks])
    return map_from_arrays(
        numbers.cast("array<int>"), thresholds.cast("array<bigint>")
    )[col("chunk")]


def _count_global_support(
    local: DataFrame, n_chunks: int, baskets: Baskets
) -> DataFrame:
    """The second pass. A set that every chunk reported needs no recount: its supports just add up."""
    reported = materialize(
        local.groupBy("itemset").agg(
            count("*").cast("int").alias("n_chunks"), F.sum("support").alias("support")
        )
    )
    everywhere = col("n_chunks") == n_chunks
    return reported.filter(everywhere).unionByName(
        with_support(reported.filter(~everywhere).drop("support"), baskets)
    )


def mine_in_chunks(
    baskets: Baskets,
    min_support: int | RelativeSupport,
    n_chunks: int,
    miner: Miner = frequent_itemsets,
) -> ChunkedMiningResult:
    """Mine each chunk at its own threshold, then count the candidates in all baskets.

    With a single chunk the first pass has the exact supports already, and the second is skipped.
    """
    needed = absolute_support(min_support, baskets)
    chunks = _plan_chunks(baskets, needed, n_chunks)
    if len(chunks) <= 1:
        counted = miner(baskets, needed).selectExpr(
            "itemset", "1 AS n_chunks", "support"
        )
    else:
        chunked = baskets.regrouped(
            baskets.entries.select(_basket_chunk_id(n_chunks), "*"), ["chunk"]
        )
        counted = _count_global_support(
            miner(chunked, _chunk_threshold(chunks)), len(chunks), baskets
        )
    return ChunkedMiningResult(
        needed, chunks, counted.withColumn("frequent", col("support") >= needed)
    )


def compare_chunkings(
    baskets: Baskets, min_support: int | RelativeSupport, chunk_counts: Sequence[int]
) -> DataFrame:
    """Per ``n_chunks`` and set ``size``: the ``n_candidates``, and the ``n_false`` that a recount would reject.

    All chunkings are mined side by side. A single chunk is always among them; it yields exactly the
    frequent sets, so no recount is needed.
    """
    needed, chunk_counts = absolute_support(min_support, baskets), sorted(
        {1, *chunk_counts}
    )
    placements = array(
        *[struct(lit(n).alias("n_chunks"), _basket_chunk_id(n)) for n in chunk_counts]
    )
    chunked = baskets.regrouped(
        baskets.entries.select(inline(placements), "*"), ["n_chunks", "chunk"]
    )
    thresholds = [
        when(col("n_chunks") == n, _chunk_threshold(_plan_chunks(baskets, needed, n)))
        for n in chunk_counts
    ]
    return (
        frequent_itemsets(chunked, coalesce(*thresholds))
        .groupBy("itemset")
        .agg(collect_set("n_chunks").alias("found_with"))
        .selectExpr(
            "explode(found_with) AS n_chunks",
            "size(itemset) AS size",
            "array_min(found_with) > 1 AS rare",
        )
        .groupBy("n_chunks", "size")
        .agg(count("*").alias("n_candidates"), count_if("rare").alias("n_false"))
    )
