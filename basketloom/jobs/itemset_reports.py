"""Jobs that mine frequent itemsets from basket files and write JSON reports.

The report format is ``{"Candidates": levels, "Frequent Itemsets": levels, "Runtime": seconds}``, where
``levels`` has one sorted list of itemsets for each size. Each job also returns the frequent itemsets
as a DataFrame with columns ``itemset, support, size, position``.

Three parameters control the mining strategy without affecting which itemsets are frequent:

* ``n_chunks``: the number of chunks. Candidates are itemsets frequent in at least one chunk. With a
  single chunk they equal the frequent itemsets, so no second counting pass is needed.
* ``method``: ``projection``, ``apriori`` or ``pcy``.
* ``n_buckets``: the hash table size for ``pcy``.

Reports are written as a single file regardless of size. Set ``in_parts`` to keep the executors' part files instead.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, to_json

from basketloom.jobs.state_extract import get_or_create_state_pairs
from basketloom.operators.baskets import Baskets, Side, to_entries
from basketloom.operators.mining.chunked import (
    ChunkedMiningResult,
    Method,
    mine_in_chunks,
    get_miner,
)
from basketloom.operators.mining.pair_buckets import DEFAULT_BUCKETS
from basketloom.operators.mining.support import RelativeSupport
from basketloom.plans.materialize import materialize, materialize_with_metrics
from basketloom.plans.ranking import with_position
from basketloom.sources.csv_lines import read_pairs, read_visits
from basketloom.sources.reports import RowList, write_report

logger = logging.getLogger(__name__)


def _write_report(
    result: ChunkedMiningResult,
    output_path: str,
    start_time: float,
    in_parts: bool,
    with_supports: bool,
) -> DataFrame:
    supports_df, metrics = materialize_with_metrics(
        result.candidates, n_candidates=count("*"), n_frequent=count_if("frequent")
    )
    logger.info("Support %d in %s gave %s", result.min_support, result.chunks, metrics)

    def rank_within_size(itemsets_df: DataFrame) -> DataFrame:
        with_size_df = itemsets_df.selectExpr(
            "itemset", "support", "size(itemset) AS size"
        )
        return with_position(
            with_size_df, ["itemset"], level="size", max_rows=metrics["n_candidates"]
        )

    frequent_df = rank_within_size(supports_df.filter("frequent"))
    candidates_df = (
        frequent_df
        if metrics["n_candidates"] == metrics["n_frequent"]
        else rank_within_size(supports_df)
    )
    entry = struct("itemset", "support") if with_supports else col("itemset")
    report = {
        "Candidates": RowList(candidates_df, to_json("itemset"), level="size"),
        "Frequent Itemsets": RowList(frequent_df, to_json(entry), level="size"),
        "Runtime": round(time.monotonic() - start_time, 2),
    }
    write_report(supports_df.sparkSession, output_path, report, in_parts)
    return frequent_df


def write_yearly_itemsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    year: int = 2017,
    side: Side = "user",
    min_support: int | RelativeSupport = 10,
    n_chunks: int = 1,
    method: Method = "projection",
    n_buckets: int = DEFAULT_BUCKETS,
    in_parts: bool = False,
) -> DataFrame:
    """Report the frequent itemsets for one year of visit files, without support counts.

    Side ``user`` mines business itemsets from user baskets; side ``business`` mines user itemsets.
    An itemset is frequent if at least ``min_support`` baskets contain it. The report lists the
    ``Candidates`` (frequent in at least one of ``n_chunks`` chunks) and ``Frequent Itemsets`` by size.
    """
    start_time = time.monotonic()
    miner = get_miner(method, n_buckets)
    visits_df = read_visits(spark, input_path).filter(col("year") == str(year))
    # Visits are already unique within a year, so no deduplication is needed.
    baskets = Baskets(materialize(to_entries(visits_df, side)))
    result = mine_in_chunks(baskets, min_support, n_chunks, miner)
    return _write_report(result, output_path, start_time, in_parts, with_supports=False)


def write_active_user_itemsets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    larger_than: int = 5,
    min_support: int | RelativeSupport = 10,
    n_chunks: int = 1,
    method: Method = "projection",
    n_buckets: int = DEFAULT_BUCKETS,
    in_parts: bool = False,
) -> DataFrame:
    """Report the frequent business itemsets for active users in pair files, with support counts.

    A user is active if their basket has more than ``larger_than`` businesses. An itemset is frequent
    if at least ``min_support`` of those baskets contain it. The report lists the ``Candidates``
    (frequent in at least one of ``n_chunks`` chunks) and ``Frequent Itemsets`` by size.
    """
    start_time = time.monotonic()
    miner = get_miner(method, n_buckets)
    baskets = Baskets.of(read_pairs(spark, input_path)).larger_than(larger_than)
    result = mine_in_chunks(baskets, min_support, n_chunks, miner)
    return _write_report(result, output_path, start_time, in_parts, with_supports=True)


def write_state_itemsets(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_dir: str,
    state: str = "NV",
    larger_than: int = 5,
    min_support: int | RelativeSupport = 10,
    n_chunks: int = 1,
    method: Method = "projection",
    n_buckets: int = DEFAULT_BUCKETS,
    in_parts: bool = False,
) -> DataFrame:
    """Extract a state's user-business pairs to CSV, then report their frequent business itemsets.

    The report is written to ``<output_dir>/itemsets.json``. Reruns reuse a completed extract unless
    the state or the input files have changed.
    """
    start_time = time.monotonic()
    miner = get_miner(method, n_buckets)
    pairs_df = get_or_create_state_pairs(
        spark, review_path, business_path, output_dir, state
    ).filter("user_id != ''")
    result = mine_in_chunks(
        Baskets.of(pairs_df).larger_than(larger_than), min_support, n_chunks, miner
    )
    return _write_report(
        result, f"{output_dir}/itemsets.json", start_time, in_parts, with_supports=True
    )
