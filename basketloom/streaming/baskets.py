"""Incremental support counts for user baskets built from a stream of reviews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest

from basketloom.operators.baskets import Baskets, to_entries
from basketloom.operators.mining.containment import containing_baskets
from basketloom.operators.mining.incremental import (
    PAIR,
    get_updated_basket_entries,
    pair_support_deltas,
    add_uncounted_support,
)
from basketloom.operators.watch_sets import to_itemsets
from basketloom.plans.materialize import materialize, materialize_with_count
from basketloom.plans.skew import count_by_keys, skew_join, with_join_hint
from basketloom.sources.versioned import VersionedTable
from basketloom.streaming.dedup import deduplicate_stream
from basketloom.streaming.runner import StreamJob

# Maximum number of baskets that the pair tracker probes for known pairs instead of generating all their pairs.
_MAX_OVERSIZED_BASKETS = 200


def _build_incremental_job(
    reviews: DataFrame,
    output_dir: str,
    result: VersionedTable,
    update_supports: Callable[[DataFrame, DataFrame, int], None],
) -> StreamJob:
    """Build a job that appends each batch's entries, then passes all entries and the new ones to ``update_supports``."""
    baskets = VersionedTable(reviews.sparkSession, f"{output_dir}/baskets")

    def process_batch(new_entries: DataFrame, batch_id: int) -> None:
        baskets.append(new_entries.selectExpr("*", f"{batch_id}L AS batch"), batch_id)
        update_supports(baskets.read(), new_entries, batch_id)

    return StreamJob(
        deduplicate_stream(to_entries(reviews)),
        "append",
        process_batch,
        output_dir,
        result,
    )


def pair_tracker(
    reviews: DataFrame, output_dir: str, min_support: int = 10, giant_size: int = 10_000
) -> StreamJob:
    """Build a job that tracks frequent pairs of businesses.

    Each batch pairs its new entries with the rest of their baskets and adds the deltas to the stored counts.
    An infrequent item cannot be in a frequent pair, so its entries are deferred and treated as new in the
    batch that makes it frequent. The first baskets to exceed ``giant_size`` are excluded from further pair
    generation and are instead probed for the pairs found in other baskets. Fewer than ``min_support``
    baskets are excluded, so they cannot make a pair frequent on their own.
    """
    spark = reviews.sparkSession
    result_keys = ["business_a", "business_b"]
    result = VersionedTable(
        spark,
        f"{output_dir}/result",
        schema="business_a string, business_b string, support long",
    )
    counts = VersionedTable(
        spark,
        f"{output_dir}/counts",
        schema="item_a string, item_b string, support long",
    )
    oversized_baskets = VersionedTable(
        spark, f"{output_dir}/giants", schema="basket string, since long"
    )
    frequent_items = VersionedTable(
        spark, f"{output_dir}/items", schema="item string, frequent_since long"
    )
    # Counts created without an items table include infrequent items, and must keep including them for consistency.
    include_infrequent_items = (
        counts.version() is not None and frequent_items.version() is None
    )

    def update_frequent_items(
        entries: DataFrame, new_entries: DataFrame, batch_id: int
    ) -> DataFrame:
        """Store the newly frequent items and return the baskets with new entries to pair."""
        if include_infrequent_items:
            return new_entries
        candidate_items = (
            new_entries.select("item")
            .distinct()
            .join(frequent_items.read(before=batch_id), "item", "left_anti")
        )
        candidate_entries = materialize(
            skew_join(
                entries,
                with_join_hint(*materialize_with_count(candidate_items)),
                ["item"],
                "left_semi",
            )
        )
        frequent_counts = count_by_keys(candidate_entries, ["item"], "support").filter(
            col("support") >= min_support
        )
        newly_frequent, n_newly_frequent = materialize_with_count(
            frequent_counts.selectExpr("item", f"{batch_id}L AS frequent_since")
        )
        frequent_items.append(newly_frequent, batch_id)
        backfill_entries = skew_join(
            candidate_entries.filter(col("batch") < batch_id),
            with_join_hint(newly_frequent, n_newly_frequent),
            ["item"],
            "left_semi",
        )
        return materialize(
            backfill_entries.select("basket")
            .union(new_entries.select("basket"))
            .distinct()
        )

    def filter_frequent_entries(entries: DataFrame) -> DataFrame:
        """Return the entries of frequent items, with ``batch`` set to when each became eligible for pairing."""
        if include_infrequent_items:
            return entries
        frequent_entries = skew_join(entries, frequent_items.read(), ["item"])
        return frequent_entries.withColumn(
            "batch", greatest("batch", "frequent_since")
        ).drop("frequent_since")

    def update_oversized_baskets(
        updated_entries: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int]:
        large_baskets = count_by_keys(updated_entries, ["basket"], "size").filter(
            col("size") > giant_size
        )
        candidates = oversized_baskets.read(before=batch_id).union(
            large_baskets.selectExpr("basket", f"{batch_id}L")
        )
        earliest = (
            candidates.groupBy("basket")
            .agg(F.min("since").alias("since"))
            .orderBy("since", "basket")
        )
        excluded, n_excluded = materialize_with_count(
            earliest.limit(min(min_support - 1, _MAX_OVERSIZED_BASKETS))
        )
        if n_excluded:
            oversized_baskets.replace(excluded, batch_id)
        return excluded, n_excluded

    def add_oversized_support(
        updated_counts: DataFrame, oversized_entries: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return total support for updated pairs and for stored pairs with an item new to an oversized basket."""
        new_items = oversized_entries.filter(col("batch") == batch_id).select("item")
        matches_a, matches_b = (
            skew_join(counts.read(), new_items.toDF(column), [column], "left_semi")
            for column in PAIR
        )
        affected_pairs = materialize(
            updated_counts.unionByName(matches_a).unionByName(matches_b).distinct()
        )
        return add_uncounted_support(
            affected_pairs,
            oversized_entries.selectExpr(
                "basket", "item", "batch >= since AS uncounted"
            ),
        )

    def update_supports(
        entries: DataFrame, new_entries: DataFrame, batch_id: int
    ) -> None:
        updated_entries = materialize(
            get_updated_basket_entries(
                entries, update_frequent_items(entries, new_entries, batch_id)
            )
        )
        excluded, n_excluded = update_oversized_baskets(updated_entries, batch_id)
        eligible_entries = materialize(
            filter_frequent_entries(
                updated_entries.join(broadcast(excluded), "basket", "left_anti")
            )
        )
        deltas = materialize(
            pair_support_deltas(
                eligible_entries.withColumn("is_new", col("batch") == batch_id)
            )
        )
        previous_counts = counts.read(before=batch_id, matching=deltas.select(PAIR))
        updated_counts = materialize(
            deltas.unionByName(previous_counts)
            .groupBy(PAIR)
            .agg(F.sum("support").alias("support"))
        )
        counts.upsert(updated_counts, PAIR, batch_id)
        if n_excluded:
            updated_counts = add_oversized_support(
                updated_counts,
                materialize(
                    filter_frequent_entries(entries.join(broadcast(excluded), "basket"))
                ),
                batch_id,
            )
        frequent_pairs = updated_counts.filter(col("support") >= min_support).select(
            *PAIR, "support"
        )
        result.upsert(
            frequent_pairs.toDF(*result_keys, "support"), result_keys, batch_id
        )

    return _build_incremental_job(reviews, output_dir, result, update_supports)


def watch_set_tracker(
    reviews: DataFrame, watch_sets: DataFrame, output_dir: str, min_support: int = 10
) -> StreamJob:
    """Build a job that tracks watch sets meeting ``min_support``. Each batch checks only the baskets it updated."""
    spark = reviews.sparkSession
    result = VersionedTable(
        spark, f"{output_dir}/result", schema="set_id bigint, size int, support bigint"
    )
    supports = VersionedTable(
        spark, f"{output_dir}/supports", schema="itemset array<string>, support bigint"
    )
    itemsets = to_itemsets(watch_sets)

    def update_supports(
        entries: DataFrame, new_entries: DataFrame, batch_id: int
    ) -> None:
        updated_baskets = Baskets(
            materialize(get_updated_basket_entries(entries, new_entries))
        )
        new_matches = containing_baskets(
            itemsets, updated_baskets, since="batch"
        ).filter(col("batch") == batch_id)
        deltas = materialize(count_by_keys(new_matches, ["itemset"], "support"))
        previous_counts = supports.read(
            before=batch_id, matching=deltas.select("itemset")
        )
        updated_counts = materialize(
            deltas.unionByName(previous_counts)
            .groupBy("itemset")
            .agg(F.sum("support").alias("support"))
        )
        supports.upsert(updated_counts, ["itemset"], batch_id)
        frequent_sets = skew_join(
            itemsets, updated_counts.filter(col("support") >= min_support), ["itemset"]
        )
        result.upsert(
            frequent_sets.selectExpr("set_id", "size(itemset) AS size", "support"),
            ["set_id"],
            batch_id,
        )

    return _build_incremental_job(reviews, output_dir, result, update_supports)
