"""A persisted table of frequent business itemsets, updated incrementally as baskets grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from basketloom.operators.baskets import Baskets, distinct_entries
from basketloom.operators.mining.incremental import find_updated_itemsets
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.plans.materialize import materialize, materialize_with_count
from basketloom.sources.feeds import get_valid_records, parse_review_feed
from basketloom.sources.versioned import VersionedTable


class ItemsetStore:
    """Basket entries and their frequent itemsets, stored as two versioned tables in one directory.

    Version ``n`` of the itemsets is derived from version ``n`` of the baskets. Baskets are committed
    first, so after an interrupted run the next call detects the version lag and updates the itemsets.
    ``min_support`` cannot change once the store is created.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: int = 10) -> None:
        self.baskets = VersionedTable(spark, f"{path}/baskets")
        self.itemsets = VersionedTable(spark, f"{path}/itemsets")
        self.min_support = min_support
        if (commit := self.itemsets.latest()) and commit.note != {
            "min_support": min_support
        }:
            raise ValueError(
                f"the itemsets in {path} were mined with {commit.note}, not at {min_support}"
            )

    def create(self, reviews: DataFrame) -> ItemsetStore:
        """Initialize the basket and itemset tables from the reviews, skipping any that already exist."""
        if self.baskets.version() is None:
            self.baskets.replace(
                distinct_entries(reviews).selectExpr("*", "0L AS version")
            )
        if self.itemsets.version() is None:
            frequent_df = frequent_itemsets(
                Baskets(self.baskets.read()), self.min_support
            )
            initial_df = frequent_df.selectExpr(
                "itemset", "support AS old_support", "support", "0L AS version"
            )
            self.itemsets.replace(initial_df, note={"min_support": self.min_support})
        return self

    def add(self, reviews: DataFrame) -> ItemsetStore:
        """Append new basket entries from the reviews and recount only the affected itemsets."""
        incoming_df = materialize(distinct_entries(reviews))
        new_entries_df, n_new_entries = materialize_with_count(
            incoming_df.join(
                self.baskets.read(matching=incoming_df), ["basket", "item"], "left_anti"
            )
        )
        if n_new_entries:
            self.baskets.append(
                new_entries_df.selectExpr(
                    "*", f"{self.baskets.version() + 1}L AS version"
                )
            )
        if self.itemsets.version() < self.baskets.version():
            self._catch_up()
        return self

    def read(self) -> DataFrame:
        """Return each frequent ``itemset`` with its ``support`` and its ``old_support`` before the last update."""
        is_updated = col("version") == self.itemsets.version()
        old_support = when(is_updated, col("old_support")).otherwise(col("support"))
        return self.itemsets.read().select(
            "itemset", old_support.alias("old_support"), "support"
        )

    def _catch_up(self) -> None:
        entries_df = self.baskets.read()
        version = self.baskets.version()
        flagged_df = entries_df.select(
            "basket", "item", (col("version") > self.itemsets.version()).alias("is_new")
        )
        existing_df = self.itemsets.read().selectExpr(
            "itemset", "support AS old_support"
        )
        changes_df = find_updated_itemsets(flagged_df, existing_df, self.min_support)
        self.itemsets.upsert(
            changes_df.selectExpr("*", f"{version}L AS version"), ["itemset"], version
        )


def refresh_itemsets(
    reviews: DataFrame, feed: DataFrame, path: str, min_support: int = 10
) -> DataFrame:
    """Incrementally update the stored frequent business itemsets from a raw feed's valid records.

    ``reviews`` is only read on the first run, to initialize the store.
    """
    store = ItemsetStore(reviews.sparkSession, path, min_support).create(reviews)
    return store.add(get_valid_records(parse_review_feed(feed))).read()
