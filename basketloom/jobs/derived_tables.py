"""Tables derived from reviews and visits for downstream use. Each run overwrites its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from basketloom.functions.hashing import portable_bucket
from basketloom.operators.baskets import (
    Baskets,
    to_array_parts,
    to_large_arrays,
    distinct_entries,
)
from basketloom.operators.layout import user_partition_profile
from basketloom.operators.mining.chunked import mine_in_chunks
from basketloom.operators.mining.projection import frequent_itemsets
from basketloom.operators.mining.support import RelativeSupport
from basketloom.operators.similarity.minhash import compute_signatures
from basketloom.sources.csv_lines import parse_visit_lines
from basketloom.sources.reports import write_report
from basketloom.sources.versioned import VersionedTable, publish


def write_reviews_by_user(
    reviews: DataFrame, path: str, n_partitions: int = 20
) -> DataFrame:
    """Write reviews partitioned by user ID hash and return the table's partition profile.

    Large partitions, including those skewed by a hot user, are written by multiple tasks.
    """
    bucketed_df = reviews.withColumn(
        "partition_id", portable_bucket("user_id", n_partitions)
    )
    clustered_df = bucketed_df.hint("rebalance", "partition_id").sortWithinPartitions(
        "partition_id", "user_id"
    )
    published_df = publish(
        clustered_df, path, ["partition_id"], note={"n_partitions": n_partitions}
    )
    return user_partition_profile(published_df, n_partitions)


def read_reviews_of_user(spark: SparkSession, path: str, user_id: str) -> DataFrame:
    """Read one user's reviews from the output of ``write_reviews_by_user``, using partition pruning."""
    table = VersionedTable(spark, path)
    df = table.read().filter(col("user_id") == user_id)
    return df.filter(
        col("partition_id")
        == portable_bucket(lit(user_id), table.latest().note["n_partitions"])
    )


def _to_basket_rows(baskets: Baskets, part_size: int | None) -> DataFrame:
    return to_array_parts(baskets, part_size) if part_size else to_large_arrays(baskets)


def write_user_baskets(
    reviews: DataFrame, path: str, larger_than: int = 5, part_size: int | None = None
) -> DataFrame:
    """Write a sorted array of business IDs for each active user.

    Each basket is one row unless ``part_size`` splits it. Set it if a basket may have tens of millions of items.
    """
    baskets_df = _to_basket_rows(
        Baskets.of(reviews).larger_than(larger_than), part_size
    )
    return publish(
        baskets_df.withColumnsRenamed({"basket": "user_id", "items": "business_ids"}),
        path,
    )


def write_business_baskets(
    lines: DataFrame, path: str, part_size: int | None = None
) -> DataFrame:
    """Write a sorted array of user IDs per business and year from numbered visit file lines.

    Visits without a four-digit year are dropped. See ``write_user_baskets`` for ``part_size``.
    """
    visits_df = parse_visit_lines(lines)
    valid_df = visits_df.filter(col("year").rlike(r"\A[0-9]{4}\z")).withColumn(
        "year", col("year").try_cast("int")
    )
    baskets_df = _to_basket_rows(Baskets.of(valid_df, "business", ["year"]), part_size)
    return publish(
        baskets_df.withColumnsRenamed({"basket": "business_id", "items": "user_ids"}),
        path,
        ["year"],
    )


def write_frequent_sets(
    reviews: DataFrame, path: str, min_support: int = 10
) -> DataFrame:
    """Write all frequent business itemsets with their relative support (``share``), partitioned by size."""
    baskets = Baskets.of(reviews)
    relative_support = try_divide("support", lit(baskets.count)).alias("share")
    itemsets_df = frequent_itemsets(baskets, min_support).selectExpr(
        "itemset", "size(itemset) AS size", "support"
    )
    return publish(
        itemsets_df.select("*", relative_support),
        path,
        ["size"],
        note={"min_support": min_support},
    )


def write_chunk_candidates(
    reviews: DataFrame,
    output_dir: str,
    min_support: int | RelativeSupport,
    n_chunks: int,
) -> DataFrame:
    """Write itemsets frequent in at least one chunk to ``candidates`` and chunk metadata to ``chunks.json``."""
    result = mine_in_chunks(Baskets.of(reviews), min_support, n_chunks)
    report = {
        "min_support": result.min_support,
        "chunks": [chunk._asdict() for chunk in result.chunks],
    }
    write_report(reviews.sparkSession, f"{output_dir}/chunks.json", report)
    return publish(result.candidates, f"{output_dir}/candidates")


def write_audience_signatures(
    reviews: DataFrame, path: str, n_hashes: int = 128, seed: int = 0
) -> DataFrame:
    """Write the MinHash signature of each business's users, storing the hash parameters as commit metadata."""
    signatures_df = compute_signatures(
        distinct_entries(reviews, "business"), "basket", n_hashes, seed
    )
    hash_params = {
        "n_hashes": n_hashes,
        "seed": seed,
        "hash": "xxhash64(xxhash64(seed, user_id), index)",
    }
    return publish(
        signatures_df.toDF("business_id", "n_users", "signature"),
        path,
        note=hash_params,
    )
