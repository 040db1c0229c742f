"""Streaming jobs for raw review records, which may be invalid, duplicated, updated or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, struct

from basketloom.functions.dates import parse_date
from basketloom.operators.words import get_top_words, count_words
from basketloom.plans.materialize import materialize
from basketloom.sources.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    get_valid_records,
    get_latest_records,
    parse_review_feed,
    get_rejected_records,
)
from basketloom.sources.versioned import VersionedTable
from basketloom.streaming.dedup import deduplicate_stream
from basketloom.streaming.runner import StreamJob

_DAILY_RATINGS_SCHEMA = (
    "business_id string, day date, n_reviews bigint, avg_stars double, n_late bigint"
)
_CURRENT_REVIEWS_SCHEMA = "review_id string, business_id string, day date, stars double, received_at timestamp_ntz, line_id bigint"


def daily_top_words(
    feed: DataFrame, stopwords: DataFrame, output_dir: str, k: int = 10
) -> StreamJob:
    """Build a job that tracks the ``k`` most frequent words in valid records per arrival day."""
    schema = "day date, position int, word string, n_occurrences bigint"
    result = VersionedTable(feed.sparkSession, f"{output_dir}/result", schema=schema)
    valid_records = get_valid_records(parse_review_feed(feed)).withColumn(
        "day", col("received_at").cast("date")
    )

    def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
        # Counts only increase, so only words that are already ranked or were just updated can be in the top k.
        previous_top_words = result.read(
            before=batch_id, matching=updated_counts.select("day").distinct()
        ).drop("position")
        counts = (
            updated_counts.unionByName(previous_top_words)
            .groupBy("day", "word")
            .agg(F.max("n_occurrences").alias("n_occurrences"))
        )
        result.upsert(get_top_words(counts, "day", k), ["day", "position"], batch_id)

    return StreamJob(
        count_words(valid_records, stopwords, ["day"]),
        "update",
        update_rankings,
        output_dir,
        result,
    )


def state_extract(
    feed: DataFrame, businesses: DataFrame, output_dir: str, state: str = "NV"
) -> StreamJob:
    """Build a job that appends distinct reviews of businesses in ``state`` to CSV and quarantines invalid records."""
    spark = feed.sparkSession
    columns = ["user_id", "business_id", "review_id"]
    result = VersionedTable(
        spark,
        f"{output_dir}/result",
        "csv",
        ", ".join(f"{name} string" for name in columns),
    )
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")
    businesses_in_state = businesses.filter(col("state") == state).select("business_id")
    records = parse_review_feed(feed)
    # The state store holds only the IDs of matching reviews. Invalid records bypass it.
    reviews_in_state = (
        get_valid_records(records)
        .join(businesses_in_state, "business_id", "left_semi")
        .select(*columns)
    )
    stream = deduplicate_stream(reviews_in_state).unionByName(
        get_rejected_records(records), allowMissingColumns=True
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_records(batch), batch_id)
        result.append(batch.filter("status IS NULL").select(*columns), batch_id)

    return StreamJob(stream, "append", append_batch, output_dir, result)


def daily_ratings(
    feed: DataFrame, output_dir: str, late_after_days: int = 7
) -> StreamJob:
    """Build a job that tracks review count, average stars and late arrivals per business and review day.

    Only the latest version of a review is counted. An update may move it to another business or day,
    so each batch recomputes the affected groups and deletes those with no remaining reviews.
    """
    spark = feed.sparkSession
    group_keys = ["business_id", "day"]
    result = VersionedTable(spark, f"{output_dir}/result", schema=_DAILY_RATINGS_SCHEMA)
    current_reviews = VersionedTable(
        spark, f"{output_dir}/reviews", schema=_CURRENT_REVIEWS_SCHEMA
    )
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")

    def get_review_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest version of each review in the batch, plus tombstones where its business or day changed."""
        incoming = get_valid_records(batch).select(
            "review_id", *group_keys, "stars", *ARRIVAL_ORDER_COLUMNS
        )
        stored = materialize(
            current_reviews.read(
                before=batch_id, matching=incoming.select("review_id").distinct()
            )
        )
        latest = get_latest_records(incoming.unionByName(stored), "review_id")
        return (
            latest.withColumn("withdrawn", lit(False))
            .unionByName(stored.withColumn("withdrawn", lit(True)))
            .groupBy("review_id", *group_keys)
            .agg(
                F.min(struct("withdrawn", "stars", *ARRIVAL_ORDER_COLUMNS)).alias(
                    "kept"
                )
            )
            .select("review_id", *group_keys, "kept.*")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(get_rejected_records(batch), batch_id)
        changes = materialize(get_review_changes(batch, batch_id))
        current_reviews.upsert(
            changes, ["review_id", *group_keys], batch_id, deleted="withdrawn"
        )
        affected_groups = (
            changes.filter("day IS NOT NULL").select(*group_keys).distinct()
        )
        daily_stats = (
            current_reviews.read(matching=affected_groups)
            .unionByName(affected_groups, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                count("review_id").alias("n_reviews"),
                avg("stars").alias("avg_stars"),
                count_if(datediff("received_at", "day") > late_after_days).alias(
                    "n_late"
                ),
            )
        )
        result.upsert(
            daily_stats.selectExpr("*", "n_reviews = 0 AS emptied"),
            group_keys,
            batch_id,
            deleted="emptied",
        )

    records = (
        parse_review_feed(feed)
        .withColumn("day", parse_date("date"))
        .drop("user_id", "date", "text")
    )
    return StreamJob(records, "append", process_batch, output_dir, result)
