"""Tests that streaming jobs recover from worst-case failures and match the batch result on the full input."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from basketloom.queries.catalog import QUERIES, sql_of
from basketloom.sources.tables import load
from basketloom.sources.versioned import VersionedTable
from basketloom.streaming import baskets, feeds, reviews
from basketloom.streaming.runner import read_stream
from tests.helpers import assert_same_rows, run_sql, write_parquet
from tests.messy import make_messy_tables

TABLES = make_messy_tables()

# Maps the query defining each job's expected result to the job builder, streaming source and static inputs.
JOBS = {
    "stream_yearly_review_counts": (reviews.yearly_counts, "reviews"),
    "stream_category_ranking": (reviews.category_ranking, "reviews", "businesses"),
    "stream_prolific_reviewers": (reviews.prolific_user_tracker, "reviews"),
    "stream_top_words": (feeds.daily_top_words, "review_feed", "stopwords"),
    "stream_state_extract": (feeds.state_extract, "review_feed", "businesses"),
    "stream_daily_business_ratings": (feeds.daily_ratings, "review_feed"),
    "stream_frequent_pairs": (baskets.pair_tracker, "reviews"),
    "stream_watch_set_support": (baskets.watch_set_tracker, "reviews", "watch_sets"),
}


def stop(*arguments, **options):
    raise RuntimeError("stopped")


def stopping_before_the_result_is_written(job):
    job.result._write = stop
    return job


def stopping_after_everything_is_written(job):
    return replace(
        job, on_batch=lambda batch_df, batch_id: stop(job.on_batch(batch_df, batch_id))
    )


@pytest.mark.parametrize("name", JOBS)
def test_replayed_batch_is_applied_exactly_once(spark, messy_dir, tmp_path, name):
    job_builder, source, *static_tables = JOBS[name]

    def create_job():
        stream_df = read_stream(spark, str(tmp_path / "in"), source, files_per_batch=1)
        return job_builder(
            stream_df,
            *(load(spark, messy_dir, table) for table in static_tables),
            str(tmp_path / "out"),
        )

    write_parquet(tmp_path / "in" / "first.parquet", source, TABLES[source][::2])
    create_job().catch_up()
    write_parquet(tmp_path / "in" / "second.parquet", source, TABLES[source][1::2])
    for inject_failure in (
        stopping_before_the_result_is_written,
        stopping_after_everything_is_written,
    ):
        with pytest.raises(StreamingQueryException, match="stopped"):
            inject_failure(create_job()).catch_up()
    columns, expected = run_sql(messy_dir, sql_of(name))
    assert_same_rows(create_job().catch_up().select(*columns), expected)

    if (tmp_path / "out" / "quarantine").exists():
        invalid_rows_sql = f"SELECT line_id, status FROM ({sql_of('review_json_load')}) WHERE status <> 'ok'"
        quarantined_df = VersionedTable(spark, tmp_path / "out" / "quarantine").read()
        assert_same_rows(
            quarantined_df.select("line_id", "status"),
            run_sql(messy_dir, invalid_rows_sql)[1],
        )


def test_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    hot_row = ("r1", "u", "a", 5.0, "2018", "")
    other_row = ("r2", "u", "b", 5.0, "2018", "")
    write_parquet(
        tmp_path / "in" / "copies.parquet", "reviews", [hot_row] * 50_000 + [other_row]
    )
    job = reviews.prolific_user_tracker(
        read_stream(spark, str(tmp_path / "in"), "reviews"), str(tmp_path / "out"), 1
    )
    query = job.start()
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert (
        sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in operators
        )
        < 10
    )
    assert_same_rows(job.result.read(), [("u", 2)])


def test_pair_tracker_pairs_only_updated_baskets_and_probes_long_baskets(
    spark, tmp_path
):
    batches = [
        {"u1": "hab", "u2": "hc", "giant": "ha"},
        {"u3": "bc", "giant": "bxyz"},
        {"u3": "h", "giant": "c"},
    ]
    items_by_user, counts_table = {}, VersionedTable(spark, tmp_path / "out" / "counts")
    for batch_id, batch in enumerate(batches):
        rows = [
            ("r", user, item, 5.0, "2018", "")
            for user, items in batch.items()
            for item in items
        ]
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "reviews", rows)
        items_by_user |= {
            user: items_by_user.get(user, "") + items for user, items in batch.items()
        }
        supports = Counter(
            pair
            for items in items_by_user.values()
            for pair in combinations(sorted(items), 2)
        )
        job = baskets.pair_tracker(
            read_stream(spark, str(tmp_path / "in"), "reviews"),
            str(tmp_path / "out"),
            2,
            4,
        )
        assert_same_rows(
            job.catch_up(), [(*pair, n) for pair, n in supports.items() if n >= 2]
        )
    assert_same_rows(
        spark.read.parquet(counts_table.folders()[-1]).select("item_a", "item_b"),
        [("b", "h"), ("c", "h")],
    )
    assert counts_table.read().filter("item_b = 'z'").count() == 0


def test_item_pairs_are_counted_only_after_item_becomes_frequent(spark, tmp_path):
    batches = [{"u1": "abcx", "u2": "ab"}, {"u3": "ac"}]
    expected_counts = [[("a", "b", 2)], [("a", "b", 2), ("a", "c", 2), ("b", "c", 1)]]
    for batch_id, (batch, expected) in enumerate(zip(batches, expected_counts)):
        rows = [
            ("r", user, item, 5.0, "2018", "")
            for user, items in batch.items()
            for item in items
        ]
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "reviews", rows)
        job = baskets.pair_tracker(
            read_stream(spark, str(tmp_path / "in"), "reviews"),
            str(tmp_path / "out"),
            2,
        )
        assert_same_rows(job.catch_up(), [pair for pair in expected if pair[2] >= 2])
        assert_same_rows(
            VersionedTable(spark, tmp_path / "out" / "counts").read(), expected
        )


def test_multi_file_table_is_streamed_in_place(spark, messy_dir, tmp_path):
    for part in range(5):
        write_parquet(
            tmp_path / "reviews.parquet" / f"{part}.parquet",
            "reviews",
            TABLES["reviews"][part::5],
        )
    write_parquet(tmp_path / "businesses.parquet", "businesses", TABLES["businesses"])
    name = "stream_category_ranking"
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_sql(messy_dir, sql_of(name))[1]
    )


def _make_feed_line(line_id, received_day, review_id, business_id, stars, review_date):
    ids = {"review_id": review_id, "user_id": "u", "business_id": business_id}
    record = {**ids, "stars": stars, "date": review_date, "text": ""}
    return line_id, datetime(2020, 1, received_day), json.dumps(record)


def test_daily_ratings_apply_review_updates_and_ignore_stale_versions(spark, tmp_path):
    day = date(2020, 1, 1)
    steps = [
        (
            [
                _make_feed_line(1, 8, "r1", "a", 5, "2020-01-01"),
                _make_feed_line(2, 9, "r2", "a", 2, "2020-01-01"),
            ],
            [("a", day, 2, 3.5, 1)],
        ),
        (
            [
                _make_feed_line(3, 20, "r1", "b", 4, "2020-01-01"),
                _make_feed_line(4, 20, "r2", "a", 2, "2020-02-30"),
            ],
            [("b", day, 1, 4.0, 1)],
        ),
        (
            [
                _make_feed_line(5, 10, "r1", "a", 1, "2020-01-01"),
                _make_feed_line(0, 20, "r2", "a", 1, "2020-01-01"),
            ],
            [("b", day, 1, 4.0, 1)],
        ),
    ]
    for batch_id, (lines, expected) in enumerate(steps):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", "review_feed", lines)
        stream_df = read_stream(spark, str(tmp_path / "in"), "review_feed")
        assert_same_rows(
            feeds.daily_ratings(stream_df, str(tmp_path / "out")).catch_up(), expected
        )


def test_state_extract_writes_plain_csv_with_header(spark, messy_dir, tmp_path):
    write_parquet(tmp_path / "in" / "all.parquet", "review_feed", TABLES["review_feed"])
    stream_df = read_stream(spark, str(tmp_path / "in"), "review_feed")
    job = feeds.state_extract(
        stream_df, load(spark, messy_dir, "businesses"), str(tmp_path / "out")
    )
    query = job.start()
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [job.result.read().count()]
    parts = [
        part for folder in job.result.folders() for part in Path(folder).glob("*.csv")
    ]
    assert {part.read_text().splitlines()[0] for part in parts} == {
        "user_id,business_id,review_id"
    }
