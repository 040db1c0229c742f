"""Test that corpus queries return the same rows when shuffle output is lost mid-run, as on executor failure."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from basketloom.llm import queries
from tests.llm.corpora import collect_multiset


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output each time a job starts. Yield the IDs of the affected jobs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def drop_shuffle_output():
        while not stop_event.wait(0.001):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnHost(host)
                affected_job_ids.update(new_job_ids)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def count_retried_stages(spark, job_ids):
    status_tracker = spark.sparkContext.statusTracker()
    stages = [
        status_tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    ]
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.fixture
def several_waves(spark):
    """Configure more tasks per stage than cores, so that some tasks start after shuffle output is lost."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 3),
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


# Some queries sample range boundaries, assign row numbers or rely on row order within a task, all of which can change on retry.
@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_strings,
        queries.packed_pieces,
        queries.embedding_duplicates,
        queries.token_round_trip,
        queries.repeated_passages,
        queries.simhash_duplicates,
        queries.toxicity_scores,
        queries.page_articles,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_dir, several_waves, query
):
    expected = collect_multiset(query(spark, data_dir), "*")
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = collect_multiset(query(spark, data_dir), "*")
    assert actual == expected
    if not count_retried_stages(spark, affected_job_ids):
        pytest.skip("every loss came after its stage had read the shuffle")
