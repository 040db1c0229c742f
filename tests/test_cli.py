"""CLI tests for table and streaming jobs. The report jobs are tested through the CLI elsewhere."""

from __future__ import annotations

import pytest

from basketloom.cli import BATCH_JOBS, STREAM_JOBS, main
from basketloom.queries.catalog import sql_of
from basketloom.session import get_session
from basketloom.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, run_sql, settings, write_parquet
from tests.messy import make_messy_tables


@pytest.mark.parametrize("job", [*BATCH_JOBS, *STREAM_JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: basketloom {job}" in capsys.readouterr().out


def test_table_job_reads_parquet_paths(spark, messy_dir, tmp_path):
    inputs = f"--businesses {messy_dir}/businesses.parquet --feed {messy_dir}/business_feed.parquet"
    main(f"merge-businesses {inputs} --output-dir {tmp_path}".split())
    columns, expected = run_sql(messy_dir, sql_of("business_feed_merge"))
    assert_same_rows(
        VersionedTable(spark, tmp_path / "rows").read().select(*columns), expected
    )


def test_stream_job_resumes_from_checkpoint(spark, messy_dir, tmp_path):
    inputs = f"--feed {tmp_path}/in --stopwords {messy_dir}/stopwords.parquet"
    for part in range(2):
        write_parquet(
            tmp_path / "in" / f"{part}.parquet",
            "review_feed",
            make_messy_tables()["review_feed"][part::2],
        )
        main(f"stream-top-words {inputs} --output-dir {tmp_path}/out".split())
    expected = run_sql(messy_dir, sql_of("stream_top_words"))[1]
    assert_same_rows(
        VersionedTable(spark, tmp_path / "out" / "result").read(), expected
    )


def test_catalog_query_writes_to_output_path(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "input_quality_audit",
            "--data-dir",
            data_dir,
            "--output-path",
            str(tmp_path),
        ]
    )
    assert VersionedTable(spark, tmp_path).read().count() == 14


def test_unknown_query_lists_available_queries(spark, data_dir):
    with pytest.raises(SystemExit, match="word_counts"):
        main(["query", "--name", "nothing", "--data-dir", data_dir])


def test_get_session_does_not_override_cluster_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert get_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
