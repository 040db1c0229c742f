"""Tests for the results and query plans of materialization, skewed joins and rankings."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, length, spark_partition_id

from basketloom.operators.categories import top_categories
from basketloom.operators.layout import describe_partitions, repartition_by_key
from basketloom.operators.similarity.minhash import compute_signatures
from basketloom.plans import ranking
from basketloom.plans.materialize import (
    checkpoint_folder,
    materialize,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from basketloom.plans.ranking import top, top_per_group, with_position
from basketloom.plans.skew import tiled_join, tiled_pairs, with_group_size
from basketloom.queries.catalog import QUERIES
from basketloom.sources.tables import load
from tests.helpers import (
    assert_same_rows,
    broadcasts_exploded_rows,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
    written_plans,
)

# Settings under which a few megabytes behave like a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def _make_stub_session(master, conf):
    """Return a stub SparkSession with the given master and configuration."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        checkpoint_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(_make_stub_session("yarn", {}))


def test_scratch_scope_deletes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(urlparse(checkpoint_folder(spark)).path)
            and scoped_path.exists()
        )
    assert not scoped_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(("n_rows", "total"), [(10, 45), (0, None)])
def test_materialize_collects_metrics_during_write(spark, n_rows, total):
    df, metrics = materialize_with_metrics(
        spark.range(n_rows).distinct(), total=F.sum("id"), n=count("*")
    )
    assert (df.count(), metrics) == (n_rows, {"total": total, "n": n_rows})


def test_with_group_size_splits_skewed_key_across_tasks(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "xxhash64(id) AS x"
    )

    def aggregate_by_key(sized_df):
        return sized_df.groupBy("key").agg(F.max("n"), F.max("x"))

    with settings(spark, LARGE_DATA_SETTINGS):
        baseline_df = aggregate_by_key(
            df.join(df.groupBy("key").agg(count("*").alias("n")), "key")
        )
        skew_aware_df = aggregate_by_key(with_group_size(df, ["key"], "n"))
        assert "skew=true" not in get_final_plan(baseline_df)
        assert "skew=true" in get_final_plan(skew_aware_df)
        assert_same_rows(skew_aware_df, baseline_df)


def test_compute_signatures_splits_skewed_set_across_tasks(spark):
    members_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "id AS item"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        signatures_df = compute_signatures(members_df, "key", n_hashes=4)
        assert "AQEShuffleRead skewed" in get_final_plan(signatures_df)
    assert_same_rows(
        signatures_df, compute_signatures(members_df.coalesce(1), "key", n_hashes=4)
    )


def test_release_deletes_materialized_table(spark):
    df = materialize(spark.range(3))
    part_path = Path(urlparse(df.inputFiles()[0]).path)
    release(df)
    assert not part_path.parent.exists() and part_path.parent.parent.exists()


def _max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left_df = create_df(
        spark,
        "key string, a int",
        [("hot", n % 90) for n in range(100)] + [("x", 1), ("left", 2), (None, 3)],
    )
    right_df = create_df(
        spark,
        "key string, b int",
        [("hot", n) for n in range(100)] + [("x", 1), ("right", 2), (None, 3)],
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_side=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert _max_partition_share(joined_df) < 0.3


def test_tiled_pairs_returns_all_pairs_and_distributes_large_groups(spark):
    groups = {"large": range(150), "small": range(3), "single": range(1)}
    df = create_df(
        spark,
        "g string, v int, n int",
        [(g, v, len(values)) for g, values in groups.items() for v in values],
    )
    pairs_df = tiled_pairs(df, ["g"], "v", "n", tile_side=10)
    assert_same_rows(
        pairs_df,
        [
            (g, *pair)
            for g, values in groups.items()
            for pair in combinations(values, 2)
        ],
    )
    assert _max_partition_share(pairs_df) < 0.3


def test_positions_are_consecutive_across_partitions_and_reset_per_level(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 100)
    values = [
        (level, n)
        for level, size in {1: 500, 2: 1, 5: 300}.items()
        for n in range(size)
    ]
    df = create_df(spark, "level int, n int", values).repartition(5)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            with_position(df, ["n"], level="level"),
            [(level, n, n + 1) for level, n in values],
        )
        global_rank_df = with_position(df, [desc("level"), desc("n")])
        assert_same_rows(
            global_rank_df,
            [
                (*row, position)
                for position, row in enumerate(reversed(values), start=1)
            ],
        )
        assert _max_partition_share(global_rank_df) < 0.2


def test_repartition_by_key_uses_custom_hash(spark):
    df = create_df(
        spark, "key string", [("a",), ("b",), ("abc",), ("abcdef",), (None,)]
    )
    partitioned_df, counts = describe_partitions(
        repartition_by_key(df, "key", 5, hash_of=length)
    )
    assert counts == [1, 3, 0, 1, 0]
    assert dict(collect_rows(partitioned_df.select("key", "partition_id"))) == {
        "a": 1,
        "b": 1,
        "abc": 3,
        "abcdef": 1,
        None: 0,
    }


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS g", "id")
    assert "row_number(), 2, Partial" in get_final_plan(
        top_per_group(df, ["g"], ["id"], 2)
    )
    assert "TakeOrderedAndProject" in get_final_plan(top(df, [desc("id")], 2))


def test_category_ranking_prunes_columns_and_pushes_down_filters(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            top_categories(
                load(spark, data_dir, "reviews"), load(spark, data_dir, "businesses")
            )
        )
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert "PushedFilters: [IsNotNull(stars)" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_words_per_category",
        "category_audience_overlap",
        "closed_and_maximal_itemsets",
        "reviewer_rings",
    ],
)
def test_exploded_rows_of_unknown_size_are_not_broadcast(spark, messy_dir, name):
    with written_plans() as plans:
        materialize(QUERIES[name](spark, str(messy_dir)))
    assert not any(map(broadcasts_exploded_rows, plans))
