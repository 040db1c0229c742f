"""Tests for file readers, versioned tables and JSON reports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from basketloom.plans.ranking import with_position
from basketloom.sources import export, versioned
from basketloom.sources.csv_folder import write_csv_folder
from basketloom.sources.csv_lines import read_pairs, read_visits
from basketloom.sources.json_lines import read_businesses, read_reviews, read_stopwords
from basketloom.sources.reports import RowList, json_tuple, write_report
from basketloom.sources.versioned import VersionedTable, publish
from tests.helpers import assert_same_rows, create_df, collect_rows, settings


def test_missing_review_fields_are_null_and_extra_fields_are_ignored(spark, tmp_path):
    (tmp_path / "r.json").write_text(
        '{"user_id": "u", "stars": 4, "votes": {"funny": 1}}\n\n'
    )
    assert collect_rows(read_reviews(spark, str(tmp_path))) == [
        (None, "u", None, 4.0, None, None)
    ]


def test_inferred_schema_keeps_all_fields_and_adds_missing_columns(spark, tmp_path):
    (tmp_path / "b.json").write_text('{"business_id": "b", "seats": 4}\n')
    row = read_businesses(spark, str(tmp_path), infer_schema=True).first()
    assert row.asDict() == {
        "business_id": "b",
        "seats": 4,
        "state": None,
        "categories": None,
    }


@pytest.mark.parametrize(
    "line",
    [
        "not json",
        '{"user_id": "u", "text": "cut',
        "{'user_id': 'u'}",
        "{},{}",
        "{}]",
        "{},{}]",
        "null",
    ],
)
def test_malformed_json_line_fails_read(spark, tmp_path, line):
    (tmp_path / "r.json").write_text('{"user_id": "u"}\n' + line)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_reviews(spark, str(tmp_path)).select("user_id").collect()


def test_stopwords_are_read_verbatim(spark, tmp_path):
    (tmp_path / "stopwords").write_text('the\nView\n\nand \n"a,b"\n')
    assert_same_rows(
        read_stopwords(spark, str(tmp_path)),
        [("the",), ("View",), ("",), ("and ",), ('"a,b"',)],
    )


def test_read_visits_treats_only_first_line_of_each_file_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'y,u,b\n 2017,1, 2\t\ny,u,b\n2017,,"3",extra\n2017,short\n\n'
    )
    (tmp_path / "b.csv").write_text("\n2017,4,4\n")
    (tmp_path / "c.csv").write_text("2017,5,5\n" * 3)
    (tmp_path / "d.csv").write_text("2017,6,6\n")
    file_a_rows = [("2017", "1", " 2", 1), ("y", "u", "b", 1), ("2017", "", '"3"', 1)]
    assert_same_rows(
        read_visits(spark, str(tmp_path)),
        [*file_a_rows, ("2017", "4", "4", 1), ("2017", "5", "5", 2)],
    )


def test_read_pairs_drops_per_file_header_in_every_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "u,b\n" + "".join(f" {n},x \nu,b\nshort\n" for n in range(50))
    )
    (tmp_path / "b.csv").write_text("user,business\nu,b\n,\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        pairs_df = read_pairs(spark, str(tmp_path))
        assert_same_rows(
            pairs_df, [(f" {n}", "x ") for n in range(50)] + [("u", "b"), ("", "")]
        )


def test_large_file_export_round_trips_through_part_files(spark):
    lines = [
        (1, 1, "2017,head,er"),
        *((1, n, f"2017,{n},x") for n in range(2, 30)),
        (2, 2, "2017,headless,x"),
    ]
    path = export.write_csv_files(
        create_df(spark, "visit_lines", lines[::-1]), lines_per_file=10
    )
    assert len(spark.read.text(path).inputFiles()) == 4
    assert_same_rows(
        read_visits(spark, path), [(*line.split(","), 1) for _, _, line in lines[1:]]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path).replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "IF(id < 99, id, raise_error('stopped')) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert_same_rows(table.replace(spark.range(5, 6)).read(), [(5,)])


def test_table_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = VersionedTable(spark, tmp_path)
    first_version_dirs = table.replace(spark.range(1)).folders()
    assert table.replace(spark.range(2)).superseded() == []
    assert table.replace(spark.range(3)).superseded() == first_version_dirs
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()
    assert VersionedTable(spark, tmp_path, schema="a int").read().count() == 0
    assert publish(
        create_df(spark, "a int, b int", []), str(tmp_path), ["a"]
    ).columns == ["a", "b"]


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_replaces_and_deletes_rows_idempotently(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", compact_after)
    table = VersionedTable(spark, tmp_path)
    table.replace(
        create_df(
            spark,
            "k string, v int",
            [("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1), (None, 1)],
        )
    )

    def upsert(version, *rows):
        table.upsert(
            create_df(spark, "k string, v int, gone boolean", rows),
            ["k"],
            version,
            deleted="gone",
        )

    upsert(1, ("a", 3, False), ("c", 0, True), ("d", 1, False))
    upsert(2, ("d", 0, True), (None, None, False))
    upsert(2, ("replayed", 9, False))
    upsert(3, ("c", 4, False))
    assert_same_rows(
        table.read(), [("a", 3), ("b", 1), ("b", 1), ("c", 4), (None, None)]
    )
    assert_same_rows(
        table.read(before=2, matching=create_df(spark, "k string", [("c",), ("d",)])),
        [("d", 1)],
    )
    assert len(table.folders()) == (2 if compact_after == 2 else 4)


def test_appends_are_compacted_and_head_is_resolved_without_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = VersionedTable(spark, tmp_path).append(spark.range(1), 0)
    dir_counts = []
    with monkeypatch.context() as scoped_patch:
        scoped_patch.delattr(versioned.files, "list_backwards")
        for n in range(1, 5):
            dir_counts.append(
                len(table.append(spark.range(n, n + 1), 10 * n).folders())
            )
        assert_same_rows(table.read(before=25), [(0,), (1,), (2,)])
    assert dir_counts == [1, 2, 1, 2]
    (tmp_path / "head.json").unlink()
    assert_same_rows(table.read(), [(n,) for n in range(5)])


def test_csv_folder_contains_only_last_successful_write(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("mine")
    write_csv_folder(spark.range(50, numPartitions=5), str(tmp_path))
    write_csv_folder(spark.range(7, 9, numPartitions=1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_csv_folder(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
            str(tmp_path),
        )
    assert_same_rows(
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True),
        [("7",), ("8",)],
    )
    assert (tmp_path / "_notes.txt").read_text() == "mine"


@pytest.mark.parametrize("read", [read_pairs, read_visits])
def test_reading_empty_or_partially_overwritten_dir_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))
    (tmp_path / "part-0000000.csv").write_text("u,b\n1,2\n")
    (tmp_path / "_status.json").write_text('{"finished": false}')
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))


def test_csv_table_round_trips_arbitrary_strings(spark, tmp_path):
    values = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "cr\rlf\r\n",
        "#note",
        "é",
        "a",
    ]
    rows = [(a, b) for a in values for b in values if b is not None]
    table = VersionedTable(spark, tmp_path, "csv").append(
        create_df(spark, "a string, b string", rows)
    )
    assert_same_rows(table.read(), rows)


@pytest.mark.parametrize("in_parts", [True, False])
@pytest.mark.parametrize("max_rows", [1000, 10**9], ids=["one task", "many tasks"])
def test_report_is_single_json_file_unless_parts_are_requested(
    spark, tmp_path, in_parts, max_rows
):
    nested = [[[f'"é\n{n}', n] for n in range(size)] for size in (300, 1, 2)]
    rows = [
        (level, text, n)
        for level, pairs in enumerate(nested, start=1)
        for text, n in pairs
    ]
    shuffled_df = create_df(spark, "size int, text string, n int", rows).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_position(shuffled_df, ["n"], level="size", max_rows=max_rows)
    report = {
        "first": {"plain": [1]},
        "nested": RowList(ranked_df, json_tuple("text", "n"), level="size"),
        "flat": RowList(ranked_df.filter("size = 1"), col("n").cast("string")),
        "no levels": RowList(ranked_df.limit(0), lit("0"), level="size"),
        "no rows": RowList(ranked_df.limit(0), lit("0")),
    }
    path = tmp_path / "new folder" / "report.json"
    write_report(spark, str(path), {"earlier": True})
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "50"}):
        write_report(spark, str(path), report, in_parts)

    actual = json.loads(path.read_text())
    if in_parts:
        assert len(actual["report_parts"]) > 1
        actual = json.loads(
            "".join(Path(part).read_text() for part in actual["report_parts"])
        )
    else:
        assert [
            entry.name for entry in path.parent.iterdir() if entry.suffix != ".crc"
        ] == ["report.json"]
    expected_lists = {
        "nested": nested,
        "flat": list(range(300)),
        "no levels": [],
        "no rows": [],
    }
    assert actual == {"first": {"plain": [1]}, **expected_lists}
