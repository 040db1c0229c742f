"""Compare column expressions with plain Python reference implementations."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from basketloom.functions.dates import parse_date, in_year, extract_year
from basketloom.functions.hashing import portable_bucket
from basketloom.functions.text import (
    PUNCTUATION,
    WHITE_SPACE,
    split_categories,
    strip,
    distinct_words,
)
from basketloom.operators.quality import discover_schema
from basketloom.operators.words import tokenize
from basketloom.sources.feeds import REVIEW_FIELDS, parse_review_feed
from tests.helpers import assert_same_rows, create_df, collect_rows

TEXT_STRATEGY = st.text(
    PUNCTUATION + WHITE_SPACE + "    aB'-~\x7f​İΣßé\U0001f35c", max_size=30
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@example(["Good.Food  \n don't\nstop", "ΟΔΟΣ İstanbul", "", " \xa0 "])
@given(st.lists(TEXT_STRATEGY, min_size=50, max_size=100))
def test_tokenization_matches_python_string_semantics(spark, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    punctuation_table = str.maketrans("", "", PUNCTUATION)
    words_per_text = [
        [
            word
            for word in text.translate(punctuation_table).lower().split(" ")
            if word.strip()
        ]
        for text in texts
    ]
    assert_same_rows(
        tokenize(df, None), [(word,) for words in words_per_text for word in words]
    )
    assert collect_rows(df.select(distinct_words("text"), strip("text"))) == [
        (tuple(sorted(set(words))), text.strip())
        for words, text in zip(words_per_text, texts)
    ]


def test_categories_split_on_comma_space_delimiter_only(spark):
    df = create_df(
        spark, "c string", [("A, B, A",), ("A,B",), ("A,  B, ",), ("",), (None,)]
    )
    assert [row[0] for row in df.select(split_categories("c")).collect()] == [
        ["A", "B", "A"],
        ["A,B"],
        ["A", " B", ""],
        [""],
        None,
    ]


def test_malformed_dates_return_null_instead_of_failing(spark):
    expected = [
        ("2018-03-01 10:00:00", 2018, date(2018, 3, 1)),
        ("2020-02-29x", 2020, date(2020, 2, 29)),
        ("2018-02-30", 2018, None),
        ("2018-3-1", 2018, None),
        ("0000-01-01", 0, None),
        (" 2018-03-01", None, None),
        ("٢٠١٨-01-01", None, None),
        ("201", None, None),
        (None, None, None),
    ]
    df = create_df(spark, "date string", [row[:1] for row in expected])
    assert (
        collect_rows(df.select("date", extract_year("date"), parse_date("date")))
        == expected
    )


def test_year_functions_accept_timestamp_columns(spark):
    df = create_df(spark, "date timestamp_ntz", [(datetime(2018, 3, 1, 10),)])
    assert collect_rows(df.select(extract_year("date"), in_year("date", 2018))) == [
        (2018, True)
    ]


def test_portable_bucket_matches_python_md5(spark):
    keys = ["", "u1", "é\U0001f35c"]
    buckets = create_df(spark, "key string", [(key,) for key in [*keys, None]]).select(
        portable_bucket("key", 1009)
    )
    assert collect_rows(buckets) == [
        (int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 1009,) for key in keys
    ] + [(0,)]


def _reference_parse_line(line):
    """Return a feed line's status and fields using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    null_fields = (None,) * len(REVIEW_FIELDS)
    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ("malformed" if line.strip() else "blank", *null_fields)
    field_types = {
        name: (int, float) if name == "stars" else (str,) for name in REVIEW_FIELDS
    }
    if any(
        type(record.get(name)) not in allowed_types
        for name, allowed_types in field_types.items()
    ):
        return ("incomplete", *null_fields)
    return (
        "ok",
        *(
            float(record[name]) if name == "stars" else record[name]
            for name in REVIEW_FIELDS
        ),
    )


def test_feed_parsing_matches_strict_json_parser(spark):
    # The review is synthetic, and the other lines are deliberately corrupted copies of it.
    valid_line = '{"review_id":"r","user_id":"","business_id":"b","stars":4,"date":"d","text":"\\u00e9\\n","x":[{"y":null}]}'
    lines = [
        valid_line,
        f" {valid_line}\t",
        "",
        "\xa0",
        "null",
        '""',
        "{}",
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
    ]
    lines += [
        valid_line + suffix
        for suffix in (
            "x",
            valid_line,
            f",{valid_line}",
            "]",
            "}",
            ",",
            '],"seal":0}',
            "//",
        )
    ]
    edge_case_stars = ("4.0", "-4e-1", "1" * 40, '"4"', "true", "NaN", "04", "[4]")
    lines += [valid_line.replace(":4", f":{stars}") for stars in edge_case_stars]
    edge_case_ids = (
        "5",
        "null",
        "{}",
        '"r","review_id":7',
        '7,"review_id":"r"',
        '"\t"',
    )
    lines += [valid_line.replace('"r"', value) for value in edge_case_ids]
    lines += [
        valid_line.replace("text", "Text"),
        valid_line.replace('"y":null', '"y":1,"y":2'),
    ]
    rng = random.Random(0)
    for _ in range(600):
        offset = rng.randrange(len(valid_line))
        lines.append(
            valid_line[:offset]
            + rng.choice(["", *'{}[]",:\\ 1e'])
            + valid_line[offset + rng.choice([0, 1, 1, 200]) :]
        )

    feed = create_df(
        spark,
        "review_feed",
        [(n, datetime(2020, 1, 1), line) for n, line in enumerate(lines)],
    )
    parsed = collect_rows(
        parse_review_feed(feed).orderBy("line_id").select("status", *REVIEW_FIELDS)
    )
    assert dict(zip(lines, parsed)) == {
        line: _reference_parse_line(line) for line in lines
    }


def test_schema_discovery_infers_types_from_json_literals(spark):
    lines = [
        '{"whole": 1, "mixed": 1, "spelled": 4.0, "any": 1, "deep": {"er": {"est": true}}, "list": [{"hidden": 1}]}',
        '{"whole": 123456789012345678901234567890, "mixed": 1e2, "any": {"x": null}, "deep": null, "Whole": "1"}',
        '{"a.b": 1, "a": {"b": 2}}',
        '{"whole": NaN}',
        '{"whole": 1.5} trailing',
        '[{"whole": 1.5}]',
    ]
    inferred_schema = discover_schema(
        create_df(spark, "line string", [(line,) for line in lines]).repartition(
            3, col("line")
        )
    )
    assert_same_rows(
        inferred_schema,
        [
            ("whole", "long", 2, 0),
            ("Whole", "string", 1, 0),
            ("mixed", "double", 2, 0),
            ("spelled", "double", 1, 0),
            ("any", "string", 2, 0),
            ("any.x", "string", 1, 1),
            ("deep", "struct", 2, 1),
            ("deep.er", "struct", 1, 0),
            ("deep.er.est", "boolean", 1, 0),
            ("list", "array", 1, 0),
            ("a", "struct", 1, 0),
            ("a.b", "long", 1, 0),
        ],
    )
