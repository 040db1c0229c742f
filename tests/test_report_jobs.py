"""End-to-end CLI tests for the report jobs, using inputs small enough to verify by hand."""

from __future__ import annotations

import json

import pytest

from basketloom.cli import main
from basketloom.jobs.itemset_reports import write_state_itemsets
from tests.helpers import assert_same_rows

# These reviews, businesses and visits are synthetic test data.
REVIEWS = [
    ("u1", "b1", 5.0, "2018-01-05", "Great food, great view!"),
    ("u1", "b1", 3.0, "2018-03-01", "The food (again)."),
    ("u1", "b2", 2.0, "2017-07-09", "slow"),
    ("u2", "b1", 4.0, "2018-05-02", "Good.Food  \n don't\nstop"),
    ("u2", "b3", 2, "2017-02-11", "meh"),
    ("u3", "b4", 1.0, "2016-12-31", "bad"),
    ("u3", "b9", 2.0, "2017-10-10", "orphan"),
    ("u4", "b2", 5.0, "2016-06-06", ""),
]
BUSINESSES = [
    ("b1", "NV", "Food, Cafes, Bars"),
    ("b2", "AZ", "Food"),
    ("b3", "NV", None),
    ("b4", "nv", "Spa,Gym"),
    ("b5", "NV", "Unreviewed"),
]
PAIR_LINES = [
    "1,10",
    "1,2",
    "1,2",
    "1,9",
    "2,10",
    "2,2",
    "2,9",
    "3,10",
    "3,2",
    "4,2",
    "4,7",
]
EXPECTED_ITEMSETS = [
    [["10"], ["2"], ["9"]],
    [["10", "2"], ["10", "9"], ["2", "9"]],
    [["10", "2", "9"]],
]


@pytest.fixture
def inputs(spark, tmp_path):
    def to_json_lines(fields, rows):
        return [json.dumps(dict(zip(fields.split(), row))) for row in rows]

    contents = {
        "reviews": to_json_lines("user_id business_id stars date text", REVIEWS),
        "businesses": to_json_lines("business_id state categories", BUSINESSES),
        "stopwords": ["the", "View"],
        "visits": [
            "year,user_id,business_id",
            *(f"2017,{pair}" for pair in PAIR_LINES),
            "2016,4,9",
        ],
        "pairs": ["user_id,business_id", *PAIR_LINES, "user_id,business_id"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    return tmp_path


def run_cli(base_dir, command):
    main(command.replace("@", f"{base_dir}/").split())


def run_and_read_report(base_dir, command):
    run_cli(base_dir, command + " --output-path @out/report.json")
    return json.loads((base_dir / "out" / "report.json").read_text())


def test_summary(inputs):
    assert run_and_read_report(
        inputs,
        "summary --review-path @reviews --stopword-path @stopwords --more-than 2",
    ) == {
        "A": 5,
        "B": 1,
        "C": [[2018, 3], [2017, 3], [2016, 2]],
        "D": 3,
        "E": ["food", "great", "again", "don't\nstop", "goodfood", "view"],
    }


def test_top_categories_are_weighted_by_review(inputs):
    report = run_and_read_report(
        inputs, "top-categories --review-path @reviews --business-path @businesses"
    )
    assert report == {
        "result": [["Bars", 4.0], ["Cafes", 4.0], ["Food", 3.8], ["Spa,Gym", 1.0]]
    }


@pytest.mark.parametrize("placement", ["", "--n-partitions 1", "--n-partitions 20"])
@pytest.mark.parametrize(
    ("more_than", "users"), [(1, [["u1", 2], ["u2", 2], ["u3", 2]]), (2, [])]
)
def test_prolific_users_count_distinct_businesses(inputs, placement, more_than, users):
    report = run_and_read_report(
        inputs,
        f"prolific-users --review-path @reviews --more-than {more_than} {placement}",
    )
    assert sorted(report["result"]) == users
    assert sum(report["n_items"]) == len(users)
    assert len(report["n_items"]) == report["n_partitions"]
    assert not placement or placement == f"--n-partitions {report['n_partitions']}"


def test_state_extract_keeps_duplicates_overwrites_output_and_can_be_mined(inputs):
    command = "state-pairs --review-path @reviews --business-path @businesses --output-dir @new/folder"
    run_cli(inputs, command + " --state AZ --single-file")
    run_cli(inputs, command)
    header, *lines = (
        (inputs / "new" / "folder" / "user_business.csv").read_text().splitlines()
    )
    assert (header, sorted(lines)) == (
        "user_id,business_id",
        ["u1,b1", "u1,b1", "u2,b1", "u2,b3"],
    )
    parts = (inputs / "new" / "folder" / "user_business").rglob("*.csv")
    assert sorted(
        line for part in parts for line in part.read_text().splitlines()[1:]
    ) == sorted(lines)
    for name in ("user_business", "user_business.csv"):
        mining_command = f"active-user-itemsets --input-path @new/folder/{name} --larger-than 0 --min-support 2"
        assert run_and_read_report(inputs, mining_command)["Frequent Itemsets"] == [
            [{"itemset": ["b1"], "support": 2}]
        ]


@pytest.mark.parametrize(
    "command",
    [
        "summary --stopword-path @stopwords",
        "top-categories --business-path @businesses",
        "prolific-users",
        "prolific-users --n-partitions 2",
    ],
)
@pytest.mark.parametrize(
    "line",
    # These lines are intentionally malformed.
    [
        '{"user_id": "u", "business_id": "b1", "stars": 1} garbage{{',
        '{"user_id": "u", "business_id": "b1"}{"user_id": "u", "business_id": "b2"}',
        '{"user_id": null, "business_id": null, "stars": null, "text": "cut',
    ],
    ids=["trailing text", "glued records", "cut off after nulls"],
)
def test_malformed_json_line_fails_job(inputs, command, line):
    with (inputs / "reviews").open("a") as reviews_file:
        reviews_file.write(line)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run_and_read_report(inputs, f"{command} --review-path @reviews")


@pytest.mark.parametrize(
    ("options", "levels"),
    [
        ("--min-support 2", EXPECTED_ITEMSETS),
        ("--min-support 1/2 --method apriori", EXPECTED_ITEMSETS),
        ("--min-support 3 --side business", [[["1"], ["2"]], [["1", "2"]]]),
        ("--min-support 5", []),
        ("--year 1999", []),
    ],
)
def test_yearly_itemsets(inputs, options, levels):
    report = run_and_read_report(
        inputs, f"yearly-itemsets --input-path @visits {options}"
    )
    assert list(report) == ["Candidates", "Frequent Itemsets", "Runtime"]
    assert report["Candidates"] == report["Frequent Itemsets"] == levels


def test_chunking_adds_candidates_without_changing_frequent_itemsets(inputs):
    report = run_and_read_report(
        inputs, "yearly-itemsets --input-path @visits --min-support 2 --n-chunks 50"
    )
    assert report["Frequent Itemsets"] == EXPECTED_ITEMSETS
    singletons, pairs, triples = EXPECTED_ITEMSETS
    assert report["Candidates"] == [
        sorted([*singletons, ["7"]]),
        sorted([*pairs, ["2", "7"]]),
        triples,
    ]


def test_small_baskets_are_dropped_before_counting_support(inputs):
    report = run_and_read_report(
        inputs,
        "active-user-itemsets --input-path @pairs --larger-than 2 --min-support 2 --method pcy",
    )
    assert report["Candidates"] == EXPECTED_ITEMSETS
    expected = [
        [{"itemset": items, "support": 2} for items in level]
        for level in EXPECTED_ITEMSETS
    ]
    assert report["Frequent Itemsets"] == expected


def test_restart_reuses_only_complete_up_to_date_extract(spark, inputs):
    def mine_itemsets(state):
        paths = [str(inputs / name) for name in ("reviews", "businesses", "out")]
        return write_state_itemsets(
            spark, *paths, state, larger_than=0, min_support=2
        ).select("itemset", "support")

    part = inputs / "out" / "user_business" / "part-0000000.csv"
    part.parent.mkdir(parents=True)
    part.write_text("user_id,business_id\nx,stale\ny,stale\n")
    for state, business, is_reused in [
        ("NV", "b1", False),
        ("NV", "b1", True),
        ("AZ", "b2", False),
    ]:
        previous_mtime = part.stat().st_mtime_ns
        assert_same_rows(mine_itemsets(state), [((business,), 2)])
        assert (part.stat().st_mtime_ns == previous_mtime) == is_reused

    (inputs / "businesses").write_text('{"business_id": "b1", "state": "AZ"}\n')
    assert_same_rows(mine_itemsets("AZ"), [(("b1",), 2)])
