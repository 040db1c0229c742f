"""Generate small test tables with frequent data quality issues and ties. All values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

USER_IDS = [
    None,
    "",
    " u",
    "U1",
    "u,2",
    'u"3',
    "10",
    "2",
    "ｚ",
    "\U0001f35c",
    *(f"u{n}" for n in range(110)),
]
BUSINESS_IDS = [
    "b0",
    None,
    "",
    "B1",
    "b 1",
    'b"2',
    "10",
    "2",
    "ｚ",
    "\U0001f35c",
    *(f"b{n}" for n in range(1, 70)),
]
STATES = ["NV", "NV", "NV", "AZ", "nv", "NV ", "NV\n", "", None]
EDGE_CASE_CATEGORIES = ["Food, Food", "Food,Bars", "Bars,  Spa", "Spa, Food, ", "food"]
CATEGORIES = ["Food, Bars", *EDGE_CASE_CATEGORIES, "Café, Bars, Food", "", None]
STARS = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 5.0, 0.0, 3.5, None]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "02/03/2018",
    " 2018-01-01",
    "2018-02-30",
    "2018",
    "0999-01-01",
    "٢٠١٨-01-01",
]
TEXT_FRAGMENTS = [
    "Good.Food",
    "good",
    "GOOD!",
    "the",
    "The",
    "view",
    "a\tb",
    "\n",
    "\xa0",
    "",
    "(é)",
    "Ｚ",
    "...",
    "don't",
]
INVALID_FEED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    "{}",
    "7",
    "export interrupted",
    '{"review_id":',
    '{"business_id": 5}',
]


def _sample_skewed(rng, values):
    return rng.choices(values, [1 / (rank + 8) for rank in range(len(values))])[0]


def _make_review(rng, review_id):
    day = f"{rng.choice([2017, 2017, 2018, 2018, 2019])}-0{rng.randint(1, 9)}-1{rng.randint(0, 3)}"
    date = (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.1
        else day + rng.choice(["", " 12:00:00"])
    )
    words = rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4))
    words += [f"w{rng.randint(0, 200)}" for _ in range(rng.choice([0, 1, 14]))]
    text = None if rng.random() < 0.05 else " ".join(words)
    return (
        review_id,
        _sample_skewed(rng, USER_IDS),
        _sample_skewed(rng, BUSINESS_IDS),
        rng.choice(STARS),
        date,
        text,
    )


def _make_feed_rows(rng, records):
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    lines += (
        rng.choices(lines, k=len(lines) // 5)
        + INVALID_FEED_LINES
        + [lines[0] + " x", lines[0] * 2, f"[{lines[0]}]"]
    )
    rng.shuffle(lines)
    return [
        (n, datetime(2019, 9, 17) + timedelta(hours=12 * rng.randint(0, 9)), line)
        for n, line in enumerate(lines)
    ]


def _make_file_rows(rng, headers, make_line):
    rows = []
    for file_id, header in enumerate(headers):
        body = [
            rng.choice(["{}"] * 20 + [" {}\t", "{},extra", "{}\xa0"]).format(
                make_line()
            )
            for _ in range(300)
        ]
        body += [*headers, "", "short", "2017,only two"]
        rng.shuffle(body)
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate([header, *body], start=1)
        ]
    rng.shuffle(rows)
    return rows


def make_messy_tables(seed=1):
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    reviews = [_make_review(rng, f"r{n}") for n in range(1100)]
    reviews += [
        (f"c{n}", "copycat", *row[2:])
        for n, row in enumerate(reviews)
        if row[1] == "u5"
    ]
    reviews += [
        (f"t{n}", row[1], "twin", *row[3:])
        for n, row in enumerate(reviews)
        if row[2] == "b9" and n % 5
    ]
    reviews += [
        (f"w{n}", f"u{n // 3}", f"stop{2 - n % 3}", 4.0, f"2018-01-0{n % 3 + 1}", "")
        for n in range(36)
    ]
    known_business_ids = [
        business_id for business_id in BUSINESS_IDS if business_id is not None
    ]
    review_fields = ("review_id", "user_id", "business_id", "stars", "date", "text")
    ids = ["", " 1", '"1"', *map(str, range(1, 40))]

    incoming_reviews = [
        _make_review(rng, f"r{rng.randint(1000, 1200)}") for _ in range(300)
    ]
    incoming_reviews += [
        (rng.choice([row[0], f"pasted{n}"]), *row[1:])
        for n, row in enumerate(reviews[:40])
    ]

    def make_business_record():
        extra_fields = {
            "seats": rng.choice([4, 4.0, None]),
            "code": rng.choice([1, "1"]),
            "tags": [{"x": 1}],
            "never": None,
        }
        nested_fields = {
            "hours": rng.choice([None, {}, {"Mon": {"open": True}}, {"mon": "8-18"}])
        }
        record = {
            "state": rng.choice([*STATES, 7]),
            "categories": rng.choice(CATEGORIES),
            **extra_fields,
            **nested_fields,
        }
        return {
            "business_id": rng.choice([*known_business_ids, "new"]),
            **dict(rng.sample(sorted(record.items()), 5)),
        }

    def make_pair_line():
        return f"{_sample_skewed(rng, ids + [f'u{n}' for n in range(40)])},{_sample_skewed(rng, ids + [f'b{n}' for n in range(40)])}"

    def make_visit_line():
        return f"{rng.choice(['2017'] * 8 + ['17', '2016'])},{make_pair_line()}"

    def sample_business_ids(size):
        return [_sample_skewed(rng, BUSINESS_IDS) for _ in range(size)]

    return {
        "reviews": reviews + rng.choices(reviews, k=100),
        "businesses": [
            (business_id, rng.choice(STATES), rng.choice(CATEGORIES))
            for business_id in [*known_business_ids[:-5], "unreviewed"]
            for _ in range(rng.choice([1, 1, 2, 3]))
        ],
        "stopwords": [("the",), ("the",), ("",), ("View",), ("good ",), ("don't",)],
        "visit_lines": _make_file_rows(
            rng, ["year,user,business", "", "2017,1,1"], make_visit_line
        ),
        "pair_lines": _make_file_rows(
            rng, ["user_id,business_id", "", "1,2"], make_pair_line
        ),
        "review_feed": _make_feed_rows(
            rng, [dict(zip(review_fields, row)) for row in incoming_reviews]
        ),
        "business_feed": _make_feed_rows(
            rng, [make_business_record() for _ in range(60)]
        ),
        "watch_sets": list(
            enumerate(
                [
                    None,
                    [],
                    [None],
                    ["nowhere"],
                    *(sample_business_ids(n % 6) for n in range(80)),
                ]
            )
        ),
    }
