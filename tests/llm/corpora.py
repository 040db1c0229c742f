"""Small synthetic corpora and pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """rank variant _added _added_ row kept result position word ids part node component spans start stop
    item pool host path count cell home vector section index length score n_removed fingerprint""".split()


def prose(n_words, seed, n_distinct=5_000):
    """Generate text from random synthetic words, some with accented characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wordé')}{rng.randrange(n_distinct)}" for _ in range(n_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' columns, and one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def make_edge_case_documents():
    """Return rows covering nulls, blanks, non-Latin scripts, a very long text, and duplicate texts, rows and IDs."""
    shared_text = prose(60, "shared")
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "Two Words"),
        (905, "İstanbul ΣΟΦΟΣ 世界 🙂 no\u00a0break nul\x00byte " * 9),
        (906, prose(40_000, "long") + " " + shared_text),
        (907, shared_text),
        (907, shared_text),
        (908, shared_text + " tail"),
        (909, prose(30, "first")),
        (909, prose(30, "second")),
        (None, "head " + shared_text),
        (None, None),
        (-(2**63), prose(20, "least")),
    ]


def collect_multiset(df, *columns):
    """Collect the given columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def compute_component_ids(ids, has_edge):
    """Return the smallest ID in each row's connected component, with edges defined by ``has_edge(a, b)``."""
    components = []
    for row in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(row, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{row}.union(*adjacent)]
    min_id_by_row = {}
    for component in components:
        min_id_by_row |= dict.fromkeys(
            component,
            min((ids[row] for row in component if ids[row] is not None), default=None),
        )
    return [min_id_by_row[row] for row in range(len(ids))]
