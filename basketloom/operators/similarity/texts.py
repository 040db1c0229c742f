"""Near-duplicate text detection, using the Jaccard similarity of each text's full word set.

Indexing needs no shuffle. Later stages shuffle only the buckets and the words of candidate texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, size

from basketloom.functions.evaluation import evaluate_once
from basketloom.functions.text import distinct_words
from basketloom.operators.baskets import Baskets
from basketloom.operators.similarity.baskets import (
    find_similar_baskets_across,
    similar_baskets,
)
from basketloom.operators.similarity.jaccard import (
    filter_similar_pairs,
    normalize_pair_order,
    meets_threshold,
)
from basketloom.operators.similarity.minhash import (
    CROWDED_BUCKET,
    Banding,
    generate_lsh_candidates,
    explode_buckets,
    bucket_sizes,
)
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import skew_join, semi_join

# The corpus size that the default banding is tuned for.
EXPECTED_TEXTS = 10_000_000

_RESULT_COLUMNS = ("owner_a", "owner_b", "jaccard")


@dataclass(frozen=True)
class TextIndex:
    """An LSH index of the texts whose distinct word count exceeds ``more_than``.

    ``rows`` holds ``owner, size, words, buckets`` for each text and retains duplicate input rows.
    It is read several times, so persist it or call ``materialized`` first.
    """

    rows: DataFrame
    threshold: float
    more_than: int
    banding: Banding

    def materialized(self) -> TextIndex:
        """Return a copy of the index with its rows materialized to scratch storage."""
        return replace(self, rows=materialize(self.rows))

    def words_of(self, owners: DataFrame) -> DataFrame:
        """Materialize one ``owner, words`` row for each of the given owners."""
        return materialize(
            semi_join(self.rows, owners).select("owner", "words").distinct()
        )

    def baskets_of(self, owners: DataFrame) -> Baskets:
        """Return the given owners' word sets as baskets."""
        return Baskets(
            self.words_of(owners).selectExpr(
                "owner AS basket", "explode(split(words, ' ')) AS item"
            )
        )


def index_texts(
    texts: DataFrame,
    id_col: Column | str,
    threshold: float = 0.8,
    more_than: int = 10,
    banding: Banding | None = None,
) -> TextIndex:
    """Build an LSH index of the ``text`` column, keyed by ``id_col``. Rows with the same ID must have the same text.

    The banding never depends on the input data. For corpora much larger than ``EXPECTED_TEXTS``, pass
    one from ``Banding.for_texts`` to get the same recall with fewer candidates.
    """
    banding = banding or Banding.for_texts(threshold, EXPECTED_TEXTS)
    word_sets = (
        texts.select(id_col, evaluate_once(distinct_words("text")))
        .toDF("owner", "items")
        .filter(size("items") > more_than)
    )
    indexed = word_sets.select(
        "owner",
        size("items").cast("long").alias("size"),
        array_join("items", " ").alias("words"),
        banding.buckets_of_array("items"),
    )
    return TextIndex(indexed, threshold, more_than, banding)


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("owner", "size", "words")}
    )


def _verify_candidates(
    candidates: DataFrame, words_a: DataFrame, words_b: DataFrame, threshold: float
) -> DataFrame:
    pairs = skew_join(
        skew_join(candidates, _add_side_suffix(words_a, "a"), ["owner_a"]),
        _add_side_suffix(words_b, "b"),
        ["owner_b"],
    )
    n_common = expr(
        "bigint(size(array_intersect(split(words_a, ' '), split(words_b, ' '))))"
    )
    return filter_similar_pairs(
        pairs.withColumn("n_common", evaluate_once(n_common)), threshold
    )


def find_near_duplicates(
    index: TextIndex, max_bucket_size: int = CROWDED_BUCKET
) -> DataFrame:
    """Return similar text pairs, with ``owner_a`` < ``owner_b`` and their exact ``jaccard``.

    LSH may miss a few pairs, but never texts with identical word sets.
    """
    candidates, fallback_owners = generate_lsh_candidates(
        index.rows, index.threshold, max_bucket_size
    )
    candidates = materialize(candidates)
    words = index.words_of(
        candidates.selectExpr("explode(array(owner_a, owner_b)) AS owner")
    )
    pairs = normalize_pair_order(
        _verify_candidates(candidates, words, words, index.threshold)
    )
    if fallback_owners is not None:
        pairs = pairs.unionByName(
            similar_baskets(index.baskets_of(fallback_owners), index.threshold)
        )
    return pairs.select(*_RESULT_COLUMNS)


def query_text_index(
    texts: DataFrame,
    id_col: Column | str,
    index: TextIndex,
    max_bucket_size: int = CROWDED_BUCKET,
) -> DataFrame:
    """Match query texts (``owner_a``) to similar indexed texts (``owner_b``). LSH may miss a few pairs."""
    query_index = index_texts(
        texts, id_col, index.threshold, index.more_than, index.banding
    ).materialized()
    query_rows = explode_buckets(query_index.rows)
    matched_rows = materialize(
        semi_join(explode_buckets(index.rows), query_rows.select("bucket"))
    )
    sizes, has_oversized = bucket_sizes(matched_rows, max_bucket_size)
    oversized_buckets = sizes.filter(col("n_sets") > max_bucket_size)

    small_bucket_rows = (
        skew_join(matched_rows, oversized_buckets, ["bucket"], "left_anti")
        if has_oversized
        else matched_rows
    )
    candidates = materialize(
        skew_join(
            _add_side_suffix(query_rows, "a"),
            _add_side_suffix(small_bucket_rows, "b"),
            ["bucket"],
        )
        .filter(
            meets_threshold(
                "least(size_a, size_b)", "size_a", "size_b", index.threshold
            )
        )
        .drop("bucket")
        .distinct()
    )
    words_a = query_index.rows.select("owner", "words").distinct()
    words_b = index.words_of(candidates.selectExpr("owner_b AS owner"))
    pairs = _verify_candidates(candidates, words_a, words_b, index.threshold).select(
        *_RESULT_COLUMNS
    )
    if not has_oversized:
        return pairs

    fallback_a, fallback_b = (
        skew_join(side, oversized_buckets, ["bucket"], "left_semi").select("owner")
        for side in (query_rows, matched_rows)
    )
    exact_pairs = find_similar_baskets_across(
        query_index.baskets_of(fallback_a),
        index.baskets_of(fallback_b),
        index.threshold,
    )
    return pairs.unionByName(exact_pairs.select(*_RESULT_COLUMNS)).distinct()
