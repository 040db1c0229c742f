"""A toxicity filter: sparse logistic regression over hashed unigrams, bigrams and skip-grams.

Spark counts features over a bounded sample of labelled texts. Features associated with toxic texts
are selected and scaled by the strength of that association, so a rare slur can be learned from a few
examples (based on Wang and Manning, "Baselines and bigrams", 2012). FTRL-proximal then fits the weights,
and L1 regularization leaves a few thousand nonzero. These ship with each task, so scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode, xxhash64

from basketloom.llm.batches import (
    to_list_array,
    map_batches,
    map_columns,
    map_groups,
    text_slices,
)
from basketloom.llm.counts import most_frequent
from basketloom.llm.ftrl import Ftrl, sigmoid
from basketloom.llm.hashing import combine, hash_words
from basketloom.llm.rows import utf8
from basketloom.plans.materialize import materialize, materialize_with_metrics, release

_WORD = re.compile(r"\w+")

# Word distances for pair features: 1 for bigrams, 2 for skip-grams over one word.
_PAIR_DISTANCES = (1, 2)
# Pairs far outnumber words and more of them correlate with toxicity by chance, so they are down-weighted.
_PAIR_VALUE = 0.25
# Feature selection thresholds: minimum number of toxic examples and minimum association (from 0 to 1).
_MIN_TOXIC_EXAMPLES = 2
_MIN_TOXIC_ASSOCIATION = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the sorted hashes of its active ``features``, their log-odds ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each feature occurrence. Word hashes are even and pair hashes are odd."""
    word_hashes, offsets = hash_words(
        [
            _WORD.findall(text.decode(errors="replace").lower())
            for text in texts.to_pylist()
        ]
    )
    word_rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rows, hashes = [word_rows], [word_hashes << 1]
    for distance in _PAIR_DISTANCES:
        pair_starts = np.flatnonzero(word_rows[:-distance] == word_rows[distance:])
        rows.append(word_rows[pair_starts])
        hashes.append(
            combine(
                word_hashes[pair_starts] + np.uint64(distance),
                word_hashes[pair_starts + distance],
            )
            | 1
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _distinct_per_row(
    n_rows: int, rows: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    order = np.lexsort([values, rows])
    rows, values = rows[order], values[order]
    is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(values, prepend=0) != 0)
    return to_list_array(
        np.searchsorted(rows[is_first], np.arange(n_rows + 1)), values[is_first]
    )


def _all_features(texts: pa.Array) -> pa.Array:
    chunks = (texts[chunk_slice] for chunk_slice in text_slices(texts))
    return pa.concat_arrays(
        [_distinct_per_row(len(chunk), *_hash_features(chunk)) for chunk in chunks]
    )


def _known_features(texts: pa.Array, known: np.ndarray) -> pa.ListArray:
    """Return the indices of each text's features in the sorted array ``known``."""
    # Most features are unknown, so prefilter on the leading hash bits to skip the binary search for them.
    prefix_filter = np.zeros(1 << 22, bool)
    index_chunks = []
    prefix_filter[known >> 42] = True
    for chunk_slice in text_slices(texts):
        rows, hashes = _hash_features(texts[chunk_slice])
        is_candidate = prefix_filter[hashes >> 42]
        rows = rows[is_candidate]
        hashes = hashes[is_candidate]
        indices = np.minimum(np.searchsorted(known, hashes), len(known) - 1).astype(
            np.int32
        )
        is_match = known[indices] == hashes
        index_chunks.append(
            _distinct_per_row(
                len(texts[chunk_slice]), rows[is_match], indices[is_match]
            )
        )
    return pa.concat_arrays(index_chunks)


def _count_features(
    batches: Iterable[pa.RecordBatch], known: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_examples = np.zeros(len(known))
    n_toxic = np.zeros(len(known))
    for batch in batches:
        indices = _known_features(batch["text"], known)
        flat_indices = indices.flatten().to_numpy()
        n_examples += np.bincount(flat_indices, minlength=len(known))
        n_toxic += np.bincount(
            flat_indices,
            batch["toxic"].take(indices.value_parent_indices()).to_numpy(),
            len(known),
        )
    yield pa.record_batch(
        [known, n_examples, n_toxic], ["feature", "n_examples", "n_toxic"]
    ).filter(n_examples > 0)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, with ``toxic`` as the fraction of each text's labels that are positive."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("boolean").cast("double")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", utf8().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return labelled_docs.groupBy("text").agg(avg("toxic").alias("toxic"))


def _select_features(
    examples: DataFrame, base_rate: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features associated with toxic examples, and return their sorted hashes and model input values."""
    features = map_columns(_all_features, "array<long>", "text")
    counts = (
        examples.filter("toxic > 0")
        .select(explode(features).alias("feature"))
        .groupBy("feature")
        .count()
    )
    counts = materialize(counts.filter(col("count") >= _MIN_TOXIC_EXAMPLES))
    candidates = np.sort(
        most_frequent(counts, max_features)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )
    release(counts)

    # Smooth the estimate for rare features with two pseudo-counts at the base rate.
    smoothed_rate = (F.sum("n_toxic") + 2 * base_rate) / (F.sum("n_examples") + 2)
    associations = (
        map_batches(
            examples,
            _count_features,
            "feature long, n_examples double, n_toxic double",
            known=candidates,
        )
        .groupBy("feature")
        .agg(((smoothed_rate - base_rate) / (1 - base_rate)).alias("lean"))
        .filter(col("lean") >= _MIN_TOXIC_ASSOCIATION)
        .toArrow()
        .sort_by("feature")
    )
    selected_features = associations["feature"].to_numpy()
    return selected_features, associations["lean"].to_numpy() * np.where(
        selected_features & 1, _PAIR_VALUE, 1.0
    )


def _fit(examples: pa.Table, values: np.ndarray, learner: Ftrl) -> pa.Table:
    """Fit the model and return the nonzero log-odds weights by feature index. The last index is the bias."""
    examples, bias_idx = examples.sort_by("order"), np.int32(len(values))
    feature_indices = [
        np.append(indices.values.to_numpy(), bias_idx) for indices in examples["places"]
    ]
    values = np.append(values, 1.0)
    weights = (
        learner.fit(feature_indices, examples["toxic"].to_numpy(), values) * values
    )
    return pa.table({"place": np.flatnonzero(weights), "weight": weights[weights != 0]})


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 1 << 19,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses a deterministic random sample of at most ``max_examples`` labelled IDs, and at most the
    ``max_features`` features most frequent in its toxic texts. These two limits bound memory use per task.

    Label rows with nulls are ignored, and conflicting labels are averaged. Examples are deduplicated by
    ID and then by text. If there are no examples, the model scores every text close to zero.
    """
    examples, metrics = materialize_with_metrics(
        _build_training_examples(docs, labels, max_examples), base_rate=avg("toxic")
    )
    if metrics["base_rate"] in (None, 0, 1):
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), 10.0 if metrics["base_rate"] else -10.0
        )
    features, values = _select_features(examples, metrics["base_rate"], max_features)
    feature_indices = map_columns(_known_features, "array<int>", "text", known=features)
    featurized = examples.select(
        feature_indices.alias("places"), "toxic", xxhash64("text").alias("order")
    )
    fitted = map_groups(
        featurized.groupBy(),
        _fit,
        "place long, weight double",
        values=values,
        learner=learner,
    ).toArrow()
    release(examples)
    indices = fitted["place"].to_numpy()
    weights = fitted["weight"].to_numpy()
    is_bias = indices == len(features)
    return ToxicityModel(
        features[indices[~is_bias]], weights[~is_bias], float(weights[is_bias].sum())
    )


def _scores(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    indices = _known_features(texts, model.features)
    rows = indices.value_parent_indices().to_numpy()
    weights = model.weights[indices.flatten().to_numpy()]
    return pa.array(sigmoid(model.bias + np.bincount(rows, weights, len(texts))))


def toxicity_score(model: ToxicityModel, column: str = "text") -> Column:
    """Return the probability that the text is toxic. For a given model, it depends only on the text."""
    return map_columns(_scores, "double", utf8(column), model=model)


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (from 0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null or empty text is scored using only the bias. Rows are scored independently on their full
    text, so IDs may be null or duplicated. Empty input produces empty output.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_documents`` predicts to be non-toxic, preserving the input columns."""
    return docs.filter(toxicity_score(model) < threshold)
