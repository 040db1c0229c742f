"""Naive Bayes over the full vocabulary, implemented with joins and aggregations.

A ``document`` is one or more rows with a ``text``; a word counts at most once per row. There is
one model per ``fold``, numbered from 0, which scores the documents in that fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, ln, transform, zeroifnull

from basketloom.operators.words import tokenize
from basketloom.plans.materialize import materialize
from basketloom.plans.skew import skew_join_by_frequency

# Additive smoothing: the pseudo-count added to every word, split across labels in proportion to their priors.
SMOOTHING = 30

# Word weights are summed as fixed-point integers at this scale, so scores do not depend on summation order.
_SCALE = 1_000_000


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: ``counts`` holds per-label counts for each ``fold, word``; ``priors`` is indexed by fold, then label."""

    counts: DataFrame
    priors: list[list[float]]

    def score(self, documents: DataFrame, texts: DataFrame) -> DataFrame:
        """Add ``scores`` to ``document, fold`` rows: each label's log probability, up to a constant."""
        labels = range(len(self.priors[0]))
        priors = lit(self.priors)[col("fold")]
        weights = self.counts.withColumn("priors", priors).selectExpr(
            "fold",
            "word",
            "array_max(counts) AS frequency",
            *[
                f"bigint({_SCALE} * log1p(counts[{i}] / ({SMOOTHING} * priors[{i}]))) AS weight_{i}"
                for i in labels
            ],
        )
        words = tokenize(texts, None, ["document", "fold"], distinct=True)
        log_likelihoods = (
            skew_join_by_frequency(words, weights, ["fold", "word"], "frequency")
            .groupBy("document")
            .agg(array(*[F.sum(f"weight_{i}") for i in labels]).alias("evidence"))
        )
        scores = transform(
            priors, lambda prior, i: ln(prior) + zeroifnull(get("evidence", i)) / _SCALE
        )
        return documents.join(log_likelihoods, "document", "left").select(
            *documents.columns, scores.alias("scores")
        )


def fit(texts: DataFrame, n_labels: int, n_folds: int = 1) -> NaiveBayes:
    """Fit word counts from ``fold, text`` rows and their ``labels``, an array with one boolean per label.

    With multiple folds, each fold's model is trained on all the other folds. These out-of-fold counts
    are the totals minus the fold's own counts, so the rows are still counted only once.
    """
    labels = range(n_labels)
    fold_counts = (
        tokenize(texts, None, ["fold", "labels"], distinct=True)
        .groupBy("fold", "word")
        .agg(*[expr(f"count_if(labels[{i}]) AS n_{i}") for i in labels])
    )
    train_count_exprs = [
        f"sum(n_{i}) OVER (PARTITION BY word) - n_{i}" if n_folds > 1 else f"n_{i}"
        for i in labels
    ]
    counts = fold_counts.selectExpr(
        "fold", "word", f"array({', '.join(train_count_exprs)}) AS counts"
    )
    counts = materialize(counts.filter("array_max(counts) > 0"))

    priors = [[1 / n_labels] * n_labels] * n_folds
    for fold, *totals in (
        counts.groupBy("fold")
        .agg(*[expr(f"sum(counts[{i}]) + 1") for i in labels])
        .take(n_folds)
    ):
        priors[fold] = [total / sum(totals) for total in totals]
    return NaiveBayes(counts, priors)
