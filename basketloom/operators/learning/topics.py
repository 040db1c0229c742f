"""Topic modeling of review text with spherical k-means (Dhillon and Modha, "Concept decompositions", 2001).

The model is a table with one row per word, and every iteration scans all documents. The document
vectors are bucketed, so an iteration shuffles only topics, partial sums and occurrences of rare words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    expr,
    floor,
    greatest,
    length,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from basketloom.functions.hashing import fast_bucket
from basketloom.operators.words import tokenize
from basketloom.plans.materialize import (
    materialize,
    materialize_bucketed,
    materialize_with_count,
    materialize_with_metrics,
    passes,
)
from basketloom.plans.ranking import top_per_group
from basketloom.plans.skew import (
    block_count,
    skew_join,
    skew_join_by_frequency,
    with_join_hint,
    choose_partition_count,
)

# A single review is too short to infer a topic from, so each business's reviews are pooled into documents
# of about this many reviews. A heavily reviewed business gets many documents rather than one oversized one.
REVIEWS_PER_DOCUMENT = 50

# Minimum weight, given to words that are spread across documents as evenly as expected by chance.
_MIN_WEIGHT = 0.02

# Estimated characters per distinct word in a document. Only used to choose the partition count.
_CHARACTERS_PER_WORD = 12


def _pool_reviews(reviews: DataFrame) -> DataFrame:
    """Pool reviews into a materialized table with one ``document, business_id, part, text`` row per document."""
    texts = reviews.select("review_id", "business_id", "text").dropna()
    document_key = ["business_id", "part"]
    is_large = col("n_reviews") > REVIEWS_PER_DOCUMENT
    sizes, metrics = materialize_with_metrics(
        texts.groupBy("business_id").agg(
            count("*").alias("n_reviews"), F.sum(length("text")).alias("length")
        ),
        n_large=count_if(is_large),
        length=zeroifnull(F.sum("length")),
    )
    texts_with_size = skew_join(
        texts,
        with_join_hint(sizes.filter(is_large), metrics["n_large"] or 0),
        ["business_id"],
        "left",
    )
    n_parts = coalesce(block_count("n_reviews", REVIEWS_PER_DOCUMENT), lit(1))
    n_partitions = choose_partition_count(
        reviews.sparkSession, metrics["length"] // _CHARACTERS_PER_WORD
    )
    documents = (
        texts_with_size.withColumn("part", fast_bucket(n_parts, "review_id"))
        .repartition(n_partitions, *document_key)
        .groupBy(document_key)
        .agg(expr("array_join(collect_set((review_id, text)).text, ' ') AS text"))
        .withColumn("document", monotonically_increasing_id())
    )
    return materialize_bucketed(documents, document_key, n_partitions)


def _word_weights(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute a residual IDF ``weight`` per ``word``, higher when it occurs in fewer documents than expected.

    Without this weighting, common words would dominate the model (Church and Gale, "Inverse document
    frequency: a measure of deviations from Poisson", 1995).
    """
    # Bin document lengths in 20% steps, so at most about a hundred rows are collected.
    length_bins = (
        documents.select(length("text").alias("length"))
        .filter("length > 0")
        .groupBy(floor(log(1.2, "length")))
        .agg(avg("length").alias("length"), count("*").alias("n"))
        .collect()
    )
    rate = col("n_occurrences") / max(
        sum(row["length"] * row["n"] for row in length_bins), 1
    )
    expected_doc_freq = sum(
        (-row["n"] * expm1(-rate * row["length"]) for row in sorted(length_bins)),
        lit(0.0),
    )
    # Additive smoothing avoids overweighting a rare word that is repeated within one review.
    residual_idf = log((expected_doc_freq + 10) / (col("n_documents") + 10))
    words = counts.groupBy("word").agg(
        F.sum("count").alias("n_occurrences"), count("*").alias("n_documents")
    )
    return words.select(
        "word", "n_documents", greatest(residual_idf, lit(_MIN_WEIGHT)).alias("weight")
    )


def _unit_vectors(documents: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Materialize L2-normalized ``document, word, value`` rows; ``is_shared`` flags words in multiple documents."""
    keys = ["business_id", "part", "document"]
    word_counts = tokenize(documents, stopwords, keys).groupBy(*keys, "word").count()
    counts, n_counts = materialize_with_count(word_counts.drop("business_id", "part"))
    weighted = skew_join_by_frequency(
        counts, materialize(_word_weights(documents, counts)), ["word"], "n_documents"
    )
    values = weighted.selectExpr(
        "document",
        "word",
        "weight * sqrt(count) AS value",
        "n_documents > 1 AS is_shared",
    )
    n_partitions = choose_partition_count(documents.sparkSession, n_counts)
    normalized_value = expr(
        "value / sqrt(sum(value * value) OVER (PARTITION BY document))"
    )
    vectors = values.repartition(n_partitions, "document").withColumn(
        "value", normalized_value
    )
    return materialize_bucketed(vectors, ["document"], n_partitions)


def _word_sums(vectors: DataFrame, assignments: DataFrame, n_topics: int) -> DataFrame:
    sums = array(
        [expr(f"sum(IF(topic = {topic}, value, 0))") for topic in range(n_topics)]
    )
    vectors_with_topic = vectors.join(
        assignments.select("document", "topic").hint("shuffle_hash"), "document"
    )
    return vectors_with_topic.groupBy("word").agg(
        sums.alias("sums"), count("*").alias("n_documents")
    )


def _fit(
    vectors: DataFrame, assignments: DataFrame, n_topics: int, tolerance: float
) -> DataFrame:
    """Run spherical k-means to convergence and return each ``word`` with its per-topic ``sums``.

    A word unique to one document adds its squared value to that document's dot product with its own
    topic, and to that topic's squared norm. Such words are therefore pre-aggregated into one ``private`` sum.
    """
    topics = range(n_topics)
    coherence = 0.0
    shared_vectors = vectors.filter("is_shared")

    def sum_by_topic(expr_template: str) -> dict[str, Column]:
        return {
            f"of_{topic}": expr(f"zeroifnull(sum({expr_template.format(topic)}))")
            for topic in topics
        }

    private_sums = vectors.groupBy("document").agg(
        expr("sum(IF(is_shared, 0, value * value)) AS private")
    )
    assignments = private_sums.join(assignments.hint("shuffle_hash"), "document")
    with passes() as keep_only:
        while True:
            assignments, private_sq_norms = materialize_with_metrics(
                assignments, **sum_by_topic("IF(topic = {0}, private, 0)")
            )
            word_sums = _word_sums(shared_vectors, assignments, n_topics)
            model, shared_sq_norms = materialize_with_metrics(
                word_sums, **sum_by_topic("sums[{0}] * sums[{0}]")
            )
            keep_only(assignments, model)
            norms = [
                math.sqrt(
                    shared_sq_norms[f"of_{topic}"] + private_sq_norms[f"of_{topic}"]
                )
                for topic in topics
            ]
            # Coherence is the total cosine similarity of documents to their topics, and never decreases.
            prev_coherence, coherence = coherence, sum(norms)
            if coherence <= prev_coherence * (1 + tolerance):
                model = materialize(_word_sums(vectors, assignments, n_topics))
                keep_only(model)
                return model
            dot_products = array(
                [expr(f"sum(value * sums[{topic}])") for topic in topics]
            ).alias("products")
            scored = (
                skew_join_by_frequency(shared_vectors, model, ["word"], "n_documents")
                .groupBy("document")
                .agg(dot_products)
            )
            cosines = [
                expr(f"zeroifnull(products[{topic}]) + IF(topic = {topic}, private, 0)")
                / (norms[topic] or 1)
                for topic in topics
            ]
            scored = assignments.join(
                scored.hint("merge"), "document", "left"
            ).withColumn("cosines", array(cosines))
            nearest_topic = "array_position(cosines, array_max(cosines)) - 1 AS topic"
            assignments = scored.selectExpr("document", "private", nearest_topic)


def _top_words(model: DataFrame, n_words: int) -> DataFrame:
    """Return each topic's top words, favoring high weight in that topic and low weight in the others."""
    weights = model.selectExpr(
        "word", "total", "posexplode(sums) AS (topic, own)"
    ).filter("own > 0")
    top_words = top_per_group(
        weights, ["topic"], [expr("own * pow(own / total, 2)").desc(), "word"], n_words
    )
    return top_words.groupBy("topic").agg(
        expr("sort_array(collect_list((position, word))).word AS top_words")
    )


def business_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_topics: int = 12,
    n_words: int = 10,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per business and ``topic``, with its ``share`` of the business's text and its ``top_words``.

    The model is fitted on all words and documents until the relative improvement is within ``tolerance``.
    Each word of a business then counts towards the topics in which that word is used. Businesses with
    no words and topics with no assigned documents are omitted.
    """
    documents = _pool_reviews(reviews)
    vectors = _unit_vectors(documents, stopwords)
    initial_assignments = documents.select(
        "document",
        fast_bucket(n_topics, lit(seed), "business_id", "part").alias("topic"),
    )
    model = _fit(vectors, initial_assignments, n_topics, tolerance)
    model = model.withColumn("total", expr("reduce(sums, 0D, (a, b) -> a + b)"))
    shares = array(
        [
            expr(f"sum(value * sums[{topic}] / total) / sum(value)")
            for topic in range(n_topics)
        ]
    )
    business_vectors = vectors.join(
        documents.select("document", "business_id").hint("shuffle_hash"), "document"
    )
    topic_shares = (
        skew_join_by_frequency(business_vectors, model, ["word"], "n_documents")
        .groupBy("business_id")
        .agg(shares.alias("shares"))
        .select("business_id", posexplode("shares").alias("topic", "share"))
    )
    labeled_shares = topic_shares.join(
        broadcast(materialize(_top_words(model, n_words))), "topic"
    )
    return labeled_shares.select("business_id", "topic", "share", "top_words")
