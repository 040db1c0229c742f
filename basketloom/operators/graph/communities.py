"""Community detection on baskets and items, such as the users and businesses of a district."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt

from basketloom.functions.hashing import fast_bucket
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining.pairs import top_k_neighbors
from basketloom.operators.numbering import encode_baskets, decode_ids
from basketloom.plans.materialize import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
    passes,
    release,
)
from basketloom.plans.skew import (
    block_count,
    explode_blocks,
    count_by_keys,
    skew_join,
    choose_partition_count,
)

# A basket or item with a degree above this is a hub, whose edges are salted across several tasks.
_HUB_DEGREE = 20_000


class Communities(NamedTuple):
    """The ``label`` and ``degree`` of every ``basket`` and every ``item``, and their bipartite modularity."""

    baskets: DataFrame
    items: DataFrame
    modularity: float


class _Graph(NamedTuple):
    """Edge tables bucketed by each side, with the other side's ``degree``, so that joins shuffle only the labels."""

    links: dict[str, DataFrame]
    n_entries: int
    n_tasks: int
    has_hubs: bool

    @classmethod
    def of(cls, baskets: Baskets, items: DataFrame) -> _Graph:
        entries = baskets.entries
        for side, degrees in ("basket", baskets.census.sizes), (
            "item",
            items.select("item", "degree"),
        ):
            entries = skew_join(
                entries, degrees.toDF(side, f"{side}_degree").hint("merge"), [side]
            )
        entries, metrics = materialize_with_metrics(
            entries,
            n_entries=count("*"),
            most=expr("max(greatest(basket_degree, item_degree))"),
        )
        edges_by_side = {}
        n_partitions = choose_partition_count(
            entries.sparkSession, metrics["n_entries"]
        )
        for side, other_side in ("basket", "item"), ("item", "basket"):
            salt = fast_bucket(block_count(f"{side}_degree", _HUB_DEGREE), other_side)
            edges = entries.select(
                side,
                salt.alias("block"),
                other_side,
                col(f"{other_side}_degree").alias("degree"),
            )
            partitioned = edges.repartition(
                n_partitions, side, "block"
            ).sortWithinPartitions(other_side)
            edges_by_side[side] = materialize_bucketed(
                partitioned, [side, "block"], n_partitions
            )
        release(entries)
        return cls(
            edges_by_side,
            max(metrics["n_entries"], 1),
            n_partitions,
            (metrics["most"] or 0) > _HUB_DEGREE,
        )

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Join each basket or item row to its neighbours, replacing its ``degree`` with the neighbour's."""
        side = "basket" if "basket" in nodes.columns else "item"
        salted_nodes = nodes.withColumn(
            "block", explode_blocks(block_count("degree", _HUB_DEGREE))
        ).drop("degree")
        return (
            self.links[side]
            .join(salted_nodes.hint("shuffle_hash"), [side, "block"])
            .drop("block")
        )


def _initial_labels(baskets: Baskets) -> DataFrame:
    """Label each item with the smaller of its id and that of its strongest above-chance co-occurring item, if any."""
    support_product = col("item_support").cast("double") * col("partner_support")
    excess_support = col("support") - 1 - support_product / max(baskets.count, 1)
    partners = top_k_neighbors(
        baskets, excess_support / sqrt(support_product), k=1
    ).filter("closeness > 0")
    paired = baskets.supports().join(
        partners.select("item", "partner").hint("merge"), "item", "left"
    )
    return materialize(
        paired.selectExpr("item", "support AS degree", "least(item, partner) AS label")
    )


def _label_degree_shares(labels: DataFrame, n_entries: int) -> DataFrame:
    return labels.groupBy("label").agg((F.sum("degree") / n_entries).alias("share"))


def _propagate_labels(
    graph: _Graph, source_labels: DataFrame, target_side: str
) -> tuple[DataFrame, float]:
    """Assign each target node the label most overrepresented among its neighbours; return labels and modularity.

    With the source labels fixed, this is optimal for all target nodes at once, so modularity cannot decrease.
    """
    volumes = source_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    vote_cols = [target_side, "degree", "label", "volume"]
    is_hub = col("degree") > _HUB_DEGREE
    votes = graph.neighbours(
        skew_join(source_labels, volumes.hint("merge"), ["label"])
    ).select(vote_cols)

    def select_best_labels(df: DataFrame) -> DataFrame:
        best = expr(
            f"min((degree * (volume / {graph.n_entries}) - n AS loss, label)) AS best"
        )
        return (
            count_by_keys(df, vote_cols, "n").groupBy(target_side, "degree").agg(best)
        )

    best_labels = select_best_labels(
        votes.filter(~is_hub).repartition(graph.n_tasks, target_side)
    )
    if graph.has_hubs:
        best_labels = best_labels.unionByName(select_best_labels(votes.filter(is_hub)))
    labels, metrics = materialize_with_metrics(
        best_labels.select(target_side, "degree", "best.*"), loss=F.sum("loss")
    )
    return labels.drop("loss"), -(metrics["loss"] or 0) / graph.n_entries


def _merge_communities(graph: _Graph, communities: Communities) -> DataFrame:
    """Relabel items by merging each community into its best neighbour by normalized modularity gain, if that is larger."""
    n_entries = graph.n_entries
    edges = graph.neighbours(communities.baskets)
    edges = skew_join(
        edges,
        communities.items.selectExpr("item", "label AS host").hint("merge"),
        ["item"],
    )
    edges = edges.filter("label != host")
    cut_sizes = (
        edges.selectExpr("stack(2, label, host, host, label) AS (label, host)")
        .groupBy("label", "host")
        .count()
    )
    basket_shares, item_shares = (
        _label_degree_shares(side, n_entries)
        for side in (communities.baskets, communities.items)
    )
    shares = materialize(
        basket_shares.toDF("label", "sent")
        .join(item_shares.toDF("label", "got"), "label", "full")
        .fillna(0.0)
    )
    merge_targets = (
        skew_join(
            skew_join(materialize(cut_sizes), shares, ["label"]),
            shares.toDF("host", "host_sent", "host_got"),
            ["host"],
        )
        .withColumn(
            "gain", expr(f"count / {n_entries}D - sent * host_got - got * host_sent")
        )
        .withColumn(
            "is_larger",
            expr(
                "(host_sent + host_got AS n, host AS id) > (sent + got AS n, label AS id)"
            ),
        )
        .filter("gain > 0")
        .groupBy("label")
        .agg(
            expr(
                "max((gain / sqrt(host_sent + host_got) AS pull, host, is_larger)) AS best"
            )
        )
        .filter("best.is_larger")
        .select("label", "best.host")
    )
    relabelled = skew_join(communities.items, merge_targets, ["label"], "left")
    return materialize(
        relabelled.selectExpr("item", "degree", "coalesce(host, label) AS label")
    )


def find_communities(baskets: Baskets, tolerance: float = 1e-3) -> Communities:
    """Run label propagation over all entries until the modularity gain is at most ``tolerance``.

    Basket and item labels are updated alternately to maximize bipartite modularity (Barber, 2007).
    Between iterations, communities are merged while that improves it (Liu and Murata, 2010).
    Every iteration shuffles one label per entry, so encode long ids with ``encode_baskets`` first.
    """
    initial_labels = _initial_labels(baskets)
    graph = _Graph.of(baskets, initial_labels)

    def propagate(items: DataFrame) -> Communities:
        basket_labels, _ = _propagate_labels(graph, items, "basket")
        return Communities(
            basket_labels, *_propagate_labels(graph, basket_labels, "item")
        )

    best = propagate(initial_labels)
    with passes() as keep_only:
        for should_merge in (True, False):
            gain = 1.0
            while gain > tolerance:
                candidate = propagate(
                    _merge_communities(graph, best) if should_merge else best.items
                )
                if (gain := candidate.modularity - best.modularity) > 0:
                    best = candidate
                keep_only(best.baskets, best.items)
    release(*graph.links.values())
    return best


def item_communities(baskets: Baskets, tolerance: float = 1e-3) -> DataFrame:
    """Return every ``item`` with its ``support``, its ``community_id`` and that community's size.

    A community is identified by its highest-support item. See ``find_communities``.
    """
    encoded = encode_baskets(baskets)
    items = find_communities(encoded.baskets, tolerance).items.withColumnRenamed(
        "degree", "support"
    )
    items = decode_ids(items, "item", encoded.item_ids)
    communities = items.groupBy("label").agg(
        expr("min((-support, item)).item AS community_id"),
        count("*").alias("community_size"),
    )
    return skew_join(items, communities, ["label"]).select(
        "item", "support", "community_id", "community_size"
    )
