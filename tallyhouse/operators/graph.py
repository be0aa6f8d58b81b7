"""Graph algorithms implemented with joins and aggregations.

No step generates pairs of a node's neighbours or collects an unbounded neighbour list, so a high-degree node is
only a skewed join key. Each pass is materialized to shared storage so that it survives executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_summary
from tallyhouse.scratch import materialize, materialize_with_metrics

_MAX_BATCHES_PER_MERGE = 200
_ITERATIONS_PER_QUERY = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected integer ``a, b`` edges with a representative node as its ``component``.

    As in a partial aggregation, each task first computes the components of its own edges. Only nodes seen by multiple
    tasks then produce edges between those local components, which are the input to the global passes.
    """
    rebalanced_edges = (
        edges.filter("a <> b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .hint("rebalance", "b")
    )
    local_roots = materialize(_merge_within_partitions(rebalanced_edges))
    min_roots = local_roots.groupBy("node").agg(F.min("a").alias("b"))
    labels = _contract_graph(
        join_summary(local_roots, min_roots, ["node"]).select("a", "b")
    )
    return _relabel(min_roots.toDF("node", "component"), "component", labels)


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``a``, the smallest node connected to it within a bounded chunk of a partition's edges."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_MERGE)):
            nodes, endpoints = np.unique(
                np.hstack([np.array(batch.columns) for batch in chunk]),
                return_inverse=True,
            )
            roots = np.arange(len(nodes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield pa.record_batch({"node": nodes, "a": nodes[roots]})

    return edges.mapInArrow(merge_batches, "node long, a long")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Compute component labels by randomized contraction.

    Each node merges into the node with the smallest hash among itself and its neighbours. The graph shrinks by a
    constant factor per pass regardless of its shape, and fully contracted components drop out.

    See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
    """
    merge_mappings = []
    for seed in count():
        edges, metrics = materialize_with_metrics(
            edges.filter("a <> b").distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        merge_mappings.append(materialize(_merge_targets(edges, seed)))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, merge_mappings[-1])
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )

    labels = merge_mappings.pop() if merge_mappings else edges.toDF("node", "component")
    for mapping in reversed(merge_mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("id"))
            for name in "ab"
        )
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    targets = endpoints.groupBy("node").agg(F.min("target")["id"].alias("component"))
    # One step of pointer jumping roughly halves the number of passes.
    return _relabel(targets, "component", targets)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_summary(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating nodes that share a hub as neighbours.

    ``links`` holds distinct ``node, hub`` pairs and ``sources`` holds distinct nodes. Returns each reachable
    ``node`` with its distance in ``hops`` and the smallest ``source`` at that distance.

    Each hop takes one pass. Visiting a hub reaches all its nodes, so its links are pruned from later passes.
    """
    shared_hubs = links.groupBy("hub").count().filter("count > 1").select("hub")
    links = materialize(join_summary(links, shared_hubs, ["hub"]))
    levels = [
        materialize(
            sources.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("source")
            )
        )
    ]
    min_source = F.min("source").alias("source")
    for hops in count(1):
        frontier_hubs = (
            join_summary(links, levels[-1], ["node"]).groupBy("hub").agg(min_source)
        )
        # Only the current frontier needs excluding: links of earlier levels have already been pruned.
        unvisited = join_summary(
            links, levels[-1].select("node"), ["node"], "left_anti"
        )
        unvisited, metrics = materialize_with_metrics(
            join_summary(unvisited, frontier_hubs, ["hub"], "left"),
            reached=F.count("source"),
        )
        if not metrics["reached"]:
            return reduce(DataFrame.union, levels)
        next_level = (
            unvisited.filter("source IS NOT NULL")
            .groupBy("node")
            .agg(F.lit(hops).alias("hops"), min_source)
        )
        levels.append(materialize(next_level))
        links = unvisited.filter("source IS NULL").drop("source")


def personalized_pagerank(
    links: DataFrame, sources: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute personalized PageRank over distinct, undirected ``node, hub`` links.

    The ``sources`` share an initial score of 1. Returns each linked ``node`` with ``is_source``, ``degree``
    and ``score``. The graph is bipartite: node scores depend only on the previous iteration's hub scores and
    vice versa, so each iteration computes only the side the result needs. ``iterations`` must be even.
    """
    if iterations % 2:
        raise ValueError("iterations must be even")
    flagged_links = join_summary(
        links, sources.withColumn("is_source", F.lit(True)), ["node"], "left"
    )
    links = materialize(flagged_links.fillna({"is_source": False}))
    degree = F.count("*").alias("degree")
    nodes, metrics = materialize_with_metrics(
        links.groupBy("node", "is_source").agg(degree), sources=F.count_if("is_source")
    )
    initial_score = F.col("is_source").cast("double") / max(metrics["sources"], 1)
    damped_sum = damping * F.sum("share")

    scores = nodes.withColumn("score", initial_score)
    for iteration in range(0, iterations, 2):
        # Materialize only periodically: iterations within one query reuse the same two shuffles of the links.
        if iteration and iteration % _ITERATIONS_PER_QUERY == 0:
            scores = materialize(scores)
        node_contribs = scores.selectExpr("node", "score / degree AS share")
        grouped_by_hub = join_summary(links, node_contribs, ["node"]).groupBy("hub")
        hub_contribs = grouped_by_hub.agg((damped_sum / F.count("*")).alias("share"))
        grouped_by_node = join_summary(links, hub_contribs, ["hub"]).groupBy(
            "node", "is_source"
        )
        scores = grouped_by_node.agg(
            degree, ((1 - damping) * initial_score + damped_sum).alias("score")
        )
    return scores
