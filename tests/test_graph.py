"""Test the graph algorithms against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tallyhouse.operators.graph import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from tests.support import rows_of


def build_adjacency(edges: list[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_distances(source, adjacency: dict) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def random_links() -> list[tuple[int, str]]:
    rng = random.Random(4)
    random_edges = {(rng.randrange(-5, 60), f"h{rng.randrange(45)}") for _ in range(80)}
    return sorted(random_edges | {(node, "popular") for node in range(40, 90)})


def test_connected_components_on_long_chain_star_and_random_edges(spark, as_if_large):
    rng = random.Random(6)
    chain = [(n, n + 1) for n in range(-2_000, 0)]
    star = [(2**62, n) for n in range(1_000, 1_300)]
    random_edges = [tuple(rng.sample(range(1, 400), 2)) for _ in range(200)]
    edges = chain + star + random_edges + random_edges[:20]
    adjacency = build_adjacency(edges)

    nodes_by_component = defaultdict(list)
    for node, component in rows_of(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(adjacency)
    assert all(
        nodes == sorted(shortest_distances(component, adjacency))
        for component, nodes in nodes_by_component.items()
    )


def chain_links(first: int, last: int) -> list[tuple[int, str]]:
    return [
        (node + offset, f"c{node}") for node in range(first, last) for offset in (0, 1)
    ]


def assert_finds_nearest_sources(
    spark, links: list[tuple[int, str]], sources: list[int]
) -> None:
    adjacency, expected = build_adjacency(links), {}
    for source in sources:
        for node, distance in shortest_distances(source, adjacency).items():
            if isinstance(node, int):
                expected[node] = min(
                    expected.get(node, (distance, source)), (distance // 2, source)
                )

    result_df = find_nearest_sources(
        spark.createDataFrame(links, "node long, hub string"),
        spark.createDataFrame(zip(sources), "node long"),
    )
    assert rows_of(result_df) == [(node, *expected[node]) for node in sorted(expected)]


def test_nearest_sources_breaks_ties_by_smallest_source_id(spark):
    assert_finds_nearest_sources(
        spark, random_links() + chain_links(100, 108), [3, 41, 77, 100, 108, 999]
    )


def test_nearest_sources_handles_forty_hop_chain_and_high_degree_hub(spark):
    long_chain = chain_links(2**62, 2**62 + 40)
    unreachable = chain_links(-50, -20)
    chain_to_hub = chain_links(0, 16) + [(node, "popular") for node in range(16, 1_500)]
    assert_finds_nearest_sources(
        spark,
        long_chain + chain_to_hub + unreachable + chain_links(-200, -169),
        [2**62, 0, -200, -169],
    )


def test_pagerank_matches_reference_power_iteration(spark):
    links = random_links()
    sources = [41, 77]
    damping = 0.85
    iterations = 12
    adjacency = build_adjacency(links)
    personalization = {node: (node in sources) / len(sources) for node in adjacency}
    scores = personalization
    for _ in range(iterations):
        inflow = {
            node: sum(scores[n] / len(adjacency[n]) for n in adjacency[node])
            for node in adjacency
        }
        scores = {
            node: (1 - damping) * personalization[node] + damping * inflow[node]
            for node in adjacency
        }

    isolated_source = 999
    ranks_df = personalized_pagerank(
        spark.createDataFrame(links, "node long, hub string"),
        spark.createDataFrame(zip([*sources, isolated_source]), "node long"),
        damping,
        iterations,
    )
    expected = {node: score for node, score in scores.items() if isinstance(node, int)}
    assert dict(rows_of(ranks_df, "node", "score")) == pytest.approx(expected)
