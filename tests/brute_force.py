"""Brute-force reference implementations for algorithms that have no SQL reference query."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

import numpy as np

Edges = Sequence[tuple[Hashable, Hashable, float]]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[column + 1] + 1,
                    previous_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def trigram_similarity(left: str, right: str) -> float:
    return len(trigrams(left) & trigrams(right)) / len(trigrams(left) | trigrams(right))


def compute_pagerank(edges: Edges) -> dict:
    """Compute PageRank by solving its linear system directly."""
    nodes, weights = _build_adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def compute_shortest_distances(edges: Edges) -> dict:
    """Return the shortest distance for each ordered pair of distinct, connected nodes (Floyd-Warshall)."""
    nodes, distances = _build_adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return {
        (nodes[i], nodes[j]): distances[i, j]
        for i, j in np.argwhere(np.isfinite(distances))
        if i != j
    }


def modularity(edges: Edges, membership: Mapping) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if membership[source] == membership[target]
    )
    volumes: Counter = Counter()
    for source, target, weight in edges:
        volumes[membership[source]] += weight
        volumes[membership[target]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def max_modularity_gain(edges: Edges, membership: Mapping) -> int:
    """Return the largest unnormalized modularity gain from moving one node to a neighbour's community."""
    degrees = Counter()
    volumes = Counter()
    weight_to_community = Counter()
    for source, target, weight in edges:
        for node, neighbour in ((source, target), (target, source)):
            degrees[node] += weight
            volumes[membership[node]] += weight
            weight_to_community[node, membership[neighbour]] += weight * (
                node != neighbour
            )
    total_degree = sum(degrees.values())

    def score_assignment(node, community) -> int:
        return total_degree * weight_to_community[node, community] - degrees[node] * (
            volumes[community] - degrees[node] * (membership[node] == community)
        )

    return max(
        score_assignment(node, community) - score_assignment(node, membership[node])
        for node, community in weight_to_community
    )


def _build_adjacency_matrix(edges: Edges, fill_value: float) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, value in edges:
        matrix[node_index[source], node_index[target]] = value
    return nodes, matrix
