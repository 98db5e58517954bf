"""Brute-force reference implementations of graph and model evaluation metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np
import pandas as pd

Edge = tuple[Hashable, Hashable, int]


def reference_page_rank(edges: Sequence[Edge], damping: float = 0.85) -> dict:
    """Compute the PageRank fixed point by solving its linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target, *_ in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def modularity(edges: Sequence[Edge], communities: Mapping) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[communities[source]] += weight
        volumes[communities[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if communities[source] == communities[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores above a negative one, counting ties as half."""
    labels = labels.astype(bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
