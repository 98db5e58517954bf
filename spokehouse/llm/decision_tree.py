"""A small classification tree (Breiman et al., 1984) that Spark evaluates as a single column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node: rows with feature <= threshold go to `below`, the rest to `above`. Leaves are booleans."""

    feature: str
    threshold: float
    below: Split | bool
    above: Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_gain: int,
) -> Split | bool:
    """Fit a tree greedily by Gini impurity, pruning subtrees that fix at most `min_gain` errors per split.

    Ties go to the first feature. A leaf predicts true only if a strict majority of its labels are true.
    """
    return _grow_tree(features, labels, max_depth, min_gain)[0]


def predict(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_below = features[tree.feature] <= tree.threshold
    return when(is_below, predict(tree.below, features)).otherwise(
        predict(tree.above, features)
    )


def _grow_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_gain: int,
) -> tuple[Split | bool, int]:
    """Return a pruned tree and its cost: the number of misclassified rows plus `min_gain` per split."""
    prediction = bool(2 * labels.sum() > len(labels))
    n_errors = int((labels != prediction).sum())
    candidate_features = features.items() if max_depth and n_errors > min_gain else ()
    splits = {
        name: split
        for name, values in candidate_features
        if (split := _find_best_split(values, labels))
    }
    if not splits:
        return prediction, n_errors
    feature = min(splits, key=lambda name: splits[name][0])
    is_below = features[feature] <= splits[feature][1]
    (below, cost_below), (above, cost_above) = (
        _grow_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_gain,
        )
        for mask in (is_below, ~is_below)
    )
    cost = cost_below + cost_above + min_gain
    return (
        (Split(feature, splits[feature][1], below, above), cost)
        if cost < n_errors
        else (prediction, n_errors)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return `(impurity, threshold)` for the split with the lowest impurity, or None if no split is possible."""
    order = np.argsort(values)
    values = values[order]
    n_true = np.cumsum(labels[order])
    n_below = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(n_below):
        return None
    true_below = n_true[n_below - 1]
    true_above = n_true[-1] - n_true[n_below - 1]
    impurities = true_below * (1 - true_below / n_below) + true_above * (
        1 - true_above / (len(values) - n_below)
    )
    split_index = n_below[impurities.argmin()]
    return (
        float(impurities.min()),
        float(values[split_index - 1] + values[split_index]) / 2,
    )
