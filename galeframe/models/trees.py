"""Regression tree representation and batch prediction.

A model's prediction is the sum of its trees' leaf values. Tree 0 is a single leaf holding the mean training label.
Features are indexed with numeric features first, followed by the one-hot indicators. At most one indicator is set
per row, so each row stores that indicator's index (or -1) instead of one column per indicator.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1

TREE_SCHEMA = (
    "tree_no int, fit_rmse double, validation_rmse double, feature array<int>, threshold array<double>, "
    "missing_left array<boolean>, left_child array<int>, right_child array<int>, "
    "value array<double>, gain array<double>, cover array<double>"
)


class Tree(NamedTuple):
    """Parallel arrays with one entry per node, root first. A row goes left if its feature value is <= the threshold.

    ``gain`` is a split's reduction in squared error; ``cover`` is the number of training rows that reach a node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray


def make_leaves(value: np.ndarray, cover: np.ndarray) -> Tree:
    """Create leaf nodes with the given values and cover."""
    size = len(value)
    feature, left_child, right_child = np.full((3, size), LEAF, np.int32)
    return Tree(
        feature,
        np.zeros(size),
        np.zeros(size, bool),
        left_child,
        right_child,
        value,
        np.zeros(size),
        cover,
    )


def predict_tree(
    tree: Tree, feature_matrix: np.ndarray, indicator_idx: np.ndarray
) -> np.ndarray:
    """Return the leaf value for each row. ``feature_matrix`` has shape (features, rows), with NaN where missing."""
    predictions = np.empty(len(indicator_idx))
    stack = [(0, np.arange(len(indicator_idx)))]
    feature, threshold, missing_left, left_child, right_child, value = (
        array.tolist() for array in tree[:6]
    )
    while stack:
        node, row_idx = stack.pop()
        if feature[node] == LEAF or not len(row_idx):
            predictions[row_idx] = value[node]
            continue
        if feature[node] >= len(feature_matrix):
            goes_left = indicator_idx.take(row_idx) != feature[node] - len(
                feature_matrix
            )
        elif missing_left[node]:
            goes_left = ~(feature_matrix[feature[node]].take(row_idx) > threshold[node])
        else:
            goes_left = feature_matrix[feature[node]].take(row_idx) <= threshold[node]
        stack += [
            (left_child[node], row_idx.compress(goes_left)),
            (right_child[node], row_idx.compress(~goes_left)),
        ]
    return predictions


def should_stop_early(errors: Sequence[float], patience: int) -> bool:
    """Return whether the validation error has not reached a new minimum in the last ``patience`` trees."""
    return len(errors) > patience and min(errors[:-patience]) <= min(errors[-patience:])
