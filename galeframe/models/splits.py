"""Histogram-based split finding: grow a tree by one level, regardless of where the histogram was aggregated.

``config`` is a key's catalog row. It holds the hyperparameters, the number of one-hot ``indicators``, and an
``is_known`` flag per numeric feature that is true if any example has a value for it.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from galeframe.models.binning import MISSING_BIN
from galeframe.models.settings import SEED
from galeframe.models.trees import Tree, make_leaves

MIN_GAIN = 1e-6
# Lehmer generator constants. Each example gets a new random number per tree, identical in Spark and NumPy.
MODULUS, MULTIPLIER = 2**31 - 1, 48271


class Histogram(NamedTuple):
    """Sparse histogram: the ``sums`` of the sorted, non-empty ``cells``, with one segment per (node, feature) pair.

    ``lines`` lists the numeric features followed by the indicator. A cell ID is its bin code plus its segment's
    offset in ``origins``, which ends with one extra offset. ``sums`` is complex so that a single operation
    accumulates both residuals (real part) and row counts (imaginary part).
    """

    nodes: np.ndarray
    lines: np.ndarray
    origins: np.ndarray
    cells: np.ndarray
    sums: np.ndarray


def subsample_weight(weight, random_state, subsample, tree_no: int):
    """Return an example's weight for a tree; its floor is the sampled row count. Accepts arrays or Spark columns."""
    return (
        weight * subsample
        + random_state * pow(MULTIPLIER, SEED + tree_no, MODULUS) % MODULUS / MODULUS
    )


def sample_features(config: dict, tree_no: int) -> np.ndarray:
    """Return a boolean mask of the features a tree may split on: numeric features first, then indicators."""
    candidates = np.flatnonzero(config["is_known"] + [True] * config["indicators"])
    sample_size = max(1, int(len(candidates) * config["colsample_bytree"]))
    feature_mask = np.zeros(len(config["is_known"]) + config["indicators"], bool)
    feature_mask[
        candidates[_feature_permutation(len(candidates), tree_no)[:sample_size]]
    ] = True
    return feature_mask


@lru_cache(maxsize=4096)
def _feature_permutation(features: int, tree_no: int) -> np.ndarray:
    """Return a tree's feature sampling order, shared by all keys with the same number of features."""
    return np.random.default_rng([SEED, tree_no]).permutation(features)


def get_histogram_features(feature_mask: np.ndarray, config: dict) -> np.ndarray:
    """Return the feature indices for a tree's histograms: the sampled numeric features, then the indicator."""
    return np.append(feature_mask[: len(config["is_known"])], True).nonzero()[0]


def split_leaves(
    tree: Tree, histogram: Histogram, feature_mask: np.ndarray, config: dict
) -> Tree:
    """Return ``tree`` with the highest-gain split applied to each leaf in the histogram. Ties go to the first split."""
    nodes, features, offsets, cells, _ = histogram
    if not len(cells):
        return tree
    node_sums, node_idx, left_sums, missing_left_idx, invalid_idx = (
        _enumerate_split_candidates(histogram, feature_mask)
    )
    right_sums = node_sums.take(node_idx) - left_sums
    score = _node_score(left_sums, config) + _node_score(right_sums, config)
    score *= np.minimum(left_sums.imag, right_sums.imag) >= config["min_child_weight"]
    score[invalid_idx] = 0
    best_score = np.zeros(len(nodes))
    best_idx = np.full(len(nodes), len(score))
    np.maximum.at(best_score, node_idx, score)
    tied_idx = (score == best_score.take(node_idx)).nonzero()[0]
    np.minimum.at(best_idx, node_idx[tied_idx], tied_idx)
    gain = best_score - _node_score(node_sums, config)
    split_idx = (gain > MIN_GAIN).nonzero()[0]
    parent = nodes[split_idx]
    best_idx = best_idx[split_idx]

    child_sums = np.array([left_sums[best_idx], right_sums[best_idx]]).T.ravel()
    base_tree = tree if len(tree.value) > 1 else _leaves_from_sums(node_sums, config)
    new_tree = Tree(
        *map(np.concatenate, zip(base_tree, _leaves_from_sums(child_sums, config)))
    )
    cell = np.concatenate([cells, cells[missing_left_idx]])[best_idx]
    segment = offsets.searchsorted(cell, "right") - 1
    feature = features.take(segment, mode="wrap")
    bin_code = cell - offsets[segment]
    new_tree.feature[parent], new_tree.threshold[parent] = (
        feature + (feature == features[-1]) * (bin_code - 1),
        bin_code,
    )
    new_tree.missing_left[parent], new_tree.gain[parent] = (
        best_idx >= len(cells),
        gain[split_idx],
    )
    new_tree.left_child[parent] = np.arange(
        len(base_tree.value), len(new_tree.value), 2
    )
    new_tree.right_child[parent] = new_tree.left_child[parent] + 1
    return new_tree


def _enumerate_split_candidates(
    histogram: Histogram, feature_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Enumerate the candidate splits for every node in the histogram.

    Each cell is a candidate: a numeric bin sends itself and all lower bins left, while an indicator sends all other
    rows left. Numeric segments with missing values are evaluated a second time with those values on the left.

    Returns the sums per node, each candidate's node index and left-child sums, the indices of the cells evaluated
    a second time, and the indices of invalid candidates.
    """
    nodes, features, offsets, cells, sums = histogram
    bounds = cells.searchsorted(offsets)
    cum_sums = sums.cumsum()
    stride = len(features)
    starts = bounds[:-1]
    sizes = bounds[1:] - bounds[:-1]
    is_indicator = np.zeros(len(starts), bool)
    is_indicator[stride - 1 :: stride] = True
    has_missing = cells[starts] - offsets[:-1] == MISSING_BIN
    prior_sums = cum_sums[starts] - sums[starts]
    node_sums = cum_sums[bounds[1::stride] - 1] - prior_sums[::stride]
    node_idx = np.arange(len(nodes)).repeat(bounds[stride::stride] - starts[::stride])
    left_sums = cum_sums - np.where(has_missing, cum_sums[starts], prior_sums).repeat(
        sizes
    )
    indicator_idx = is_indicator.repeat(sizes).nonzero()[0]
    left_sums[indicator_idx] = node_sums[node_idx[indicator_idx]] - sums[indicator_idx]
    is_sampled = feature_mask[
        features[-1]
        - 1
        + cells[indicator_idx]
        - offsets[stride - 1 :: stride][node_idx[indicator_idx]]
    ]

    try_left = has_missing & ~is_indicator
    missing_idx = starts[has_missing]
    is_missing_left = try_left.repeat(sizes)
    is_missing_left[missing_idx] = False
    missing_left_idx = is_missing_left.nonzero()[0]
    left_sums = np.concatenate(
        [
            left_sums,
            cum_sums.take(missing_left_idx)
            - prior_sums[try_left].repeat(sizes[try_left] - 1),
        ]
    )
    invalid_idx = np.concatenate([missing_idx, indicator_idx[~is_sampled]])
    return (
        node_sums,
        np.concatenate([node_idx, node_idx.take(missing_left_idx)]),
        left_sums,
        missing_left_idx,
        invalid_idx,
    )


def _node_score(sums: np.ndarray, config: dict) -> np.ndarray:
    """Return the reduction in regularized squared error from fitting the optimal constant to each node."""
    score, denominator = _regularize_sums(sums, config)
    score *= score
    score /= denominator
    return score


def _leaves_from_sums(sums: np.ndarray, config: dict) -> Tree:
    magnitude, denominator = _regularize_sums(sums, config)
    return make_leaves(
        config["learning_rate"] * np.sign(sums.real) * magnitude / denominator,
        sums.imag,
    )


def _regularize_sums(sums: np.ndarray, config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the absolute residual sum minus the L1 penalty, and the row count plus the L2 penalty."""
    magnitude = np.abs(sums.real)
    denominator = sums.imag + config["reg_lambda"]
    magnitude -= config["reg_alpha"]
    return np.maximum(magnitude, 0.0, out=magnitude), np.maximum(
        denominator, 1.0, out=denominator
    )
