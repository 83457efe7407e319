"""Local gradient boosting for keys whose examples fit in one task, so binning and histograms need no shuffle."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from galeframe.models.binning import (
    MISSING_BIN,
    bin_locally,
    build_threshold_table,
    decode_tree_thresholds,
)
from galeframe.models.splits import (
    Histogram,
    sample_features,
    get_histogram_features,
    subsample_weight,
    split_leaves,
)
from galeframe.models.trees import LEAF, Tree, should_stop_early, make_leaves

# Histograms with more cells than this use sort-based aggregation instead of a dense array.
DENSE_CELLS = 2**22


def boost_locally(
    examples: pa.Table, inputs: Sequence[str], job: dict, patience: int | None
) -> Iterator[dict]:
    """Yield the constant baseline (tree 0) and then each boosted tree, with the training and validation RMSE after it."""
    is_validation, weight, centred_label, sum_sq_dev, target, seed = (
        examples[name].to_numpy()
        for name in ("is_validation", "weight", "centred", "scatter", "target", "draw")
    )
    codes, edges = bin_locally(examples, ~is_validation, inputs, job["max_bins"])
    job = job | {"is_known": [feature_edges is not None for feature_edges in edges]}
    thresholds = build_threshold_table(edges)
    predictions = np.zeros(len(examples))
    validation_history = []
    tree = make_leaves(
        np.array([job["mean_label"]]), np.array([job["fit_rows"]], float)
    )
    for tree_no in range(job["n_estimators"] + 1):
        if tree_no:
            row_counts = (
                np.floor(subsample_weight(weight, seed, job["subsample"], tree_no))
                * ~is_validation
            )
            residual = np.rint((target - predictions) / job["unit"]) * job["unit"]
            tree, node = grow_tree(
                codes, residual, row_counts, sample_features(job, tree_no), job
            )
            predictions += tree.value[node]
        squared_errors = np.bincount(
            is_validation, weight * (centred_label - predictions) ** 2 + sum_sq_dev, 2
        )
        validation_history.append(
            np.sqrt(squared_errors[1] / job["validation_rows"])
            if job["validation_rows"]
            else None
        )
        metrics = {
            "fit_rmse": np.sqrt(squared_errors[0] / job["fit_rows"]),
            "validation_rmse": validation_history[-1],
        }
        yield {
            "tree_no": tree_no,
            **metrics,
            **decode_tree_thresholds(tree, thresholds)._asdict(),
        }
        if (
            patience
            and job["validation_rows"]
            and should_stop_early(validation_history[1:], patience)
        ):
            return


def grow_tree(
    codes: np.ndarray,
    residual: np.ndarray,
    rows: np.ndarray,
    sampled_features: np.ndarray,
    job: dict,
) -> tuple[Tree, np.ndarray]:
    """Grow a tree on examples weighted by the counts in ``rows``. Return the tree and each example's leaf index."""
    features = get_histogram_features(sampled_features, job)
    active_indices = rows.nonzero()[0]
    cells = codes.T[features].take(active_indices, axis=1)
    num_bins = cells.max(axis=1, initial=0) + 1
    feature_offsets = num_bins.cumsum() - num_bins
    cells_per_node = num_bins.sum()
    cells = cells + feature_offsets[:, None]
    packed_stats = residual * rows + 1j * rows

    tree = make_leaves(np.zeros(1), np.zeros(1))
    node = np.zeros(len(codes), np.intp)
    is_splittable = np.ones(1, bool)
    for _ in range(job["max_depth"]):
        # Drop examples in leaves that cannot be split further.
        remaining = is_splittable[node[active_indices]].nonzero()[0]
        if len(remaining) < len(active_indices):
            active_indices = active_indices[remaining]
            cells = cells.take(remaining, axis=1)
        nodes = is_splittable.nonzero()[0]
        node_offsets = cells_per_node * (is_splittable.cumsum() - 1)
        histogram_offsets = np.concatenate(
            [
                (node_offsets[nodes, None] + feature_offsets).ravel(),
                [cells_per_node * len(nodes)],
            ]
        )
        cell_sums = _sum_by(
            (cells + node_offsets[node[active_indices]]).ravel(),
            np.concatenate([packed_stats[active_indices]] * len(features)),
            histogram_offsets[-1],
        )
        prev_node_count = len(tree.value)
        tree = split_leaves(
            tree,
            Histogram(nodes, features, histogram_offsets, *cell_sums),
            sampled_features,
            job,
        )
        node = _route_to_child_nodes(tree, node, codes)
        is_splittable = tree.cover >= max(2 * job["min_child_weight"], 1)
        is_splittable[:prev_node_count] = False
        if not is_splittable.any():
            break
    return tree, node


def _sum_by(
    cells: np.ndarray, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``cells`` and the sum of ``values`` for each. Cell indices must be less than ``size``."""
    if size > DENSE_CELLS:
        unique_cells, group_indices = np.unique(cells, return_inverse=True)
    else:
        is_occupied = np.zeros(size, bool)
        cell_to_group = np.empty(size, np.intp)
        is_occupied[cells] = True
        unique_cells = is_occupied.nonzero()[0]
        cell_to_group[unique_cells] = np.arange(len(unique_cells))
        group_indices = cell_to_group.take(cells)
    sums = np.zeros(len(unique_cells), complex)
    np.add.at(sums, group_indices, values)
    return unique_cells, sums


def _route_to_child_nodes(
    tree: Tree, node: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return each example's next node. Codes in a split's range go right; missing values follow ``missing_left``."""
    num_inputs = codes.shape[1] - 1
    is_leaf = tree.feature == LEAF
    threshold = tree.threshold.astype(np.intp)
    is_numeric_split = ~is_leaf & (tree.feature < num_inputs)
    min_code = threshold + (is_numeric_split | is_leaf)
    max_code = np.where(is_numeric_split, sys.maxsize, threshold)
    code = codes.take(
        np.arange(0, codes.size, num_inputs + 1)
        + np.minimum(tree.feature, num_inputs).take(node)
    )
    goes_right = (code >= min_code.take(node)) & (code <= max_code.take(node))
    goes_right |= (code == MISSING_BIN) & (is_numeric_split & ~tree.missing_left).take(
        node
    )
    return (
        np.where(is_leaf, np.arange(len(is_leaf)), tree.left_child).take(node)
        + goes_right
    )
