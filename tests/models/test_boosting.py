"""Tests for tree growing, using a brute-force split search as the reference."""

from dataclasses import asdict

import numpy as np
import pytest

from galeframe.models import boosting
from galeframe.models.settings import SEED, BoostSettings
from galeframe.models.splits import MODULUS, sample_features, subsample_weight
from galeframe.models.trees import should_stop_early


def fit_first_tree(features, indicator, residual, weight, settings: BoostSettings):
    """Fit the first tree and return it with each row's leaf index. Features must be small integers or NaN."""
    job = asdict(settings) | {
        "is_known": (~np.isnan(features)).any(axis=1).tolist(),
        "indicators": indicator.max() + 1,
    }
    bin_indices = np.nan_to_num(np.vstack([features, indicator]).T + 1).astype(int)
    random_draws = np.random.default_rng(1).integers(1, MODULUS, len(weight))
    sampled_weight = np.floor(
        subsample_weight(weight, random_draws, settings.subsample, tree_no=1)
    )
    return boosting.grow_tree(
        bin_indices, residual, sampled_weight, sample_features(job, tree_no=1), job
    )


def predict_brute_force_tree(
    features, residual, weight, settings: BoostSettings, depth: int
) -> np.ndarray:
    """Return each row's leaf value after trying every threshold and both directions for missing values."""

    def soft_thresholded_sum(mask) -> float:
        total = (residual * weight)[mask].sum()
        return np.sign(total) * max(abs(total) - settings.reg_alpha, 0)

    def score(mask) -> float:
        return soft_thresholded_sum(mask) ** 2 / (
            weight[mask].sum() + settings.reg_lambda
        )

    all_rows = np.ones(len(weight), bool)
    candidate_splits = [
        (values <= threshold) | (np.isnan(values) & missing_left)
        for values in features
        for threshold in np.unique(values[~np.isnan(values)])
        for missing_left in (False, True)
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if min(weight[left].sum(), weight[~left].sum()) >= settings.min_child_weight
    ]
    best_split = max(
        valid_splits, key=lambda left: score(left) + score(~left), default=None
    )
    predictions = np.full(
        len(weight),
        settings.learning_rate
        * soft_thresholded_sum(all_rows)
        / (weight.sum() + settings.reg_lambda),
    )
    if (
        depth
        and best_split is not None
        and score(best_split) + score(~best_split) > score(all_rows) + 1e-6
    ):
        for child_mask in (best_split, ~best_split):
            predictions[child_mask] = predict_brute_force_tree(
                features[:, child_mask],
                residual[child_mask],
                weight[child_mask],
                settings,
                depth - 1,
            )
    return predictions


@pytest.mark.parametrize("seed", range(20))
def test_tree_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(boosting, "DENSE_CELLS", [boosting.DENSE_CELLS, 0][seed >= 15])
    rng = np.random.default_rng(seed)
    num_rows = 300
    num_turbines = [4, 90][seed & 1]
    features = rng.integers(0, 12, (3, num_rows)).astype(float)
    indicator = rng.integers(-1, num_turbines, num_rows)
    weight = rng.integers(1, 4, num_rows)
    residual = (
        features[0]
        - 5
        + 9 * (indicator == num_turbines - 1)
        + rng.normal(0, 2, num_rows)
    )
    features[rng.random(features.shape) < 0.15] = np.nan
    settings = BoostSettings(
        1,
        0.5,
        4,
        int(rng.integers(1, 12)),
        1.0,
        1.0,
        3 * rng.random(),
        5 * rng.random(),
    )

    tree, leaf_indices = fit_first_tree(features, indicator, residual, weight, settings)
    dense_features = np.vstack(
        [features, indicator == np.arange(num_turbines)[:, None]]
    )
    expected = predict_brute_force_tree(
        dense_features, residual, weight, settings, settings.max_depth
    )
    assert tree.value[leaf_indices] == pytest.approx(expected)


def test_tree_subsamples_rows_and_features():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 50, (10, 2000))
    missing_indicator = np.full(2000, -1)
    settings = BoostSettings(subsample=0.5, colsample_bytree=0.3)
    tree, _ = fit_first_tree(
        features, missing_indicator, features.sum(axis=0), np.ones(2000, int), settings
    )
    assert 900 < tree.cover[0] < 1100
    assert len(set(tree.feature) - {-1}) == 3


def test_degenerate_input_gives_single_finite_leaf():
    settings = BoostSettings(
        min_child_weight=1, subsample=1e-9, colsample_bytree=0.01, reg_lambda=0
    )
    tree, _ = fit_first_tree(
        np.full((2, 1), np.nan), np.array([3]), np.array([5.0]), np.array([1]), settings
    )
    assert list(tree.value) == [0]


def test_early_stopping_requires_strict_improvement():
    assert should_stop_early([3, 2, 2, 2], patience=2)
    assert not should_stop_early([3, 2, 2, 1], patience=2)
    assert not should_stop_early([3, 4], patience=2)


@pytest.mark.parametrize(
    "change",
    [{"n_estimators": 0}, {"subsample": 1.5}, {"reg_alpha": -1.0}, {"max_bins": 1}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        BoostSettings(**change)


def test_rows_in_finalized_leaves_are_not_reaggregated(monkeypatch):
    input_sizes = []
    original_sum_by = boosting._sum_by

    def spy_sum_by(cells, *args, **kwargs):
        input_sizes.append(len(cells))
        return original_sum_by(cells, *args, **kwargs)

    monkeypatch.setattr(boosting, "_sum_by", spy_sum_by)
    x = np.arange(100.0)
    settings = BoostSettings(1, 1.0, 2, 20, 1.0, 1.0, 0.0, 0.0)
    tree, leaf_indices = fit_first_tree(
        x[None], np.full(100, -1), 8.0 * (x < 30), np.ones(100, int), settings
    )
    assert list(tree.value[leaf_indices]) == [8] * 30 + [0] * 70
    assert input_sizes == [2 * 100, 2 * 70]


def test_keys_with_same_feature_count_reuse_cached_permutation(monkeypatch):
    job = {"is_known": [True] * 6 + [False], "indicators": 2, "colsample_bytree": 0.5}
    expected = np.random.default_rng([SEED, 3]).permutation(np.arange(1, 9))[:4]
    sample_features(job, tree_no=3)
    monkeypatch.delattr(np.random, "default_rng")
    feature_mask = sample_features(job | {"is_known": [False] + [True] * 6}, tree_no=3)
    assert set(np.flatnonzero(feature_mask)) == set(expected)
