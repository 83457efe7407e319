"""Tests for fitting and applying many models at once, in single-task and distributed modes."""

from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from galeframe.models import fitting
from galeframe.models.fitting import FittedModels, fit_models
from galeframe.models.settings import BoostSettings
from galeframe.models.trees import Tree
from galeframe.operators.skew import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.frames import (
    create_df,
    session_settings,
    to_pandas,
    collect_sorted_rows,
    values,
)

SETTINGS = BoostSettings(
    n_estimators=8,
    learning_rate=0.5,
    max_depth=3,
    min_child_weight=3,
    colsample_bytree=1.0,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label increases with x, is higher for indicator 2 and is low where x is null."""
    rng, examples = np.random.default_rng(5), []
    for site, num_rows in (("large", 900), ("small", 200), ("unset", 10)):
        for _ in range(num_rows):
            x = None if rng.random() < 0.1 else 10 * rng.random()
            indicator_index = int(rng.integers(-1, 3))
            label = (
                (-20 if x is None else 5 * x)
                + 30 * (indicator_index == 2)
                + rng.normal()
            )
            examples.append(
                (
                    len(examples),
                    site,
                    x,
                    None if indicator_index < 0 else indicator_index,
                    label,
                )
            )
    return create_df(
        spark, "row int, site string, x double, indicator_index int, y double", examples
    )


def fit(df, settings=SETTINGS, patience=None) -> FittedModels:
    sites_df = create_df(
        df.sparkSession, "site string", [("large",), ("small",), ("no rows",)]
    )
    return fit_models(
        df, sites_df.withColumns(settings.as_columns()), ["site"], ["x"], "y", patience
    )


def test_every_hyperparameter_affects_model(spark, rows):
    overrides = {
        "n_estimators": 7,
        "learning_rate": 0.4,
        "max_depth": 2,
        "min_child_weight": 40,
        "subsample": 0.5,
    }
    overrides |= {
        "colsample_bytree": 0.5,
        "reg_lambda": 9.0,
        "reg_alpha": 9.0,
        "max_bins": 4,
    }
    variants = [
        {"site": name, **asdict(replace(SETTINGS, **{name: value}))}
        for name, value in overrides.items()
    ]
    settings_df = spark.createDataFrame(
        [{"site": "unchanged", **asdict(SETTINGS)}, *variants]
    )
    replicated_df = rows.withColumn("site", F.explode(F.lit(["unchanged", *overrides])))
    summary = to_pandas(
        fit_models(replicated_df, settings_df, ["site"], ["x"], "y").summary()
    ).set_index("site")
    assert summary.train_rmse.round(6).nunique() == len(overrides) + 1
    assert (summary.max_bins["unchanged"], summary.max_bins["max_bins"]) == (256, 4)


@pytest.mark.parametrize(
    ("max_bins", "borders"), [(4, {2.5, 5.5, 8.5}), (12, {x + 0.5 for x in range(11)})]
)
def test_uses_equal_frequency_bins(spark, max_bins, borders):
    linear_df = create_df(
        spark,
        "site string, x double, y double",
        [("small", float(x), float(x)) for x in range(12)],
    )
    settings = BoostSettings(1, 1.0, 6, 1, 1.0, 1.0, 0.0, 0.0, max_bins)
    tree = fit(linear_df, settings).trees.filter("tree_no = 1").first()
    assert {
        threshold
        for threshold, feature in zip(tree.threshold, tree.feature)
        if feature == 0
    } == borders


def test_single_task_and_distributed_training_stop_early_without_validation_leakage(
    spark, rows
):
    inverted_validation_df = rows.withColumns(
        {"y": 50 - F.col("y"), "is_validation": F.lit(True)}
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "600"}):
        models = fit(
            rows.withColumn("is_validation", F.lit(False)).unionByName(
                inverted_validation_df
            ),
            patience=2,
        )
    for _, trees in to_pandas(models.trees).sort_values("tree_no").groupby("site"):
        rmse_history = list(trees.validation_rmse[1:])
        assert (
            len(rmse_history)
            == min(rmse_history.index(min(rmse_history)) + 1 + 2, 8)
            < 8
        )
        assert min(rmse_history) > trees.validation_rmse.iloc[0]


def test_duplicate_rows_do_not_trigger_distributed_training(spark, rows):
    duplicated_df = rows.filter("site = 'small'").withColumn(
        "copy", F.explode(F.lit(list(range(50))))
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "300"}):
        assert collect_sorted_rows(
            fit(duplicated_df).catalog.select("fit_rows", "is_distributed")
        ) == [(10_000, False)]


def test_each_key_is_fitted_once_without_broadcast(spark, rows, monkeypatch):
    fit_count = spark.sparkContext.accumulator(0)
    original_fit_one_key = fitting._fit_one_key

    def spy_fit_one_key(examples, jobs, **kwargs):
        fit_count.add(1)
        return original_fit_one_key(examples, jobs, **kwargs)

    monkeypatch.setattr(fitting, "_fit_one_key", spy_fit_one_key)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1"}):
        assert fit(rows).trees.count() == 2 * 9
    assert fit_count.value == 2


@pytest.mark.parametrize("task_rows", ["1000", "100"])
def test_variants_get_same_trees_from_shared_and_replicated_data(
    spark, rows, task_rows
):
    # Round the labels so that floating-point sums are exact in any order.
    small_df = rows.filter("site = 'small'").withColumn("y", F.round("y"))
    keys = ["site", "variant"]
    variants = [
        replace(SETTINGS, n_estimators=1, max_depth=1, learning_rate=rate)
        for rate in (0.5, 0.25)
    ]
    settings_df = spark.createDataFrame(
        [
            {"site": "small", "variant": i, **asdict(variant)}
            for i, variant in enumerate(variants)
        ]
    )
    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        shared_fit = fit_models(small_df, settings_df, keys, ["x"], "y")
    replicated_fit = fit_models(
        small_df.join(settings_df.select(*keys).toDF(*keys), "site"),
        settings_df,
        keys,
        ["x"],
        "y",
    )
    actual_df, expected_df = (
        models.trees.select(*keys, "tree_no", *Tree._fields)
        for models in (shared_fit, replicated_fit)
    )
    assert collect_sorted_rows(actual_df, *keys, "tree_no") == collect_sorted_rows(
        expected_df, *keys, "tree_no"
    )
    assert actual_df.count() == 4
