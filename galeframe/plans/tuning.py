"""Per-plant hyperparameter tuning, with the latest training month held out for validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.conventions import ENERGY_COL, PLANT_COL
from galeframe.models.fitting import VALIDATES, fit_models
from galeframe.models.settings import SETTING_COLUMNS
from galeframe.operators.projection import union_all
from galeframe.operators.skew import lookup_join
from galeframe.plans.fleet import Fleet, is_training
from galeframe.runtime.workspace import materialize

EARLY_STOPPING_ROUNDS = 10

# Shallow and deep trees, each with a low and a high learning rate.
PARAM_GRID = tuple(
    {"n_estimators": 40, "max_depth": depth, "learning_rate": rate}
    for depth in (3, 6)
    for rate in (0.05, 0.2)
)


def split_train_validation(fleet: Fleet) -> DataFrame:
    """Return training examples for plants with multiple training months, flagging the latest month for validation."""
    month = F.trunc(F.col("end_datetime").cast("date"), "month")
    train_labels = fleet.labels.filter(is_training())
    month_ranges = train_labels.groupBy(PLANT_COL).agg(
        F.min(month).alias("_first"), F.max(month).alias("_latest")
    )
    eligible_labels = lookup_join(
        train_labels,
        month_ranges.filter(F.col("_first") < F.col("_latest")),
        [PLANT_COL],
        "inner",
    )
    return fleet.examples(
        eligible_labels.withColumn(VALIDATES, month == F.col("_latest")).drop(
            "_first", "_latest"
        )
    )


def fit_with_early_stopping(
    fleet: Fleet, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Fit each plant's model, stopping once validation error has not improved for ``patience`` boosting rounds."""
    models = fit_models(
        split_train_validation(fleet),
        fleet.ready.rows,
        [PLANT_COL],
        fleet.feature_names,
        ENERGY_COL,
        patience,
    )
    round_metrics = F.sort_array(F.collect_list(F.struct("tree_no", "validation_rmse")))
    boosted_trees = models.trees.filter(F.col("tree_no") > 0)
    curves = boosted_trees.groupBy(PLANT_COL).agg(
        round_metrics["validation_rmse"].alias("validation_curve")
    )
    best_round = F.array_position(
        "validation_curve", F.array_min("validation_curve")
    ).cast("int")
    return (
        models.summary()
        .join(curves, PLANT_COL)
        .select(
            PLANT_COL,
            "fit_rows",
            "validation_rows",
            "baseline_rmse",
            best_round.alias("best_round"),
            "validation_curve",
        )
    )


def search_settings(
    fleet: Fleet, candidates: Sequence[Mapping[str, float]] = PARAM_GRID
) -> DataFrame:
    """Compute each plant's validation error per candidate (numbered from 1) and flag the lowest with ``is_best``.

    A candidate overrides a subset of a plant's hyperparameters. All plants' candidates are fitted in the same stage.
    """
    jobs = [
        fleet.ready.rows.withColumns(
            {
                name: F.lit(value)
                for name, value in {**overrides, "candidate": candidate_id}.items()
            }
        )
        for candidate_id, overrides in enumerate(candidates, start=1)
    ]
    models = fit_models(
        split_train_validation(fleet),
        union_all(*jobs),
        [PLANT_COL, "candidate"],
        fleet.feature_names,
        ENERGY_COL,
    )
    rank_window = Window.partitionBy(PLANT_COL).orderBy("validation_rmse", "candidate")
    return materialize(
        models.summary().withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def select_best_settings(search_results: DataFrame) -> DataFrame:
    """Select each plant's best hyperparameters from ``search_settings``, using the plants table's column names."""
    return search_results.filter("is_best").select(
        PLANT_COL, *SETTING_COLUMNS, "validation_rmse"
    )
