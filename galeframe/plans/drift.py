"""Feature drift between the training data and climatology-based forecast inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import FEATURE_COLS, PLANT_COL
from galeframe.functions.names import column
from galeframe.operators.quantiles import exact_percentiles
from galeframe.operators.skew import lookup_join
from galeframe.runtime.workspace import materialize

TRAINING_RANGE_QUANTILES = {"train_low": 0.01, "train_high": 0.99}
# Values this close to a bound count as in range, so rounding error in a constant feature is not reported as drift.
RANGE_TOLERANCE = 1e-5
KEY = [PLANT_COL, "feature"]


def compute_input_drift(
    training: DataFrame,
    scenarios: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLS,
) -> DataFrame:
    """Compare each feature's count, mean and standard deviation for every plant present in both tables.

    ``outside_share`` is the fraction of scenario values outside the 1st to 99th percentile range of the training
    values. Nulls are ignored, and a statistic with no input values is null. The much larger ``scenarios`` table
    is aggregated in a single pass without unpivoting.
    """
    train_features = materialize(
        training.select(
            PLANT_COL,
            *(column(name).cast("double").alias(name) for name in feature_cols),
        )
    )
    unpivoted = train_features.unpivot(
        PLANT_COL, [*map(column, feature_cols)], "feature", "value"
    )
    moments = unpivoted.groupBy(*KEY).agg(*_moment_aggregates(F.col("value"), "train"))
    train_stats = materialize(
        moments.join(
            exact_percentiles(unpivoted, KEY, "value", TRAINING_RANGE_QUANTILES), KEY
        )
    )

    def build_stats_struct(name: str) -> Column:
        value = column(name).cast("double")
        train_range = F.col("_ground")[name]
        is_outside = (value < train_range["train_low"] - RANGE_TOLERANCE) | (
            value > train_range["train_high"] + RANGE_TOLERANCE
        )
        outside_share = F.avg(is_outside.cast("double")).alias("outside_share")
        return F.struct(
            F.lit(name).alias("feature"),
            *_moment_aggregates(value, "forecast"),
            outside_share,
        )

    bounds = [
        F.max(
            F.when(F.col("feature") == name, F.struct(*TRAINING_RANGE_QUANTILES))
        ).alias(name)
        for name in feature_cols
    ]
    train_ranges = train_stats.groupBy(PLANT_COL).agg(
        F.struct(*bounds).alias("_ground")
    )
    by_plant = lookup_join(scenarios, train_ranges, [PLANT_COL], "inner").groupBy(
        PLANT_COL
    )
    forecast_stats = by_plant.agg(
        F.array(*map(build_stats_struct, feature_cols)).alias("_features")
    ).select(PLANT_COL, F.inline("_features"))
    stat_cols = [
        f"{prefix}_{statistic}"
        for statistic in ("values", "mean", "std")
        for prefix in ("train", "forecast")
    ]
    return train_stats.join(forecast_stats, KEY).select(
        *KEY, *stat_cols, *TRAINING_RANGE_QUANTILES, "outside_share"
    )


def _moment_aggregates(value: Column, prefix: str) -> list[Column]:
    agg_funcs = {"values": F.count, "mean": F.avg, "std": F.stddev_pop}
    return [
        agg_func(value).alias(f"{prefix}_{name}")
        for name, agg_func in agg_funcs.items()
    ]
