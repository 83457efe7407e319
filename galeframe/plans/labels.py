"""Metered energy labels: train/holdout splits by month and as-of joins to sensor readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import (
    ENERGY_COL,
    MATCH_TOLERANCE,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.names import column
from galeframe.functions.times import (
    HOUR,
    PARITIES,
    interval,
    microseconds_between,
    month_parity,
    year_month,
)
from galeframe.operators.asof import aggregate_preceding, asof_join, asof_join_per_group
from galeframe.operators.batches import batches_by_row_count
from galeframe.operators.projection import union_all
from galeframe.operators.skew import lookup_join
from galeframe.plans.features import SensorHistory, filter_turbine_readings
from galeframe.runtime.concurrency import run_in_parallel
from galeframe.runtime.reporting import report_problems
from galeframe.runtime.workspace import materialize

METER_SENSOR_JOIN_KEYS = {
    "by": [PLANT_COL],
    "left_on": "end_datetime",
    "right_on": "dt",
}


def filter_timestamped_meter(meter: DataFrame) -> DataFrame:
    """Return meter rows with a non-null timestamp."""
    return meter.filter(F.col("end_datetime").isNotNull())


def filter_valid_labels(meter: DataFrame) -> DataFrame:
    """Return meter rows with a non-null timestamp and energy. Zero and negative energy are valid."""
    return filter_timestamped_meter(meter).filter(F.col(ENERGY_COL).isNotNull())


def label_status() -> Column:
    """Return ``labelled`` for a valid label, or the reason the meter row is invalid."""
    return (
        F.when(F.col("end_datetime").isNull(), "no_time")
        .when(F.col(ENERGY_COL).isNull(), "no_label")
        .otherwise("labelled")
    )


def has_train_months() -> Column:
    """Check whether a plant's ``train_months`` is exactly ``odd`` or ``even``."""
    return F.coalesce(F.col("train_months").isin(*PARITIES), F.lit(False))


def report_invalid_selectors(plants: DataFrame) -> None:
    """Log the plants that ``split_labels`` excludes because of invalid ``train_months``."""
    report_problems(
        "Invalid training months",
        plants.filter(~has_train_months()).select(PLANT_COL, "train_months"),
    )


def split_labels(meter: DataFrame, plants: DataFrame) -> DataFrame:
    """Return labels for plants with valid ``train_months``, with ``split`` set to ``train`` or ``holdout``.

    Splitting on alternating whole months limits leakage between adjacent, autocorrelated hours.
    """
    split_config = plants.filter(has_train_months()).select(PLANT_COL, "train_months")
    is_train_month = month_parity("end_datetime") == F.col("train_months")
    labels = lookup_join(filter_valid_labels(meter), split_config, [PLANT_COL], "inner")
    return labels.select(
        *map(column, meter.columns),
        F.when(is_train_month, "train").otherwise("holdout").alias("split")
    )


def with_latest_reading(
    meter: DataFrame,
    readings: DataFrame,
    tolerance: timedelta | None = MATCH_TOLERANCE,
    many_ties: bool = False,
) -> DataFrame:
    """As-of join each meter row to its plant's latest reading, breaking ties by highest turbine id, then row id."""
    tiebreak_cols = [
        name for name in (TURBINE_COL, "row_id") if name in readings.columns
    ]
    return asof_join(
        meter,
        readings,
        **METER_SENSOR_JOIN_KEYS,
        tolerance=tolerance,
        ties=tiebreak_cols,
        many_ties=many_ties
    )


def with_latest_turbine_readings(
    meter: DataFrame, readings: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """As-of join each turbine's latest reading within ``tolerance``, returning one row per meter row and matched turbine."""
    return asof_join_per_group(
        meter,
        filter_turbine_readings(readings),
        **METER_SENSOR_JOIN_KEYS,
        each=[TURBINE_COL],
        tolerance=tolerance,
        ties=["row_id"]
    )


def with_interval_wind(meter: DataFrame, readings: DataFrame) -> DataFrame:
    """Add wind speed statistics for each metered hour, aggregated across the plant's turbines."""
    aggregates = {
        "readings": F.count("*"),
        "turbines": F.count_distinct(TURBINE_COL),
        "mean_speed": F.avg(WIND_SPEED_COL),
        "min_speed": F.min(WIND_SPEED_COL),
        "max_speed": F.max(WIND_SPEED_COL),
    }
    speeds = readings.filter(F.col(WIND_SPEED_COL).isNotNull())
    wind_stats = aggregate_preceding(
        meter, speeds, **METER_SENSOR_JOIN_KEYS, span=HOUR, aggregates=aggregates
    )
    return wind_stats.fillna(0, ["readings", "turbines"])


def with_sensor_features(
    labels: DataFrame,
    history: SensorHistory,
    tolerance: timedelta | None = MATCH_TOLERANCE,
) -> DataFrame:
    """Add the id, timestamp and features of each label's latest reading, or nulls if there is no match.

    The as-of join uses only four narrow reading columns. Full features are then computed only for matched readings.
    """
    matched = match_readings(labels, history, tolerance)
    return with_matched_features(
        matched, history.features_to_join(matched), history.feature_names
    )


def match_readings(
    labels: DataFrame, history: SensorHistory, tolerance: timedelta | None
) -> DataFrame:
    """Materialize the labels with the id, turbine and timestamp of their latest reading, or nulls if there is no match."""
    readings = history.readings.select(PLANT_COL, "row_id", TURBINE_COL, "dt")
    joined = with_latest_reading(labels, readings, tolerance, many_ties=True)
    with batches_by_row_count(labels.sparkSession):
        matched, _ = run_in_parallel(
            labels.sparkSession, lambda: materialize(joined), history.prepare
        )
    return matched


def with_matched_features(
    matched: DataFrame, features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Join ``feature_cols`` from each label's matched reading. Unmatched labels bypass the join to avoid null-key skew."""
    has_match = F.col("row_id").isNotNull()
    joined = matched.filter(has_match).join(
        features.select(PLANT_COL, "row_id", *map(column, feature_cols)),
        ["row_id", PLANT_COL],
    )
    return union_all(matched.filter(~has_match), joined)


def match_coverage(
    meter: DataFrame, readings: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Count the labels whose latest reading is within ``tolerance``, stale or missing, per plant and month."""
    matched = with_latest_reading(
        filter_valid_labels(meter), readings.select(PLANT_COL, "dt"), tolerance=None
    )
    is_fresh = F.col("end_datetime") - F.col("dt") <= interval(tolerance)
    return matched.groupBy(
        PLANT_COL, year_month("end_datetime").alias("year_month")
    ).agg(
        F.count("*").alias("labels"),
        F.count_if(is_fresh).alias("matched"),
        F.count_if(~is_fresh).alias("stale"),
        F.count_if(F.col("dt").isNull()).alias("never_seen"),
        F.avg(F.when(is_fresh, microseconds_between("dt", "end_datetime") / 1e6)).alias(
            "mean_age_seconds"
        ),
    )
