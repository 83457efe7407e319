"""Queries that join metered energy to sensor readings and build the training set."""

from pyspark.sql import DataFrame, SparkSession

from galeframe.conventions import (
    ENERGY_COL,
    MEASUREMENT_COLS,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.times import HOUR, seconds_between
from galeframe.operators.spells import find_time_gaps
from galeframe.plans.evaluation import baseline_errors
from galeframe.plans.features import SensorHistory
from galeframe.plans.fleet import check_inputs, is_training
from galeframe.plans.labels import (
    match_coverage,
    report_invalid_selectors,
    split_labels,
    filter_timestamped_meter,
    with_interval_wind,
    with_latest_reading,
    with_latest_turbine_readings,
    with_sensor_features,
)
from galeframe.plans.power_curve import (
    binned_power_curve,
    detect_curtailments,
    expected_yield,
    fit_isotonic_curve,
    speed_energy_pairs,
)
from galeframe.sources.tables import load_meter, load_readings, load_table


def plant_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each plant can be forecast and, if not, why. A cheap validation before a long run."""
    plants = load_table(spark, data_dir, "plants")
    files = load_table(spark, data_dir, "workbook_files")
    return check_inputs(
        plants, load_readings(spark, data_dir), load_meter(spark, data_dir), files
    )


def month_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each plant's labels into training and holdout months, and report invalid month selectors."""
    plants = load_table(spark, data_dir, "plants")
    report_invalid_selectors(plants)
    return split_labels(load_meter(spark, data_dir), plants)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the metered energy in each plant's training months to the features of the latest reading."""
    labels = month_parity_split(spark, data_dir).filter(is_training()).drop("split")
    return with_sensor_features(labels, SensorHistory(load_readings(spark, data_dir)))


def meter_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each metered hour to its plant's latest reading, with a 65-minute tolerance."""
    return with_latest_reading(
        filter_timestamped_meter(load_meter(spark, data_dir)),
        load_readings(spark, data_dir),
    )


def meter_asof_join_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each metered hour to its plant's latest reading with no age limit, and add the reading's age."""
    speeds = load_readings(spark, data_dir).select(
        PLANT_COL, TURBINE_COL, "row_id", "dt", WIND_SPEED_COL
    )
    matched = with_latest_reading(
        filter_timestamped_meter(load_meter(spark, data_dir)), speeds, tolerance=None
    )
    return matched.drop(ENERGY_COL, TURBINE_COL).withColumn(
        "age_seconds", seconds_between("dt", "end_datetime")
    )


def meter_turbine_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each metered hour to the latest reading of every turbine in the plant."""
    matched = with_latest_turbine_readings(
        filter_timestamped_meter(load_meter(spark, data_dir)),
        load_readings(spark, data_dir),
    )
    return matched.select(
        "meter_row_id", TURBINE_COL, "row_id", "dt", *MEASUREMENT_COLS
    )


def meter_interval_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind speed across all of a plant's turbines for each metered hour."""
    return with_interval_wind(
        filter_timestamped_meter(load_meter(spark, data_dir)),
        load_readings(spark, data_dir),
    )


def asof_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that match a recent reading per plant and month, to assess the as-of join tolerance."""
    return match_coverage(load_meter(spark, data_dir), load_readings(spark, data_dir))


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each plant's metered energy by the wind speed bin of the matched reading."""
    return binned_power_curve(_load_speed_energy_pairs(spark, data_dir))


def monotone_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic (non-decreasing) power curve per plant as an interpretable fallback model."""
    return fit_isotonic_curve(power_curve_bins(spark, data_dir))


def yield_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout errors of two naive baselines that a trained model should outperform."""
    return baseline_errors(
        split_labels(load_meter(spark, data_dir), load_table(spark, data_dir, "plants"))
    )


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a plant's meter has no usable label. Training skips these silently."""
    return find_time_gaps(
        load_meter(spark, data_dir), [PLANT_COL], "end_datetime", ENERGY_COL, HOUR
    )


def curtailed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when a plant was curtailed or stopped despite sufficient wind. These labels bias a model."""
    return detect_curtailments(_load_speed_energy_pairs(spark, data_dir))


def expected_yield_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yield per month and hour from the historical speed distribution, to check mean-based forecasts."""
    return expected_yield(
        monotone_power_curve(spark, data_dir), load_readings(spark, data_dir)
    )


def _load_speed_energy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_energy_pairs(
        load_meter(spark, data_dir), load_readings(spark, data_dir)
    )
