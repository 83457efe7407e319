"""Data quality metrics for sensor data completeness and timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.conventions import (
    WIND_DIRECTION_COL,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.numbers import root_mean_square
from galeframe.functions.times import to_epoch_hour, year_month
from galeframe.operators.resample import hourly_means
from galeframe.operators.series import Series
from galeframe.plans.features import (
    TURBINE_KEYS,
    filter_turbine_readings,
    is_operating_speed,
    build_turbine_table,
)
from galeframe.plans.scenarios import build_turbine_vocabulary

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def with_late_flag(readings: DataFrame) -> DataFrame:
    """Add ``is_late``, which flags readings that arrived after one with a later timestamp from the same turbine."""
    arrivals = (
        Series.split(readings, TURBINE_KEYS, ["row_id"])
        .max_before("_newest", F.col("dt"))
        .to_frame()
    )
    is_late = F.col(TURBINE_COL).isNotNull() & (F.col("_newest") > F.col("dt"))
    return arrivals.withColumn("is_late", F.coalesce(is_late, F.lit(False))).drop(
        "_newest"
    )


def quality_report(readings: DataFrame) -> DataFrame:
    """Count missing values, duplicates and late-arriving rows per plant."""
    counts_by_timestamp = (
        with_late_flag(readings)
        .groupBy(*TURBINE_KEYS, "dt")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col(WIND_SPEED_COL).isNull()).alias("missing_speed"),
            F.count_if(F.col(WIND_DIRECTION_COL).isNull()).alias("missing_direction"),
            F.count_if("is_late").alias("late"),
        )
    )
    row_count = F.col("readings")
    is_dt_null = F.col("dt").isNull()
    is_turbine_null = F.col(TURBINE_COL).isNull()
    return counts_by_timestamp.groupBy(PLANT_COL).agg(
        F.sum(row_count).alias("readings"),
        F.count_distinct(TURBINE_COL).alias("turbines"),
        F.sum(F.when(is_dt_null, row_count).otherwise(0)).alias("undated"),
        F.sum(F.when(is_turbine_null, row_count).otherwise(0)).alias("no_turbine"),
        F.sum("missing_speed").alias("missing_speed"),
        F.sum("missing_direction").alias("missing_direction"),
        F.sum(F.when(is_dt_null | is_turbine_null, 0).otherwise(row_count - 1)).alias(
            "repeats"
        ),
        F.sum("late").alias("late"),
    )


def find_turbine_id_variants(readings: DataFrame) -> DataFrame:
    """Find turbine IDs that differ from a more frequent ID in the same plant only in case or surrounding spaces.

    Each variant gets its own indicator and time series, and may count as a separate turbine in the farm mean.
    """
    vocabulary = build_turbine_vocabulary(build_turbine_table(readings)).filter(
        F.col("readings") > 0
    )
    frequency_window = Window.partitionBy(
        PLANT_COL, F.upper(F.trim(TURBINE_COL))
    ).orderBy(F.desc("readings"), TURBINE_COL)
    with_canonical_id = vocabulary.withColumn(
        "usual_id", F.first(TURBINE_COL).over(frequency_window)
    )
    variants = with_canonical_id.filter(F.col(TURBINE_COL) != F.col("usual_id"))
    return variants.select(*TURBINE_KEYS, "usual_id", "readings", "is_scenario")


def speed_bias(readings: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of each turbine's hourly mean speed against the mean of its plant's other turbines.

    The leave-one-out mean subtracts the turbine's own value from the plant's hourly sum, avoiding a pairwise join.
    """
    hourly_speeds = hourly_means(
        filter_turbine_readings(readings).filter(is_operating_speed()),
        TURBINE_KEYS,
        "dt",
        [WIND_SPEED_COL],
    )
    plant_totals = hourly_speeds.groupBy("dt", PLANT_COL).agg(
        F.sum(WIND_SPEED_COL).alias("total"), F.count("*").alias("turbines")
    )
    difference = F.col(WIND_SPEED_COL) - (F.col("total") - F.col(WIND_SPEED_COL)) / (
        F.col("turbines") - 1
    )
    joined = hourly_speeds.join(
        plant_totals.filter(F.col("turbines") > 1), ["dt", PLANT_COL]
    )
    return joined.groupBy(*TURBINE_KEYS).agg(
        F.count("*").alias("hours"),
        F.avg(difference).alias("bias_mps"),
        root_mean_square(difference).alias("rmse_mps"),
    )


def build_reporting_sketches(readings: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of the hours and turbine-hours with a non-null speed, per plant and calendar month."""
    valid_readings = filter_turbine_readings(readings).filter(
        F.col(WIND_SPEED_COL).isNotNull()
    )
    hour = to_epoch_hour("dt")
    return valid_readings.groupBy(PLANT_COL, year_month("dt").alias("year_month")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(hour, SKETCH_PRECISION).alias("plant_hours"),
        F.hll_sketch_agg(F.xxhash64(TURBINE_COL, hour), SKETCH_PRECISION).alias(
            "turbine_hours"
        ),
    )


def estimate_reporting_hours(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hours and turbine-hours per plant by merging sketches from ``build_reporting_sketches``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("plant_hours", "turbine_hours")
    ]
    return sketches.groupBy(PLANT_COL).agg(
        F.sum("readings").alias("readings"), *estimates
    )
