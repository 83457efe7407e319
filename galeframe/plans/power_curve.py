"""Power curves: metered energy as a function of wind speed, the relationship a yield model has to learn."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.conventions import ENERGY_COL, PLANT_COL, WIND_SPEED_COL, TURBINE_COL
from galeframe.operators.skew import lookup_join
from galeframe.plans.climatology import CLIMATOLOGY_KEYS, with_month_and_hour
from galeframe.plans.features import filter_timestamped_readings, is_operating_speed
from galeframe.plans.labels import filter_valid_labels, with_latest_reading
from galeframe.runtime.workspace import materialize

BIN_WIDTH = 0.5
BIN_KEYS = (PLANT_COL, "bin_start")

# An hour is curtailed below CURTAILED_SHARE of its fitted energy, in bins reaching PRODUCTIVE_SHARE of the curve's peak.
CURTAILED_SHARE, PRODUCTIVE_SHARE = 0.5, 0.25


def assign_speed_bins(df: DataFrame) -> DataFrame:
    """Filter to operating speeds and add ``bin_start``, the lower edge of each row's speed bin."""
    return df.filter(is_operating_speed()).withColumn(
        "bin_start", F.floor(F.col(WIND_SPEED_COL) / BIN_WIDTH) * BIN_WIDTH
    )


def speed_energy_pairs(meter: DataFrame, readings: DataFrame) -> DataFrame:
    """Join valid labels to their latest reading, filter to operating speeds and assign speed bins."""
    return assign_speed_bins(
        with_latest_reading(
            filter_valid_labels(meter),
            readings.select(PLANT_COL, "dt", TURBINE_COL, "row_id", WIND_SPEED_COL),
        )
    )


def binned_power_curve(pairs: DataFrame) -> DataFrame:
    """Compute the pair count and the mean and standard deviation of energy per plant and speed bin."""
    return pairs.groupBy(*BIN_KEYS).agg(
        F.count("*").alias("pairs"),
        F.avg(ENERGY_COL).alias("mean_kwh"),
        F.stddev_samp(ENERGY_COL).alias("std_kwh"),
    )


def detect_curtailments(pairs: DataFrame) -> DataFrame:
    """Return the pairs in productive speed bins whose energy is below ``CURTAILED_SHARE`` of the fitted curve."""
    pairs = materialize(pairs)
    expected_kwh = F.col("fitted_kwh")
    curve = fit_isotonic_curve(binned_power_curve(pairs)).withColumn(
        "top", F.max(expected_kwh).over(Window.partitionBy(PLANT_COL))
    )
    productive_bins = curve.filter(
        (expected_kwh > 0) & (expected_kwh >= PRODUCTIVE_SHARE * F.col("top"))
    )
    curtailed = lookup_join(pairs, productive_bins, BIN_KEYS, "inner").filter(
        F.col(ENERGY_COL) < CURTAILED_SHARE * expected_kwh
    )
    return curtailed.select(
        "meter_row_id",
        PLANT_COL,
        "end_datetime",
        WIND_SPEED_COL,
        ENERGY_COL,
        expected_kwh.alias("expected_kwh"),
    )


def expected_yield(curve: DataFrame, readings: DataFrame) -> DataFrame:
    """Average the fitted ``curve`` over the measured speeds in the bins it covers, per plant, month and hour.

    Energy grows superlinearly with speed, so in light winds this exceeds the curve's value at the mean speed.
    """
    speed_count = F.col("speeds")
    histograms = (
        with_month_and_hour(assign_speed_bins(filter_timestamped_readings(readings)))
        .groupBy(*CLIMATOLOGY_KEYS, "bin_start")
        .agg(F.count("*").alias("speeds"))
    )
    return (
        lookup_join(histograms, curve, BIN_KEYS, "inner")
        .groupBy(*CLIMATOLOGY_KEYS)
        .agg(
            F.sum(speed_count).alias("speeds"),
            (F.sum(speed_count * F.col("fitted_kwh")) / F.sum(speed_count)).alias(
                "expected_kwh"
            ),
        )
    )


def fit_isotonic_curve(bins: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares power curve to each plant's speed bins.

    The fit needs only each bin's count and mean, so the pandas UDF receives at most 50 bins per plant.
    """

    @F.pandas_udf("array<double>")
    def fit_isotonic(means: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(map(pool_adjacent_violators, means, weights))

    sorted_bins = F.sort_array(
        F.collect_list(F.struct("bin_start", "pairs", "mean_kwh"))
    )
    curves = bins.groupBy(PLANT_COL).agg(sorted_bins.alias("curve"))
    curves = curves.select(
        PLANT_COL,
        "curve.bin_start",
        "curve.pairs",
        fit_isotonic("curve.mean_kwh", "curve.pairs").alias("fitted_kwh"),
    )
    return curves.select(
        PLANT_COL, F.inline(F.arrays_zip("bin_start", "pairs", "fitted_kwh"))
    )


def pool_adjacent_violators(
    means: Sequence[float], weights: Sequence[int]
) -> list[float]:
    """Compute a weighted isotonic regression by merging adjacent blocks until their means are non-decreasing."""
    blocks: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        length = 1
        while blocks and blocks[-1][0] > mean:
            prev_mean, prev_weight, prev_length = blocks.pop()
            mean = (prev_mean * prev_weight + mean * weight) / (prev_weight + weight)
            weight, length = weight + prev_weight, length + prev_length
        blocks.append((mean, weight, length))
    return [mean for mean, _, length in blocks for _ in range(length)]
