"""Weibull wind speed distributions per plant and month, capturing the variability that a mean climatology omits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import PLANT_COL, WIND_SPEED_COL
from galeframe.operators.projection import union_all
from galeframe.operators.skew import Lookup
from galeframe.plans.features import filter_timestamped_readings
from galeframe.runtime.workspace import materialize

MAX_PLAUSIBLE_SPEED = 50.0
MIN_VALUES, MIN_DISTINCT_VALUES = 30, 10

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-12.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def monthly_weibull(readings: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood Weibull distribution to the plausible speeds of each plant and month of the year."""
    speeds = filter_timestamped_readings(readings).filter(
        (F.col(WIND_SPEED_COL) > 0) & (F.col(WIND_SPEED_COL) < MAX_PLAUSIBLE_SPEED)
    )
    fitted = fit_weibull(
        speeds.withColumn("month", F.month("dt")), [PLANT_COL, "month"], WIND_SPEED_COL
    )
    return fitted.withColumnRenamed("values", "speeds")


def fit_weibull(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Fit a Weibull shape and scale per key to positive values, returning the sample size as ``values``.

    Shape and scale are null for keys with too few values. Value counts are computed once. Each Newton step is then
    a single aggregation of those counts across all unconverged keys, so no task has to hold all of a key's values.
    """
    frequency = F.col("copies")
    log_value = F.col("log")
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(
            F.count("*").alias("copies"), F.log(value_col).alias("log")
        )
    )
    mean_log = F.sum(frequency * log_value) / F.sum(frequency)
    variance = F.greatest(
        F.sum(frequency * log_value * log_value) / F.sum(frequency) - mean_log**2,
        F.lit(1e-12),
    )
    groups = value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("values"),
        (
            (F.sum(frequency) >= MIN_VALUES) & (F.count("*") >= MIN_DISTINCT_VALUES)
        ).alias("is_open"),
        mean_log.alias("mean_log"),
        F.max(log_value).alias("max_log"),
        # The logarithm of a Weibull variable has variance pi^2 / (6 * shape^2).
        F.log(F.pi() / F.sqrt(6 * variance)).alias("log_shape"),
        F.lit(None).cast("double").alias("low"),
        F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("weibull_scale"),
    )
    results = []
    for _ in range(MAX_ITERATIONS):
        groups = materialize(groups)
        results.append(groups.filter(~F.col("is_open")))
        unconverged = Lookup(groups.filter("is_open"), keys)
        if not unconverged.size:
            shape = F.when(F.col("weibull_scale").isNotNull(), F.exp("log_shape"))
            return union_all(*results).select(
                *keys, "values", shape.alias("weibull_shape"), "weibull_scale"
            )
        groups = _newton_step(unconverged.join(value_counts, "inner"), keys)
    raise ArithmeticError(f"The Weibull fit did not converge in {MAX_ITERATIONS} steps")


def _newton_step(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Take one Newton step in log shape towards the root of log(shape * tilt), whose slope is at least 1.

    ``tilt`` is the increase in the mean logarithm when weighting by value^shape. The slope bound also brackets the
    root in [``low``, ``high``], and a step that would leave the bracket falls back to bisection.
    """
    log_shape = F.col("log_shape")
    shape = F.exp(log_shape)
    centred_log = F.col("log") - F.col("mean_log")
    weight = F.col("copies") * F.exp(shape * (F.col("log") - F.col("max_log")))
    moments = value_counts.groupBy(
        *keys, "values", "mean_log", "max_log", "log_shape", "low", "high"
    ).agg(
        F.sum(weight).alias("weight"),
        (F.sum(weight * centred_log) / F.sum(weight)).alias("tilt"),
        (F.sum(weight * centred_log * centred_log) / F.sum(weight)).alias("square"),
    )
    mean_shift = F.col("tilt")
    residual = log_shape + F.log(mean_shift)
    step = -residual / (
        1 + shape * F.greatest(F.col("square") / mean_shift - mean_shift, F.lit(0.0))
    )
    low = F.greatest("low", F.least(log_shape, log_shape - residual))
    high = F.least("high", F.greatest(log_shape, log_shape - residual))
    is_unconverged = F.abs(step) > CONVERGENCE_TOLERANCE
    overshoots = is_unconverged & (
        (log_shape + step <= F.col("low")) | (log_shape + step >= F.col("high"))
    )
    log_scale = F.col("max_log") + F.log(F.col("weight") / F.col("values")) / shape
    scale_slope = F.col("mean_log") + mean_shift - log_scale
    return moments.select(
        *keys,
        "values",
        is_unconverged.alias("is_open"),
        "mean_log",
        "max_log",
        F.when(overshoots, (low + high) / 2)
        .otherwise(log_shape + step)
        .alias("log_shape"),
        low.alias("low"),
        high.alias("high"),
        F.exp(log_scale + scale_slope * step).alias("weibull_scale"),
    )
