"""Wind climatology per plant, month and hour of day, used in place of a weather forecast."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.conventions import (
    WIND_DIRECTION_COL,
    MEASUREMENT_COLS,
    PLANT_COL,
    WIND_SPEED_COL,
)
from galeframe.functions.encodings import decode_bearing, encode_bearing
from galeframe.functions.numbers import root_mean_square
from galeframe.functions.times import DAY, interval, time_literal, year_month
from galeframe.operators.projection import union_all
from galeframe.operators.quantiles import (
    approximate_percentiles,
    compute_clip_bounds,
    winsorize,
)
from galeframe.operators.resample import hourly_means
from galeframe.operators.skew import salted_join
from galeframe.plans.features import filter_timestamped_readings

CLIMATOLOGY_KEYS = (PLANT_COL, "month", "hour")

# A day-ahead forecast may use readings taken up to this time on the previous day.
DAY_AHEAD_DEADLINE = timedelta(hours=15)

# Below this mean resultant length, the circular mean is treated as undefined.
MIN_RESULTANT_LENGTH = 1e-6


def with_month_and_hour(df: DataFrame, time_col: str = "dt") -> DataFrame:
    """Add ``month`` and ``hour`` columns derived from ``time_col``."""
    return df.withColumns({"month": F.month(time_col), "hour": F.hour(time_col)})


def filter_non_null_speeds(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null timestamp and wind speed."""
    return filter_timestamped_readings(readings).filter(
        F.col(WIND_SPEED_COL).isNotNull()
    )


def month_hour_means(readings: DataFrame) -> DataFrame:
    """Compute the reading count and arithmetic mean speed and direction per plant, month and hour."""
    means = [F.avg(name).alias(name) for name in MEASUREMENT_COLS]
    return (
        with_month_and_hour(filter_timestamped_readings(readings))
        .groupBy(*CLIMATOLOGY_KEYS)
        .agg(F.count("*").alias("readings"), *means)
    )


def prevailing_directions(readings: DataFrame) -> DataFrame:
    """Compute the circular mean direction per plant, month and hour, so 350 and 10 degrees average to 0, not 180."""
    bearings = with_month_and_hour(
        filter_timestamped_readings(readings).filter(
            F.col(WIND_DIRECTION_COL).isNotNull()
        )
    )
    sine, cosine = encode_bearing(WIND_DIRECTION_COL).values()
    bearing_stats = bearings.groupBy(*CLIMATOLOGY_KEYS).agg(
        F.count("*").alias("bearings"),
        F.avg(sine).alias("mean_sin"),
        F.avg(cosine).alias("mean_cos"),
    )
    resultant_length = F.least(F.hypot("mean_sin", "mean_cos"), F.lit(1.0))
    direction = F.when(
        resultant_length >= MIN_RESULTANT_LENGTH, decode_bearing("mean_sin", "mean_cos")
    )
    return bearing_stats.withColumns(
        {"steadiness": resultant_length, "mean_direction": direction}
    )


def speed_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th wind speed percentiles per plant, month and hour."""
    quantiles = {"speed_p10": 0.1, "speed_p50": 0.5, "speed_p90": 0.9}
    return approximate_percentiles(
        with_month_and_hour(filter_non_null_speeds(readings)),
        CLIMATOLOGY_KEYS,
        WIND_SPEED_COL,
        quantiles,
        "speeds",
        rank_error=0.002,
    )


def forecast_climatology_coverage(
    calendar: DataFrame, readings: DataFrame
) -> DataFrame:
    """Summarize the number of speed samples available for each ``calendar`` hour, per plant and month."""
    sample_counts = (
        with_month_and_hour(filter_non_null_speeds(readings))
        .groupBy(*CLIMATOLOGY_KEYS)
        .agg(F.count("*").alias("support"))
    )
    support = F.zeroifnull("support")
    forecast_hours = with_month_and_hour(calendar).join(
        sample_counts, list(CLIMATOLOGY_KEYS), "left"
    )
    return forecast_hours.groupBy(PLANT_COL, year_month("dt").alias("year_month")).agg(
        F.count("*").alias("forecast_hours"),
        F.count_if(support == 0).alias("unsupported_hours"),
        F.min(support).alias("min_support"),
        F.max(support).alias("max_support"),
    )


def with_day_ahead_speed(
    meter: DataFrame, readings: DataFrame, deadline: timedelta = DAY_AHEAD_DEADLINE
) -> DataFrame:
    """Add the mean speed for each meter row's plant, month and hour as of the day-ahead ``cutoff``.

    Readings are pre-aggregated by climatology key and first eligible forecast day. A cumulative sum over these
    days (at most 32 per key per year) avoids joining every hour to all earlier readings.
    """
    # The deadline is inclusive: a reading taken exactly at it is still eligible for the next day.
    availability_offset = 2 * DAY - deadline - timedelta(microseconds=1)
    speed_readings = with_month_and_hour(filter_non_null_speeds(readings)).withColumn(
        "_day", (F.col("dt") + interval(availability_offset)).cast("date")
    )
    meter_hours = with_month_and_hour(meter, "end_datetime").withColumn(
        "_day", F.col("end_datetime").cast("date")
    )
    daily_totals = (
        union_all(
            speed_readings.select(*CLIMATOLOGY_KEYS, "_day", WIND_SPEED_COL),
            meter_hours.select(*CLIMATOLOGY_KEYS, "_day"),
        )
        .groupBy(*CLIMATOLOGY_KEYS, "_day")
        .agg(
            F.count(WIND_SPEED_COL).alias("speeds"),
            F.sum(WIND_SPEED_COL).alias("total"),
        )
    )
    cumulative_window = Window.partitionBy(*CLIMATOLOGY_KEYS).orderBy("_day")
    running_count = F.sum("speeds").over(cumulative_window)
    running_mean = F.try_divide(F.sum("total").over(cumulative_window), running_count)
    running_stats = daily_totals.select(
        *CLIMATOLOGY_KEYS,
        "_day",
        running_count.alias("speeds"),
        running_mean.alias(WIND_SPEED_COL)
    )
    cutoff = F.col("_day").cast("timestamp_ntz") - interval(DAY - deadline)
    return salted_join(meter_hours, running_stats, [*CLIMATOLOGY_KEYS, "_day"]).select(
        *meter.columns, cutoff.alias("cutoff"), "speeds", WIND_SPEED_COL
    )


def climatology_error(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Backtest each plant's climatology from before ``cutoff`` against its hourly mean speeds from ``cutoff`` onward."""
    is_history = F.col("dt") < time_literal(cutoff)
    speeds = filter_non_null_speeds(readings).select(
        "row_id", PLANT_COL, "dt", WIND_SPEED_COL
    )
    clipped = winsorize(
        speeds,
        WIND_SPEED_COL,
        compute_clip_bounds(speeds.filter(is_history), [PLANT_COL], WIND_SPEED_COL),
    )
    forecasts = (
        with_month_and_hour(clipped.filter(is_history))
        .groupBy(*CLIMATOLOGY_KEYS)
        .agg(F.avg(WIND_SPEED_COL).alias("forecast"))
    )
    actuals = with_month_and_hour(
        hourly_means(clipped.filter(~is_history), [PLANT_COL], "dt", [WIND_SPEED_COL])
    )
    error = F.col("forecast") - F.col(WIND_SPEED_COL)
    return (
        actuals.join(forecasts, list(CLIMATOLOGY_KEYS), "left")
        .groupBy(PLANT_COL)
        .agg(
            F.count("*").alias("test_hours"),
            F.count(error).alias("scored_hours"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )
