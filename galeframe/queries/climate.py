"""Jobs that compute each plant's wind climatology and the forecast hours and scenarios populated from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from galeframe.conventions import PLANT_COL, WIND_SPEED_COL, TURBINE_COL
from galeframe.operators.categories import INDEX, WIDTH
from galeframe.operators.quantiles import compute_clip_bounds, winsorize
from galeframe.plans.climatology import (
    climatology_error,
    forecast_climatology_coverage,
    month_hour_means,
    prevailing_directions,
    speed_quantiles,
    with_month_and_hour,
    with_day_ahead_speed,
)
from galeframe.plans.features import SensorHistory
from galeframe.plans.labels import filter_timestamped_meter
from galeframe.plans.scenarios import Scenarios, forecast_hours
from galeframe.plans.weibull import monthly_weibull
from galeframe.sources.tables import load_meter, load_readings, load_table

# Start of the holdout period used to evaluate the climatology built from earlier data.
RECENT_FROM = datetime(2024, 1, 1)


def wind_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean winsorized wind speed and mean direction per plant, month and hour of day."""
    readings = load_readings(spark, data_dir)
    return month_hour_means(
        winsorize(
            readings,
            WIND_SPEED_COL,
            compute_clip_bounds(readings, [PLANT_COL], WIND_SPEED_COL),
        )
    )


def circular_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing direction per month and hour, using a circular mean to handle wraparound at north."""
    return prevailing_directions(load_readings(spark, data_dir))


def approx_climatology_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per month and hour to supplement the mean with low, typical and high cases."""
    return speed_quantiles(load_readings(spark, data_dir))


def weibull_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull wind speed distribution per plant and month."""
    return monthly_weibull(load_readings(spark, data_dir))


def climatology_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hours of each forecast month have historical data and how many would be interpolated."""
    return forecast_climatology_coverage(
        forecast_hours(load_table(spark, data_dir, "plants")),
        load_readings(spark, data_dir),
    )


def day_ahead_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time climatological speed for each metered hour, as of 15:00 on the previous day."""
    hours = filter_timestamped_meter(load_meter(spark, data_dir)).select(
        "meter_row_id", PLANT_COL, "end_datetime"
    )
    return with_day_ahead_speed(hours, load_readings(spark, data_dir))


def wind_climatology_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest month-hour means against later wind speeds. This error limits any forecast made without weather data."""
    return climatology_error(load_readings(spark, data_dir), RECENT_FROM)


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each plant's forecast hours over the horizon, filtered to its odd or even months."""
    return with_month_and_hour(forecast_hours(load_table(spark, data_dir, "plants")))


def future_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per plant and forecast hour from the means of the plant's cleaned history."""
    return _load_scenarios(spark, data_dir).base()


def scenario_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each forecast hour once per turbine scenario, with only that turbine's indicator set."""
    # Speeds are not clipped here, so skip the value counts needed for exact bounds.
    history = SensorHistory(load_readings(spark, data_dir), exact_bounds=False)
    scenarios = Scenarios(load_table(spark, data_dir, "plants"), history)
    return scenarios.expand(scenarios.hours()).select(
        PLANT_COL, "dt", TURBINE_COL, INDEX, WIDTH
    )


def scenario_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input matrix of gap-filled features for every forecast hour and scenario."""
    return _load_scenarios(spark, data_dir).matrix()


def _load_scenarios(spark: SparkSession, data_dir: str) -> Scenarios:
    return Scenarios(
        load_table(spark, data_dir, "plants"),
        SensorHistory(load_readings(spark, data_dir)),
    )
