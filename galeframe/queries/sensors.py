"""Data cleaning and feature engineering queries for sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import (
    FEATURE_COLS,
    HISTORY_FEATURES,
    LAG_FEATURES,
    MATCH_TOLERANCE,
    MEASUREMENT_COLS,
    PLANT_COL,
    ROLLING_FEATURES,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.encodings import calendar_parts
from galeframe.functions.times import EPOCH, microseconds_between, time_literal
from galeframe.operators.categories import INDEX, WIDTH, with_sparse_indicators
from galeframe.operators.gaps import (
    interpolate,
    next_known,
    previous_known,
    with_neighbour_columns,
)
from galeframe.operators.ordering import with_global_row_number
from galeframe.operators.quantiles import (
    approximate_percentiles,
    compute_clip_bounds,
    exact_percentiles,
    winsorize,
)
from galeframe.operators.resample import resample_hourly, count_spanned_hours
from galeframe.operators.series import Series
from galeframe.operators.spells import find_constant_runs, find_time_gaps
from galeframe.operators.windows import (
    with_lags_and_rolling,
    with_trailing_time_statistics,
)
from galeframe.plans.features import (
    READING_ORDER,
    TURBINE_KEYS,
    SensorHistory,
    hourly_to_readings,
    filter_turbine_readings,
    filter_timestamped_readings,
    plant_series,
    speed_hour_interaction,
    turbine_series,
    build_turbine_table,
    with_speed_history,
)
from galeframe.plans.quality import (
    find_turbine_id_variants,
    quality_report,
    estimate_reporting_hours,
    build_reporting_sketches,
    speed_bias,
)
from galeframe.plans.scenarios import indicator_name, build_turbine_vocabulary
from galeframe.queries.ingest import workbook_hourly_load
from galeframe.runtime.workspace import materialize, new_scratch_path
from galeframe.sources.tables import load_readings


def speed_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's exact 1st and 99th wind speed percentiles, used to clip outliers."""
    return exact_percentiles(
        load_readings(spark, data_dir), [PLANT_COL], WIND_SPEED_COL, count="speeds"
    )


def approx_speed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds in a single pass, using a quantile sketch per plant."""
    return approximate_percentiles(
        load_readings(spark, data_dir), [PLANT_COL], WIND_SPEED_COL, count="speeds"
    )


def speed_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip wind speeds to each plant's bounds, returning both the raw and the clipped values."""
    speeds = load_readings(spark, data_dir).select("row_id", PLANT_COL, WIND_SPEED_COL)
    return winsorize(
        speeds,
        WIND_SPEED_COL,
        compute_clip_bounds(speeds, [PLANT_COL], WIND_SPEED_COL),
        output="clipped_speed",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's calendar features, cyclical hour encoding and speed-hour interaction term."""
    features = calendar_parts("dt") | speed_hour_interaction()
    return (
        load_readings(spark, data_dir).withColumns(features).select("row_id", *features)
    )


def speed_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1-row and 24-row wind speed lags per turbine."""
    return _load_speed_history(spark, data_dir).select(
        "row_id", *TURBINE_KEYS, "dt", WIND_SPEED_COL, *LAG_FEATURES
    )


def speed_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed mean, standard deviation, min and max over a rolling 24-row window per turbine."""
    return _load_speed_history(spark, data_dir).select(
        "row_id", *TURBINE_KEYS, "dt", *ROLLING_FEATURES
    )


def speed_trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over a 24-hour time window, comparable across plants at any sampling rate."""
    readings = filter_turbine_readings(load_readings(spark, data_dir))
    statistics = with_trailing_time_statistics(
        readings, TURBINE_KEYS, "dt", WIND_SPEED_COL, count="speeds"
    )
    return statistics.select("row_id", "speeds", *ROLLING_FEATURES)


def turbine_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plant's turbines with their one-hot indicators, flagging those used as forecast scenarios."""
    turbines = build_turbine_vocabulary(
        build_turbine_table(load_readings(spark, data_dir))
    )
    return turbines.select(
        PLANT_COL, TURBINE_COL, indicator_name(), INDEX, "readings", "is_scenario"
    )


def turbine_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each reading's turbine as a sparse vector over its plant's turbines."""
    encoded = with_sparse_indicators(
        filter_timestamped_readings(load_readings(spark, data_dir)),
        [PLANT_COL],
        TURBINE_COL,
    )
    return encoded.select("row_id", PLANT_COL, WIDTH, INDEX, indicator_name())


def reading_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading two global row numbers: one ordered by time, and one by plant, turbine and time."""
    readings = load_readings(spark, data_dir).select(*TURBINE_KEYS, *READING_ORDER)
    by_series = with_global_row_number(
        readings, [*TURBINE_KEYS, *READING_ORDER], "series_position"
    )
    by_time = with_global_row_number(
        by_series.drop(*TURBINE_KEYS), READING_ORDER, "time_position"
    )
    return by_time.select("row_id", "time_position", "series_position")


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each plant's readings to hourly means, including hours with no readings."""
    return resample_hourly(
        load_readings(spark, data_dir), [PLANT_COL], "dt", MEASUREMENT_COLS
    )


def turbine_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features per turbine after hourly resampling, so that row offsets equal hours."""
    readings = filter_turbine_readings(load_readings(spark, data_dir))
    hourly = resample_hourly(readings, TURBINE_KEYS, "dt", [WIND_SPEED_COL])
    series = Series.split(
        hourly,
        TURBINE_KEYS,
        ["dt"],
        sizes=count_spanned_hours(readings, TURBINE_KEYS, "dt"),
    )
    return (
        with_lags_and_rolling(series, WIND_SPEED_COL)
        .to_frame()
        .select(*TURBINE_KEYS, "dt", WIND_SPEED_COL, *HISTORY_FEATURES)
    )


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate wind speed and direction by row position within each plant. Leading nulls remain."""
    series = plant_series(filter_timestamped_readings(load_readings(spark, data_dir)))
    return interpolate(series, MEASUREMENT_COLS, fill_start=False).select(
        "row_id", PLANT_COL, *MEASUREMENT_COLS
    )


def backward_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill and forward-fill wind speeds within each plant, and coalesce the two in that order."""
    speeds = filter_timestamped_readings(load_readings(spark, data_dir)).select(
        *TURBINE_KEYS, *READING_ORDER, WIND_SPEED_COL
    )
    return with_neighbour_columns(plant_series(speeds), [WIND_SPEED_COL]).select(
        "row_id",
        PLANT_COL,
        next_known(WIND_SPEED_COL).alias("backward_filled"),
        previous_known(WIND_SPEED_COL).alias("forward_filled"),
        F.coalesce(next_known(WIND_SPEED_COL), previous_known(WIND_SPEED_COL)).alias(
            "filled"
        ),
    )


def turbine_time_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate wind speeds by elapsed time within each turbine, so that values never leak across turbines."""
    speeds = filter_turbine_readings(load_readings(spark, data_dir)).select(
        *TURBINE_KEYS, *READING_ORDER, WIND_SPEED_COL
    )
    series = turbine_series(speeds).with_columns(
        {"was_missing": F.col(WIND_SPEED_COL).isNull()}
    )
    filled = interpolate(
        series, [WIND_SPEED_COL], axis=microseconds_between(time_literal(EPOCH), "dt")
    )
    return filled.select("row_id", WIND_SPEED_COL, "was_missing")


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clipped, lagged and gap-filled feature table used for training and climatology."""
    return SensorHistory(load_readings(spark, data_dir)).features()


def workbook_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for workbook-sourced plants, whose readings are first resampled to hourly intervals."""
    hourly = materialize(hourly_to_readings(workbook_hourly_load(spark, data_dir)))
    return (
        SensorHistory(hourly)
        .features()
        .select(PLANT_COL, "dt", TURBINE_COL, *FEATURE_COLS)
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a turbine reported no wind speed for longer than the match tolerance."""
    return find_time_gaps(
        filter_turbine_readings(load_readings(spark, data_dir)),
        TURBINE_KEYS,
        "dt",
        WIND_SPEED_COL,
        MATCH_TOLERANCE,
    )


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates and late-arriving rows in each plant's sensor data."""
    return quality_report(load_readings(spark, data_dir))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors (runs of six or more equal speeds per turbine), which clipping and gap filling miss."""
    speeds = (
        filter_turbine_readings(load_readings(spark, data_dir))
        .select(*TURBINE_KEYS, *READING_ORDER, WIND_SPEED_COL)
        .dropna()
    )
    return find_constant_runs(turbine_series(speeds), "dt", WIND_SPEED_COL, min_rows=6)


def turbine_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbine IDs that look like misspellings of another ID, and flag whether they would be forecast."""
    return find_turbine_id_variants(load_readings(spark, data_dir))


def turbine_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each turbine's speed bias against the plant's other turbines, to show how representative it is."""
    return speed_bias(load_readings(spark, data_dir))


def approx_reporting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plant's distinct hours and turbine-hours of usable history from stored monthly sketches."""
    path = new_scratch_path(spark, "reporting-sketches")
    sketches = build_reporting_sketches(load_readings(spark, data_dir))
    sketches.write.parquet(path)
    return estimate_reporting_hours(spark.read.schema(sketches.schema).parquet(path))


def _load_speed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    speeds = filter_timestamped_readings(load_readings(spark, data_dir)).select(
        *TURBINE_KEYS, *READING_ORDER, WIND_SPEED_COL
    )
    return with_speed_history(turbine_series(speeds)).to_frame()
