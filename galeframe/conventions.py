"""Column names and forecasting constants shared by all jobs."""

from datetime import datetime, timedelta

PLANT_COL = "plant_name"
TURBINE_COL = "turbine_id"
WIND_SPEED_COL = "wind_speed_mps"
WIND_DIRECTION_COL = "wind_direction_degree"
ENERGY_COL = "energy_kwh"
MEASUREMENT_COLS = (WIND_SPEED_COL, WIND_DIRECTION_COL)

# All timestamps are stored as naive wall-clock time in this time zone.
LOCAL_TIMEZONE = "Asia/Seoul"

# First and last forecast hour of the settlement year.
FORECAST_HORIZON = (datetime(2024, 4, 1, 0), datetime(2025, 3, 31, 23))

# Maximum age of a sensor reading that can be matched to a metered hour.
MATCH_TOLERANCE = timedelta(minutes=65)

# Wind speeds outside these per-plant percentiles are treated as outliers.
CLIP_PERCENTILES = {"lower_bound": 0.01, "upper_bound": 0.99}

# Turbines shut down at this speed; readings at or above it are storms or error codes.
CUT_OUT_SPEED = 25.0

# Lag offsets and the rolling window size are in rows, which equal hours after hourly resampling.
LAG_ROWS = (1, 24)
ROLLING_ROWS = 24

# Turbine ids with this prefix are forecast as scenarios; plants without such an id use the placeholder.
SCENARIO_PREFIX = "WTG"
UNKNOWN_TURBINE = "WTG_UNKNOWN"
INDICATOR_PREFIX = "turbine_"

LAG_FEATURES = ("wind_speed_mps_lag1", "wind_speed_mps_lag24")
ROLLING_FEATURES = ("roll_mean_24h", "roll_std_24h", "roll_max_24h", "roll_min_24h")
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES)

# Numeric features of the yield model, in order. They are followed by one indicator column per turbine.
FEATURE_COLS = (
    WIND_SPEED_COL,
    WIND_DIRECTION_COL,
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "wind_dir_sin",
    "wind_dir_cos",
    *HISTORY_FEATURES,
    "wind_x_hour_sin",
)

# Input columns excluded from the features: keys, timestamps, labels, settlement text and raw calendar fields.
NON_FEATURE_COLS = (
    "plant_name",
    "end_datetime",
    "dt",
    "energy_mwh",
    "구분",
    "시간",
    "energy_kwh",
    "month",
    "hour",
    "dayofweek",
    "turbine_id",
)
