"""Readers for a fleet's input directory, which has one Parquet table (a file or a directory) per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import (
    WIND_DIRECTION_COL,
    ENERGY_COL,
    LOCAL_TIMEZONE,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
    UNKNOWN_TURBINE,
)
from galeframe.functions.numbers import to_finite_double
from galeframe.functions.times import normalize_time_column
from galeframe.operators.projection import require_columns, trim_column_names
from galeframe.operators.skew import get_partition_count
from galeframe.runtime.files import FileSystem

STREAM_BYTES_PER_TASK = 128 * 2**20

SCHEMAS = {
    "plants": (
        "plant_name string, output_rank bigint, sensor_source string, workbook_names array<string>, "
        "train_months string, forecast_months string, n_estimators int, learning_rate double, max_depth int, "
        "min_child_weight int, subsample double, colsample_bytree double, reg_lambda double, reg_alpha double"
    ),
    "turbine_readings": (
        "row_id bigint, plant_name string, turbine_id string, dt timestamp_ntz, "
        "wind_speed_mps double, wind_direction_degree double"
    ),
    "meter_readings": "meter_row_id bigint, plant_name string, end_datetime timestamp_ltz, energy_kwh double",
    "workbook_files": "file_name string, content binary",
    "sheet_rows": "sheet_id bigint, row_no int, plant_name string, sheet_name string, cells array<string>",
    "sensor_files": "file_name string, plant_name string, content binary",
    "sensor_feed": (
        "message_id bigint, received_at timestamp_ltz, plant_name string, turbine_id string, "
        "dt_text string, speed_text string, direction_text string"
    ),
}


def table_columns(table_name: str) -> list[str]:
    """Return the column names in a table's declared schema."""
    return [field.split()[0] for field in SCHEMAS[table_name].split(", ")]


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table and select its declared columns, all of which are required."""
    columns = table_columns(table_name)
    return require_columns(
        spark.read.parquet(table_path(data_dir, table_name)), columns, table_name
    ).select(*columns)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read an input table as a file stream using its declared schema.

    ``options`` are passed to Spark's file source. If none are given, the micro-batch size limit scales with the cluster.
    """
    path = table_path(data_dir, table_name)
    if FileSystem(spark, path).is_file(path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table_name}}}")
    options = options or {
        "maxBytesPerTrigger": str(get_partition_count(spark) * STREAM_BYTES_PER_TASK)
    }
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet's sensor readings and conform them to the canonical schema."""
    raw_df = spark.read.parquet(table_path(data_dir, "turbine_readings"))
    return conform_readings(raw_df).select(*table_columns("turbine_readings"))


def load_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet's meter readings and conform them to the canonical schema."""
    raw_df = spark.read.parquet(table_path(data_dir, "meter_readings"))
    return conform_meter(raw_df).select(*table_columns("meter_readings"))


def conform_readings(raw_df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Trim column names, convert timestamps to local time and replace non-finite measurements with null.

    The wind direction and turbine ID columns are optional. Extra columns are passed through.
    """
    df = require_columns(
        trim_column_names(raw_df),
        ["row_id", PLANT_COL, "dt", WIND_SPEED_COL],
        "the sensor readings",
    )
    null_double = F.lit(None).cast("double")
    return df.withColumns(
        {
            TURBINE_COL: (
                F.col(TURBINE_COL).cast("string")
                if TURBINE_COL in df.columns
                else F.lit(UNKNOWN_TURBINE)
            ),
            "dt": normalize_time_column(df, "dt", timezone),
            WIND_SPEED_COL: to_finite_double(df, WIND_SPEED_COL),
            WIND_DIRECTION_COL: (
                to_finite_double(df, WIND_DIRECTION_COL)
                if WIND_DIRECTION_COL in df.columns
                else null_double
            ),
        }
    )


def conform_meter(raw_df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Convert interval end timestamps to local time and replace non-finite energy values with null."""
    df = require_columns(
        trim_column_names(raw_df), table_columns("meter_readings"), "the meter readings"
    )
    return df.withColumns(
        {
            "end_datetime": normalize_time_column(df, "end_datetime", timezone),
            ENERGY_COL: to_finite_double(df, ENERGY_COL),
        }
    )
