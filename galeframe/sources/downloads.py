"""Reader for a single plant's Parquet files, as written by its data logger or a pandas script."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import PLANT_COL
from galeframe.functions.names import quoted
from galeframe.functions.times import to_local_time
from galeframe.operators.ordering import with_global_row_number
from galeframe.runtime.files import FileSystem
from galeframe.runtime.workspace import materialize

NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"
PANDAS_INDEX = "__index_level_0__"

_session_conf_lock = threading.Lock()


def read_plant_table(
    spark: SparkSession, path: str, plant_name: str, row_id_col: str
) -> DataFrame:
    """Read one plant's rows from a fleet table or a download.

    Downloads have no ``row_id_col`` column, so row IDs are assigned in file order. A download with multiple plants
    is filtered to ``plant_name``. Otherwise, all rows are assigned to ``plant_name``, regardless of the name in the file.
    Nanosecond timestamps, which Spark cannot read natively, are truncated to microseconds.
    """
    with _nanos_as_long_enabled(spark):
        raw_df = spark.read.parquet(path)
        timestamp_cols = _convert_nanosecond_timestamps(raw_df)
        if row_id_col in raw_df.columns and PLANT_COL in raw_df.columns:
            return materialize(
                raw_df.filter(F.col(PLANT_COL) == plant_name).withColumns(
                    timestamp_cols
                )
            )
        order_cols = {
            "_file": F.col("_metadata.file_path"),
            "_line": F.col("_metadata.row_index"),
        }
        df = raw_df.withColumns(timestamp_cols | order_cols)
        if _has_multiple_plants(raw_df):
            df = df.filter(F.col(PLANT_COL) == plant_name)
        return with_global_row_number(
            df.withColumn(PLANT_COL, F.lit(plant_name)), list(order_cols), row_id_col
        ).drop(*order_cols, PANDAS_INDEX)


def _has_multiple_plants(df: DataFrame) -> bool:
    return PLANT_COL in df.columns and bool(
        df.agg(F.min(PLANT_COL) < F.max(PLANT_COL)).first()[0]
    )


@contextmanager
def _nanos_as_long_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable ``nanosAsLong``. It is session-wide, so reads must be materialized inside the block."""
    with _session_conf_lock:
        previous_value = spark.conf.get(NANOSECONDS_SETTING)
        spark.conf.set(NANOSECONDS_SETTING, "true")
        try:
            yield
        finally:
            spark.conf.set(NANOSECONDS_SETTING, previous_value)


def _convert_nanosecond_timestamps(df: DataFrame) -> dict[str, Column]:
    """Return expressions that convert nanosecond columns read as longs back to timezone-aware or naive timestamps."""
    timestamp_cols = {}
    for uri in df.inputFiles()[:1]:
        for name, annotation in (
            FileSystem(df.sparkSession, uri).parquet_annotations(uri).items()
        ):
            if annotation.startswith("TIMESTAMP(NANOS"):
                timestamp = F.expr(f"timestamp_micros({quoted(name)} div 1000)")
                timestamp_cols[name] = (
                    timestamp
                    if annotation.endswith("true)")
                    else to_local_time(timestamp, "UTC")
                )
    return timestamp_cols
