"""Jobs that incrementally load stored tables from the input directory, one batch at a time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import HISTORY_FEATURES
from galeframe.functions.times import time_literal
from galeframe.plans.features import filter_turbine_readings
from galeframe.plans.quality import with_late_flag
from galeframe.plans.stores import (
    CurrentLabels,
    CurrentReadings,
    SensorArchive,
    StoredClimatology,
    StoredSpeedHistory,
)
from galeframe.queries.climate import RECENT_FROM
from galeframe.runtime.workspace import materialize, new_scratch_path
from galeframe.sources.tables import load_meter, load_readings, load_table


def sensor_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all readings by month, reload the latest month, and return a summary of the archive."""
    readings = load_table(spark, data_dir, "turbine_readings")
    archive = SensorArchive(spark, new_scratch_path(spark, "sensor-archive"))
    archive.load(readings, "history")
    if months := archive.table.months():
        latest_month_start = datetime.fromisoformat(f"{max(months)}-01")
        archive.load(
            readings.filter(F.col("dt") >= time_literal(latest_month_start)),
            "latest-month",
        )
    return archive.summary()


def sensor_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected feed messages into the history, keeping one reading per turbine and timestamp."""
    current_readings = CurrentReadings(
        spark, new_scratch_path(spark, "current-readings")
    )
    current_readings.start(load_readings(spark, data_dir))
    current_readings.merge(load_table(spark, data_dir, "sensor_feed"), "feed")
    return current_readings.read()


def meter_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert meter rows in two batches in arrival order, keeping the latest label per plant and hour."""
    meter = load_meter(spark, data_dir)
    is_later_batch = F.col("meter_row_id") > F.lit(
        meter.agg(F.avg("meter_row_id")).first()[0]
    )
    current_labels = CurrentLabels(spark, new_scratch_path(spark, "current-labels"))
    current_labels.merge(meter.filter(~is_later_batch), "earlier")
    current_labels.merge(meter.filter(is_later_batch), "later")
    return current_labels.read()


def climatology_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a climatology of the older readings, then update it incrementally with a batch of recent readings."""
    readings = load_readings(spark, data_dir)
    is_recent = F.col("dt") >= time_literal(RECENT_FROM)
    climatology = StoredClimatology(spark, new_scratch_path(spark, "climatology"))
    climatology.add(readings.filter(~is_recent), "history")
    climatology.add(readings.filter(is_recent), "recent")
    return climatology.read()


def late_reading_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time readings, then late-arriving ones, and return the recomputed lag and rolling features."""
    readings = materialize(
        with_late_flag(filter_turbine_readings(load_readings(spark, data_dir)))
    )
    history = StoredSpeedHistory(spark, new_scratch_path(spark, "speed-history"))
    history.add(readings.filter(~F.col("is_late")), "punctual")
    refreshed = history.add(readings.filter("is_late"), "late")
    return refreshed.select(
        "row_id", F.col("is_new").alias("is_late"), *HISTORY_FEATURES
    )
