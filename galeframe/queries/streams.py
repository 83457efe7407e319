"""Streaming jobs that run over the input tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from galeframe.queries.models import table_fleet
from galeframe.runtime.workspace import new_scratch_path
from galeframe.sources.tables import stream_table
from galeframe.streaming.coverage import SensorCoverage
from galeframe.streaming.ingest import FeedIngest, WorkbookArrivals
from galeframe.streaming.means import HourlyMeans, LiveClimatology
from galeframe.streaming.pairs import LabelledPairs, union_streams
from galeframe.streaming.scoring import LiveScoring, store_live_models
from galeframe.streaming.turbines import TurbineState


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw feed messages into a typed sensor table, each exactly once."""
    job = FeedIngest(spark, new_scratch_path(spark, "feed-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "sensor_feed")).read()


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming workbook exactly once and return the load log."""
    job = WorkbookArrivals(spark, new_scratch_path(spark, "workbook-arrivals"))
    return job.catch_up(stream_table(spark, data_dir, "workbook_files")).read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plant's hourly mean wind speed and direction as readings arrive."""
    job = HourlyMeans(spark, new_scratch_path(spark, "hourly-means"))
    return job.catch_up(stream_table(spark, data_dir, "turbine_readings")).read()


def stream_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind means by month and hour from the live feed, deduplicating redelivered messages."""
    job = LiveClimatology(spark, new_scratch_path(spark, "live-climatology"))
    return job.catch_up(stream_table(spark, data_dir, "sensor_feed")).read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each turbine's current lags, rolling statistics and last non-null wind speed."""
    job = TurbineState(spark, new_scratch_path(spark, "turbine-state"))
    return job.catch_up(stream_table(spark, data_dir, "turbine_readings")).read()


def stream_meter_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each label in the meter stream to the latest reading in the sensor stream."""
    meter, readings = (
        stream_table(spark, data_dir, name)
        for name in ("meter_readings", "turbine_readings")
    )
    return (
        LabelledPairs(spark, new_scratch_path(spark, "labelled-pairs"))
        .catch_up(union_streams(meter, readings))
        .read()
    )


def stream_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plant's readings into continuous periods with data recent enough to match its meter rows."""
    job = SensorCoverage(spark, new_scratch_path(spark, "sensor-coverage"))
    return job.catch_up(stream_table(spark, data_dir, "turbine_readings")).read()


def stream_yield_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the plant's current yield for each feed message, using models saved before the stream starts."""
    models_path = new_scratch_path(spark, "live-models")
    store_live_models(table_fleet(spark, data_dir), models_path)
    job = LiveScoring(spark, new_scratch_path(spark, "live-scores"), models_path)
    return job.catch_up(stream_table(spark, data_dir, "sensor_feed")).read()
