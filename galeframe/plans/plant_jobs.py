"""Forecast jobs that read individual plants' files directly, without a fleet input directory."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import (
    FORECAST_HORIZON,
    MATCH_TOLERANCE,
    MEASUREMENT_COLS,
    PLANT_COL,
)
from galeframe.functions.times import PARITIES
from galeframe.models.settings import BoostSettings
from galeframe.operators.projection import union_all
from galeframe.operators.resample import resample_hourly
from galeframe.plans.features import SensorHistory, hourly_to_readings
from galeframe.plans.fleet import Fleet
from galeframe.plans.forecast import forecast_yield, publish_forecast
from galeframe.plans.scenarios import Horizon
from galeframe.runtime.concurrency import run_in_parallel
from galeframe.runtime.workspace import materialize
from galeframe.sources.downloads import read_plant_table
from galeframe.sources.tables import conform_meter, conform_readings
from galeframe.sources.workbooks import load_workbooks, read_workbook_files


@dataclass(frozen=True)
class PlantJob:
    """Input paths and model settings for one plant.

    ``meter`` and ``sensors`` are Parquet paths to fleet tables or per-plant downloads. Their additional
    numeric columns become features. If ``sensors`` is not set, the history comes from vendor ``workbooks``.
    """

    name: str
    meter: str
    sensors: str | None = None
    workbooks: Sequence[str] = ()
    train_months: str = "odd"
    forecast_months: str = "even"
    settings: BoostSettings = BoostSettings()

    def __post_init__(self):
        for field_name in ("train_months", "forecast_months"):
            if getattr(self, field_name) not in PARITIES:
                raise ValueError(
                    f"{field_name} must be one of {PARITIES}, not {getattr(self, field_name)!r}"
                )
        if self.sensors is None and not self.workbooks:
            raise ValueError(
                f"No sensor source for {self.name!r}: give a sensor table or workbooks"
            )


def parse_manifest(text: str) -> list[PlantJob]:
    """Parse a TOML manifest with one ``[[plant]]`` table of ``PlantJob`` fields per plant."""
    entries = tomllib.loads(text).get("plant", [])
    return [
        PlantJob(**{**entry, "settings": BoostSettings(**entry.get("settings", {}))})
        for entry in entries
    ]


def run_plant_forecasts(
    spark: SparkSession,
    jobs: Sequence[PlantJob],
    output_dir: str,
    horizon: Horizon = FORECAST_HORIZON,
    tolerance: timedelta | None = MATCH_TOLERANCE,
) -> str:
    """Forecast each plant, publish the results in ``jobs`` order as one ``result.csv`` and return its path.

    Nothing is published unless every plant has a forecast. Each plant runs as separate Spark jobs because
    input schemas may differ. For more than a few plants, use ``run_file_forecast``.
    """
    plant_names = [job.name for job in jobs]
    if not plant_names or len(set(plant_names)) < len(plant_names):
        raise ValueError(f"Give at least one plant, and each only once: {plant_names}")

    def run_job(job: PlantJob) -> DataFrame:
        forecast = forecast_plant(spark, job, horizon, tolerance)
        if forecast.isEmpty():
            raise ValueError(
                f"Plant {job.name!r} has no reading, no training label or no hour in the horizon"
            )
        return forecast

    forecasts = run_in_parallel(spark, *(partial(run_job, job) for job in jobs))
    ranks = spark.createDataFrame(
        list(enumerate(plant_names)), "output_rank int, plant_name string"
    )
    return publish_forecast(union_all(*forecasts), ranks, output_dir)


def forecast_plant(
    spark: SparkSession,
    job: PlantJob,
    horizon: Horizon = FORECAST_HORIZON,
    tolerance: timedelta | None = MATCH_TOLERANCE,
) -> DataFrame:
    """Train and forecast one plant. If it lacks training rows or timestamped readings, log it and return no rows."""
    meter = conform_meter(read_plant_table(spark, job.meter, job.name, "meter_row_id"))
    fleet = Fleet(
        _build_plants_table(spark, job),
        SensorHistory(_load_hourly_readings(spark, job)),
        meter,
        tolerance,
    )
    run_in_parallel(spark, fleet.report_skipped, fleet.history.prepare)
    return forecast_yield(fleet, horizon)


def _load_hourly_readings(spark: SparkSession, job: PlantJob) -> DataFrame:
    if job.sensors is not None:
        return conform_readings(
            read_plant_table(spark, job.sensors, job.name, "row_id")
        )
    workbook_rows = load_workbooks(read_workbook_files(spark, job.workbooks))
    # Materialize so the plant name acts as a regular key. As a literal it would be optimized out of windows and joins.
    plant_readings = materialize(
        workbook_rows.select(F.lit(job.name).alias(PLANT_COL), "dt", *MEASUREMENT_COLS)
    )
    return materialize(
        hourly_to_readings(
            resample_hourly(plant_readings, [PLANT_COL], "dt", MEASUREMENT_COLS)
        )
    )


def _build_plants_table(spark: SparkSession, job: PlantJob) -> DataFrame:
    plant_exprs = {
        PLANT_COL: F.lit(job.name),
        "sensor_source": F.lit("workbook" if job.sensors is None else "table"),
        "workbook_names": F.lit(list(job.workbooks)).cast("array<string>"),
        "train_months": F.lit(job.train_months),
        "forecast_months": F.lit(job.forecast_months),
    }
    return materialize(
        spark.range(1, numPartitions=1)
        .withColumns(plant_exprs | job.settings.as_columns())
        .drop("id")
    )
