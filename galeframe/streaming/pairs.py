"""Build labelled pairs incrementally from the meter and sensor streams."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import (
    ENERGY_COL,
    MATCH_TOLERANCE,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.functions.times import day_number, interval
from galeframe.operators.projection import union_all
from galeframe.operators.skew import Lookup
from galeframe.plans.features import filter_timestamped_readings
from galeframe.plans.labels import filter_valid_labels, with_latest_reading
from galeframe.sinks.tables import AppendTable, CompactingTable, KeyedTable, days_of
from galeframe.sources.tables import conform_meter, conform_readings
from galeframe.streaming.job import TableJob

LABEL_COLUMNS = ("meter_row_id", PLANT_COL, "end_datetime", ENERGY_COL)


def union_streams(meter_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Union the meter and sensor streams into a single input for ``LabelledPairs``."""
    return union_all(
        filter_valid_labels(conform_meter(meter_df)),
        filter_timestamped_readings(conform_readings(readings_df)),
    )


class LabelledPairs(TableJob):
    """Maintain an as-of join of each label to its plant's latest reading, regardless of arrival order.

    A stream-stream join would require a watermark and could not update a match. Instead, the top-ranked reading per
    plant and timestamp is also stored, and each batch rejoins the labels for the plant-days it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        reading_schema = "row_id bigint, dt timestamp_ntz, wind_speed_mps double"
        candidate_schema = f"plant_name string, turbine_id string, {reading_schema}"
        pair_schema = f"meter_row_id bigint, plant_name string, end_datetime timestamp_ntz, energy_kwh double, {reading_schema}"
        self.candidates = AppendTable(
            spark, f"{folder}/candidates", candidate_schema, time="dt"
        )
        self.table = KeyedTable(
            spark, f"{folder}/pairs", pair_schema, ["meter_row_id"], time="end_datetime"
        )

    def tables(self) -> list[CompactingTable]:
        return [self.candidates, self.table]

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        top_readings_df = (
            filter_timestamped_readings(rows)
            .groupBy("dt", PLANT_COL)
            .agg(F.max(F.struct(TURBINE_COL, "row_id", WIND_SPEED_COL)).alias("best"))
        )
        self.candidates.append(
            top_readings_df.select("dt", PLANT_COL, "best.*"), batch_id
        )

        time_cols = ("end_datetime", "dt", F.col("dt") + interval(MATCH_TOLERANCE))
        affected_days = _build_plant_day_lookup(rows, *map(day_number, time_cols))
        candidate_days = _build_plant_day_lookup(
            affected_days.rows, F.col("day"), F.col("day") - 1
        )
        existing_df = self.table.read(
            _collect_days(affected_days),
            partial(_filter_to_plant_days, affected_days, "end_datetime"),
        )
        candidates_df = _filter_to_plant_days(
            candidate_days, "dt", self.candidates.read(_collect_days(candidate_days))
        )

        new_labels_df = filter_valid_labels(rows).select(
            *LABEL_COLUMNS, F.lit(True).alias("_is_new")
        )
        labels_df = union_all(
            new_labels_df,
            existing_df.select(*LABEL_COLUMNS, F.col("row_id").alias("_stored_match")),
        )
        pairs_df = with_latest_reading(labels_df, candidates_df)
        self.table.upsert(
            pairs_df.filter(
                F.col("_is_new") | ~F.col("_stored_match").eqNullSafe(F.col("row_id"))
            ),
            batch_id,
        )


def _build_plant_day_lookup(rows: DataFrame, *day_cols: Column) -> Lookup:
    return Lookup(
        rows.select(PLANT_COL, F.explode(F.array(*day_cols)).alias("day"))
        .dropna()
        .distinct(),
        [PLANT_COL, "day"],
    )


def _collect_days(plant_days: Lookup) -> set[int]:
    return days_of(plant_days.rows, F.date_from_unix_date("day"))


def _filter_to_plant_days(plant_days: Lookup, time: str, rows: DataFrame) -> DataFrame:
    return plant_days.join(rows.withColumn("day", day_number(time)), "left_semi").drop(
        "day"
    )
