"""Track the contiguous periods in which a plant's sensor data is recent enough to match its meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import MATCH_TOLERANCE, PLANT_COL
from galeframe.functions.times import interval
from galeframe.operators.projection import union_all
from galeframe.operators.spells import merge_periods, build_partial_periods
from galeframe.runtime.workspace import materialize
from galeframe.sinks.tables import KeyedTable
from galeframe.streaming.job import TableJob


class SensorCoverage(TableJob):
    """Maintain a table of coverage periods. An arbitrarily late reading can extend a period or merge two.

    Session windows are unsuitable because they require a watermark and never retract an emitted session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "plant_name string, first_dt timestamp_ntz, last_dt timestamp_ntz, readings bigint"
        self.table = KeyedTable(
            spark, f"{folder}/periods", schema, [PLANT_COL, "first_dt"]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        partial_periods_df = materialize(
            build_partial_periods(batch_df, [PLANT_COL], "dt", MATCH_TOLERANCE)
        )
        time_bounds_df = partial_periods_df.groupBy(PLANT_COL).agg(
            (F.min("first_dt") - interval(MATCH_TOLERANCE)).alias("_from"),
            (F.max("last_dt") + interval(MATCH_TOLERANCE)).alias("_until"),
        )
        overlaps_bounds = (F.col("last_dt") >= F.col("_from")) & (
            F.col("first_dt") <= F.col("_until")
        )
        existing_df = (
            self.table.read()
            .join(time_bounds_df, PLANT_COL)
            .filter(overlaps_bounds)
            .select(*partial_periods_df.columns)
        )
        merged_df = materialize(
            merge_periods(
                union_all(partial_periods_df, existing_df), [PLANT_COL], MATCH_TOLERANCE
            )
        )
        superseded_df = existing_df.join(merged_df, self.table.keys, "left_anti")
        self.table.upsert(
            merged_df.join(existing_df, merged_df.columns, "left_anti"),
            batch_id,
            deleted=superseded_df,
        )
