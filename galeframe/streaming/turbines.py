"""Maintain each turbine's latest lag features and rolling statistics for scoring."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeframe.conventions import (
    HISTORY_FEATURES,
    LAG_FEATURES,
    LAG_ROWS,
    ROLLING_ROWS,
    WIND_SPEED_COL,
)
from galeframe.operators.projection import union_all
from galeframe.operators.skew import Lookup
from galeframe.operators.windows import frame_statistics
from galeframe.plans.features import TURBINE_KEYS, filter_turbine_readings
from galeframe.sinks.tables import KeyedTable
from galeframe.sources.tables import conform_readings
from galeframe.streaming.job import TableJob

RECENT_ROWS = max(max(LAG_ROWS) + 1, ROLLING_ROWS)


class TurbineState(TableJob):
    """Maintain the features of each turbine's latest reading, regardless of arrival order.

    Each turbine's row also stores its ``recent`` readings: the latest 25 with a non-null speed and the latest 25
    with a null speed. Older readings cannot affect the features. Spark applies this top-N limit on the map side,
    so a high-volume turbine does not become a hot key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "plant_name string, turbine_id string, row_id bigint, dt timestamp_ntz, wind_speed_mps double, "
            f"last_known_speed double, {', '.join(f'{name} double' for name in HISTORY_FEATURES)}, "
            "recent array<struct<dt: timestamp_ntz, row_id: bigint, wind_speed_mps: double>>"
        )
        self.table = KeyedTable(spark, f"{folder}/turbines", schema, TURBINE_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_turbine_readings(conform_readings(stream_df)).select(
            *TURBINE_KEYS, "dt", "row_id", WIND_SPEED_COL
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        speed = F.col(WIND_SPEED_COL)
        row_offset = F.col("_age")

        def rank_by_recency(*partition_cols: str | Column) -> Column:
            return F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy(
                    F.desc("dt"), F.desc("row_id")
                )
            )

        def get_lagged_value(col_name: str, lag: int) -> Column:
            return F.max(F.when(row_offset == lag, F.col(col_name)))

        batch_turbines = Lookup(
            batch_df.select(*TURBINE_KEYS).distinct(), TURBINE_KEYS, unique_facts=True
        )
        existing_df = self.table.read(
            only=lambda df: batch_turbines.join(df, "left_semi")
        )
        recent_df = (
            union_all(batch_df, existing_df.select(*TURBINE_KEYS, F.inline("recent")))
            .withColumn("_rank", rank_by_recency(*TURBINE_KEYS, speed.isNull()))
            .filter(F.col("_rank") <= RECENT_ROWS)
            .withColumn("_age", rank_by_recency(*TURBINE_KEYS) - 1)
        )
        agg_exprs = {
            **{
                name: get_lagged_value(name, 0)
                for name in ("row_id", "dt", WIND_SPEED_COL)
            },
            "last_known_speed": F.min_by(speed, F.when(speed.isNotNull(), row_offset)),
            **{
                name: get_lagged_value(WIND_SPEED_COL, lag)
                for name, lag in zip(LAG_FEATURES, LAG_ROWS)
            },
            **frame_statistics(F.when(row_offset < ROLLING_ROWS, speed)),
            "recent": F.collect_list(F.struct("dt", "row_id", WIND_SPEED_COL)),
        }
        state_df = recent_df.groupBy(*TURBINE_KEYS).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        self.table.upsert(state_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("recent")
