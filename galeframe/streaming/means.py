"""Running hourly and climatology (month-by-hour) means, with the sums kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.conventions import MEASUREMENT_COLS, PLANT_COL
from galeframe.operators.resample import hourly_means
from galeframe.plans.climatology import CLIMATOLOGY_KEYS, month_hour_means
from galeframe.sinks.tables import KeyedTable
from galeframe.sources.tables import conform_readings
from galeframe.streaming.ingest import deduplicate_messages
from galeframe.streaming.job import TableJob

MEANS_SCHEMA = "wind_speed_mps double, wind_direction_degree double"


class HourlyMeans(TableJob):
    """Maintain each plant's hourly mean wind speed and direction from a stream of readings.

    There is no watermark, so arbitrarily late readings still update their hourly aggregate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"plant_name string, dt timestamp_ntz, readings bigint, {MEANS_SCHEMA}"
        self.table = KeyedTable(spark, f"{folder}/hours", schema, [PLANT_COL, "dt"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return hourly_means(
            conform_readings(stream_df), [PLANT_COL], "dt", MEASUREMENT_COLS
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)


class LiveClimatology(TableJob):
    """Maintain each plant's month-by-hour means from deduplicated feed messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"plant_name string, month int, hour int, messages bigint, {MEANS_SCHEMA}"
        )
        self.table = KeyedTable(spark, f"{folder}/cells", schema, CLIMATOLOGY_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages_df = deduplicate_messages(
            stream_df.filter(F.col(PLANT_COL).isNotNull())
        )
        return month_hour_means(messages_df).withColumnRenamed("readings", "messages")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)
