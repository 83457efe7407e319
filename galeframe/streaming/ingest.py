"""Exactly-once streaming ingestion of feed messages and vendor workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from galeframe.conventions import (
    MEASUREMENT_COLS,
    PLANT_COL,
    WIND_SPEED_COL,
    TURBINE_COL,
)
from galeframe.runtime.reporting import report_problems
from galeframe.runtime.workspace import materialize
from galeframe.sinks.tables import AppendTable
from galeframe.sources.feed import TEXT_COLUMNS, with_parsed_values
from galeframe.sources.tables import SCHEMAS
from galeframe.sources.workbooks import (
    SHEET_COLUMNS,
    WORKBOOK_PATTERN,
    readings_of,
    workbook_records,
)
from galeframe.streaming.job import StreamJob, TableJob


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate and parse messages. Duplicates can arrive at any time, so every message ID is kept in state."""
    return with_parsed_values(feed_df.dropDuplicates(["message_id"]))


class FeedIngest(StreamJob):
    """Append feed messages to a Parquet table, partitioned into accepted and quarantined records."""

    SCHEMA = (
        f"{SCHEMAS['sensor_feed']}, dt timestamp_ntz, wind_speed_mps double, wind_direction_degree double, "
        "reason string, shelf string"
    )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reject_reason = F.when(F.col(PLANT_COL).isNull(), "no_plant").when(
            F.col("dt").isNull(), "bad_time"
        )
        partition_value = F.when(reject_reason.isNull(), "accepted").otherwise(
            "quarantine"
        )
        raw_if_rejected = {
            name: F.when(reject_reason.isNotNull(), F.col(name))
            for name in TEXT_COLUMNS
        }
        messages_df = deduplicate_messages(stream_df).withColumns(
            {"reason": reject_reason, "shelf": partition_value, **raw_if_rejected}
        )
        return (
            messages_df.writeStream.format("parquet")
            .partitionBy("shelf")
            .option("path", f"{self.folder}/messages")
        )

    def read(self) -> DataFrame:
        return self._shelf("accepted").select(
            "message_id", PLANT_COL, TURBINE_COL, "dt", *MEASUREMENT_COLS
        )

    def quarantined(self) -> DataFrame:
        """Return the raw messages that lack a plant or a valid timestamp, with their rejection ``reason``."""
        return self._shelf("quarantine").select(
            "message_id", "received_at", PLANT_COL, TURBINE_COL, *TEXT_COLUMNS, "reason"
        )

    def _shelf(self, partition_value: str) -> DataFrame:
        return (
            self.spark.read.schema(self.SCHEMA)
            .parquet(f"{self.folder}/messages")
            .filter(F.col("shelf") == partition_value)
        )


def watch_workbooks(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the workbooks arriving in ``folder`` as rows of ``file_name`` and ``content``."""
    schema = (
        "path string, modificationTime timestamp_ltz, length bigint, content binary"
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(pathGlobFilter=WORKBOOK_PATTERN, **options)
    )
    # File names are URI-encoded. Escape literal plus signs so that url_decode does not turn them into spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return reader.load(folder).select(file_name.alias("file_name"), "content")


class WorkbookArrivals(TableJob):
    """Append each new workbook's data to the ``readings`` table and one summary row per file to a load log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = AppendTable(
            spark,
            f"{folder}/readings",
            "file_name string, sheet_name string, row_no int, dt timestamp_ntz, "
            "wind_speed_mps double, wind_direction_degree double",
        )
        self.table = AppendTable(
            spark,
            f"{folder}/load_log",
            "file_name string, status string, sheets_loaded int, sheets_skipped int, readings bigint, "
            "first_dt timestamp_ntz, last_dt timestamp_ntz, mean_speed double",
        )

    def tables(self) -> list[AppendTable]:
        return [self.readings, self.table]

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        records_df = materialize(
            workbook_records(batch_df.join(self.table.read(), "file_name", "left_anti"))
        )
        status = F.col("status")
        report_problems(
            "Skipped workbook or sheet",
            records_df.filter(status != "loaded").select(*SHEET_COLUMNS),
        )
        self.readings.append(readings_of(records_df), batch_id)

        sheets_loaded = F.count_if((status == "loaded") & F.col("row_no").isNull())
        file_status = F.when(F.bool_or(status == "unreadable"), "unreadable").when(
            sheets_loaded == 0, "no_sheet"
        )
        load_log_df = records_df.groupBy("file_name").agg(
            file_status.otherwise("loaded").alias("status"),
            sheets_loaded.cast("int").alias("sheets_loaded"),
            F.count_if(status.isin("bad_header", "bad_sheet"))
            .cast("int")
            .alias("sheets_skipped"),
            F.count("row_no").alias("readings"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.avg(WIND_SPEED_COL).alias("mean_speed"),
        )
        self.table.append(load_log_df, batch_id)
