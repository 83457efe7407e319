"""Base classes for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from galeframe.sinks.tables import CompactingTable


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output."""

    def start(self, stream_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query with ``every`` as its processing-time trigger interval."""
        return self._checkpointed(stream_df).trigger(processingTime=every).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self._checkpointed(stream_df).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self

    def _checkpointed(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class TableJob(StreamJob):
    """A streaming job that applies each micro-batch to ``table`` exactly once.

    Spark replays the last micro-batch after a failure. The commit to ``table`` is keyed by batch ID and must
    be the last step in ``apply``, so that replays of completed batches can be detected and skipped.
    """

    table: CompactingTable

    def tables(self) -> list[CompactingTable]:
        """Return all tables that ``apply`` writes to."""
        return [self.table]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only changed rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of the output of ``transform``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _apply_once(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = f"stream-{epoch_id}"
        with ExitStack() as stack:
            for table in self.tables():
                stack.enter_context(table.writing())
            if self.table.has_batch(batch_id):
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(batch_df, batch_id)
            for table in self.tables():
                table.compact_if_due()
