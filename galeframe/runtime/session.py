"""Spark session setup with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is not bounded by a watermark, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep a turbine's time series in the window operator's in-memory buffer instead of the spillable one.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # A forecast generates several hundred codegen classes. Cache them and compile them in one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("galeframe")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()
