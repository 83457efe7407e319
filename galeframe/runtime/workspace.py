"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.runtime.files import escape_glob_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        existing_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None)
            or existing_dir
            or _create_temp_dir(sc.master)
        )
        if existing_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return _drop_inflated_size_estimate(df.checkpoint())


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for large tables that benefit from compression and column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def materialize_and_sum(df: DataFrame, *columns: Column) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and sum each of the integer ``columns`` in the same Spark job."""
    observed_df = df.observe(
        "sums", *(F.zeroifnull(F.sum(column)) for column in columns)
    )
    checkpointed_df = materialize(observed_df)
    sums = observed_df._jdf.queryExecution().observedMetrics().apply("sums")
    return checkpointed_df, [sums.getLong(index) for index in range(len(columns))]


def _drop_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size estimate that a checkpoint inherits from its plan if it exceeds ``sys.maxsize``.

    Joins multiply size estimates. In a loop, the number of digits doubles on every iteration until query planning hangs.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().logical()
    if int(str(plan.stats().sizeInBytes())) <= sys.maxsize:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), df._jdf.schema(), False
        ),
        spark,
    )


def _create_temp_dir(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="galeframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
