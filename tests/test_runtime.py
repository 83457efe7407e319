import time
from types import SimpleNamespace

import pytest

from galeframe.runtime.concurrency import locked_cached_property, run_in_parallel
from galeframe.runtime.reporting import MAX_LOGGED_PROBLEMS, report_problems
from galeframe.runtime.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_report_problems_truncates_log_and_writes_full_report(spark, caplog):
    report_problems("Problem", spark.range(200))
    assert len(caplog.messages) == MAX_LOGGED_PROBLEMS + 1
    assert spark.read.parquet(caplog.messages[-1].split()[-1]).count() == 200


def test_parallel_steps_share_cached_property_and_inherit_job_group(spark):
    calls = []

    class SharedState:
        @locked_cached_property
        def value(self):
            calls.append(time.sleep(0.1))
            return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    state = SharedState()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    results = run_in_parallel(spark, lambda: state.value, lambda: state.value)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert results == ["nightly", "nightly"] and len(calls) == 1


def test_materialize_keeps_size_estimates_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2**64
    )
    assert df.count() == 3
