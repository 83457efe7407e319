"""Test that results are unchanged when tasks fail or lookups are too large to broadcast."""

from pyspark import TaskContext
from galeframe.plans.features import SensorHistory
from galeframe.queries.sensors_sql import SENSOR_FEATURES
from galeframe.sources.tables import load_readings
from tests.support.frames import assert_same_rows, at, run_sql


def test_features_are_unchanged_when_tasks_retry_after_emitting_rows(
    spark, awkward_dir, tiny_tasks
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    readings_df = load_readings(spark, awkward_dir)
    features_df = SensorHistory(
        readings_df.mapInArrow(fail_first_attempt, readings_df.schema)
    ).features()
    assert_same_rows(features_df, run_sql(awkward_dir, SENSOR_FEATURES))
