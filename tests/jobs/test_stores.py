"""Test stored tables with out-of-order and replayed batches."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from galeframe.operators.projection import SchemaError
from galeframe.plans.stores import (
    CurrentLabels,
    CurrentReadings,
    SensorArchive,
    StoredClimatology,
    StoredSpeedHistory,
)
from galeframe.queries.inputs_sql import FEED
from galeframe.queries.sensors_sql import SPEED_HISTORY
from galeframe.queries.stores_sql import (
    CLIMATOLOGY_INCREMENTAL_UPDATE,
    METER_RESTATEMENT_UPSERT,
    SENSOR_FEED_UPSERT,
)
from galeframe.sources.tables import SCHEMAS, load_meter, load_readings, load_table
from tests.support.frames import assert_same_rows, at, create_df, run_sql, values

BATCH_ORDER_WITH_REPLAY = (2, 0, 1, 0)


def filter_hash_bucket(df, key: str, bucket: int):
    return df.filter(F.pmod(F.hash(key), F.lit(3)) == bucket)


def test_archive_validates_schema_and_quarantines_null_timestamps(
    spark, awkward_dir, tmp_path
):
    readings_df = load_table(spark, awkward_dir, "turbine_readings")
    archive = SensorArchive(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="dt is string"):
        archive.load(readings_df.withColumn("dt", F.col("dt").cast("string")), "text")
    archive.load(readings_df, "history")
    expected = run_sql(
        awkward_dir, "select row_id from turbine_readings where dt is null"
    )
    assert_same_rows(archive.quarantine.read().select("row_id"), expected)


def test_feed_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    feed_df = load_table(spark, awkward_dir, "sensor_feed")
    store = CurrentReadings(spark, str(tmp_path))
    store.start(load_readings(spark, awkward_dir))
    for bucket in BATCH_ORDER_WITH_REPLAY:
        store.merge(filter_hash_bucket(feed_df, "message_id", bucket), f"part-{bucket}")
    store.merge(feed_df, "everything-again")

    assert store.table.read_batch("everything-again").isEmpty()
    assert_same_rows(store.read(), run_sql(awkward_dir, SENSOR_FEED_UPSERT))
    rejected_sql = f"select distinct message_id from ({FEED}) where plant_name is null or turbine_id is null or dt is null"
    assert_same_rows(
        store.quarantine.read().select("message_id"), run_sql(awkward_dir, rejected_sql)
    )


def test_restatement_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    store = CurrentLabels(spark, str(tmp_path))
    for bucket in BATCH_ORDER_WITH_REPLAY:
        store.merge(
            filter_hash_bucket(load_meter(spark, awkward_dir), "meter_row_id", bucket),
            f"part-{bucket}",
        )
    store.merge(
        filter_hash_bucket(load_meter(spark, awkward_dir), "meter_row_id", 1),
        "part-1-under-another-name",
    )
    assert_same_rows(store.read(), run_sql(awkward_dir, METER_RESTATEMENT_UPSERT))


def test_climatology_ignores_replayed_batches(spark, awkward_dir, tmp_path):
    readings_df = load_readings(spark, awkward_dir)
    climatology = StoredClimatology(spark, str(tmp_path))
    for year in (2023, 2024, 2024, 2023):
        climatology.add(readings_df.filter(F.year("dt") == year), str(year))
    climatology.table.compact()
    assert_same_rows(
        climatology.read(), run_sql(awkward_dir, CLIMATOLOGY_INCREMENTAL_UPDATE)
    )


def test_incremental_feature_refresh_matches_full_recomputation(
    spark, awkward_dir, tmp_path
):
    readings_df = load_readings(spark, awkward_dir)
    history = StoredSpeedHistory(spark, str(tmp_path))
    in_november = F.month("dt") == 11
    for bucket in BATCH_ORDER_WITH_REPLAY:
        history.add(
            filter_hash_bucket(readings_df.filter(~in_november), "row_id", bucket),
            f"part-{bucket}",
        )
    history.add(readings_df.filter(in_november), "november")
    expected_sql = f"select * exclude (wind_direction_degree) from ({SPEED_HISTORY}) where turbine_id is not null"
    assert_same_rows(history.read(), run_sql(awkward_dir, expected_sql))


def test_late_reading_refresh_reads_only_days_within_feature_window(
    spark, tmp_path, monkeypatch
):
    def create_readings_df(specs):
        rows = [
            (
                row_id,
                plant,
                "WTG01",
                at("2023-01-01") + timedelta(day_offset),
                float(row_id),
                0.0,
            )
            for row_id, plant, day_offset in specs
        ]
        return create_df(spark, SCHEMAS["turbine_readings"], rows)

    def raise_interrupted(*_):
        raise InterruptedError

    history = StoredSpeedHistory(spark, str(tmp_path))
    late_df = create_readings_df([(1000, "a", 505)])
    history.add(
        create_readings_df(
            (row_id, "ab"[row_id // 100], row_id % 100 * 10) for row_id in range(200)
        ),
        "history",
    )
    with monkeypatch.context() as patches, pytest.raises(InterruptedError):
        patches.setattr(history.table, "upsert", raise_interrupted)
        history.add(late_df, "late")
    with pytest.raises(ValueError, match="interrupted"):
        history.add(late_df, "another")

    read_calls, original_read = [], history.table.read
    monkeypatch.setattr(
        history.table,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    assert values(history.add(late_df, "late"), "row_id") == [*range(51, 75), 1000]
    ((days, read_filter),) = read_calls
    assert len(days) == 49 and values(original_read(days, read_filter), "row_id") == [
        *range(27, 75),
        1000,
    ]
