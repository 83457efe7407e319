"""Test large-fleet code paths on synthetic plants by lowering the size thresholds."""

import re

import numpy as np
import pytest
from galeframe.operators.gaps import interpolate
from galeframe.operators.series import Series
from galeframe.operators.skew import BROADCAST_BYTES_SETTING, SORT_ROWS_SETTING
from galeframe.plans import features
from galeframe.plans.features import SensorHistory, filter_turbine_readings
from galeframe.queries import labels, sensors, stores
from galeframe.sources.tables import SCHEMAS, load_readings
from tests.jobs.test_streaming import count_shuffled_rows
from tests.support.fleets import (
    add_row_ids,
    make_plant_row,
    generate_periodic_history,
    write_fleet,
)
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    readings, meter = generate_periodic_history("north")
    return write_fleet(
        tmp_path_factory.mktemp("north"),
        plants=[make_plant_row("north", trees=1)],
        turbine_readings=add_row_ids(readings),
        meter_readings=add_row_ids(meter),
    )


def get_shuffle_partition_counts(plan: str, key: str) -> list[int]:
    """Return the partition count of each explicit repartition by ``key`` in the plan."""
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def test_flagging_requested_readings_shuffles_less_than_half_of_rows(spark, folder):
    history = SensorHistory(load_readings(spark, folder))
    requested_df = history.readings.filter("row_id % 10 = 0")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "500"}):
        flagged_df = history._marked(requested_df)
    rows = flagged_df.collect()
    assert [row["_wanted"] for row in rows] == [
        row.row_id % 10 == 0 or None for row in rows
    ]
    assert (
        0
        < count_shuffled_rows(flagged_df._jdf.queryExecution().executedPlan())
        < len(rows) / 2
    )


def test_prefiltering_readings_does_not_change_training_set(
    spark, awkward_dir, stored_plans
):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "500"}):
        prefiltered_df = labels.training_set(spark, awkward_dir)
    assert any("_screen_row" in plan for plan in stored_plans)
    assert_same_rows(prefiltered_df, labels.training_set(spark, awkward_dir).toArrow())


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (labels.meter_asof_join, "_bucket"),
        (sensors.backward_forward_fill, "_block"),
        (stores.late_reading_feature_refresh, "plant_name"),
        (labels.asof_match_coverage, "_bucket"),
    ],
)
def test_sort_partitions_scale_with_row_count_without_changing_results(
    spark, awkward_dir, stored_plans, job, key
):
    with session_settings(spark, {SORT_ROWS_SETTING: "100"}):
        repartitioned_df = job(spark, awkward_dir)
    partition_counts = get_shuffle_partition_counts(
        "\n".join([get_physical_plan(repartitioned_df), *stored_plans]), key
    )
    assert (
        max(partition_counts, default=0)
        >= filter_turbine_readings(load_readings(spark, awkward_dir)).count() / 100
        > 8
    )
    assert_same_rows(repartitioned_df, job(spark, awkward_dir).toArrow())


def test_unbounded_asof_join_shuffles_readings_once(spark, folder):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(labels.meter_asof_join_unlimited(spark, folder))
    assert len(re.findall(r"FileScan parquet \[[^]]*turbine_id", plan)) == 1


def test_long_gap_interpolation_partitions_scale_with_cell_count(spark):
    columns = [f"x{i}" for i in range(6)]
    sparse_exprs = (
        f"if(id div 10 in (0, 19), double(id), null) as {name}" for name in columns
    )
    df = spark.range(200).selectExpr("id % 10 as site", "id", *sparse_exprs)
    with session_settings(spark, {SORT_ROWS_SETTING: "20"}):
        filled_df = interpolate(
            Series.split(df, ["site"], ["id"]), columns, single_pass=True
        )
    assert (
        max(
            get_shuffle_partition_counts(get_physical_plan(filled_df), "_column"),
            default=0,
        )
        >= 200 * 6 / 20
    )
    assert sorted(tuple(row)[1:] for row in filled_df.collect()) == [
        pytest.approx((step,) * 7) for step in range(200)
    ]


def test_time_bucketing_avoids_calendar_arithmetic(spark, folder):
    plan = get_physical_plan(labels.meter_asof_join(spark, folder))
    pre_shuffle_plan = plan[plan.index("hashpartitioning(_bucket") :]
    assert "precisetimestampconversion" in pre_shuffle_plan
    assert not re.search(r"(dt|_time)#\d+ [-+] ", pre_shuffle_plan)


def test_features_for_requested_readings_match_full_history_features(
    spark, awkward_dir
):
    history = SensorHistory(load_readings(spark, awkward_dir))
    join_keys = ["row_id", "plant_name"]
    requested_df = history.readings.filter("row_id % 7 = 0").select(*join_keys)
    expected = history.features().join(requested_df, join_keys, "left_semi").toArrow()
    assert_same_rows(history.features(requested_df), expected)
    assert_same_rows(
        history.features_to_join(requested_df).join(
            requested_df, join_keys, "left_semi"
        ),
        expected,
    )


def test_exact_speed_bounds_avoid_counting_every_distinct_speed(spark, monkeypatch):
    rng = np.random.default_rng(1)
    histogram_sizes = []
    original_percentiles = features.percentiles_of_tally
    speeds = {
        "usual": rng.weibull(2, 3000) * 8,
        "halves": rng.integers(0, 60, 150) / 2,
        "beyond": [-9.0, -0.2, 3.0, 40.0, 999.0],
        "single": [7.3],
    }
    rows = [
        (name, "WTG01", None, x, None)
        for name in [*speeds, "mute"]
        for x in [*speeds.get(name, []), None]
    ]

    def percentiles_spy(histogram_df, *args):
        histogram_sizes.append(histogram_df.count())
        return original_percentiles(histogram_df, *args)

    monkeypatch.setattr(features, "percentiles_of_tally", percentiles_spy)
    history = SensorHistory(
        create_df(spark, SCHEMAS["turbine_readings"], add_row_ids(rows))
    )
    expected = {
        name: pytest.approx(list(np.quantile(plant_speeds, [0.01, 0.99])), abs=1e-12)
        for name, plant_speeds in speeds.items()
    }
    assert {
        name: bounds for name, *bounds in collect_sorted_rows(history.speed_bounds.rows)
    } == expected | {"mute": [None, None]}
    assert histogram_sizes[0] < 300
