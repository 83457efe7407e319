"""Tests for resampling, trailing time windows, contiguous periods and gap detection."""

import random
import statistics
from datetime import timedelta

import pytest

from galeframe.operators.resample import HOURS_PER_CHUNK, resample_hourly, explode_hours
from galeframe.operators.skew import TASK_ROWS_SETTING
from galeframe.operators.spells import (
    merge_periods,
    build_partial_periods,
    find_time_gaps,
)
from galeframe.operators.windows import with_trailing_time_statistics
from tests.support.frames import (
    at,
    create_df,
    session_settings,
    collect_sorted_rows,
    values,
)

SCHEMA = "site string, dt timestamp_ntz, x double"
START = at("2023-03-12 00:00")
MAX_GAP = timedelta(minutes=65)


def minutes_after_start(minutes: float):
    return START + timedelta(minutes=minutes)


def readings(spark, *points: tuple):
    return create_df(
        spark,
        SCHEMA,
        [
            ("a", None if minutes is None else minutes_after_start(minutes), x)
            for minutes, x in points
        ],
    )


def test_resampling_keeps_empty_hours(spark):
    df = readings(spark, (0, 2.0), (50, 4.0), (59.9, None), (130, 9.0), (None, 1.0))
    assert collect_sorted_rows(resample_hourly(df, ["site"], "dt", ["x"])) == [
        ("a", minutes_after_start(0), 3, 3.0),
        ("a", minutes_after_start(60), 0, None),
        ("a", minutes_after_start(120), 1, 9.0),
    ]
    end_labeled_df = resample_hourly(df, ["site"], "dt", ["x"], label="end")
    assert values(end_labeled_df, "dt") == [
        minutes_after_start(60),
        minutes_after_start(120),
        minutes_after_start(180),
    ]


def test_resampling_spans_multi_year_gap(spark):
    hours = 2 * HOURS_PER_CHUNK + 5
    hourly_df = resample_hourly(
        readings(spark, (0, 1.0), (60 * hours, 2.0)), ["site"], "dt", ["x"]
    )
    assert values(hourly_df, "dt") == [
        minutes_after_start(60 * hour) for hour in range(hours + 1)
    ]


def test_resampling_distributes_multi_century_gap_across_partitions(spark):
    hours = 300 * 8760
    hourly_df = resample_hourly(
        readings(spark, (0, 1.0), (60 * hours, 2.0)), ["site"], "dt", ["x"]
    )
    partition_sizes = values(
        hourly_df.selectExpr("spark_partition_id() as task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == hours + 1 and max(partition_sizes) < hours / 4


def test_explode_hours_includes_both_endpoints(spark):
    site_df = create_df(spark, "site string", [("a",)])
    assert values(
        explode_hours(site_df, minutes_after_start(60), minutes_after_start(180)), "dt"
    ) == [minutes_after_start(60), minutes_after_start(120), minutes_after_start(180)]
    with pytest.raises(ValueError, match="before it starts"):
        explode_hours(site_df, minutes_after_start(60), minutes_after_start(0))


@pytest.mark.parametrize("task_rows", ["10", "1000000"])
def test_trailing_statistics_match_brute_force(spark, task_rows):
    rng = random.Random(3)
    points = [
        (120 * rng.randrange(60), rng.choice([None, rng.random() * 20]))
        for _ in range(120)
    ]
    points += [(20_000 + 10 * step, 99.99) for step in range(30)] + [
        (40_000, None),
        (50_000, 1.0),
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        result = collect_sorted_rows(
            with_trailing_time_statistics(readings(spark, *points), ["site"], "dt", "x")
        )

    assert len(result) == len(points)
    for _, timestamp, _, *actual in result:
        window_values = [
            x
            for minutes, x in points
            if x is not None
            and timestamp - timedelta(1) < minutes_after_start(minutes) <= timestamp
        ]
        mean = statistics.fmean(window_values) if window_values else None
        stddev = statistics.stdev(window_values) if len(window_values) > 1 else None
        expected = [
            len(window_values),
            mean,
            stddev,
            max(window_values, default=None),
            min(window_values, default=None),
        ]
        assert actual == pytest.approx(expected, abs=1e-9)


def test_gap_equal_to_max_gap_does_not_split_period(spark):
    df = readings(
        spark, (0, 1.0), (0, 1.0), (65, None), (130.01, 1.0), (140, 1.0), (None, 1.0)
    )
    periods_df = merge_periods(
        build_partial_periods(df, ["site"], "dt", MAX_GAP), ["site"], MAX_GAP
    )
    assert collect_sorted_rows(periods_df) == [
        ("a", minutes_after_start(0), minutes_after_start(65), 3),
        ("a", minutes_after_start(130.01), minutes_after_start(140), 2),
    ]


def test_time_gaps_count_only_null_rows_strictly_inside_gap(spark):
    valid_points = [(0, 1.0), (65, 1.0), (200, 1.0)]
    null_points = [(minutes, None) for minutes in (-100, 30, 65, 100, 100, 200, 900)]
    gaps_df = find_time_gaps(
        readings(spark, *valid_points, *null_points), ["site"], "dt", "x", MAX_GAP
    )
    assert collect_sorted_rows(gaps_df) == [
        ("a", minutes_after_start(65), minutes_after_start(200), 135 * 60, 2)
    ]
