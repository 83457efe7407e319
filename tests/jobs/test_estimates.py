"""Validate estimation jobs against exact values or the equations their results must satisfy."""

import math
from datetime import datetime

import numpy as np
import pytest

from galeframe.queries import climate, sensors
from galeframe.queries.inputs_sql import NON_NULL_SPEEDS, MONTH_AND_HOUR, READINGS
from tests.support.fleets import add_row_ids, write_fleet
from tests.support.frames import run_sql, collect_sorted_rows


def sorted_speeds(
    data_dir: str, keys: str, source_sql: str
) -> dict[tuple, list[float]]:
    speeds_expr = "coalesce(list(wind_speed_mps order by wind_speed_mps) filter (wind_speed_mps is not null), [])"
    rows = run_sql(
        data_dir, f"select {keys}, {speeds_expr} from ({source_sql}) group by all"
    ).to_pylist()
    return {tuple(key): speeds for *key, speeds in map(dict.values, rows)}


def is_within_rank_error(
    estimate: float | None, speeds: list[float], quantile: float, relative_error: float
) -> bool:
    if not speeds:
        return estimate is None
    min_rank = max(math.floor((quantile - relative_error) * len(speeds)), 1)
    max_rank = min(
        math.ceil((quantile + relative_error) * len(speeds)) + 1, len(speeds)
    )
    return speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


def test_approx_speed_bounds_are_within_rank_error(spark, medium_dir):
    groups = sorted_speeds(medium_dir, "plant_name", READINGS)
    result_df = sensors.approx_speed_bounds(spark, medium_dir)
    for plant, count, lower, upper in collect_sorted_rows(result_df):
        speeds = groups.pop((plant,))
        assert count == len(speeds)
        assert is_within_rank_error(
            lower, speeds, 0.01, 0.001
        ) and is_within_rank_error(upper, speeds, 0.99, 0.001)
    assert not groups


def test_approx_climatology_quantiles_are_within_rank_error(spark, medium_dir):
    groups = sorted_speeds(medium_dir, f"plant_name, {MONTH_AND_HOUR}", NON_NULL_SPEEDS)
    for plant, month, hour, count, *estimates in collect_sorted_rows(
        climate.approx_climatology_quantiles(spark, medium_dir)
    ):
        speeds = groups.pop((plant, month, hour))
        assert count == len(speeds) and estimates == sorted(estimates)
        assert all(
            is_within_rank_error(value, speeds, quantile, 0.01)
            for value, quantile in zip(estimates, (0.1, 0.5, 0.9))
        )
    assert not groups


def test_approx_reporting_hours_are_close_to_exact_counts(spark, medium_dir):
    exact_sql = f"""
    select plant_name, count(*), count(distinct hour), count(distinct (turbine_id, hour))
    from (select *, date_trunc('hour', dt) as hour from ({NON_NULL_SPEEDS})) where turbine_id is not null
    group by all order by all
    """
    expected_rows = [
        tuple(row.values()) for row in run_sql(medium_dir, exact_sql).to_pylist()
    ]
    for actual, expected in zip(
        collect_sorted_rows(sensors.approx_reporting_hours(spark, medium_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.04, abs=3)


def check_weibull(spark, data_dir: str) -> None:
    valid_speeds_sql = (
        f"{NON_NULL_SPEEDS} and wind_speed_mps > 0 and wind_speed_mps < 50"
    )
    groups = sorted_speeds(data_dir, "plant_name, month(dt)", valid_speeds_sql)
    for plant, month, count, shape, scale in collect_sorted_rows(
        climate.weibull_climatology(spark, data_dir)
    ):
        speeds = np.array(groups.pop((plant, month)))
        assert count == len(speeds)
        if count < 30 or len(set(speeds)) < 10:
            assert shape is None and scale is None
            continue
        log_speeds = np.log(speeds / speeds.max())
        weights = np.exp(shape * log_speeds)
        assert shape * (
            np.average(log_speeds, weights=weights) - log_speeds.mean()
        ) == pytest.approx(1, abs=1e-9)
        assert scale == pytest.approx(
            speeds.max() * weights.mean() ** (1 / shape), rel=1e-10
        )
    assert not groups


def test_weibull_fits_solve_the_likelihood_equations(spark, medium_dir):
    check_weibull(spark, medium_dir)


def test_weibull_fits_converge_on_edge_case_samples(spark, tmp_path):
    samples = {
        "nearly constant": [20 + step / 1000 for step in range(40)],
        "frozen with spikes": [0.5] * 3000 + [float(step) for step in range(40, 50)],
        "frozen with lulls": [49.0] * 3000 + [step / 100 for step in range(1, 11)],
        "many magnitudes": [10.0**-step for step in range(40)],
        "too few": [float(step) for step in range(-5, 30)] + [50.0],
        "too alike": [float(step) for step in range(1, 10)] * 10,
    }
    readings = [
        (name, None, datetime(2023, 5, 1), x, None)
        for name, sample in samples.items()
        for x in sample
    ]
    check_weibull(spark, write_fleet(tmp_path, turbine_readings=add_row_ids(readings)))
