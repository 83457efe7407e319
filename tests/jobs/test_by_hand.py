"""Test jobs on small synthetic plants against hand-calculated results."""

import math

import pytest

from galeframe.plans.scenarios import aggregate_farm_yield
from galeframe.queries import climate, labels, sensors
from tests.support.fleets import SEOUL_TZ, add_row_ids, make_plant_row, write_fleet
from tests.support.frames import at, create_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner for plant ``a`` that takes (turbine, time, speed, direction) readings and (time, kWh) labels."""

    def run_job(job, readings=(), meter=(), columns="*", where="true") -> list[tuple]:
        data_dir = write_fleet(
            tmp_path,
            plants=[make_plant_row("a")],
            turbine_readings=add_row_ids(
                [("a", turbine, at(time), *rest) for turbine, time, *rest in readings]
            ),
            meter_readings=add_row_ids(
                [("a", at(time).replace(tzinfo=SEOUL_TZ), kwh) for time, kwh in meter]
            ),
        )
        rows = collect_sorted_rows(
            job(spark, data_dir)
            .filter(where)
            .drop("plant_name")
            .select(*columns.split())
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def make_hourly_readings(*speeds: float | None, turbine: str = "WTG01") -> list[tuple]:
    return [
        (turbine, f"2023-01-01 {hour:02}:00", speed, None)
        for hour, speed in enumerate(speeds)
    ]


def make_meter_rows(*energies: float | None) -> list[tuple]:
    return [(f"2023-01-01 {hour:02}:00", kwh) for hour, kwh in enumerate(energies)]


def test_frozen_run_requires_six_equal_speeds_and_skips_nulls(run):
    runs = run(
        sensors.frozen_sensor_runs,
        make_hourly_readings(*[1.0] * 5, *[2.0] * 3, None, *[2.0] * 3, 3.0),
    )
    assert runs == [("WTG01", 2, at("2023-01-01 05:00"), at("2023-01-01 11:00"), 6)]


def test_most_frequent_turbine_id_variant_is_canonical(run):
    readings = make_hourly_readings(1.0, 1.0) + [
        row
        for name in ("wtg01", "WTG01 ", "WTG02")
        for row in make_hourly_readings(1.0, turbine=name)
    ]
    assert run(sensors.turbine_id_variants, readings) == [
        ("WTG01 ", "WTG01", 1, True),
        ("wtg01", "WTG01", 1, False),
    ]


def test_speed_bias_is_relative_to_mean_of_other_turbines(run):
    readings = (
        make_hourly_readings(8.0, 5.0, 9.0, turbine="A")
        + make_hourly_readings(4.0, 6.0, turbine="B")
        + make_hourly_readings(6.0, 99.99, turbine="C")
    )
    assert run(sensors.turbine_speed_bias, readings) == [
        ("A", 2, 1, 5**0.5),
        ("B", 2, -1, 5**0.5),
        ("C", 1, 0, 0),
    ]


def test_meter_gap_spans_null_and_nan_hours(run):
    gaps = run(labels.meter_gaps, meter=make_meter_rows(1.0, 2.0, None, math.nan, 0.0))
    assert gaps == [(at("2023-01-01 01:00"), at("2023-01-01 04:00"), 3 * 3600, 2)]


def test_power_curve_pools_bins_that_violate_monotonicity(run):
    curve = run(
        labels.monotone_power_curve,
        make_hourly_readings(3.1, 5.0, 5.4, 7.0, 9.9),
        make_meter_rows(10.0, 40.0, 60.0, 20.0, 90.0),
    )
    assert curve == [(3, 1, 10), (5, 2, 40), (7, 1, 40), (9.5, 1, 90)]


def test_curtailment_requires_shortfall_at_sufficient_wind_speed(run):
    readings = make_hourly_readings(2.0, 2.0, 9.0, 9.0, 9.0)
    meter = make_meter_rows(20.0, 0.0, 800.0, 900.0, 100.0)
    assert run(labels.curtailed_hours, readings, meter) == [
        (5, at("2023-01-01 04:00"), 9, 100, 600)
    ]


def test_expected_yield_averages_power_curve_over_historical_speeds(run):
    later_readings = [
        ("WTG01", f"2023-01-0{day} 00:00", speed, None)
        for day, speed in ((2, 8.0), (3, 8.2), (4, 20.0))
    ]
    cells = run(
        labels.expected_yield_climatology,
        make_hourly_readings(4.0, 8.0) + later_readings,
        make_meter_rows(100.0, 700.0),
    )
    assert cells == [(1, 0, 3, 500), (1, 1, 1, 700)]


def test_asof_coverage_counts_labels_as_matched_stale_or_before_first_reading(run):
    coverage = run(
        labels.asof_match_coverage,
        [("WTG01", "2023-01-01 00:55", None, None)],
        make_meter_rows(*[1.0] * 4, None),
    )
    assert coverage == [("2023-01", 4, 2, 1, 1, 35 * 60)]


def test_baseline_uses_hourly_mean_when_available(run):
    meter = make_meter_rows(10.0, 30.0) + [
        ("2023-02-01 00:00", 13.0),
        ("2023-02-01 05:00", 24.0),
    ]
    assert run(labels.yield_baseline_error, meter=meter) == [
        (2, 2, math.sqrt(65 / 2), math.sqrt(25 / 2), 3.5)
    ]


def test_day_ahead_cutoff_is_inclusive(run):
    speed_by_time = {
        "2023-01-01 15:30": 2.0,
        "2023-01-02 15:00": 4.0,
        "2023-01-02 15:01": 60.0,
    }
    readings = [("WTG01", time, speed, None) for time, speed in speed_by_time.items()]
    assert run(
        climate.day_ahead_climatology,
        readings,
        [("2023-01-02 15:00", 1.0), ("2023-01-03 15:00", None)],
    ) == [
        (1, at("2023-01-02 15:00"), at("2023-01-01 15:00"), 0, None),
        (2, at("2023-01-03 15:00"), at("2023-01-02 15:00"), 2, 3),
    ]


def test_circular_mean_wraps_at_north_and_is_null_for_opposite_bearings(run):
    bearings = [(0, 340.0), (0, 100.0), (1, 90.0), (1, 270.0)]
    readings = [
        ("WTG01", f"2023-01-01 0{hour}:00", None, bearing) for hour, bearing in bearings
    ]
    cells = run(
        climate.circular_climatology,
        readings,
        columns="hour bearings steadiness mean_direction",
    )
    assert cells == [(0, 2, 0.5, 40), (1, 2, 0, None)]


def test_climatology_error_scores_only_holdout_hours_with_history(run):
    holdout = [("00:00", 1.0), ("00:30", 5.0), ("01:00", 5.0), ("02:00", 5.0)]
    readings = make_hourly_readings(4.0, 8.0) * 2 + [
        ("WTG01", f"2024-01-09 {time}", speed, None) for time, speed in holdout
    ]
    # The speed 1 is clipped to 4, so the errors are 4 - 4.5 and 8 - 5.
    assert run(climate.wind_climatology_error, readings) == [
        (3, 2, 1.25, 1.75, math.sqrt(9.25 / 2))
    ]


def test_coverage_counts_hours_without_history_per_forecast_month(run):
    readings = [
        ("WTG01", f"2023-04-0{day} 07:10", speed, None)
        for day, speed in ((1, 3.0), (2, 4.0), (3, None))
    ]
    months = run(climate.climatology_coverage, readings)
    assert (
        months[:2] == [("2024-04", 720, 690, 0, 2), ("2024-06", 720, 720, 0, 0)]
        and len(months) == 6
    )


def test_missing_speeds_are_interpolated_after_scenario_expansion(run):
    speed_by_time = {"2023-04-01 01:00": 2.0, "2023-04-01 03:00": 8.0}
    time_filter = "dt < timestamp_ntz'2024-04-01 04:00'"
    readings = [
        (name, time, speed, None)
        for name in ("WTG01", "WTG02")
        for time, speed in speed_by_time.items()
    ]
    rows = run(
        climate.scenario_matrix,
        readings,
        columns="dt turbine_id wind_speed_mps",
        where=time_filter,
    )
    assert [speed for *_, speed in rows] == [2, 2, 2, 2, 4, 6, 8, 8]


def test_farm_yield_is_clipped_at_zero_after_averaging(spark):
    rows = [
        ("a", at(f"2024-04-01 0{hour}:00"), kwh)
        for hour, kwh in ((0, -10.0), (0, 4.0), (1, -2.0), (1, 8.0))
    ]
    hourly_df = aggregate_farm_yield(
        create_df(
            spark, "plant_name string, dt timestamp_ntz, predicted_kwh double", rows
        )
    )
    assert [kwh for *_, kwh in collect_sorted_rows(hourly_df)] == [0, 3]
