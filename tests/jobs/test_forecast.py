"""End-to-end forecast tests on synthetic plants with a daily wind cycle and a known yield of 100 kWh per m/s."""

import csv
import re
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from galeframe.cli import main
from galeframe.conventions import FEATURE_COLS
from galeframe.models.settings import BoostSettings
from galeframe.plans.features import SensorHistory
from galeframe.plans.plant_jobs import PlantJob
from galeframe.plans.pooled import PooledModel
from galeframe.queries import sensors
from galeframe.sources.tables import SCHEMAS
from tests.support.documents import (
    build_parquet_bytes,
    build_vendor_sheet,
    build_workbook,
)
from tests.support.fleets import (
    diurnal_wind_speed,
    add_row_ids,
    make_plant_row,
    generate_periodic_history,
    write_fleet,
)
from tests.support.frames import (
    at,
    create_df,
    get_physical_plan,
    to_pandas,
    collect_sorted_rows,
    values,
)

FORECAST_HORIZON = (at("2024-04-30 00:00"), at("2024-05-01 23:00"))
HORIZON_ARGS = ["--horizon", *map(str, FORECAST_HORIZON)]


def build_full_year_workbook() -> bytes:
    """Build a full year of hourly readings, since missing hours would be interpolated and affect the climatology."""
    hours = [datetime(2023, 1, 1) + timedelta(hours=hour) for hour in range(8760)]
    return build_workbook(
        {
            "WTG01": build_vendor_sheet(
                [[str(time), diurnal_wind_speed(time), 200] for time in hours]
            )
        }
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    histories = {
        name: generate_periodic_history(name)
        for name in ("unranked", "second", "first", "mistyped")
    }
    plants = [
        make_plant_row("unranked", None, forecast=None),
        make_plant_row("second", 20, train="even", forecast="odd"),
        make_plant_row("first", 10, "workbook", ["2023.xlsx", "2022.xlsx"]),
        make_plant_row("mistyped", 1, train="Odd"),
        make_plant_row("no data", 2),
    ]
    # The workbook-sourced plant also has incorrect rows in the readings table, which must be ignored.
    incorrect_readings = [(*row[:3], 30.0, 0.0) for row in histories["first"][0]]
    return write_fleet(
        tmp_path_factory.mktemp("steady"),
        plants=plants,
        turbine_readings=add_row_ids(
            [*histories["unranked"][0], *histories["second"][0], *incorrect_readings]
        ),
        meter_readings=add_row_ids(
            [row for _, meter in histories.values() for row in meter]
        ),
        workbook_files=[("2023.xlsx", build_full_year_workbook())],
    )


def assert_forecast_output(output_dir: Path, date_by_plant: dict[str, str]) -> None:
    """Assert that result.csv lists the given plants and dates in order, with hourly yields within 3% of expected."""
    with (output_dir / "result.csv").open(encoding="utf-8") as file:
        records = list(csv.DictReader(file))
    expected_keys = [
        (name, at(day) + timedelta(hours=hour))
        for name, day in date_by_plant.items()
        for hour in range(24)
    ]
    assert [
        (record["plant_name"], at(record["end_datetime"])) for record in records
    ] == expected_keys
    expected_yields = [100 * diurnal_wind_speed(time) for _, time in expected_keys]
    assert [float(record["yield_kwh"]) for record in records] == pytest.approx(
        expected_yields, rel=0.03
    )


FORECAST_DATE_BY_PLANT = {
    "first": "2024-04-30",
    "second": "2024-05-01",
    "unranked": "2024-04-30",
}


def test_fleet_command_writes_single_ordered_csv_and_reports(spark, folder, tmp_path):
    output_dir = tmp_path / "output"
    report_dir = tmp_path / "reports"
    assert (
        main(
            [
                "fleet",
                folder,
                str(output_dir),
                *HORIZON_ARGS,
                "--report-dir",
                str(report_dir),
            ]
        )
        == 0
    )
    assert [entry.name for entry in output_dir.iterdir()] == ["result.csv"]
    assert_forecast_output(output_dir, FORECAST_DATE_BY_PLANT)

    reports = {
        entry.name: spark.read.parquet(str(entry)) for entry in report_dir.iterdir()
    }
    assert collect_sorted_rows(reports["skipped_plants"]) == [
        ("mistyped", "bad_train_months"),
        ("no data", "no_sensor_data"),
    ]
    assert collect_sorted_rows(
        reports["skipped_workbooks"].select("file_name", "status")
    ) == [("2022.xlsx", "missing")]
    assert collect_sorted_rows(reports["doubtful_settings"]) == [
        ("unranked", "forecast_months", None, "even")
    ]


def test_plant_is_skipped_when_cutoff_precedes_first_training_month(
    spark, folder, tmp_path, caplog
):
    date_args = [
        "--horizon",
        "2025-01-31T00:00",
        "2025-02-01T23:00",
        "--cutoff",
        "2023-02-01",
    ]
    assert main(["fleet", folder, str(tmp_path), *date_args, "--resumable"]) == 0
    assert "plant_name='second', reason='no_labels'" in caplog.text
    assert set(pd.read_csv(tmp_path / "result.csv").plant_name) == {"first", "unranked"}


def test_check_command_fails_if_a_plant_cannot_be_forecast(
    spark, folder, empty_dir, caplog
):
    assert main(["check", folder]) == 1 and "bad_train_months" in caplog.text
    assert main(["check", empty_dir]) == 0


@pytest.fixture
def own_files(tmp_path) -> Path:
    readings, meter = generate_periodic_history("any", turbines=["WTG01"])
    _, _, times, speeds, _ = zip(*readings)
    _, end_times, energy = zip(*meter)
    files = {
        "meter.parquet": build_parquet_bytes(
            {
                "end_datetime": end_times,
                "energy_kwh": energy,
                "구분": ["확정"] * len(end_times),
            }
        ),
        "sensors.parquet": build_parquet_bytes(
            {"dt": times, " wind_speed_mps": speeds, "temp. °C": [9] * len(times)}
        ),
        "2023.xlsx": build_full_year_workbook(),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_plant_command_reads_per_plant_input_files(spark, own_files):
    input_args = [
        "--meter",
        f"{own_files}/meter.parquet",
        "--sensors",
        f"{own_files}/sensors.parquet",
    ]
    settings_args = [
        "--n-estimators",
        "20",
        "--learning-rate",
        "0.3",
        "--min-child-weight",
        "2",
        "--tolerance",
        "none",
    ]
    date_args = ["--train-months", "even", "--forecast-months", "odd", *HORIZON_ARGS]
    assert (
        main(
            [
                "plant",
                "바람골",
                f"{own_files}/output",
                *input_args,
                *settings_args,
                *date_args,
            ]
        )
        == 0
    )
    assert_forecast_output(own_files / "output", {"바람골": "2024-05-01"})


def test_plants_command_preserves_manifest_order(spark, own_files):
    shared_config = f"""
        meter = "{own_files}/meter.parquet"
        settings = {{ n_estimators = 20, learning_rate = 0.3, min_child_weight = 2 }}
    """
    manifest = f"""
        [[plant]]
        name = "West"
        sensors = "{own_files}/sensors.parquet"
        train_months = "even"
        forecast_months = "odd"
        {shared_config}
        [[plant]]
        name = "East"
        workbooks = ["{own_files}/2022.xlsx", "{own_files}/2023.xlsx"]
        {shared_config}
    """
    (own_files / "plants.toml").write_text(manifest)
    assert (
        main(
            ["plants", f"{own_files}/plants.toml", f"{own_files}/output", *HORIZON_ARGS]
        )
        == 0
    )
    assert_forecast_output(
        own_files / "output", {"West": "2024-05-01", "East": "2024-04-30"}
    )


def test_unknown_plant_name_does_not_overwrite_existing_result(
    spark, folder, tmp_path, capsys
):
    (tmp_path / "result.csv").write_text("earlier")
    input_args = [
        "--meter",
        f"{folder}/meter_readings.parquet",
        "--sensors",
        f"{folder}/turbine_readings.parquet",
    ]
    assert main(["plant", "secnod", str(tmp_path), *input_args]) == 2
    assert "'secnod' has no reading" in capsys.readouterr().err
    assert (tmp_path / "result.csv").read_text() == "earlier"


def test_plant_job_requires_valid_months_and_sensor_source():
    with pytest.raises(ValueError, match="train_months"):
        PlantJob("a", "meter", "sensors", train_months="Odd")
    with pytest.raises(ValueError, match="No sensor source"):
        PlantJob("a", "meter")


def test_extra_columns_become_interpolated_features(spark):
    readings = [
        (row_id, "a", "WTG01", at(f"2023-01-01 0{row_id}:00"), 5.0, 0.0, rpm)
        for row_id, rpm in enumerate([2, None, 8])
    ]
    history = SensorHistory(
        create_df(spark, f"{SCHEMAS['turbine_readings']}, rotor_rpm int", readings),
        exact_bounds=False,
    )
    assert history.feature_names == [*FEATURE_COLS, "rotor_rpm"]
    assert values(history.features(), "rotor_rpm", "row_id") == [2, 5, 8]


@pytest.mark.parametrize(("job", "scans"), [(sensors.sensor_features, 2)])
def test_sensor_history_is_sorted_once(spark, folder, stored_plans, job, scans):
    plans = [get_physical_plan(job(spark, folder)), *stored_plans]
    scan_plans = [
        plan
        for plan in plans
        for _ in re.findall(r"FileScan parquet \[[^]]*turbine_id", plan)
    ]
    assert len(scan_plans) == scans
    assert (
        sum(plan.count("Exchange hashpartitioning(_block") for plan in scan_plans) == 1
    )


def test_reloaded_pooled_model_scales_predictions_per_plant(spark, tmp_path):
    schema = f"meter_row_id long, plant_name string, energy_kwh double, {' double, '.join(FEATURE_COLS)} double"
    null_features = [None] * (len(FEATURE_COLS) - 1)
    scale_by_plant = {"large": 1000.0, "small": 10.0, "idle": -1.0}
    rows = add_row_ids(
        [
            (name, scale * speed, speed, *null_features)
            for name, scale in scale_by_plant.items()
            for speed in [1.0, 4.0] * 20
        ]
    )
    training_df = create_df(spark, schema, rows)
    PooledModel.fit(
        training_df, BoostSettings(n_estimators=2, subsample=1.0, colsample_bytree=1.0)
    ).save(str(tmp_path))
    predictions_df = PooledModel.load(spark, str(tmp_path)).predict(
        training_df, ["meter_row_id"]
    )
    assert values(predictions_df, "predicted_kwh", "meter_row_id") == pytest.approx(
        [row[2] for row in rows[:80]]
    )
