import math
from datetime import UTC

import pyarrow as pa
import pytest

from galeframe.operators.projection import SchemaError
from galeframe.sources.downloads import read_plant_table
from galeframe.sources.tables import conform_meter, conform_readings
from tests.support.documents import build_parquet_bytes
from tests.support.fleets import write_fleet
from tests.support.frames import at, create_df, collect_sorted_rows

DST_GAP_TIME = at("2023-03-12 02:30")

# The files below are synthetic test data, including the invalid values and corrupt content.
NAIVE_PARQUET = build_parquet_bytes(
    {
        " wind_speed_mps ": pa.array([1.5, math.nan, 3.0], pa.float32()),
        "dt": pa.array([DST_GAP_TIME, DST_GAP_TIME, None], pa.timestamp("ns")),
        "rotor_rpm": [7, None, 9],
        "구분": ["a", "b", "c"],
    }
)
TZ_AWARE_PARQUET = build_parquet_bytes(
    {
        "dt": pa.array(
            [DST_GAP_TIME.replace(tzinfo=UTC)], pa.timestamp("ms", "Europe/Lisbon")
        ),
        "turbine_id": pa.array([None], pa.string()),
        "wind_speed_mps": [4.0],
        "wind_direction_degree\n": [450.0],
    }
)
STRING_TIME_PARQUET = build_parquet_bytes(
    {
        "dt": ["junk", "2023-03-12T02:30+08:00"],
        "turbine_id": pa.array(["WTG01", "WTG02"]).dictionary_encode(),
        "wind_speed_mps": [5.0, math.inf],
        "wind_direction_degree": ["north", " 180 "],
    }
)
FILES = [
    ("broken", "a", NAIVE_PARQUET[:4] + bytes(60) + NAIVE_PARQUET[64:]),
    ("cut", "a", NAIVE_PARQUET[:-20]),
    ("naive", "a", NAIVE_PARQUET),
    (
        "no rows",
        "a",
        build_parquet_bytes(
            {
                "dt": pa.array([], pa.int64()),
                "wind_speed_mps": pa.array([], pa.float64()),
            }
        ),
    ),
    (
        "no speed",
        "b",
        build_parquet_bytes({"dt": [DST_GAP_TIME], "Wind_Speed_MPS": [1.0]}),
    ),
    ("no time", "b", build_parquet_bytes({"logged": [DST_GAP_TIME]})),
    ("null", "b", None),
    ("text", "b", STRING_TIME_PARQUET),
    ("zoned", "a", TZ_AWARE_PARQUET),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("logger-files"), sensor_files=FILES)


def test_read_plant_table_adds_plant_name_and_row_ids(spark, tmp_path):
    (tmp_path / "download.parquet").write_bytes(STRING_TIME_PARQUET)
    readings_df = conform_readings(
        read_plant_table(spark, str(tmp_path / "download.parquet"), "a", "row_id")
    )
    assert collect_sorted_rows(
        readings_df.select("row_id", "plant_name", "dt", "wind_direction_degree")
    ) == [
        (1, "a", None, None),
        (2, "a", at("2023-03-12 03:30"), 180),
    ]


@pytest.mark.parametrize(
    ("names", "speeds"),
    [(["b", "a", "b"], [2]), (["Farm A", None, "Farm A"], [1, 2, 3])],
)
def test_read_plant_table_filters_only_multi_plant_downloads(
    spark, tmp_path, names, speeds
):
    (tmp_path / "download.parquet").write_bytes(
        build_parquet_bytes({"plant_name": names, "wind_speed_mps": [1.0, 2.0, 3.0]})
    )
    df = read_plant_table(spark, str(tmp_path / "download.parquet"), "a", "row_id")
    assert collect_sorted_rows(df.select("plant_name", "wind_speed_mps")) == [
        ("a", speed) for speed in speeds
    ]


@pytest.mark.parametrize(
    ("zone", "wall_clock"), [(None, DST_GAP_TIME), ("UTC", at("2023-03-12 11:30"))]
)
def test_read_plant_table_supports_pandas_nanosecond_timestamps(
    spark, tmp_path, zone, wall_clock
):
    columns = {
        "dt": pa.array([DST_GAP_TIME, None], pa.timestamp("ns", zone)),
        "wind_speed_mps": [1.0, 2.0],
    }
    (tmp_path / "download.parquet").write_bytes(build_parquet_bytes(columns))
    readings_df = conform_readings(
        read_plant_table(spark, str(tmp_path / "download.parquet"), "a", "row_id")
    )
    assert collect_sorted_rows(readings_df.select("row_id", "turbine_id", "dt")) == [
        (1, "WTG_UNKNOWN", wall_clock),
        (2, "WTG_UNKNOWN", None),
    ]


def test_schema_error_lists_missing_required_columns(spark):
    with pytest.raises(SchemaError, match=r"sensor readings: \['wind_speed_mps'\]"):
        conform_readings(
            create_df(
                spark, "row_id long, plant_name string, dt string, speed double", []
            )
        )
    with pytest.raises(
        SchemaError, match=r"meter readings: \['end_datetime', 'energy_kwh'\]"
    ):
        conform_meter(
            create_df(
                spark, "meter_row_id long, plant_name string, energy_mwh double", []
            )
        )
