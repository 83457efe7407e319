"""Helpers that write input tables for synthetic wind plant fleets."""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.documents import HEADER

SEOUL_TZ = ZoneInfo("Asia/Seoul")
TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
NAIVE = pa.timestamp("us")
ZONED = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "plants": {
        "plant_name": TEXT,
        "output_rank": LONG,
        "sensor_source": TEXT,
        "workbook_names": pa.list_(TEXT),
        **dict.fromkeys(["train_months", "forecast_months"], TEXT),
        **dict.fromkeys(["n_estimators", "max_depth", "min_child_weight"], INT),
        **dict.fromkeys(
            [
                "learning_rate",
                "subsample",
                "colsample_bytree",
                "reg_lambda",
                "reg_alpha",
            ],
            DOUBLE,
        ),
    },
    "turbine_readings": {
        "row_id": LONG,
        "plant_name": TEXT,
        "turbine_id": TEXT,
        "dt": NAIVE,
        "wind_speed_mps": DOUBLE,
        "wind_direction_degree": DOUBLE,
    },
    "meter_readings": {
        "meter_row_id": LONG,
        "plant_name": TEXT,
        "end_datetime": ZONED,
        "energy_kwh": DOUBLE,
    },
    "workbook_files": {"file_name": TEXT, "content": pa.binary()},
    "sheet_rows": {
        "sheet_id": LONG,
        "row_no": INT,
        "plant_name": TEXT,
        "sheet_name": TEXT,
        "cells": pa.list_(TEXT),
    },
    "sensor_files": {"file_name": TEXT, "plant_name": TEXT, "content": pa.binary()},
    "sensor_feed": {
        "message_id": LONG,
        "received_at": ZONED,
        **dict.fromkeys(
            ["plant_name", "turbine_id", "dt_text", "speed_text", "direction_text"],
            TEXT,
        ),
    },
}


def make_plant_row(
    plant_name,
    rank=None,
    source="table",
    workbooks=None,
    train="odd",
    forecast="even",
    trees=15,
    sample_ratio=0.9,
) -> tuple:
    return (
        plant_name,
        rank,
        source,
        workbooks,
        train,
        forecast,
        trees,
        3,
        2,
        0.3,
        sample_ratio,
        sample_ratio,
        0.1,
        0.1,
    )


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), path
    )


def write_fleet(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def add_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def diurnal_wind_speed(timestamp: datetime) -> float:
    return 7 + 3 * math.sin(math.tau * timestamp.hour / 24)


def generate_periodic_history(
    plant_name: str, turbines: Sequence[str] = ("WTG01", "WTG02")
) -> tuple[list, list]:
    """Generate two days per month of turbine and meter readings, without row IDs.

    Wind speed follows ``diurnal_wind_speed`` and energy is 100 kWh per m/s.
    """
    hours = [
        datetime(2023, month, 10) + timedelta(hours=hour)
        for month in range(1, 13)
        for hour in range(48)
    ]
    readings = [
        (plant_name, turbine, timestamp, diurnal_wind_speed(timestamp), 200.0)
        for timestamp in hours
        for turbine in turbines
    ]
    return readings, [
        (
            plant_name,
            timestamp.replace(tzinfo=SEOUL_TZ),
            100 * diurnal_wind_speed(timestamp),
        )
        for timestamp in hours
    ]


def write_edge_case_fleet(folder: Path) -> str:
    """Write a synthetic fleet that covers data skew and data quality edge cases.

    One turbine has a third of the readings, many with the same timestamp. Values include nulls, infinities
    and stuck sensor readings. Timestamps cover DST transitions, month boundaries and fractional seconds.
    Some names need quoting.
    """
    rng = random.Random(7)
    plant_names = [
        "바람골",
        ' Cape "A", B ',
        "Téssa/2",
        "no speeds",
        "no ids",
        "unlisted",
        "mistyped",
    ]
    start_times = [
        "2023-01-31 20:00",
        "2023-03-12 00:00",
        "2023-11-04 23:00",
        "2023-12-31 21:00",
        "2024-03-10 00:00",
    ]

    def random_timestamp(step_minutes: int) -> datetime | None:
        jitter = rng.choice([0, 0, 0, 0, 0.25, -1, 300]) if step_minutes < 60 else 0
        days = rng.choice([0, 0, 0, 1.5, 3])
        offset = timedelta(
            days, jitter, minutes=step_minutes * rng.randrange(480 // step_minutes)
        )
        return (
            None
            if rng.random() < 0.03
            else datetime.fromisoformat(rng.choice(start_times)) + offset
        )

    def random_value(scale: float) -> float | None:
        edge_values = [None, None, math.nan, math.inf, -math.inf, -9.99, 99.99, 0.0]
        return rng.choice(edge_values) if rng.random() < 0.25 else rng.random() * scale

    hot_timestamp = datetime(2023, 3, 12, 2, 30)
    turbines = [
        "WTG01",
        "WTG100",
        "WTG11",
        "wtg02",
        "WTG01 ",
        "1호기",
        "T-2.A",
        "",
        None,
    ]
    readings = [
        (
            plant_names[0],
            "WTG01",
            rng.choice([hot_timestamp, random_timestamp(10)]),
            random_value(15),
            random_value(360),
        )
        for _ in range(400)
    ]
    readings += [
        (plant_names[0], "WTG05", random_timestamp(10), None, None) for _ in range(60)
    ]
    readings += [
        (plant_names[1], "WTG09", random_timestamp(10), 99.99, 350.0) for _ in range(60)
    ]
    readings += [
        ("no speeds", "T-1", random_timestamp(30), None, random_value(360))
        for _ in range(30)
    ]
    readings += [
        ("no ids", None, random_timestamp(10), random_value(15), None)
        for _ in range(240)
    ]
    readings += [("undated", "WTG01", None, 5.0, 10.0)]
    for plant_name in (*plant_names[:3], "unlisted", "mistyped"):
        readings += [
            (
                plant_name,
                rng.choice(turbines),
                random_timestamp(10),
                random_value(15),
                random_value(400),
            )
            for _ in range(70)
        ]
    rng.shuffle(readings)

    meter_keys = [(plant_names[0], datetime(2023, 3, 12, 3))] * 150
    meter_keys += [
        (rng.choice([*plant_names, "no readings"]), random_timestamp(60))
        for _ in range(300)
    ]
    meter_rows = [
        (plant_name, end_time and end_time.replace(tzinfo=SEOUL_TZ), random_value(2000))
        for plant_name, end_time in meter_keys
    ]

    def random_timestamp_text() -> str | None:
        timestamp = random_timestamp(60)
        formats = [
            "%Y-%m-%d %H:%M:%S",
            "%Y/%m/%d %H:%M",
            " %Y-%m-%dT%H:%MZ ",
            "%Y-%m-%dT%H:%M:%S-03:30",
        ]
        invalid_values = [
            None,
            "",
            "  ",
            "2023-02-30 10:00",
            "2023-01-01 24:00",
            "2023-01-01",
            "SUMMATION",
            HEADER[0],
        ]
        return (
            timestamp.strftime(rng.choice(formats))
            if timestamp and rng.random() < 0.8
            else rng.choice(invalid_values)
        )

    def random_value_text() -> str | None:
        return rng.choice(
            [str(random_value(15))] * 5
            + [None, " +7.25 ", "7.250e+00", "7,25", "5.1 m/s", "1e999"]
        )

    feed_rows = add_row_ids(
        [
            (
                datetime(2024, 4, rng.randint(1, 3), tzinfo=UTC),
                rng.choice([*plant_names[:2], None]),
                rng.choice(["WTG01", "WTG01", "WTG77", None]),
                *(random_timestamp_text(), random_value_text(), random_value_text()),
            )
            for _ in range(300)
        ]
    )
    sheet_rows = []
    for sheet_id, header in enumerate(
        [HEADER, ["Remark", *HEADER[::-1], HEADER[0]], HEADER[:2], None]
    ):
        sheet_rows += [
            (sheet_id, 1, plant_names[0], "WTG01", HEADER),
            (sheet_id, 6, plant_names[0], "WTG01", header),
        ]
        for row_no in range(7, 70):
            cells = [
                (
                    random_timestamp_text()
                    if column_name == HEADER[0]
                    else random_value_text()
                )
                for column_name in header or HEADER
            ]
            sheet_rows.append(
                (
                    sheet_id,
                    row_no,
                    plant_names[0],
                    "WTG01",
                    rng.choice([cells] * 6 + [cells[:1], [], None]),
                )
            )

    plants = [
        make_plant_row(plant_names[0], 5),
        make_plant_row(plant_names[1], 5, train="even", forecast="odd"),
        make_plant_row(plant_names[2], None, forecast=None),
        make_plant_row("no speeds", 1),
        make_plant_row("no ids", 9, forecast="ODD"),
        make_plant_row("mistyped", 2, train="Odd"),
        make_plant_row("no readings", 3, "workbook", ["absent.xlsx", None]),
        make_plant_row("no list", 4, "workbook", []),
        make_plant_row("undated", 6, train=None),
    ]
    return write_fleet(
        folder,
        plants=plants,
        turbine_readings=add_row_ids(readings),
        meter_readings=add_row_ids(meter_rows),
        sensor_feed=feed_rows + rng.sample(feed_rows, 40),
        sheet_rows=sheet_rows,
    )
