import io
import zipfile

import pytest

from galeframe.queries import sensors, streams
from galeframe.queries.sensors_sql import SENSOR_FEATURES
from tests.support.documents import HEADER, build_vendor_sheet, build_workbook
from tests.support.fleets import make_plant_row, write_fleet
from tests.support.frames import at, to_pandas, collect_sorted_rows, values

# All cell data below is synthetic, including the invalid values and corrupt content.
DIRTY_SHEET = build_vendor_sheet(
    [
        [44927.0, 2, 350],
        [" 2023/01/01 00:50 ", "4.0", 10],
        [],
        [None, 50, 50],
        ["SUMMATION", 900, 900],
        HEADER,
        ["2022-12-31T17:10Z", 9, "#VALUE!"],
        ["2023-01-01 02:10", "5.1 m/s"],
    ]
)
REORDERED_SHEET = build_vendor_sheet(
    [[*[None] * 25, 90, 6, 44927.5, 1]],
    header=[*["Remark"] * 25, *reversed(HEADER), HEADER[0]],
)
MIXED_WORKBOOK = build_workbook(
    {
        "Notes & remarks": [["Nothing here"]],
        "WTG02": REORDERED_SHEET,
        "renamed": build_vendor_sheet([[44927.0, 1, 1]], header=["Time", *HEADER[1:]]),
        "misplaced": [[], *build_vendor_sheet([[44927.0, 1, 1]])],
        "damaged": '<row r="6"><c',
        "no readings": build_vendor_sheet([]),
    }
)
FILES = [
    ("dirty.xlsx", build_workbook({"WTG01": DIRTY_SHEET})),
    ("mixed.xlsx", MIXED_WORKBOOK),
    ("notes.xlsx", build_workbook({"Notes": []})),
    ("cut.xlsx", MIXED_WORKBOOK[:300]),
    ("empty.xlsx", b""),
    ("null.xlsx", None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    plants = [
        make_plant_row(
            "twice",
            source="workbook",
            workbooks=["dirty.xlsx", "dirty.xlsx", "absent.xlsx", None],
        ),
        make_plant_row("mixed", source="workbook", workbooks=["mixed.xlsx"]),
        make_plant_row(
            "failing", source="workbook", workbooks=["cut.xlsx", "null.xlsx"]
        ),
        make_plant_row("no list", source="workbook"),
        make_plant_row("table-fed", workbooks=["dirty.xlsx"]),
    ]
    return write_fleet(
        tmp_path_factory.mktemp("workbooks"), plants=plants, workbook_files=FILES
    )


def test_workbook_stream_logs_load_status_per_file(spark, folder):
    empty_stats = (0, None, None, None)
    assert collect_sorted_rows(streams.stream_workbook_arrivals(spark, folder)) == [
        ("cut.xlsx", "unreadable", 0, 0, *empty_stats),
        (
            "dirty.xlsx",
            "loaded",
            1,
            0,
            4,
            at("2023-01-01 00:00"),
            at("2023-01-01 02:10"),
            5,
        ),
        ("empty.xlsx", "unreadable", 0, 0, *empty_stats),
        (
            "mixed.xlsx",
            "loaded",
            2,
            4,
            1,
            at("2023-01-01 12:00"),
            at("2023-01-01 12:00"),
            6,
        ),
        ("notes.xlsx", "no_sheet", 0, 1, *empty_stats),
        ("null.xlsx", "unreadable", 0, 0, *empty_stats),
    ]
