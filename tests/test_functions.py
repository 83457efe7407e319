import math
from datetime import UTC

import pytest
from pyspark.sql import functions as F

from galeframe.functions.encodings import decode_bearing, encode_bearing, calendar_parts
from galeframe.functions.numbers import (
    clamp,
    finite_or_null,
    floor_at_zero,
    parse_number,
)
from galeframe.functions.times import (
    normalize_time_column,
    from_spreadsheet_serial,
    to_epoch_hour,
    from_epoch_hour,
    microseconds_between,
    month_parity,
    parse_timestamp,
    seconds_between,
    to_local_time,
)
from tests.support.frames import (
    at,
    create_df,
    session_settings,
    collect_sorted_rows,
    values,
)


def assert_expression_results(spark, input_type: str, expression, cases: dict) -> None:
    df = create_df(spark, f"place int, x {input_type}", list(enumerate(cases)))
    assert (
        dict(zip(cases, values(df.withColumn("y", expression), "y", "place"))) == cases
    )


def test_non_finite_values_become_null(spark):
    assert_expression_results(
        spark,
        "double",
        finite_or_null("x"),
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, ansi):
    valid = {"7": 7.0, " +7.25 ": 7.25, "7.250e+00": 7.25, "-.5": -0.5}
    invalid = [
        "NaN",
        "inf",
        "7,25",
        "5.1 m/s",
        "1d",
        "0x1p3",
        "1e999",
        "7\n",
        "７",
        "",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, "string", parse_number("x"), valid | dict.fromkeys(invalid)
        )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_parsed_strictly_in_any_session_time_zone(spark, zone):
    valid = {
        "2023-03-12 02:30": at("2023-03-12 02:30"),
        " 2024/02/29T23:59:59 ": at("2024-02-29 23:59:59"),
        "2024-01-31T15:00Z": at("2024-02-01 00:00"),
        "2024-01-31 11:30:00-03:30": at("2024-02-01 00:00"),
        "2024-02-01 00:00+09:00": at("2024-02-01 00:00"),
        "2023-11-05T06:30:00Z": at("2023-11-05 15:30"),
    }
    invalid = [
        *(
            "2023-02-29 10:00",
            "2023-01-01 24:00",
            "2023-01-01 10:00:60",
            "0000-00-00 00:00:00",
        ),
        *(
            "2023-01/01 10:00",
            "2023-1-1 10:00",
            "2023-01-01",
            "2023-01-01 10:00:00.5",
            "2023-01-01 10:00\n",
        ),
        *("2023-01-01 10:00+0900", "2023-01-01 10:00+09:60", "n/a", "", None),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark, "string", parse_timestamp("x"), valid | dict.fromkeys(invalid)
        )


def test_local_time_conversion_can_change_month_and_parity(spark):
    instant = at("2024-01-31 15:00").replace(tzinfo=UTC)
    assert_expression_results(
        spark,
        "timestamp",
        to_local_time("x"),
        {instant: at("2024-02-01 00:00"), None: None},
    )
    assert_expression_results(
        spark,
        "timestamp",
        month_parity(to_local_time("x")),
        {instant: "even", None: None},
    )


def test_normalize_time_column_preserves_naive_timestamps_and_rejects_numbers(spark):
    df = create_df(
        spark, "naive timestamp_ntz, number long", [(at("2024-01-31 15:00"), 1)]
    )
    assert collect_sorted_rows(df.select(normalize_time_column(df, "naive"))) == [
        (at("2024-01-31 15:00"),)
    ]
    with pytest.raises(TypeError, match="number"):
        normalize_time_column(df, "number")


def test_spreadsheet_serial_dates_are_rounded_to_seconds(spark):
    cases = {
        44957.4583333333: at("2023-01-31 11:00"),
        44957.999999: at("2023-02-01"),
        0.0: at("1899-12-30"),
    }
    assert_expression_results(
        spark,
        "double",
        from_spreadsheet_serial("x"),
        cases | dict.fromkeys([1e300, -1e9, math.nan, None]),
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    cases = {
        at("2023-03-12 02:59:59.9"): at("2023-03-12 02:00"),
        at("1969-12-31 23:30"): at("1969-12-31 23:00"),
    }
    assert_expression_results(
        spark, "timestamp_ntz", from_epoch_hour(to_epoch_hour("x")), cases
    )
    interval_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2023-03-12 01:00"), at("2023-03-12 02:30:00.75"))],
    )
    durations_df = interval_df.select(
        seconds_between("a", "b").alias("whole"),
        microseconds_between("a", "b").alias("exact"),
    )
    assert collect_sorted_rows(durations_df) == [(5400, 5_400_750_000)]


def test_clamping_preserves_nulls(spark):
    assert_expression_results(
        spark,
        "double",
        clamp("x", F.lit(1.0), F.lit(3.0)),
        {0.0: 1.0, 2.0: 2.0, 9.0: 3.0, None: None},
    )
    assert_expression_results(
        spark, "double", floor_at_zero("x"), {-1.0: 0.0, 2.0: 2.0, None: None}
    )


def test_calendar_parts_for_saturday_and_null_timestamp(spark):
    df = create_df(spark, "dt timestamp_ntz", [(at("2024-04-06 06:30"),), (None,)])
    saturday_parts, null_parts = collect_sorted_rows(
        df.withColumns(calendar_parts("dt")).drop("dt")
    )
    assert saturday_parts == pytest.approx((4, 6, 5, 1, 1.0, 0.0))
    assert null_parts == (None, None, None, 0, None, None)


def test_bearing_encoding_round_trips(spark):
    decoded = F.round(decode_bearing(*encode_bearing("x").values()), 9)
    assert_expression_results(
        spark,
        "double",
        decoded,
        {90.0: 90.0, 450.0: 90.0, -10.0: 350.0, 360.0: 0.0, None: None},
    )
