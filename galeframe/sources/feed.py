"""Parsing for live gateway messages, which encode every value as a string."""

from pyspark.sql import DataFrame

from galeframe.conventions import WIND_DIRECTION_COL, LOCAL_TIMEZONE, WIND_SPEED_COL
from galeframe.functions.numbers import parse_number
from galeframe.functions.times import parse_timestamp

TEXT_COLUMNS = ("dt_text", "speed_text", "direction_text")


def with_parsed_values(df: DataFrame, timezone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Add timestamp, wind speed and direction columns parsed from ``TEXT_COLUMNS``. Invalid values become null."""
    return df.withColumns(
        {
            "dt": parse_timestamp("dt_text", timezone),
            WIND_SPEED_COL: parse_number("speed_text"),
            WIND_DIRECTION_COL: parse_number("direction_text"),
        }
    )
