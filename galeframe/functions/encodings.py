"""Calendar features and cyclical encodings that keep 23:00 adjacent to 00:00, and 359° adjacent to 0°."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from galeframe.functions.names import ColumnOrName, column

SATURDAY = 5


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the month, hour, day of week (Monday is 0), a weekend flag and the sine/cosine encoding of the hour."""
    timestamp = column(timestamp)
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    angle = hour * math.tau / 24
    return {
        "month": F.month(timestamp),
        "hour": hour,
        "dayofweek": weekday,
        "is_weekend": F.when(weekday >= SATURDAY, 1).otherwise(0),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }


def encode_bearing(degrees: ColumnOrName) -> dict[str, Column]:
    """Encode a wind bearing as sine and cosine components."""
    angle = F.radians(column(degrees))
    return {"wind_dir_sin": F.sin(angle), "wind_dir_cos": F.cos(angle)}


def decode_bearing(
    sine: ColumnOrName, cosine: ColumnOrName, precision: float = 1e-6
) -> Column:
    """Convert sine and cosine components to a bearing in [0, 360). Values within ``precision`` of 360 wrap to 0."""
    degrees = F.pmod(F.degrees(F.atan2(column(sine), column(cosine))), F.lit(360.0))
    return F.when(degrees >= 360 - precision, 0.0).otherwise(degrees)
