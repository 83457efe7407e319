"""Column expressions for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Several Spark operations (``date_trunc``, ``timestampdiff``, casts and
``datetime`` literals) convert through the session time zone and give incorrect results around its DST
transitions, so these expressions use interval arithmetic instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from galeframe.conventions import LOCAL_TIMEZONE
from galeframe.functions.names import ColumnOrName, column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
PARITIES = ("odd", "even")

# Day 0 of spreadsheet serial dates.
SPREADSHEET_EPOCH = datetime(1899, 12, 30)

# yyyy-MM-dd or yyyy/MM/dd, a space or T, HH:mm, optional :ss, then optional Z or an offset.
CLOCK_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
TIME_PATTERN = rf"\A(?!0000)\d{{4}}([-/])\d\d\1\d\d[ T]{CLOCK_PATTERN}(:[0-5]\d)?(Z|[+-]{CLOCK_PATTERN})?\z"


def time_literal(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"timestamp_ntz'{time.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"interval {duration // MICROSECOND} microseconds")


def to_local_time(instant: ColumnOrName, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Convert an instant to wall-clock time in ``timezone``."""
    return time_literal(EPOCH) + F.unix_micros(
        F.from_utc_timestamp(column(instant), timezone)
    ) * interval(MICROSECOND)


def parse_utc_offset_minutes(text: ColumnOrName) -> Column:
    """Return the trailing UTC offset of a valid timestamp string in minutes, or null if it has none."""
    trimmed = F.trim(column(text))
    sign = F.substring(trimmed, -6, 1)
    minutes = F.substring(trimmed, -5, 2).try_cast("int") * 60 + F.substring(
        trimmed, -2, 2
    ).try_cast("int")
    return (
        F.when(trimmed.endswith("Z"), 0)
        .when(sign == "+", minutes)
        .when(sign == "-", -minutes)
    )


def parse_timestamp(text: ColumnOrName, timezone: str = LOCAL_TIMEZONE) -> Column:
    """Parse a string as wall-clock time, or null if invalid. Values with Z or an offset are converted to ``timezone``."""
    trimmed = F.trim(column(text))
    length = F.when(F.substring(trimmed, 17, 1) == ":", 19).otherwise(16)
    naive_ts = F.replace(F.left(trimmed, length), F.lit("/"), F.lit("-")).try_cast(
        "timestamp_ntz"
    )
    offset = parse_utc_offset_minutes(text)
    instant = F.timestamp_seconds(
        seconds_between(time_literal(EPOCH), naive_ts) - 60 * offset
    )
    return F.when(
        trimmed.rlike(TIME_PATTERN),
        F.when(offset.isNull(), naive_ts).otherwise(to_local_time(instant, timezone)),
    )


def from_spreadsheet_serial(days: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the second. Return null outside years 1 to 9999."""
    seconds = column(days) * DAY.total_seconds() + 0.5
    min_seconds, max_seconds = (
        (bound - SPREADSHEET_EPOCH).total_seconds()
        for bound in (datetime.min, datetime.max)
    )
    timestamp = time_literal(SPREADSHEET_EPOCH) + F.floor(seconds) * interval(
        timedelta(seconds=1)
    )
    return F.when((seconds >= min_seconds) & (seconds < max_seconds), timestamp)


def normalize_time_column(
    df: DataFrame, col_name: str, timezone: str = LOCAL_TIMEZONE
) -> Column:
    """Convert a timestamp, date or string column of ``df`` to wall-clock time. Naive values are assumed to be local."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return to_local_time(col_name, timezone)
    if isinstance(data_type, StringType):
        return parse_timestamp(col_name, timezone)
    if isinstance(data_type, TimestampNTZType | DateType):
        return column(col_name).cast("timestamp_ntz")
    raise TypeError(
        f"Column {col_name!r} must hold times or text, not {data_type.simpleString()}"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference ``end - start`` in whole seconds."""
    return (column(end) - column(start)).cast("long")


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact wall-clock difference ``end - start`` in microseconds."""
    return ((column(end) - column(start)).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def day_number(time: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(column(time).cast("date"))


def to_epoch_hour(time: ColumnOrName) -> Column:
    """Return wall-clock hours since 1970-01-01 00:00, a cheap key for grouping, sorting and counting hours."""
    return day_number(time).cast("long") * 24 + F.hour(column(time))


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Return the start timestamp of an hour produced by ``to_epoch_hour``."""
    return time_literal(EPOCH) + column(epoch_hour) * interval(HOUR)


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket that contains ``time``, counted from the Unix epoch."""
    return F.floor(seconds_between(time_literal(EPOCH), time) / width.total_seconds())


def year_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(column(time).cast("date").cast("string"), 1, 7)


def month_parity(time: ColumnOrName) -> Column:
    """Return ``odd`` or ``even`` based on the month number, or null for a null timestamp."""
    month = F.month(column(time))
    return F.when(month.isin(1, 3, 5, 7, 9, 11), "odd").when(month.isNotNull(), "even")
