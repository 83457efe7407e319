"""Hourly time grid generation and resampling."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.functions.times import (
    HOUR,
    to_epoch_hour,
    from_epoch_hour,
    interval,
    time_literal,
)
from galeframe.operators.skew import get_partition_count

# Long gaps are filled in chunks of this many hours, so an outlier timestamp cannot overload a single task.
HOURS_PER_CHUNK = 8192


def explode_hours(
    df: DataFrame, start: datetime, end: datetime, output_col: str = "dt"
) -> DataFrame:
    """Repeat each row for every hour from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The period ends ({end}) before it starts ({start})")
    hour_offsets = F.sequence(F.lit(0), F.lit((end - start) // HOUR))
    exploded_df = df.withColumn(output_col, F.explode(hour_offsets))
    return exploded_df.withColumn(
        output_col, time_literal(start) + column(output_col) * interval(HOUR)
    )


def hourly_means(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    count_col: str = "readings",
) -> DataFrame:
    """Return the row count and column means per key and non-empty clock hour. Supports streaming DataFrames."""
    grouped = df.filter(column(time_col).isNotNull()).groupBy(
        *keys, to_epoch_hour(time_col).alias(time_col)
    )
    means_df = grouped.agg(
        F.count("*").alias(count_col),
        *(F.avg(column(name)).alias(name) for name in value_cols),
    )
    return means_df.withColumn(time_col, from_epoch_hour(time_col))


def count_spanned_hours(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the number of rows ``resample_hourly`` produces per key, in a ``rows`` column."""
    hour_count = (
        to_epoch_hour(F.max(column(time_col)))
        - to_epoch_hour(F.min(column(time_col)))
        + 1
    )
    return (
        df.filter(column(time_col).isNotNull())
        .groupBy(*keys)
        .agg(hour_count.alias("rows"))
    )


def resample_hourly(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    count_col: str = "readings",
    label: Literal["start", "end"] = "start",
) -> DataFrame:
    """Compute ``hourly_means`` and add an empty row for each missing hour between a key's first and last hour.

    ``label="end"`` labels each hour with its end time, so a row never includes readings later than its timestamp.

    Each non-empty hour generates the missing hours after it, in chunks distributed across all tasks. The window runs
    over hourly means, so its partition size is bounded by a key's time range rather than its number of readings.
    """
    hour = F.col("_hour")
    chunk_start = F.col("_stretch")
    means_df = hourly_means(df, keys, time_col, value_cols, count_col).withColumn(
        "_hour", to_epoch_hour(time_col)
    )
    next_hour = F.lead(hour).over(Window.partitionBy(*keys).orderBy(hour))
    chunk_end = F.least(chunk_start + HOURS_PER_CHUNK - 1, F.col("_until"))
    dense_df = (
        means_df.withColumn("_until", F.coalesce(next_hour - 1, hour))
        .withColumn(
            "_stretch", F.explode(F.sequence(hour, "_until", F.lit(HOURS_PER_CHUNK)))
        )
        # Use an explicit partition count because the next explode multiplies the row count.
        .repartition(get_partition_count(df.sparkSession), *keys, chunk_start)
        .withColumn("_generated", F.explode(F.sequence(chunk_start, chunk_end)))
    )
    has_readings = F.col("_generated") == hour
    return dense_df.select(
        *keys,
        from_epoch_hour(F.col("_generated") + {"start": 0, "end": 1}[label]).alias(
            time_col
        ),
        F.when(has_readings, column(count_col)).otherwise(0).alias(count_col),
        *(F.when(has_readings, column(name)).alias(name) for name in value_cols),
    )
