"""Gaps-and-islands operators: continuous periods of readings, time gaps and constant-value runs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.functions.times import interval, seconds_between, time_bucket
from galeframe.operators.series import Series
from galeframe.operators.skew import count_rows_per_key


def build_partial_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Pre-aggregate readings into partial periods (``first_dt``, ``last_dt``, ``readings``) for ``merge_periods``.

    Readings in the same time bucket of at most ``max_gap`` always belong to one period, so a plain aggregation
    is enough, and the number of partial periods per key is bounded by the time range.
    """
    timestamped_df = df.filter(column(time_col).isNotNull())
    periods_df = timestamped_df.groupBy(
        *keys, time_bucket(time_col, max_gap).alias("_bucket")
    ).agg(
        F.min(time_col).alias("first_dt"),
        F.max(time_col).alias("last_dt"),
        F.count("*").alias("readings"),
    )
    return periods_df.drop("_bucket")


def merge_periods(
    periods_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's partial or complete periods that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_dt", "last_dt")
    max_previous_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = periods_df.withColumn(
        "_opens", F.col("first_dt") - max_previous_end > interval(max_gap)
    )
    grouped = flagged_df.withColumn(
        "_period", F.count_if("_opens").over(window)
    ).groupBy(*keys, "_period")
    return grouped.agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("readings").alias("readings"),
    ).drop("_period")


def find_time_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    threshold: timedelta,
) -> DataFrame:
    """Return one row per gap longer than ``threshold`` between consecutive timestamps with a non-null ``value_col``.

    ``empty_readings`` counts the key's rows strictly between ``last_seen`` and ``next_seen``.
    """
    timestamped_df = df.filter(column(time_col).isNotNull())
    per_timestamp_df = timestamped_df.groupBy(*keys, time_col).agg(
        F.when(F.count(column(value_col)) > 0, column(time_col)).alias("_seen"),
        F.count("*").alias("_rows"),
    )
    seen_at = F.col("_seen")
    last_seen = F.col("last_seen")
    series = Series.split(
        per_timestamp_df,
        keys,
        [time_col],
        sizes=count_rows_per_key(timestamped_df, keys),
    ).max_before("last_seen", seen_at)
    gaps_df = (
        series.to_frame()
        .filter(
            last_seen.isNotNull()
            & (seen_at.isNull() | (seen_at - last_seen > interval(threshold)))
        )
        .groupBy(*keys, "last_seen")
        .agg(
            F.max(seen_at).alias("next_seen"),
            seconds_between(last_seen, F.max(seen_at)).alias("gap_seconds"),
            F.sum(F.when(seen_at.isNull(), F.col("_rows")).otherwise(0)).alias(
                "empty_readings"
            ),
        )
    )
    return gaps_df.filter(F.col("next_seen").isNotNull())


def find_constant_runs(
    series: Series, time_col: str, value_col: str, min_rows: int
) -> DataFrame:
    """Return one row per run of at least ``min_rows`` (two or more) consecutive rows with the same non-null value."""
    is_repeat = F.col("_repeats")
    flagged_series = series.trailing(
        1,
        lambda window: {
            "_repeats": column(value_col) == F.lag(column(value_col)).over(window),
            "_earlier_time": F.lag(column(time_col)).over(window),
        },
    )
    numbered_df = flagged_series.sum_before(
        "_run", F.when(is_repeat, 0).otherwise(1)
    ).to_frame()
    runs_df = (
        numbered_df.filter(is_repeat)
        .groupBy(*series.keys, "_run", value_col)
        .agg(
            F.min("_earlier_time").alias("first_dt"),
            F.max(time_col).alias("last_dt"),
            (F.count("*") + 1).alias("readings"),
        )
    )
    return runs_df.filter(F.col("readings") >= min_rows).drop("_run")
