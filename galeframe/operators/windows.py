"""Lags and rolling statistics over row-based or time-based windows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galeframe.conventions import LAG_ROWS, ROLLING_FEATURES, ROLLING_ROWS
from galeframe.functions.names import column
from galeframe.functions.times import DAY, interval, time_bucket
from galeframe.operators.series import Series
from galeframe.operators.skew import find_hot_keys, count_rows_per_key, salted_join
from galeframe.operators.thinning import prune_series

# The partial aggregates needed for a frame's statistics, each mapped to the function that merges it.
FRAME_AGGREGATES = {
    "_count": F.sum,
    "_sum": F.sum,
    "_squares": F.sum,
    "_max": F.max,
    "_min": F.min,
}


def with_lags_and_rolling(
    series: Series,
    value: str,
    lags: Sequence[int] = LAG_ROWS,
    frame_rows: int = ROLLING_ROWS,
    stat_names: Sequence[str] = ROLLING_FEATURES,
    chosen: str | None = None,
    filled: Sequence[str] = (),
) -> Series:
    """Add ``lag_columns`` and ``rolling_columns`` in one pass over each series.

    If ``chosen`` names a flag column, ``prune_series`` keeps only the flagged rows and the rows needed to fill their
    gaps in the new columns and the ``filled`` columns. Window frames still include every input row.
    """
    features = _LagsAndRolling(value, lags, frame_rows, stat_names)
    if chosen is not None:
        return prune_series(series, chosen, filled, features)
    return series.trailing(
        features.reach,
        lambda window: lag_columns(value, window, lags)
        | rolling_columns(value, window, frame_rows, stat_names),
    )


def lag_columns(
    value: str, window: WindowSpec, lags: Sequence[int] = LAG_ROWS
) -> dict[str, Column]:
    """Build ``<value>_lag<n>`` columns holding the value ``n`` rows earlier, regardless of elapsed time."""
    return {f"{value}_lag{lag}": F.lag(column(value), lag).over(window) for lag in lags}


def rolling_columns(
    value: str,
    window: WindowSpec,
    frame_rows: int = ROLLING_ROWS,
    stat_names: Sequence[str] = ROLLING_FEATURES,
) -> dict[str, Column]:
    """Build ``frame_statistics`` columns over the last ``frame_rows`` rows, including the current row."""
    frame = window.rowsBetween(1 - frame_rows, 0)
    return {
        name: statistic.over(frame)
        for name, statistic in frame_statistics(column(value), stat_names).items()
    }


def frame_statistics(
    value: Column, stat_names: Sequence[str] = ROLLING_FEATURES
) -> dict[str, Column]:
    """Return aggregates for the mean, sample standard deviation, maximum and minimum of the non-null values."""
    return dict(
        zip(
            stat_names,
            (F.avg(value), F.stddev_samp(value), F.max(value), F.min(value)),
            strict=True,
        )
    )


@dataclass(frozen=True)
class _LagsAndRolling:
    """NumPy implementation of ``lag_columns`` and ``rolling_columns`` for the ``TrailingColumns`` protocol."""

    value: str
    lags: Sequence[int]
    frame_rows: int
    statistics: Sequence[str]

    @property
    def reach(self) -> int:
        return max([*self.lags, self.frame_rows - 1])

    @property
    def names(self) -> list[str]:
        return [*(f"{self.value}_lag{lag}" for lag in self.lags), *self.statistics]

    def known(self, values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        is_valid = ~np.isnan(values)
        running_count = np.append(0, np.cumsum(is_valid))
        count = (
            running_count[1:]
            - running_count[
                np.arange(len(values)) - np.minimum(offsets, self.frame_rows - 1)
            ]
        )
        lag_masks = [np.roll(is_valid, lag) & (offsets >= lag) for lag in self.lags]
        return [*lag_masks, count > 0, count > 1, count > 0, count > 0]

    def at(
        self, values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the lags and rolling statistics for the rows at ``indices``.

        Frames are aggregated oldest row first, using Welford's algorithm, to match the floating-point rounding
        of ``frame_statistics``.
        """
        offsets = offsets[indices]

        def get_lagged_values(lag: int) -> np.ndarray:
            return np.where(
                offsets >= lag, values.take(indices - lag, mode="clip"), np.nan
            )

        count, total, mean, m2 = np.zeros((4, len(indices)))
        maximum, minimum = np.full((2, len(indices)), np.nan)
        for lagged_values in map(get_lagged_values, reversed(range(self.frame_rows))):
            is_valid = ~np.isnan(lagged_values)
            count += is_valid
            total += np.where(is_valid, lagged_values, 0)
            delta = np.where(is_valid, lagged_values - mean, 0)
            mean_delta = delta / np.maximum(count, 1)
            mean += mean_delta
            m2 += delta * (delta - mean_delta)
            maximum = np.fmax(maximum, lagged_values)
            minimum = np.fmin(minimum, lagged_values)
        stddev = np.sqrt(m2 / np.where(count > 1, count - 1, np.nan))
        return [
            *map(get_lagged_values, self.lags),
            total / np.where(count > 0, count, np.nan),
            stddev,
            maximum,
            minimum,
        ]


def with_trailing_time_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    span: timedelta = DAY,
    stat_names: Sequence[str] = ROLLING_FEATURES,
    count: str = "values",
) -> DataFrame:
    """Add the ``count`` and ``frame_statistics`` of each key's non-null values in (time - span, time].

    Time is bucketed by ``span`` (whole seconds), so every frame is a prefix of its own bucket plus a suffix of the
    previous one. Both are running aggregates, so the cost per row does not grow with the sampling rate, and a
    window partition holds only two spans of one key. If a single bucket is still hot, rows with the same key and
    timestamp are pre-aggregated first. Keys and timestamps must not be null.
    """
    value_expr = column(value)
    partials = dict(
        zip(
            FRAME_AGGREGATES,
            (
                value_expr.isNotNull().cast("long"),
                value_expr,
                value_expr * value_expr,
                value_expr,
                value_expr,
            ),
        )
    )
    partials_df = df.withColumns(partials)
    statistics = dict(
        zip((count, *stat_names), _statistics_from_aggregates(), strict=True)
    )
    if (
        find_hot_keys(
            count_rows_per_key(
                df.withColumn("_bucket", time_bucket(time_col, span)),
                [*keys, "_bucket"],
            )
        )
        is None
    ):
        return (
            _aggregate_over_span(partials_df, keys, time_col, span)
            .withColumns(statistics)
            .drop(*FRAME_AGGREGATES)
        )
    partials_df = partials_df.groupBy(time_col, *keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in FRAME_AGGREGATES.items())
    )
    stats_df = (
        _aggregate_over_span(partials_df, keys, time_col, span)
        .withColumns(statistics)
        .drop(*FRAME_AGGREGATES)
    )
    return salted_join(df, stats_df, [time_col, *keys]).select(
        *map(column, [*df.columns, *statistics])
    )


def _aggregate_over_span(
    partials_df: DataFrame, keys: Sequence[str], time_col: str, span: timedelta
) -> DataFrame:
    """Replace each row's ``FRAME_AGGREGATES`` columns with the aggregates over its entire frame.

    Each row produces two events: one when it enters the frame and another, one bucket later, when it exits.
    """
    is_exit = F.col("_leaves")
    events_df = partials_df.withColumn("_leaves", F.explode(F.lit([False, True])))
    events_df = events_df.withColumn(
        time_col,
        F.when(is_exit, column(time_col) + interval(span)).otherwise(column(time_col)),
    )
    window = Window.partitionBy("_bucket", *keys)
    entry_window = window.orderBy(column(time_col))
    exit_window = window.orderBy(column(time_col).desc(), is_exit)

    def aggregate_frame(name: str, agg_func: Callable) -> Column:
        current_bucket = agg_func(F.when(~is_exit, F.col(name))).over(entry_window)
        prev_bucket = agg_func(F.when(is_exit, F.col(name))).over(exit_window)
        if agg_func is F.sum:
            return F.zeroifnull(current_bucket) + F.zeroifnull(prev_bucket)
        return (
            F.greatest(current_bucket, prev_bucket)
            if agg_func is F.max
            else F.least(current_bucket, prev_bucket)
        )

    aggregates = {
        name: aggregate_frame(name, agg_func)
        for name, agg_func in FRAME_AGGREGATES.items()
    }
    aggregated_df = events_df.withColumn(
        "_bucket", time_bucket(time_col, span)
    ).withColumns(aggregates)
    return aggregated_df.filter(~is_exit).drop("_leaves", "_bucket")


def _statistics_from_aggregates() -> tuple[Column, ...]:
    count, total, sum_squares, maximum, minimum = map(F.col, FRAME_AGGREGATES)
    mean = F.try_divide(total, count)
    stddev = F.sqrt(
        F.try_divide(F.greatest(sum_squares - total * mean, F.lit(0.0)), count - 1)
    )
    # The standard deviation cannot exceed the range; capping it there keeps it at exactly 0 for a stuck sensor.
    return (
        count,
        mean,
        F.when(count > 1, F.least(stddev, maximum - minimum)),
        maximum,
        minimum,
    )
