"""Backward as-of joins and lookback aggregations."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.names import column, quoted
from galeframe.functions.times import MICROSECOND, interval, time_bucket
from galeframe.operators.batches import keep_partial_max_rows
from galeframe.operators.projection import require_distinct_names, union_all
from galeframe.operators.skew import (
    count_rows_per_key,
    lookup_join,
    measure_keys,
    salted_join,
    repartition_for_sort,
)

# A week has at most 604,800 distinct seconds, which fits comfortably in one task.
BUCKET_WIDTH = timedelta(days=7)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    tolerance: timedelta | None = None,
    ties: Sequence[str] = (),
    bucket_width: timedelta = BUCKET_WIDTH,
    many_ties: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its timestamp. Unmatched rows get nulls.

    A match has the same ``by`` keys and is at most ``tolerance`` old. Timestamp ties are broken by the greatest
    ``ties`` values, with nulls ranked lowest. All right columns come from the same matched row.

    Both sides are partitioned by key and time bucket into tasks of bounded size, then aggregated into a timeline
    with one row per key and timestamp. The latest right row is forward-filled within each bucket, so no task
    processes a key's full history and no row pairs are generated. The matches are equi-joined back to the left
    rows, with salting for skewed timestamps.

    With ``many_ties``, tied right rows that are read together are deduplicated before the shuffle. The right
    columns must then meet the type requirements of ``keep_partial_max_rows``.
    """
    payload_cols = [name for name in right.columns if name not in by]
    require_distinct_names(left.columns, payload_cols, "the as-of join")
    sort_cols = list(dict.fromkeys([right_on, *ties, *payload_cols]))
    value_cols = [column(name) for name in sort_cols[1:]]
    right_events = right.select(
        *by, column(right_on).alias("_time"), F.lit(False).alias("_asked"), *value_cols
    )
    left_events = left.select(
        *by, column(left_on).alias("_time"), F.lit(True).alias("_asked")
    )
    # Null keys never match. Filtering them here lets every step that reads the timeline reuse one shuffle.
    keys_not_null = " and ".join(
        f"{quoted(name)} is not null" for name in ["_time", *by]
    )
    events = all_events = union_all(right_events, left_events).filter(keys_not_null)
    if many_ties:
        events = union_all(
            keep_partial_max_rows(right_events, [*by, "_time"], sort_cols[1:]),
            left_events,
        ).filter(keys_not_null)
    right_time = F.col("_time").cast(right.schema[right_on].dataType).alias(right_on)
    match = F.when(~F.col("_asked"), F.struct(right_time, *value_cols))
    if tolerance is None:
        matches = _forward_fill_across_buckets(
            _build_timeline(events, all_events, by, match, bucket_width), by
        )
    else:
        width = max(bucket_width, tolerance)
        matches = _build_timeline(events, all_events, by, match, width, tolerance)
        matches = matches.withColumn("_match", _latest_in_bucket(by))
        matches = matches.filter(
            F.col("_asked")
            & (F.col("_time") - F.col("_match")[right_on] <= interval(tolerance))
        )
    matches = matches.filter("_asked").select(
        *by, F.col("_time").alias(left_on), "_match.*"
    )
    return salted_join(left, matches, [left_on, *by]).select(
        *map(column, [*left.columns, *payload_cols])
    )


def asof_join_per_group(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    each: Sequence[str],
    left_on: str,
    right_on: str,
    tolerance: timedelta,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Like ``asof_join``, but group the right rows by ``each`` and return one row per left row and matching group."""
    payload_cols = [name for name in right.columns if name not in by]
    require_distinct_names(left.columns, payload_cols, "the as-of join")
    sort_cols = [
        name
        for name in dict.fromkeys([right_on, *ties, *payload_cols])
        if name not in each
    ]
    matches = (
        _bucketed_range_join(left, right, by, left_on, right_on, tolerance)
        .groupBy(left_on, *by, *each)
        .agg(F.max(F.struct(*map(column, sort_cols))).alias("_match"))
        .select(*by, left_on, *each, "_match.*")
    )
    return salted_join(left, matches, [left_on, *by], "inner").select(
        *map(column, [*left.columns, *payload_cols])
    )


def aggregate_preceding(
    left: DataFrame,
    right: DataFrame,
    *,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    span: timedelta,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over the right rows in [time - span, time) to each left row, or nulls if there are none."""
    aggregated_df = (
        _bucketed_range_join(left, right, by, left_on, right_on, span)
        .filter(column(right_on) < column(left_on))
        .groupBy(left_on, *by)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return salted_join(left, aggregated_df, [left_on, *by]).select(
        *map(column, [*left.columns, *aggregates])
    )


def _latest_in_bucket(by: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy("_bucket", *by)
        .orderBy("_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last("_match", ignorenulls=True).over(running_window)


def _build_timeline(
    events: DataFrame,
    all_events: DataFrame,
    by: Sequence[str],
    match: Column,
    width: timedelta,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Return the best ``match`` per bucket, key and timestamp, with a flag for whether a left row is present.

    Right rows within ``lookback`` of the next bucket are replicated into it, since they may still match there. Only
    hot buckets are pre-aggregated before the shuffle, because that sorts rows in the map tasks, however large those
    are. Bucket sizes are computed from ``all_events``, which contains every event and is cheaper to read.
    """
    bucket_keys = ["_bucket", *by]
    best_match = F.max(match).alias("_match")
    events = events.withColumn("_bucket", _tumbling_window(width)["start"])
    size, hot_keys = measure_keys(
        count_rows_per_key(
            all_events.withColumn("_bucket", _tumbling_window(width)["start"]),
            bucket_keys,
        )
    )
    if hot_keys is not None:
        hot_buckets = F.broadcast(hot_keys.sizes.select(*bucket_keys))
        aggregated_df = (
            events.join(hot_buckets, bucket_keys, "left_semi")
            .groupBy(*bucket_keys, "_time", "_asked")
            .agg(best_match)
        )
        aggregated_df = aggregated_df.select("*", "_match.*").select(
            *map(column, events.columns)
        )
        events = union_all(
            events.join(hot_buckets, bucket_keys, "left_anti"), aggregated_df
        )
    if lookback:
        is_near_end = _tumbling_window(width, offset=width - lookback)[
            "start"
        ] >= F.col("_bucket")
        events = events.withColumn("_repeated", ~F.col("_asked") & is_near_end)
        buckets = F.when(
            F.col("_repeated"), F.array("_bucket", _tumbling_window(width)["end"])
        ).otherwise(F.array("_bucket"))
        events = (
            events.withColumn("_bucket", buckets)
            .withColumn("_bucket", F.explode("_bucket"))
            .drop("_repeated")
        )
    partitioned_df = repartition_for_sort(
        events.repartition(*bucket_keys), bucket_keys, size
    )
    return partitioned_df.groupBy(*bucket_keys, "_time").agg(
        best_match, F.bool_or("_asked").alias("_asked")
    )


def _tumbling_window(width: timedelta, offset: timedelta = timedelta()) -> Column:
    """Return the ``start`` and ``end`` of an event's tumbling window, aligned to the Unix epoch plus ``offset``.

    Spark computes window bounds with integer arithmetic, whereas timestamp arithmetic constructs calendar dates.
    """
    duration, start_time = (
        f"{span // MICROSECOND} microseconds" for span in (width, offset % width)
    )
    return F.window("_time", duration, startTime=start_time)


def _forward_fill_across_buckets(timeline: DataFrame, by: Sequence[str]) -> DataFrame:
    """Forward-fill matches, using a per-bucket summary to carry over the latest right row from earlier buckets."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        timeline.groupBy("_bucket", *by)
        .agg(F.max("_match").alias("_match"), F.bool_or("_asked").alias("_asked"))
        .withColumn(
            "_inherited", F.last("_match", ignorenulls=True).over(preceding_window)
        )
        .filter("_asked")
        .select("_bucket", *by, "_inherited")
    )
    timeline = timeline.withColumn("_match", _latest_in_bucket(by)).join(
        carryover_df, ["_bucket", *by], "left"
    )
    return timeline.withColumn("_match", F.coalesce("_match", "_inherited"))


def _bucketed_range_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    lookback: timedelta,
) -> DataFrame:
    """Join each right row to every distinct left timestamp in [right time, right time + lookback].

    The join keys include a time bucket of width ``lookback``, so each row is compared only with nearby timestamps.
    """
    width = max(lookback, timedelta(seconds=1))
    range_start = column(left_on) - interval(lookback)
    buckets = F.sequence(time_bucket(range_start, width), time_bucket(left_on, width))
    left_times = (
        left.select(*by, left_on).distinct().withColumn("_bucket", F.explode(buckets))
    )
    candidates = lookup_join(
        right.withColumn("_bucket", time_bucket(right_on, width)),
        left_times,
        ["_bucket", *by],
        "inner",
    )
    return candidates.filter(
        column(right_on).between(range_start, column(left_on))
    ).drop("_bucket")
