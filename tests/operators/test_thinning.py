"""Tests for optimizations that prune rows early and must match the unpruned result."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from galeframe.conventions import ROLLING_FEATURES
from galeframe.operators.asof import asof_join
from galeframe.operators.batches import (
    MAX_BATCH_BYTES_CONF,
    batches_by_row_count,
    keep_partial_max_rows,
)
from galeframe.operators.gaps import interpolate
from galeframe.operators.series import Series
from galeframe.operators.skew import (
    BROADCAST_ROWS_SETTING,
    TASK_ROWS_SETTING,
    with_bloom_filter_flag,
)
from galeframe.operators.windows import with_lags_and_rolling
from tests.support.frames import session_settings, collect_sorted_rows, values


@pytest.mark.parametrize("task_rows", ["1000000", "40"])
def test_pruned_series_exactly_matches_full_series_on_selected_rows(spark, task_rows):
    df = spark.range(1500).selectExpr(
        "nullif(id div 500, 1) as site",
        "string(nullif(if(id % 500 < 490, id % 500 div 70, id), 2)) as unit",
        "id",
        "if(pmod(hash(id), 4) = 0 or id % 500 between 120 and 290, null, 10 * sin(id)) as x",
        "if(id % 97 = 5 and id < 1000, cos(id), null) as `y.z`",
        "if(pmod(hash(id, 1), 6) = 0, true, null) as chosen",
    )
    columns = ["x", "y.z", "square", "x_lag1", "x_lag24", *ROLLING_FEATURES]
    is_selected = F.col("chosen")

    def collect_interpolated(series: Series, **options) -> list[tuple]:
        series = with_lags_and_rolling(series, "x", **options).with_derived(
            "x", {"square": F.expr("x * x")}
        )
        return collect_sorted_rows(interpolate(series, columns, only=is_selected), "id")

    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        series = Series.split(df, ["site", "unit"], ["id"], chain=["site"])
        pruned_result = collect_interpolated(
            series, chosen="chosen", filled=["x", "y.z"]
        )
        full_result = collect_interpolated(series)
    assert len(pruned_result) == df.filter(is_selected).count()
    assert pruned_result == full_result


def test_pruned_series_keeps_only_rows_around_selected_gaps_and_boundary_values(spark):
    df = spark.range(200).selectExpr(
        "id div 200 as site", "id", "nullif(double(id), 90) as x", "id = 90 as chosen"
    )
    pruned_series = with_lags_and_rolling(
        Series.split(df, ["site"], ["id"]), "x", chosen="chosen", filled=["x"]
    )
    assert values(pruned_series.to_frame(), "id", "id") == [0, 1, 24, 89, 90, 91, 199]


def test_map_side_tie_breaking_preserves_asof_join_result(spark):
    start = "timestamp_ntz'2024-01-03 22:00'"
    left_df = spark.range(90).selectExpr(
        "id as left_id", "id % 3 as site", f"{start} + id * interval 4 minutes as asked"
    )
    right_df = spark.range(0, 900, 1, 2).selectExpr(
        "id",
        "nullif(id % 3, 2) as site",
        f"{start} + nullif(pmod(hash(id), 30), 7) * interval 10 minutes as seen",
        "array(null, '', 'z', 'Z', '바람')[pmod(hash(id, 1), 5)] as unit",
    )
    join_options = {
        "by": ["site"],
        "left_on": "asked",
        "right_on": "seen",
        "ties": ["unit", "id"],
    }
    for tolerance in (None, timedelta(minutes=15)):
        optimized_df, baseline_df = (
            asof_join(
                left_df,
                right_df,
                **join_options,
                tolerance=tolerance,
                many_ties=many_ties,
            )
            for many_ties in (True, False)
        )
        assert collect_sorted_rows(optimized_df) == collect_sorted_rows(baseline_df)
    assert (
        keep_partial_max_rows(right_df, ["site", "seen"], ["unit", "id"]).count()
        <= 2 * 3 * 30
    )


@pytest.mark.parametrize("broadcast_rows", ["1000000", "17"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_rows
):
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        flagged_df = with_bloom_filter_flag(
            spark.range(11_000), "passes", spark.range(1000), ["id"], 1000
        )
    candidate_ids = values(flagged_df.filter("passes"), "id")
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) < 1500


def test_batches_by_row_count_restores_byte_limit_on_exit(spark):
    with batches_by_row_count(spark):
        assert spark.sparkContext.getLocalProperty(MAX_BATCH_BYTES_CONF) is not None
    assert spark.sparkContext.getLocalProperty(MAX_BATCH_BYTES_CONF) is None
