"""Tests for lags, rolling statistics, running aggregates and gap filling on single- and multi-block series."""

import math

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galeframe.conventions import ROLLING_FEATURES
from galeframe.operators.gaps import backward_fill, forward_fill, interpolate
from galeframe.operators.series import BLOCK, Series
from galeframe.operators.windows import with_lags_and_rolling
from tests.support.frames import create_df, to_pandas, values

SCHEMA = "site string, unit string, step long, x double"

# Runs of non-null or null values, some longer than a block, across a few series including a null unit key.
runs_strategy = st.lists(
    st.tuples(
        st.sampled_from("ab"),
        st.sampled_from(["u", "v", None]),
        st.integers(1, 30),
        st.booleans(),
    ),
    min_size=8,
    max_size=16,
)
LONG_GAP_RUNS = [
    ("a", "u", 50, False),
    ("a", "u", 1, True),
    ("a", "v", 70, False),
    ("a", None, 60, True),
]


def expand_runs(runs) -> list[tuple]:
    row_specs = [
        (site, unit, has_value)
        for site, unit, length, has_value in runs
        for _ in range(length)
    ]
    return [
        (
            site,
            unit,
            step * 37 % 1009 if site == "b" else step,
            10 * math.sin(step) if has_value else None,
        )
        for step, (site, unit, has_value) in enumerate(row_specs)
    ]


def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["site", "unit", "step"], ignore_index=True)


def to_sorted_pandas(rows: list[tuple]) -> pd.DataFrame:
    return sort_rows(
        pd.DataFrame(rows, columns=["site", "unit", "step", "x"]).astype({"x": float})
    )


def create_single_series(spark, x_values) -> Series:
    df = create_df(
        spark, SCHEMA, [("a", "u", step, x) for step, x in enumerate(x_values)]
    )
    return Series.split(df, ["site", "unit"], ["step"])


def test_lags_and_rolling_statistics_match_expected_values(spark):
    result_df = with_lags_and_rolling(
        create_single_series(spark, [2.0, 4.0, 9.0]), "x"
    ).to_frame()
    assert values(result_df, "x_lag1", "step") == [None, 2, 4]
    assert values(result_df, "x_lag24", "step") == [None, None, None]
    assert values(result_df, "roll_mean_24h", "step") == [2, 3, 5]
    assert values(result_df, "roll_std_24h", "step") == pytest.approx(
        [None, math.sqrt(2), math.sqrt(13)]
    )


def test_interpolation_matches_expected_values(spark):
    series = create_single_series(spark, [None, 2.0, None, None, 8.0, None])
    assert values(interpolate(series, ["x"], fill_start=False), "x", "step") == [
        None,
        2,
        4,
        6,
        8,
        8,
    ]
    assert values(interpolate(series, ["x"]), "x", "step") == [2, 2, 4, 6, 8, 8]
    step_squared = F.col("step") * F.col("step")
    assert values(interpolate(series, ["x"], axis=step_squared), "x", "step") == [
        2,
        2,
        3.2,
        5.2,
        8,
        8,
    ]
    assert values(
        interpolate(create_single_series(spark, [None, None]), ["x"]), "x", "step"
    ) == [None, None]


def test_lags_are_per_series_and_interpolation_spans_chained_series(spark):
    df = create_df(
        spark,
        SCHEMA,
        [
            ("a", "u", 1, 2.0),
            ("a", "u", 2, 4.0),
            ("a", "v", 1, 10.0),
            ("a", "v", 2, 12.0),
        ],
    )
    series = with_lags_and_rolling(
        Series.split(df, ["site", "unit"], ["step"], chain=["site"]), "x"
    )
    assert values(interpolate(series, ["x_lag1"]), "x_lag1", "unit", "step") == [
        2,
        2,
        6,
        10,
    ]


def test_long_series_is_split_into_bounded_blocks(spark, tiny_tasks):
    block_sizes = values(
        create_single_series(spark, [1.0] * 400)
        .rows.groupBy(BLOCK)
        .count()
        .select("count"),
        "count",
    )
    assert sum(block_sizes) == 400 and max(block_sizes) <= 40


@given(runs_strategy)
@example(LONG_GAP_RUNS)
def test_lags_and_rolling_statistics_match_pandas_across_blocks(
    spark, tiny_tasks, runs
):
    rows = expand_runs(runs)
    series = Series.split(create_df(spark, SCHEMA, rows), ["site", "unit"], ["step"])
    actual = sort_rows(to_pandas(with_lags_and_rolling(series, "x").to_frame()))

    expected = to_sorted_pandas(rows)
    groups = expected.groupby(["site", "unit"], dropna=False).x
    expected = expected.assign(x_lag1=groups.shift(1), x_lag24=groups.shift(24))
    for feature, statistic in zip(ROLLING_FEATURES, ["mean", "std", "max", "min"]):
        expected[feature] = groups.transform(
            lambda x, agg_func=statistic: x.rolling(24, min_periods=1).agg(agg_func)
        )
    pd.testing.assert_frame_equal(actual, expected)


@given(runs_strategy)
@example(LONG_GAP_RUNS)
def test_interpolation_matches_pandas_across_blocks(spark, tiny_tasks, runs):
    rows = expand_runs(runs)
    series = Series.split(
        create_df(spark, SCHEMA, rows), ["site", "unit"], ["step"], chain=["site"]
    )
    expected = to_sorted_pandas(rows)
    expected["x"] = expected.groupby("site").x.transform(
        lambda x: x.interpolate(limit_direction="both")
    )
    pd.testing.assert_frame_equal(
        sort_rows(to_pandas(interpolate(series, ["x"]))), expected
    )

    actual_subset = sort_rows(
        to_pandas(interpolate(series, ["x"], only=F.col("step").between(40, 60)))
    )
    pd.testing.assert_frame_equal(
        actual_subset, sort_rows(expected[expected.step.between(40, 60)])
    )


def test_forward_and_backward_fill_propagate_strings_across_blocks(spark, tiny_tasks):
    rows = [(1, step, {30: "early", 150: "late"}.get(step)) for step in range(200)]
    series = Series.split(
        create_df(spark, "key int, step int, `a.note` string", rows), ["key"], ["step"]
    )
    assert (
        values(forward_fill(series, ["a.note"]), "a.note", "step")
        == [None] * 30 + ["early"] * 120 + ["late"] * 50
    )
    assert (
        values(backward_fill(series, ["a.note"]), "a.note", "step")
        == ["early"] * 31 + ["late"] * 120 + [None] * 49
    )


@given(runs_strategy)
def test_running_aggregates_match_pandas_across_blocks(spark, tiny_tasks, runs):
    rows, x = expand_runs(runs), F.col("x")
    series = Series.split(create_df(spark, SCHEMA, rows), ["site", "unit"], ["step"])
    actual = (
        series.sum_before("earlier", x)
        .max_before("record", x)
        .sum_overall("total", x)
        .to_frame()
    )

    expected = to_sorted_pandas(rows)
    groups = expected.groupby(["site", "unit"], dropna=False).x
    expected["earlier"] = groups.transform(
        lambda x: x.fillna(0).cumsum().shift(fill_value=0)
    )
    expected["record"] = groups.transform(lambda x: x.expanding().max().shift())
    expected["total"] = groups.transform(lambda x: x.sum(min_count=1))
    pd.testing.assert_frame_equal(sort_rows(to_pandas(actual)), expected)
