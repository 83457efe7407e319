"""Tests for filling gaps in selected rows, which should do little work for unselected rows."""

import pytest
from pyspark.sql import functions as F

from galeframe.operators import gaps
from galeframe.operators.series import Series
from tests.support.frames import collect_sorted_rows


@pytest.fixture
def line(spark) -> Series:
    """Return a linear series in which every tenth value is null."""
    df = spark.range(100).selectExpr(
        "id div 100 as site", "id", "if(id % 10 = 4, null, double(id)) as x"
    )
    return Series.whole(df, ["site"], ["id"])


@pytest.fixture
def patched_rows(monkeypatch) -> list[int]:
    """Record the output row count of each join with the interpolated values."""
    row_counts, original_patched = [], gaps._patched

    def spy_patched(*args):
        df = original_patched(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(gaps, "_patched", spy_patched)
    return row_counts


def test_selected_rows_without_gaps_skip_join(line, patched_rows):
    filled_df = gaps.interpolate(line, ["x"], only=F.col("id") < 50)
    assert collect_sorted_rows(filled_df) == [
        pytest.approx((0, step, step)) for step in range(50)
    ]
    assert patched_rows == [5]


def test_selected_rows_without_gaps_count_once_in_means_and_skip_join(
    line, patched_rows
):
    filled_df, means_df = gaps.interpolate_with_means(
        line, ["x"], F.col("id") < 50, ["x"], {"odd": F.col("id") % 2}
    )
    assert collect_sorted_rows(filled_df) == [
        pytest.approx((0, step, step)) for step in range(50)
    ]
    assert collect_sorted_rows(means_df) == [
        pytest.approx((0, 0, 49)),
        pytest.approx((0, 1, 50)),
    ]
    assert patched_rows == [10]


def test_excludes_neighbours_of_unselected_single_row_gaps(line):
    flagged_df = gaps._with_gap_flags(line, ["x"], F.col("id") == 24)
    assert collect_sorted_rows(flagged_df.filter(gaps.NEAR).select("id")) == [
        (0,),
        (23,),
        (24,),
        (25,),
        (99,),
    ]


def test_selected_rows_match_full_interpolation_across_gap_lengths_and_block_boundaries(
    spark,
):
    nullable_exprs = (
        f"if(pmod(hash(id, {n}), 5) < {n}, null, double(id * id)) as x{n}"
        for n in (1, 3)
    )
    df = spark.range(600).selectExpr(
        "id div 200 as site", "id div 7 as unit", "id", *nullable_exprs
    )
    series = Series.whole(df, ["site", "unit"], ["id"], chain=["site"])
    row_filter = F.col("id") % 3 == 0
    fully_filled_df = gaps.with_neighbour_columns(series, ["x1", "x3"]).withColumns(
        {column: gaps.interpolate_column(column) for column in ("x1", "x3")}
    )
    assert collect_sorted_rows(
        gaps.interpolate(series, ["x1", "x3"], only=row_filter)
    ) == collect_sorted_rows(fully_filled_df.filter(row_filter).select(df.columns))
