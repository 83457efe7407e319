from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galeframe.operators.asof import aggregate_preceding, asof_join, asof_join_per_group
from galeframe.operators.projection import SchemaError
from tests.support.frames import (
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    values,
)

LEFT_SCHEMA = "left_id int, site string, asked timestamp_ntz"
RIGHT_SCHEMA = "right_id int, site string, seen timestamp_ntz, unit string, x double"
JOIN_KWARGS = {"by": ["site"], "left_on": "asked", "right_on": "seen"}
TOLERANCE = timedelta(minutes=65)

site_strategy = st.sampled_from(["a", "a", "a", "b", None])
timestamp_strategy = st.sampled_from(
    [at("2023-03-11 20:00") + step * timedelta(minutes=5) for step in range(160)]
    + [None]
)
left_rows_strategy = st.lists(
    st.tuples(site_strategy, timestamp_strategy), min_size=40, max_size=80
)
right_rows_strategy = st.lists(
    st.tuples(site_strategy, timestamp_strategy, st.sampled_from(["u", "v", None])),
    min_size=25,
    max_size=60,
)


def candidates(
    left_row: tuple, right_rows: list[tuple], tolerance: timedelta | None
) -> list[tuple]:
    """Return the right rows eligible to match a left row, sorted with the best match last."""
    _, site, left_time = left_row
    same_site = [
        row for row in right_rows if site and left_time and row[1] == site and row[2]
    ]
    within_tolerance = [
        row
        for row in same_site
        if timedelta(0) <= left_time - row[2] <= (tolerance or timedelta.max)
    ]
    return sorted(within_tolerance, key=lambda row: (row[2], row[3] or "", row[0]))


def add_row_ids(left_rows, right_rows) -> tuple[list, list]:
    return [(row_id, *row) for row_id, row in enumerate(left_rows)], [
        (row_id, *row, 1.0) for row_id, row in enumerate(right_rows)
    ]


def test_tolerance_bounds_are_inclusive(spark):
    times = ["09:59", "10:00", "11:05", "11:05:00.000001"]
    left_df = create_df(
        spark,
        LEFT_SCHEMA,
        [(row_id, "a", at(f"2024-01-01 {time}")) for row_id, time in enumerate(times)],
    )
    right_df = create_df(
        spark, RIGHT_SCHEMA, [(7, "a", at("2024-01-01 10:00"), "u", 5.0)]
    )
    assert values(
        asof_join(left_df, right_df, **JOIN_KWARGS, tolerance=TOLERANCE),
        "right_id",
        "left_id",
    ) == [None, 7, 7, None]


def test_all_columns_come_from_matched_row_even_if_null(spark):
    left_df = create_df(spark, LEFT_SCHEMA, [(1, "a", at("2024-01-01 10:20"))])
    right_rows = [
        (1, "a", at("2024-01-01 10:00"), "u", 5.0),
        (2, "a", at("2024-01-01 10:10"), None, None),
    ]
    joined_df = asof_join(
        left_df, create_df(spark, RIGHT_SCHEMA, right_rows), **JOIN_KWARGS
    )
    assert collect_sorted_rows(joined_df.select("right_id", "unit", "x")) == [
        (2, None, None)
    ]


@pytest.mark.parametrize("tolerance", [TOLERANCE, None])
def test_skewed_timestamp_is_salted_and_all_duplicates_match(
    spark, tiny_tasks, tolerance
):
    left_times = [*[at("2024-01-01 10:20")] * 300, at("2024-01-01 09:00"), None]
    left_df = create_df(
        spark,
        LEFT_SCHEMA,
        [(row_id, "a", time) for row_id, time in enumerate(left_times)],
    )
    right_df = create_df(
        spark, RIGHT_SCHEMA, [(7, "a", at("2024-01-01 10:00"), "u", 5.0)]
    )
    joined_df = asof_join(left_df, right_df, **JOIN_KWARGS, tolerance=tolerance)
    assert "_salt" in get_physical_plan(joined_df)
    assert values(joined_df, "right_id", "left_id") == [*[7] * 300, None, None]


def test_rejects_conflicting_column_names(spark):
    with pytest.raises(SchemaError, match="unit"):
        asof_join(
            create_df(spark, f"{LEFT_SCHEMA}, unit string", []),
            create_df(spark, RIGHT_SCHEMA, []),
            **JOIN_KWARGS,
        )


@pytest.mark.parametrize("tolerance", [TOLERANCE, None])
@given(left_rows_strategy, right_rows_strategy)
def test_asof_join_matches_brute_force(spark, tolerance, left_rows, right_rows):
    left_rows, right_rows = add_row_ids(left_rows, right_rows)
    options = {
        "tolerance": tolerance,
        "ties": ["unit", "right_id"],
        "bucket_width": timedelta(minutes=30),
    }
    joined_df = asof_join(
        create_df(spark, LEFT_SCHEMA, left_rows),
        create_df(spark, RIGHT_SCHEMA, right_rows),
        **JOIN_KWARGS,
        **options,
    )
    candidates_per_row = [
        candidates(left_row, right_rows, tolerance) for left_row in left_rows
    ]
    assert values(joined_df, "right_id", "left_id") == [
        rows[-1][0] if rows else None for rows in candidates_per_row
    ]


@given(left_rows_strategy, right_rows_strategy)
def test_per_group_join_and_preceding_counts_match_brute_force(
    spark, left_rows, right_rows
):
    left_rows, right_rows = add_row_ids(left_rows, right_rows)
    input_dfs = create_df(spark, LEFT_SCHEMA, left_rows), create_df(
        spark, RIGHT_SCHEMA, right_rows
    )
    latest_matches = {
        (left_row[0], row[3]): row[0]
        for left_row in left_rows
        for row in candidates(left_row, right_rows, TOLERANCE)
    }
    joined_df = asof_join_per_group(
        *input_dfs, **JOIN_KWARGS, each=["unit"], tolerance=TOLERANCE, ties=["right_id"]
    )
    assert collect_sorted_rows(joined_df.select("left_id", "right_id")) == sorted(
        (key[0], right_id) for key, right_id in latest_matches.items()
    )

    counts_df = aggregate_preceding(
        *input_dfs, **JOIN_KWARGS, span=TOLERANCE, aggregates={"rows": F.count("*")}
    )
    expected_counts = [
        sum(row[2] < left_row[2] for row in candidates(left_row, right_rows, TOLERANCE))
        for left_row in left_rows
    ]
    assert values(counts_df, "rows", "left_id") == [
        count or None for count in expected_counts
    ]
