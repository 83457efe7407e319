"""Tests for renaming, validating, aligning and encoding columns."""

import pytest

from galeframe.operators.categories import (
    with_indicator_columns,
    with_sparse_indicators,
)
from galeframe.operators.projection import (
    SchemaError,
    align_features,
    feature_names,
    select_renamed,
    trim_column_names,
    union_all,
)
from tests.support.frames import create_df, session_settings, collect_sorted_rows


def test_trims_and_renames_column_names_with_newlines_and_dots(spark):
    df = create_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF(
        " speed\n", "Wind\nDir. [deg]", "speed"
    )
    assert trim_column_names(df).first().asDict() == {"speed": 1, "Wind\nDir. [deg]": 2}
    assert select_renamed(df, {"Wind\nDir. [deg]": "direction"}).first().asDict() == {
        "direction": 2
    }


def test_feature_names_skips_excluded_columns_and_rejects_string_columns(spark):
    df = create_df(spark, "site string, rpm int, iced boolean, note string", [])
    assert feature_names(df, ["site", "note"]) == ["rpm", "iced"]
    with pytest.raises(SchemaError, match="note"):
        feature_names(df, ["site"])


def test_align_features_zero_fills_missing_columns_and_preserves_nulls(spark):
    df = create_df(spark, "c string, a int, z int", [("2.5", None, 9)])
    assert align_features(df, ["a", "b", "c"]).first().asDict() == {
        "a": None,
        "b": 0.0,
        "c": 2.5,
    }


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2)])
    second_df = create_df(spark, "c int, a int", [(3, 4)])
    assert collect_sorted_rows(union_all(first_df, second_df, first_df)) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_sparse_indicators_use_per_key_vocabulary_in_code_point_order(spark):
    rows = [("a", "WTG11"), ("a", "WTG100"), ("a", None), ("b", "WTG11"), ("c", None)]
    encoded_df = with_sparse_indicators(
        create_df(spark, "site string, unit string", rows), ["site"], "unit"
    )
    assert collect_sorted_rows(encoded_df) == [
        ("a", "WTG100", 0, 2),
        ("a", "WTG11", 1, 2),
        ("a", None, None, 2),
        ("b", "WTG11", 0, 1),
        ("c", None, None, 0),
    ]


def test_dense_indicators_one_hot_encode_categories(spark):
    df = create_df(
        spark, "row int, unit string", [(1, "WTG02"), (2, "T-1.A"), (3, None)]
    )
    encoded_df = with_indicator_columns(df, "unit", "turbine_", "WTG_UNKNOWN")
    assert encoded_df.columns == ["row", "turbine_T-1.A", "turbine_WTG02"]
    assert collect_sorted_rows(encoded_df, "row") == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]

    fallback_df = with_indicator_columns(
        df.drop("unit"), "unit", "turbine_", "WTG_UNKNOWN"
    )
    assert fallback_df.first().asDict() == {"row": 1, "turbine_WTG_UNKNOWN": 1}
    with session_settings(spark, {"spark.sql.pivotMaxValues": "1"}), pytest.raises(
        ValueError, match="sparse"
    ):
        with_indicator_columns(df, "unit", "turbine_", "WTG_UNKNOWN")
