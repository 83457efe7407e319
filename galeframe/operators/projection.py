"""Column renaming, selection and alignment, and schema validation."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from galeframe.functions.names import column
from galeframe.functions.numbers import to_finite_double


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names. If the trimmed names collide, keep the leftmost column."""
    source_names: dict[str, str] = {}
    for name in df.columns:
        source_names.setdefault(name.strip(), name)
    if list(source_names) == df.columns:
        return df
    return select_renamed(df, {source: name for name, source in source_names.items()})


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping`` and rename each to its mapped name."""
    return df.select(
        *(column(source).alias(name) for source, name in column_mapping.items())
    )


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing the required columns missing from ``input_name``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"Required columns are missing from {input_name}: {missing}; found {df.columns}"
        )
    return df


def require_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Select the columns in ``schema``, raising ``SchemaError`` if any is missing or has a different type."""
    actual = dict(require_columns(df, schema.names, input_name).dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"Wrong column types in {input_name}: {'; '.join(mismatches)}"
        )
    return df.select(*map(column, schema.names))


def require_distinct_names(
    left_cols: Iterable[str], right_cols: Iterable[str], join_name: str
) -> None:
    """Raise ``SchemaError`` if the two sides of a join share a column name."""
    duplicate_cols = sorted(set(left_cols) & set(right_cols))
    if duplicate_cols:
        raise SchemaError(
            f"Both sides of {join_name} have the columns {duplicate_cols}; rename or drop them"
        )


def feature_names(df: DataFrame, excluded: Collection[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order. These columns must be numeric or boolean."""
    fields = [field for field in df.schema if field.name not in excluded]
    invalid_cols = [
        field.name
        for field in fields
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if invalid_cols:
        raise SchemaError(
            f"Columns {invalid_cols} are not numeric and cannot be features; drop them"
        )
    return [field.name for field in fields]


def align_features(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols``, then ``features`` as doubles in the given order. Absent features default to 0."""
    values = [
        to_finite_double(df, name) if name in df.columns else F.lit(0.0)
        for name in features
    ]
    return df.select(
        *map(column, passthrough_cols),
        *(value.alias(name) for name, value in zip(features, values)),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
