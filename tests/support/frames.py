"""Helpers for building small DataFrames and comparing results."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeframe.sources.tables import SCHEMAS, table_path

at = datetime.fromisoformat

# Matches Cartesian products, nested loop joins, single-partition shuffles and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|Exchange SinglePartition|BatchEvalPython"
)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted_rows(df: DataFrame, *order: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the ``order`` columns or by all columns if none are given."""
    table = df.toArrow().sort_by([(name, "ascending") for name in order or df.columns])
    return [tuple(row.values()) for row in table.to_pylist()]


def values(df: DataFrame, column_name: str, *order: str) -> list:
    return [
        row[df.columns.index(column_name)] for row in collect_sorted_rows(df, *order)
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types, null counts and values match, ignoring row order.

    Floating-point values are compared with a tolerance.
    """
    actual_table = actual.toArrow()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert [column.null_count for column in actual_table.columns] == [
        column.null_count for column in expected.columns
    ]
    sort_fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual_pdf, expected_pdf = (
        table.to_pandas().sort_values(
            [field.name for field in sort_fields], key=_round_floats, ignore_index=True
        )
        for table in (actual_table, expected)
    )
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, rtol=1e-9, atol=1e-7)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(*plans: str) -> None:
    assert [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)] == []


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _round_floats(column: pd.Series) -> pd.Series:
    return column.round(6) if column.dtype == float else column
