import duckdb
import pytest

from galeframe.llm import queries, queries_sql
from tests.support.frames import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.shared_line_removal]
)
def test_query_matches_reference_sql_on_sample_tables(spark, small_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, small_dir), expected)
