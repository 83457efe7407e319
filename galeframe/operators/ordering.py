"""Global ordering and row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.operators.skew import lookup_join
from galeframe.runtime.workspace import materialize


def asc_nulls_last(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [column(name).asc_nulls_last() for name in names]


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1, in ascending ``order`` with nulls last.

    Range partitioning distributes rows evenly regardless of key skew, provided that ``order`` ends in a unique
    column. The sorted rows are checkpointed to keep their partitioning stable, so each partition only needs
    the row count of the preceding partitions as an offset.
    """
    sorted_df = df.orderBy(*asc_nulls_last(order))
    sorted_df = materialize(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_count = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_count + 1 - first_row_id
        preceding_count += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")
    return sorted_df.withColumn(output_col, F.col("_serial") + offset).drop(
        "_part", "_serial"
    )


def priority_sort(
    df: DataFrame,
    ranks_df: DataFrame,
    join_key: str,
    rank_col: str,
    then: Sequence[str],
) -> DataFrame:
    """Sort by each key's ``rank_col`` in ``ranks_df``, breaking ties with ``then``. Unranked keys sort last."""
    joined_df = lookup_join(
        df, ranks_df.select(join_key, F.col(rank_col).alias("_rank")), [join_key]
    )
    return joined_df.orderBy(*asc_nulls_last(["_rank", *then])).select(
        *map(column, df.columns)
    )
