"""Helpers for sorting narrow rows as Arrow batches within Spark partitions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BatchIterator = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Number of Arrow batches (10,000 rows each by default) that a task compares at a time.
COMPARED_BATCHES = 10


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches in this thread's jobs by row count only, unless the session sets a byte limit.

    Otherwise Spark checks the batch size after every row, which costs more than copying the rows if they are narrow.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(MAX_BATCH_BYTES_CONF)
    sc.setLocalProperty(MAX_BATCH_BYTES_CONF, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(MAX_BATCH_BYTES_CONF, previous_limit)


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: StructType
) -> DataFrame:
    """Apply ``mapInArrow`` with support for column names containing dots or backticks."""
    names = df.columns
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return renamed_df.mapInArrow(
        lambda batches: func(batch.rename_columns(names) for batch in batches), schema
    )


def sort_group_indices(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    order: Sequence[str],
    direction: str = "ascending",
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by ``keys`` and sorted by ``order`` (nulls last), and each group's start offset."""
    key_codes = [
        batch[name].dictionary_encode(null_encoding="encode").indices for name in keys
    ]
    sort_batch = pa.record_batch(
        [*key_codes, *(batch[name] for name in order)], [*keys, *order]
    )
    sorted_idx = pc.sort_indices(
        sort_batch, [(pc.field(i), direction) for i in range(sort_batch.num_columns)]
    )
    is_group_start = np.any(
        [np.diff(codes.take(sorted_idx).to_numpy(), prepend=-1) for codes in key_codes],
        axis=0,
    )
    return sorted_idx.to_numpy().astype(np.intp), np.flatnonzero(is_group_start)


def keep_partial_max_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the greatest row by ``order`` per key within each chunk of batches. Nulls rank lowest.

    This is a map-side partial aggregation in bounded memory, so duplicate keys can remain across chunks.
    ``order`` columns must be integers, timestamps or binary-collated strings, which Arrow and Spark sort identically.
    """

    def select_max_rows(batches: BatchIterator) -> BatchIterator:
        for chunk in map(pa.concat_batches, batched(batches, COMPARED_BATCHES)):
            sorted_idx, group_starts = sort_group_indices(
                chunk, keys, order, "descending"
            )
            yield chunk.take(sorted_idx[group_starts])

    return map_batches(df, select_max_rows, df.schema)
