"""Pairwise row comparison within hash buckets, tiled to bound the size of each task."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.operators.skew import lookup_join, get_partition_count


class Tile(NamedTuple):
    """Rows from one bucket, where ``rows[left]`` is to be compared with ``rows[right]``.

    Either both slices cover all rows, or the left slice ends where the right one starts. In both cases the tile
    covers the pairs whose left row precedes their right row.
    """

    rows: pa.RecordBatch
    left: slice
    right: slice


def compare_in_buckets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    rows_per_block: int,
    compare: Callable[[Tile], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that together cover every pair of rows within a bucket exactly once.

    ``bucket_cols`` must be integer columns, and ``node`` must be unique within a bucket. A bucket of up to
    ``rows_per_block`` rows is a single tile. Larger buckets are hashed into blocks of about that size, and each
    pair of blocks is a tile that any task can process, so skewed buckets are not truncated and do not overload a task.
    """
    oversized_df = (
        df.groupBy(*bucket_cols).count().filter(F.col("count") > rows_per_block)
    )
    with_blocks_df = lookup_join(
        df,
        oversized_df.select(
            *bucket_cols, F.ceil(F.col("count") / rows_per_block).alias("blocks")
        ),
        bucket_cols,
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("node"), num_blocks)
    other_block_id = F.col("partner")
    tiled_df = with_blocks_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        *df.columns,
        (
            F.least(block_id, other_block_id) * num_blocks
            + F.greatest(block_id, other_block_id)
        ).alias("tile"),
        F.signum(block_id - other_block_id).cast("byte").alias("side"),
    )
    keys = [*bucket_cols, "tile"]
    partitioned_df = tiled_df.repartition(
        get_partition_count(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, "side")
    return partitioned_df.mapInArrow(
        partial(_compare_tiles, keys=keys, compare=compare), schema
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch],
    *,
    keys: list[str],
    compare: Callable[[Tile], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, runs in groupby(_iter_key_runs(batches, keys), itemgetter(0)):
        tile_batches = [batch for _, batch in runs]
        num_rows = sum(map(len, tile_batches))
        if num_rows > 1:
            rows = pa.concat_batches(tile_batches)
            side = rows["side"].to_numpy()
            matches = compare(
                Tile(
                    rows,
                    slice(0, side.searchsorted(0, "right")),
                    slice(side.searchsorted(0), num_rows),
                )
            )
            if len(matches):
                yield matches


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield each batch's runs of equal keys. Most buckets are tiny, and Spark's grouped map costs more per group."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield key_values[start].tolist(), batch[start:stop]
