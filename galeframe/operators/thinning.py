"""Prune series to selected rows and the anchor rows needed to fill their gaps.

Spark evaluates a window function for every row and re-aggregates a sliding frame each time. When only a few rows are
needed, the data is partitioned by block as for a window, and each task computes trailing columns for retained rows only.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from galeframe.functions.names import column
from galeframe.operators.batches import BatchIterator, map_batches, sort_group_indices
from galeframe.operators.series import (
    BLOCK,
    BLOCK_NUMBER,
    IS_OVERLAP,
    POSITION,
    SLOT,
    Series,
)
from galeframe.operators.skew import get_partition_count_for_size


class TrailingColumns(Protocol):
    """Double columns computed from ``value`` in the current row and at most ``reach`` preceding rows.

    ``values`` holds the sorted blocks, with NaN for missing values. ``offsets`` holds each row's 0-based position
    within its block.
    """

    value: str
    reach: int
    names: Sequence[str]

    def known(self, values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return a non-null mask for each output column."""

    def at(
        self, values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each output column for the rows at ``indices``."""


def prune_series(
    series: Series,
    selection_col: str,
    fill_cols: Sequence[str],
    trailing: TrailingColumns,
) -> Series:
    """Keep the rows flagged by ``selection_col`` and their anchors (see ``Series``), and add the ``trailing`` columns.

    For those columns and ``fill_cols``, ``interpolate`` gives the selected rows the same values as in the full series.
    """
    block_cols = [BLOCK_NUMBER, *series.keys]
    order_cols = series.order
    anchors = {
        name: f"_anchor{i}" for i, name in enumerate([*fill_cols, *trailing.names])
    }
    df = series.with_lent_rows(trailing.reach).drop(BLOCK, SLOT)
    placeholder_cols = {
        POSITION: F.lit(None).cast("long"),
        **dict.fromkeys(trailing.names, F.lit(None).cast("double")),
        **dict.fromkeys(anchors.values(), F.lit(None).cast("boolean")),
    }
    schema = df.withColumns(placeholder_cols).schema

    def prune_partition(batches: BatchIterator) -> BatchIterator:
        if not (batches := list(batches)):
            return
        table = pa.concat_batches(batches)
        sort_indices, block_starts = sort_group_indices(table, block_cols, order_cols)
        block_lengths = np.diff(block_starts, append=len(table))
        offsets = np.arange(len(table)) - np.repeat(block_starts, block_lengths)

        def to_sorted_numpy(array: pa.Array) -> np.ndarray:
            return array.to_numpy(zero_copy_only=False)[sort_indices]

        values = to_sorted_numpy(table[trailing.value])
        is_overlap = to_sorted_numpy(table[IS_OVERLAP])
        is_selected = (
            to_sorted_numpy(table[selection_col].fill_null(False)) & ~is_overlap
        )
        valid_masks = [
            *(to_sorted_numpy(table[name].is_valid()) for name in fill_cols),
            *trailing.known(values, offsets),
        ]
        anchor_masks = [
            _flag_anchors(mask & ~is_overlap, is_selected, block_starts)
            for mask in valid_masks
        ]
        keep_indices = np.flatnonzero(
            np.any([is_selected, *anchor_masks], axis=0) & ~is_overlap
        )
        positions = (
            offsets
            + 1
            - np.repeat(np.add.reduceat(is_overlap, block_starts), block_lengths)
        )
        derived_arrays = [
            positions[keep_indices],
            *trailing.at(values, offsets, keep_indices),
            *(mask[keep_indices] for mask in anchor_masks),
        ]
        columns = [
            *table.take(sort_indices[keep_indices]).columns,
            *(pa.array(array, from_pandas=True) for array in derived_arrays),
        ]
        yield pa.record_batch(columns, schema.names)

    partitioned_df = df.repartition(
        get_partition_count_for_size(df.sparkSession, series.size),
        *map(column, block_cols),
    )
    result = series.in_blocks(
        map_batches(partitioned_df, prune_partition, schema), F.col(BLOCK_NUMBER)
    )
    return replace(
        result,
        rows=result.rows.drop(BLOCK_NUMBER, IS_OVERLAP),
        is_dealt=True,
        anchors=anchors,
    )


def _flag_anchors(
    is_valid: np.ndarray, is_selected: np.ndarray, block_starts: np.ndarray
) -> np.ndarray:
    """Flag the nearest non-null values around each selected null and block boundary, plus each block's last row."""
    boundaries = np.append(block_starts, len(is_valid))
    valid_indices = np.flatnonzero(is_valid)
    is_anchor = np.zeros(len(is_valid), bool)
    is_anchor[boundaries[1:] - 1] = True
    if len(valid_indices):
        next_valid = np.searchsorted(
            valid_indices,
            np.append(np.flatnonzero(is_selected & ~is_valid), boundaries),
        )
        is_anchor[valid_indices.take([next_valid - 1, next_valid], mode="clip")] = True
    return is_anchor
