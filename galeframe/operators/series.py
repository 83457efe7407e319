"""Ordered series whose window functions stay parallel under key skew.

Spark processes each window partition in a single task. ``Series.split`` therefore counts the rows per series
and splits long series into consecutive, equally sized blocks. Window functions run per block, and get context
from neighbouring blocks through a few overlap rows or a summary table with one row per block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galeframe.functions.names import column, quoted
from galeframe.operators.ordering import asc_nulls_last, with_global_row_number
from galeframe.operators.projection import union_all
from galeframe.operators.skew import (
    PIECES_PER_TASK,
    count_rows_per_key,
    measure_keys,
    repartition_for_sort,
)

# A struct of the series keys and a block number. Struct equality is null-safe on fields, so joins on this
# column keep null keys and still reuse the window partitioning.
BLOCK = "_block"
BLOCK_NUMBER = "_block_number"

# Global row number across all long series; null in short series.
SLOT = "_slot"

# Flags a row that was copied into a later block for lookback.
IS_OVERLAP = "_lent"

# In a pruned series, the 1-based row number within the block before pruning.
POSITION = "_position"


@dataclass(frozen=True)
class Series:
    """A DataFrame with one series per value of ``keys``, each sorted ascending by ``order``.

    Series that share the key prefix ``chain`` form a chain, ordered by their remaining keys. Gap filling and
    running aggregates continue along a chain; ``trailing`` frames never cross a series boundary.
    ``size`` is the approximate row count, if known.

    ``anchors`` is only set on a pruned series. It maps each column to a flag column marking the values needed
    to fill gaps in the selected rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chain: tuple[str, ...]
    block_rows: int | None = None
    size: int = 0
    is_dealt: bool = False
    anchors: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def whole(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chain: Sequence[str] | None = None,
    ) -> Self:
        """Build unsplit series that are known to be short, for example because they have one row per hour."""
        series = cls(
            df, tuple(keys), tuple(order), tuple(keys if chain is None else chain)
        )
        return series if series.chain == series.keys else series.in_blocks(df, F.lit(0))

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        chain: Sequence[str] | None = None,
        sizes: DataFrame | None = None,
    ) -> Self:
        """Build series of any length, splitting long ones into blocks. ``order`` must be unique within a series.

        Only long series incur a range sort. Pass ``sizes`` (see ``count_rows_per_key``) if the series lengths,
        or upper bounds on them, are cheaper to compute than ``df``.
        """
        row_count, hot_keys = measure_keys(
            count_rows_per_key(df, keys) if sizes is None else sizes
        )
        series = replace(cls.whole(df, keys, order, chain), size=row_count)
        if hot_keys is None:
            return series
        hot_keys_df = F.broadcast(hot_keys.sizes.select(F.struct(*keys).alias("_long")))
        is_hot_key = F.struct(*keys) == F.col("_long")
        numbered_df = union_all(
            df.join(hot_keys_df, is_hot_key, "left_anti"),
            with_global_row_number(
                df.join(hot_keys_df, is_hot_key, "left_semi"), [*keys, *order], SLOT
            ),
        )
        # Use at least the square root of the longest series' length, so blocks per series never exceed rows per block.
        block_rows = max(
            hot_keys.limit // PIECES_PER_TASK, math.isqrt(hot_keys.largest)
        )
        series = replace(series, block_rows=block_rows)
        return series.in_blocks(numbered_df, series._block_number())

    @property
    def has_blocks(self) -> bool:
        """Whether a chain can span multiple window partitions."""
        return self.block_rows is not None or self.chain != self.keys

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify a window partition."""
        return (BLOCK,) if self.has_blocks else self.keys

    @property
    def block_order(self) -> tuple[str, ...]:
        """The ``block_summary`` columns that order the blocks within a chain."""
        return (*self.keys[len(self.chain) :], BLOCK_NUMBER)

    @property
    def thinning_columns(self) -> tuple[str, ...]:
        """The helper columns of a pruned series."""
        return (POSITION, *self.anchors.values()) if self.anchors else ()

    def window(self) -> WindowSpec:
        """Return the ordered window spec over a single block."""
        return Window.partitionBy(*map(column, self.partition)).orderBy(
            *asc_nulls_last(self.order)
        )

    def dealt(self) -> Self:
        """Repartition for window functions if needed, so the sort size per task does not grow with the table."""
        if self.is_dealt:
            return self
        return replace(
            self,
            rows=repartition_for_sort(self.rows, self.partition, self.size),
            is_dealt=True,
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_derived(self, source_col: str, columns: Mapping[str, Column]) -> Self:
        """Add columns that are null exactly where ``source_col`` is, and therefore share its anchors."""
        shared_anchors = (
            dict.fromkeys(columns, self.anchors[source_col]) if self.anchors else {}
        )
        return replace(
            self.with_columns(columns), anchors={**self.anchors, **shared_anchors}
        )

    def per(self, key: str, df: DataFrame, order: Sequence[str]) -> Self:
        """Apply the same series and block layout to a derived ``df``, with ``key`` as an additional leading key."""
        series = replace(
            self,
            rows=df,
            keys=(key, *self.keys),
            chain=(key, *self.chain),
            order=tuple(order),
        )
        return (
            series.in_blocks(df, F.col(BLOCK)[BLOCK_NUMBER])
            if self.has_blocks
            else series
        )

    def trailing(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Add window expressions that read at most ``lookback`` preceding rows.

        ``build_columns`` receives the ordered window spec. The last ``lookback`` rows of each block are copied
        into the next block as overlap rows and dropped after the computation.
        """
        if self.block_rows is None:
            return self.dealt().with_columns(build_columns(self.window()))
        padded_series = self.in_blocks(
            self.with_lent_rows(lookback), F.col(BLOCK_NUMBER)
        ).dealt()
        df = padded_series.with_columns(build_columns(self.window())).rows
        return replace(
            self, rows=df.filter(~F.col(IS_OVERLAP)).drop(BLOCK_NUMBER, IS_OVERLAP)
        )

    def with_lent_rows(self, lookback: int) -> DataFrame:
        """Add ``BLOCK_NUMBER`` and copy the preceding ``lookback`` rows into each block, flagged ``IS_OVERLAP``."""
        if self.block_rows is None:
            return self.rows.withColumns(
                {BLOCK_NUMBER: F.lit(0), IS_OVERLAP: F.lit(False)}
            )
        source_block = self._block_number()
        df = self.rows.withColumn(
            BLOCK_NUMBER,
            F.explode(F.sequence(source_block, self._block_number(lookback))),
        )
        return df.withColumn(IS_OVERLAP, F.col(BLOCK_NUMBER) != source_block)

    def sum_before(self, output_col: str, value: Column) -> Self:
        """Add the running sum of ``value`` over all preceding rows; 0 in the first row."""
        partials, df = self._aggregate_before(F.sum, value)
        running_sum = sum(F.coalesce(partial, F.lit(0)) for partial in partials)
        return replace(
            self,
            rows=df.withColumn(output_col, running_sum).drop("_carried"),
            is_dealt=True,
        )

    def max_before(self, output_col: str, value: Column) -> Self:
        """Add the running maximum of ``value`` over all preceding rows; null if there is none."""
        partials, df = self._aggregate_before(F.max, value)
        running_max = F.greatest(*partials) if self.has_blocks else partials[0]
        return replace(
            self,
            rows=df.withColumn(output_col, running_max).drop("_carried"),
            is_dealt=True,
        )

    def sum_overall(self, output_col: str, value: Column) -> Self:
        """Add the sum of ``value`` over the row's entire chain."""
        if not self.has_blocks:
            full_window = self.window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return self.dealt().with_columns(
                {output_col: F.sum(value).over(full_window)}
            )
        df = self._carry(F.sum, value, Window.unboundedFollowing)
        return replace(
            self, rows=df.withColumnRenamed("_carried", output_col), is_dealt=True
        )

    def block_summary(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per block, including its keys and block number."""
        summary_df = self.rows.groupBy(BLOCK, *map(column, self.keys)).agg(*aggregates)
        return summary_df.withColumn(BLOCK_NUMBER, F.col(BLOCK)[BLOCK_NUMBER])

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the block and pruning helper columns."""
        return self.rows.drop(BLOCK, SLOT, *self.thinning_columns)

    def in_blocks(self, df: DataFrame, block_number: Column) -> Self:
        """Return the same series over ``df``, assigning each row to the block given by ``block_number``."""
        block = F.struct(*map(column, self.keys), block_number.alias(BLOCK_NUMBER))
        return replace(self, rows=df.withColumn(BLOCK, block), is_dealt=False)

    def _block_number(self, row_offset: int = 0) -> Column:
        return F.expr(
            f"coalesce(({quoted(SLOT)} + {row_offset}) div {self.block_rows}, 0)"
        )

    def _aggregate_before(
        self, agg_func: Callable, value: Column
    ) -> tuple[list[Column], DataFrame]:
        """Return partial aggregates over the block's preceding rows and any preceding blocks, plus their input."""
        within_block = agg_func(value).over(
            self.window().rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self.has_blocks:
            return [within_block], self.dealt().rows
        return [within_block, F.col("_carried")], self._carry(agg_func, value, -1)

    def _carry(self, agg_func: Callable, value: Column, frame_end: int) -> DataFrame:
        """Add ``_carried``, the aggregate over the chain's blocks up to the relative block offset ``frame_end``."""
        chain_window = Window.partitionBy(*map(column, self.chain)).orderBy(
            *asc_nulls_last(self.block_order)
        )
        across_blocks = agg_func("_own").over(
            chain_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        summary_df = self.block_summary(agg_func(value).alias("_own"))
        return self.dealt().rows.join(
            summary_df.select(BLOCK, across_blocks.alias("_carried")), BLOCK, "left"
        )
