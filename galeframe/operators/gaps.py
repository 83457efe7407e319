"""Forward fill, backward fill and linear interpolation across gaps of any length.

``with_neighbour_columns`` adds the nearest non-null value on either side of each row, along with its position;
each fill method is a projection of those columns. Lookahead uses a running window frame in descending order,
because Spark evaluates frames that end at ``unbounded following`` in quadratic time.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from galeframe.functions.names import column, quoted
from galeframe.operators.projection import union_all
from galeframe.operators.series import BLOCK, POSITION, Series
from galeframe.runtime.workspace import materialize, materialize_and_sum

# Per side: the sort direction that puts that side's rows first, and the aggregate for a block's boundary value.
SIDES = {
    "before": ("asc nulls last", "max_by"),
    "after": ("desc nulls first", "min_by"),
}

# The row number within a block, and the row's position on the interpolation axis.
ROW, AXIS = "_gap_row", "_gap_axis"

# A flag for rows involved in gap filling, and the surrogate key assigned when they are materialised.
NEAR, GAP_ID = "_gap_near", "_gap_id"

FLAGS_PER_MASK = 63


def with_neighbour_columns(series: Series, columns: Sequence[str]) -> DataFrame:
    """Add the helper columns required by ``previous_known``, ``next_known`` and ``interpolate_column``."""
    numbered = (
        series.dealt()
        .with_columns({ROW: _row_number(series)})
        .with_columns({AXIS: F.col(ROW)})
    )
    return _locate_neighbours(numbered, columns, counts_rows=True)


def previous_known(name: str) -> Column:
    """Return the last non-null value at or before the current row."""
    value_col, _ = _helper_column_mapping(name, "before")
    return F.col(value_col)


def next_known(name: str) -> Column:
    """Return the first non-null value at or after the current row."""
    value_col, _ = _helper_column_mapping(name, "after")
    return F.col(value_col)


def interpolate_column(
    name: str, fill_start: bool = True, copy: str = "0", copies: str = "1"
) -> Column:
    """Fill nulls by linear interpolation, or with the nearest non-null value if only one side has one.

    If ``fill_start`` is false, leading nulls are preserved. If rows were replicated after ``with_neighbour_columns``,
    the ``copies`` and ``copy`` columns hold the replica count and zero-based replica index. The result is
    equivalent to interpolating over the replicated rows, without having to sort them.
    """
    (prev_value, prev_pos), (next_value, next_pos) = _helper_column_mapping(
        name, "before"
    ), _helper_column_mapping(name, "after")
    distance = f"({AXIS} - {prev_pos} - 1) * {copies} + {copy} + 1"
    span = f"({next_pos} - {prev_pos} - 1) * {copies} + 1"
    linear_expr = (
        f"{prev_value} + ({next_value} - {prev_value}) * try_divide({distance}, {span})"
    )
    return F.expr(
        f"coalesce({quoted(name)}, {linear_expr}, {prev_value}, {next_value if fill_start else 'null'})"
    )


def forward_fill(series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in columns of any type with the previous non-null value."""
    return _fill_from_neighbour(series, columns, previous_known)


def backward_fill(series: Series, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in columns of any type with the next non-null value."""
    return _fill_from_neighbour(series, columns, next_known)


def interpolate(
    series: Series,
    columns: Sequence[str],
    axis: Column | None = None,
    fill_start: bool = True,
    only: Column | None = None,
    single_pass: bool = False,
) -> DataFrame:
    """Linearly interpolate double columns by row position or along ``axis``, with constant extrapolation at the ends.

    Gaps are assumed to be sparse, so one sorted pass selects the cells in and adjacent to them. The neighbour
    search runs on that narrow table, and the results are joined back to the rows with nulls. Complete rows are
    re-read from ``series`` without sorting. If that is expensive, set ``single_pass`` to materialise them during
    the sorted pass, or pass the output filter ``only`` to retain just the matching ones. A thinned series requires
    ``only``, which must select a subset of the rows that the series was thinned to.
    """
    has_gap = _any_null(columns)
    wanted = has_gap if only is None else only
    flagged_df = _with_gap_flags(series, columns, wanted)
    if single_pass:
        flagged_df = materialize(flagged_df)
    near_gaps, cell_count = _materialize_with_gap_ids(flagged_df.filter(NEAR), columns)
    filled_df = _patched(
        replace(series, size=cell_count),
        near_gaps,
        columns,
        wanted & has_gap,
        axis,
        fill_start,
    )
    source_df = flagged_df if single_pass else series.rows
    selected_df = source_df if only is None else near_gaps.filter(only)
    return (
        selected_df.filter(~has_gap)
        .select(*map(column, filled_df.columns))
        .unionByName(filled_df)
    )


def interpolate_with_means(
    series: Series,
    columns: Sequence[str],
    only: Column,
    mean_columns: Sequence[str],
    by: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the interpolated rows matching ``only``, and the means of the filled ``mean_columns`` over all rows.

    Means are grouped by the chain keys and ``by``. Both results come from one sorted pass, which pre-aggregates
    rows that are not near a gap within their partition instead of materialising them.
    """
    has_gap = _any_null(columns)
    wanted = (only & has_gap) | _any_null(mean_columns)
    group_keys = [*series.chain, *by]
    flagged_df = _with_gap_flags(series, columns, only, always=mean_columns)
    near_gap_row = F.when(
        F.col(NEAR), F.struct(*map(column, flagged_df.columns))
    ).alias("_gap_near_row")
    is_complete = ~F.coalesce(wanted, F.lit(False))
    sums = [
        F.sum(F.when(is_complete, column(name))).alias(name) for name in mean_columns
    ]
    grouped = flagged_df.withColumns(dict(by)).groupBy(
        *dict.fromkeys([*series.partition, *group_keys]), near_gap_row
    )
    aggregated_df = grouped.agg(F.count_if(is_complete).alias("_gap_rows"), *sums)
    aggregated_df, cell_count = _materialize_with_gap_ids(
        aggregated_df, columns, within="_gap_near_row."
    )

    near_gaps = aggregated_df.dropna(subset="_gap_near_row").select(
        "_gap_near_row.*", GAP_ID
    )
    filled_df = materialize(
        _patched(replace(series, size=cell_count), near_gaps, columns, wanted)
    )
    partial_sums_df = union_all(
        aggregated_df, filled_df.withColumns({**by, "_gap_rows": F.lit(1)})
    )
    means = [
        F.try_divide(F.sum(column(name)), F.sum("_gap_rows")).alias(name)
        for name in mean_columns
    ]
    complete_df = near_gaps.filter(only & ~has_gap).select(
        *map(column, filled_df.columns)
    )
    return complete_df.unionByName(filled_df.filter(only)), partial_sums_df.groupBy(
        *group_keys
    ).agg(*means)


def _fill_from_neighbour(
    series: Series, columns: Sequence[str], neighbour_fn: Callable[[str], Column]
) -> DataFrame:
    filled_df = with_neighbour_columns(series, columns).withColumns(
        {name: neighbour_fn(name) for name in columns}
    )
    return filled_df.select(*map(column, series.to_frame().columns))


def _row_number(series: Series) -> Column:
    return (
        F.col(POSITION)
        if series.anchors
        else F.row_number().over(series.window()).cast("long")
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" or ".join(f"{quoted(name)} is null" for name in columns))


def _with_gap_flags(
    series: Series, columns: Sequence[str], wanted: Column, always: Sequence[str] = ()
) -> DataFrame:
    """Flag the cells needed for interpolation, and set ``NEAR`` on rows that contain one or match ``wanted``.

    Null cells are flagged in ``wanted`` rows and ``always`` columns, and all cells are flagged at block boundaries.
    A non-null cell is flagged if it is adjacent to a gap, unless that gap is a single unflagged cell. Flags are
    packed into bitmasks so that each lag and lead covers many columns. In a thinned series, the non-null cells
    are already flagged.
    """
    window = series.window()
    temp_columns = {}
    masks = {}
    for mask_index, names in enumerate(batched(columns, FLAGS_PER_MASK)):
        null_mask = _build_bitmask(f"{quoted(name)} is null" for name in names)
        required_mask = F.when(wanted, -1).otherwise(
            sum(1 << bit for bit, name in enumerate(names) if name in always)
        )
        missing_col, to_fill_col = (
            f"_gap_missing{mask_index}",
            f"_gap_to_fill{mask_index}",
        )
        temp_columns |= {
            missing_col: null_mask,
            to_fill_col: null_mask.bitwiseAND(required_mask),
        }
        if series.anchors:
            adjacent_mask = _build_bitmask(series.anchors[name] for name in names)
        else:
            before, after = (
                _adjacent_gap_mask(shift_fn, window, missing_col, to_fill_col)
                for shift_fn in (F.lag, F.lead)
            )
            adjacent_mask = before.bitwiseOR(after).bitwiseAND(
                F.bitwise_not(missing_col)
            )
        masks[f"_gap_mask{mask_index}"] = F.coalesce(
            adjacent_mask, F.lit(-1)
        ).bitwiseOR(F.col(to_fill_col))
    flagged_df = (
        series.dealt()
        .rows.withColumns(temp_columns)
        .withColumns({ROW: _row_number(series), **masks})
    )
    flagged_df = flagged_df.drop(*temp_columns, *series.thinning_columns)
    return flagged_df.withColumn(
        NEAR, wanted | F.expr(" or ".join(f"{mask} <> 0" for mask in masks))
    )


def _build_bitmask(conditions: Iterable[str]) -> Column:
    return F.expr(
        " + ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )
    )


def _adjacent_gap_mask(
    shift_fn: Callable, window: WindowSpec, missing_col: str, to_fill_col: str
) -> Column:
    """Return a bitmask of the gaps on one side of a row that may need filling, or null at a block boundary."""
    gap_continues = (
        shift_fn(missing_col)
        .over(window)
        .bitwiseAND(shift_fn(missing_col, 2, -1).over(window))
    )
    return gap_continues.bitwiseOR(shift_fn(to_fill_col).over(window))


def _materialize_with_gap_ids(
    rows: DataFrame, columns: Sequence[str], within: str = ""
) -> tuple[DataFrame, int]:
    """Materialise ``rows`` with a ``GAP_ID`` and return them with the number of flagged cells.

    ``within`` is the struct path prefix of the mask columns, if they are nested.
    """
    count_expr = " + ".join(
        f"bit_count({within}_gap_mask{mask_index} & {(1 << len(names)) - 1}L)"
        for mask_index, names in enumerate(batched(columns, FLAGS_PER_MASK))
    )
    df, (count,) = materialize_and_sum(
        rows.withColumn(GAP_ID, F.monotonically_increasing_id()), F.expr(count_expr)
    )
    return df, count


def _patched(
    series: Series,
    near_gaps: DataFrame,
    columns: Sequence[str],
    wanted: Column,
    axis: Column | None = None,
    fill_start: bool = True,
) -> DataFrame:
    """Return the materialised ``NEAR`` rows that match ``wanted``, with their nulls interpolated."""
    cell_exprs = (
        f"if(getbit(_gap_mask{index // FLAGS_PER_MASK}, {index % FLAGS_PER_MASK}) = 1,"
        f" struct({index} as _column, {quoted(name)} as _value), null)"
        for index, name in enumerate(columns)
    )
    axis_df = near_gaps.withColumn(AXIS, F.col(ROW) if axis is None else axis)
    cells_df = axis_df.selectExpr(
        "*", f"inline(array({', '.join(cell_exprs)}))"
    ).filter(F.col("_column").isNotNull())
    neighbours_df = _locate_neighbours(
        series.per("_column", cells_df, order=[ROW]),
        ["_value"],
        counts_rows=axis is None,
    )
    interpolated_df = neighbours_df.filter(F.col("_value").isNull()).withColumn(
        "_value", interpolate_column("_value", fill_start)
    )
    column_indices = range(len(columns))
    fill_values_df = interpolated_df.groupBy(GAP_ID).agg(
        *(
            F.expr(f"max(if(_column = {index}, _value, null)) as _patch{index}")
            for index in column_indices
        )
    )
    joined_df = near_gaps.filter(wanted).join(fill_values_df, GAP_ID, "left")
    return joined_df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, _patch{index})")
            for index, name in zip(column_indices, columns)
        }
    ).select(*map(column, series.to_frame().columns))


def _locate_neighbours(
    series: Series, columns: Sequence[str], counts_rows: bool
) -> DataFrame:
    """Find each row's nearest non-null neighbours within its block, falling back to the other blocks in the chain."""
    df = series.dealt().rows
    for side, order in (("before", series.order), ("after", [ROW])):
        over_clause = _running_window_clause(
            series.partition, order, side, "current row"
        )
        neighbour_exprs = [
            f"last(if({quoted(name)} is null, null, {source}), true) {over_clause} as {helper}"
            for name in columns
            for helper, source in _helper_column_mapping(name, side).items()
        ]
        df = df.selectExpr("*", *neighbour_exprs)
    if not series.has_blocks:
        return df
    helper_columns = [
        helper
        for side in SIDES
        for name in columns
        for helper in _helper_column_mapping(name, side)
    ]
    coalesce_exprs = [
        f"coalesce({helper}, _beyond.{helper}) as {helper}" for helper in helper_columns
    ]
    df = df.join(
        _find_cross_block_neighbours(series, columns, counts_rows), BLOCK, "left"
    )
    return df.selectExpr(*map(quoted, series.to_frame().columns), *coalesce_exprs)


def _find_cross_block_neighbours(
    series: Series, columns: Sequence[str], counts_rows: bool
) -> DataFrame:
    """Return a ``_beyond`` struct per block with the nearest non-null values from the other blocks in its chain.

    If ``counts_rows`` is true, the axis is a row number and positions are made relative to the current block.
    """
    boundary_aggs = [F.max(ROW).alias("_rows")]
    neighbour_exprs = []
    for side, (_, agg_name) in SIDES.items():
        over_clause = _running_window_clause(
            series.chain, series.block_order, side, "1 preceding"
        )
        for name in columns:
            non_null_row = f"if({quoted(name)} is null, null, {ROW})"
            for helper, source in _helper_column_mapping(name, side).items():
                boundary_aggs.append(
                    F.expr(f"{agg_name}({source}, {non_null_row}) as {helper}")
                )
                if counts_rows and source == AXIS:
                    neighbour_exprs.append(
                        f"last({helper} + _offset, true) {over_clause} - _offset as {helper}"
                    )
                else:
                    neighbour_exprs.append(
                        f"last({helper}, true) {over_clause} as {helper}"
                    )
    running_window = _running_window_clause(
        series.chain, series.block_order, "before", "current row"
    )
    blocks_df = series.block_summary(*boundary_aggs).selectExpr(
        "*", f"sum(_rows) {running_window} - _rows as _offset"
    )
    return blocks_df.selectExpr(
        BLOCK, f"struct({', '.join(neighbour_exprs)}) as _beyond"
    )


def _helper_column_mapping(name: str, side: str) -> dict[str, str]:
    """Map the helper columns for a neighbour's value and position to their source columns."""
    return {
        quoted(f"_gap_{side}_{name}"): quoted(name),
        quoted(f"_gap_at_{side}_{name}"): AXIS,
    }


def _running_window_clause(
    partition_keys: Sequence[str], order: Sequence[str], side: str, end: str
) -> str:
    """Build an ``over`` clause covering all rows on one side of the current row, with the nearest sorted last."""
    direction, _ = SIDES[side]
    return (
        f"over (partition by {', '.join(map(quoted, partition_keys))}"
        f" order by {', '.join(f'{quoted(name)} {direction}' for name in order)}"
        f" rows between unbounded preceding and {end})"
    )
