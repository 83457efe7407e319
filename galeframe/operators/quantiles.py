"""Per-key percentiles and winsorization."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.conventions import CLIP_PERCENTILES
from galeframe.functions.names import column
from galeframe.functions.numbers import clamp
from galeframe.operators.series import Series
from galeframe.operators.skew import Lookup
from galeframe.runtime.workspace import materialize

FREQUENCY = "_copies"


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float] = CLIP_PERCENTILES,
    count: str = "values",
) -> DataFrame:
    """Return each key's non-null ``count`` and linearly interpolated percentiles, which are null if it has no values.

    Spark's ``percentile`` holds all of a key's distinct values in one task's memory. This instead builds a frequency
    table, ranks values by cumulative count, and aggregates only the two values that bracket each percentile.
    """
    value_counts = materialize(
        rows.groupBy(*keys, column(value)).agg(F.count(column(value)).alias(FREQUENCY))
    )
    return percentiles_of_tally(value_counts, keys, value, percentiles, count)


def percentiles_of_tally(
    tally: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float] = CLIP_PERCENTILES,
    count: str = "values",
) -> DataFrame:
    """Compute ``exact_percentiles`` from a materialized table with one ``FREQUENCY`` count per key and value."""

    def interpolate_percentile(quantile: float) -> Column:
        lower, upper, weight = _percentile_interpolation_terms(value, quantile)
        return lower + (upper - lower) * weight

    percentile_exprs = [
        interpolate_percentile(quantile).alias(name)
        for name, quantile in percentiles.items()
    ]
    return (
        _with_cumulative_counts(Series.split(tally, keys, [value]))
        .groupBy(*keys)
        .agg(F.sum(FREQUENCY).alias(count), *percentile_exprs)
    )


def refine_value_counts(
    coarse_counts: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    round_func: Callable[[str], Column],
    percentiles: Mapping[str, float] = CLIP_PERCENTILES,
) -> DataFrame:
    """Refine counts of rounded values into a materialized frequency table that gives exact ``percentiles`` of ``rows``.

    Only values in the rounding buckets that bracket a percentile are counted individually. ``round_func`` must be
    order-preserving and idempotent, with low-cardinality output. Null keys are dropped.
    """
    bounds = [
        bound
        for quantile in percentiles.values()
        for bound in _percentile_interpolation_terms(value, quantile)[:2]
    ]
    bound_cols = [f"_near{i}" for i in range(len(bounds))]
    lookup = Lookup(
        _with_cumulative_counts(Series.whole(coarse_counts, keys, [value]))
        .groupBy(*keys)
        .agg(*bounds)
        .toDF(*keys, *bound_cols),
        keys,
    )
    needs_refinement = F.coalesce(
        round_func(value).isin(*map(F.col, bound_cols)), F.lit(False)
    )
    exact_counts = (
        lookup.join(rows, "inner")
        .filter(needs_refinement)
        .groupBy(*keys, column(value))
        .agg(F.count("*").alias(FREQUENCY))
    )
    return materialize(
        exact_counts.union(
            lookup.join(coarse_counts, "inner")
            .filter(~needs_refinement)
            .select(*keys, column(value), FREQUENCY)
        )
    )


def _with_cumulative_counts(tally: Series) -> DataFrame:
    return (
        tally.sum_before("_below", F.col(FREQUENCY))
        .sum_overall("_total", F.col(FREQUENCY))
        .to_frame()
    )


def _percentile_interpolation_terms(
    value: str, quantile: float
) -> tuple[Column, Column, Column]:
    """Return a percentile's lower value, upper value and upper weight as aggregates over ``_with_cumulative_counts``."""
    count_below = F.col("_below")
    position = quantile * (F.col("_total") - 1)

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                (count_below <= rank) & (rank < count_below + F.col(FREQUENCY)),
                column(value),
            )
        )

    return (
        get_value_at_rank(F.floor(position)),
        get_value_at_rank(F.ceil(position)),
        F.max(position - F.floor(position)),
    )


def approximate_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float] = CLIP_PERCENTILES,
    count: str = "values",
    rank_error: float = 0.0002,
) -> DataFrame:
    """Approximate ``exact_percentiles`` in a single pass, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        column(value), list(percentiles.values()), round(1 / rank_error)
    )
    percentile_exprs = [
        estimates[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return rows.groupBy(*keys).agg(
        F.count(column(value)).alias(count), *percentile_exprs
    )


def compute_clip_bounds(
    rows: DataFrame, keys: Sequence[str], value: str, exact: bool = True
) -> Lookup:
    """Compute each key's 1st and 99th percentiles as the ``lower_bound`` and ``upper_bound`` for ``winsorize``."""
    compute_percentiles = exact_percentiles if exact else approximate_percentiles
    return Lookup(
        compute_percentiles(rows, keys, value).select(*keys, *CLIP_PERCENTILES), keys
    )


def winsorize(
    rows: DataFrame, value: str, bounds: Lookup, output: str | None = None
) -> DataFrame:
    """Clamp ``value`` to its key's ``bounds``. Nulls and values whose key has no bounds are left unchanged."""
    output = output or value
    clipped_df = bounds.join(rows).withColumn(output, clamp(value, *CLIP_PERCENTILES))
    return clipped_df.select(*map(column, dict.fromkeys([*rows.columns, output])))
