"""Quantile binning per key and feature. Trees are trained on the bin indices, called codes.

Keys that fit in one task are binned locally, and larger keys across the cluster. Both paths produce the same bins.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.models.trees import LEAF, Tree
from galeframe.operators.categories import INDEX
from galeframe.operators.series import Series
from galeframe.operators.skew import Lookup

# Bin code for missing values and rows without an indicator. Regular bin and indicator codes start at 1.
MISSING_BIN = 0


def with_bin_edges(
    catalog: Lookup, examples: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Add an ``edges`` column to ``catalog`` with the ascending edges of up to ``max_bins`` bins per key and input.

    Bins hold roughly equal numbers of the key's ``examples``; low-cardinality inputs get one bin per value.
    Edges are midpoints between adjacent values. An all-null input has null edges.
    """
    keys = catalog.keys
    feature_keys = [*catalog.keys, "_feature"]
    values = examples.select(
        *keys, F.posexplode(F.array(*inputs)).alias("_feature", "_value")
    ).dropna(subset="_value")
    value_counts = values.groupBy(*feature_keys, "_value").agg(
        F.count("*").alias("_copies")
    )
    feature_indices = F.sequence(F.lit(0), F.lit(len(inputs) - 1))
    sizes = catalog.rows.select(
        *keys,
        F.explode(feature_indices).alias("_feature"),
        F.col("examples").alias("rows"),
    )

    count = F.col("_copies")
    count_below = F.col("_below")
    max_bins = F.col("max_bins")
    ranked = Series.split(
        value_counts, feature_keys, ["_value"], sizes=sizes
    ).sum_before("_below", count)
    ranked = (
        ranked.sum_overall("_total", count)
        .sum_overall("_distinct", F.lit(1))
        .to_frame()
    )
    bin_id = F.when(F.col("_distinct") <= max_bins, count_below).otherwise(
        F.floor((count_below + count / 2) * max_bins / F.col("_total"))
    )
    value = F.col("_value").cast("double")
    bins = catalog.join(ranked, "inner").groupBy(*feature_keys, bin_id.alias("_bin"))
    bin_ranges = bins.agg(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high")).alias("_span")
    )
    ranges_by_feature = bin_ranges.groupBy(*feature_keys).agg(
        F.sort_array(F.collect_list("_span")).alias("_spans")
    )

    feature_edges = F.expr(
        "transform(slice(_spans, 2, size(_spans)), (span, last) -> (_spans[last].high + span.low) / 2)"
    )
    edges = ranges_by_feature.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_feature", feature_edges))).alias(
            "edges"
        )
    )
    ordered_edges = F.transform(feature_indices, lambda i: F.try_element_at("edges", i))
    return catalog.rows.join(edges, keys, "left").withColumn("edges", ordered_edges)


def bin_codes(inputs: Sequence[str]) -> Column:
    """Return each input's bin code, found by binary search in the key's ``edges``, followed by the indicator code."""
    return F.expr(f"""
        array_append(
            zip_with(array({", ".join(inputs)}), edges, (value, borders) -> if(
                value is null or borders is null,
                {MISSING_BIN},
                aggregate(
                    sequence(int(log2(size(borders) + 1)), 0, -1),
                    1,
                    (code, power) -> if(get(borders, code + (1 << power) - 2) < value, code + (1 << power), code)
                )
            )),
            {INDEX} + 1
        )
    """)


def decode_thresholds() -> Column:
    """Convert a tree's thresholds from bin codes to the upper edges of those bins."""
    return F.expr(f"""
        zip_with(feature, threshold, (number, code) -> case
            when number = {LEAF} then 0d
            when number >= size(edges) then 0.5d
            else coalesce(get(edges[number], int(code) - 1), double('inf'))
        end)
    """)


def bin_locally(
    examples: pa.Table, is_train: np.ndarray, inputs: Sequence[str], max_bins: int
) -> tuple[np.ndarray, list[np.ndarray | None]]:
    """Return one key's codes and edges, matching ``bin_codes`` and ``with_bin_edges``. Edges use training rows only."""
    codes, edges = [], []
    for name in inputs:
        values = examples[name].to_numpy().astype(float)
        is_null = examples[name].is_null().to_numpy()
        feature_edges = _compute_bin_edges(
            values[is_train & ~np.isnan(values)], max_bins
        )
        codes.append(
            np.where(
                is_null,
                MISSING_BIN,
                (
                    MISSING_BIN
                    if feature_edges is None
                    else feature_edges.searchsorted(values) + 1
                ),
            )
        )
        edges.append(feature_edges)
    return (
        np.column_stack([*codes, examples[INDEX].to_numpy() + 1]).astype(np.intp),
        edges,
    )


def build_threshold_table(edges: Sequence[np.ndarray | None]) -> np.ndarray:
    """Build a lookup table of upper bin edges, indexed by input and bin code."""
    edges_by_feature = {
        i: feature_edges
        for i, feature_edges in enumerate(edges)
        if feature_edges is not None
    }
    table = np.full(
        (len(edges), max(map(len, edges_by_feature.values()), default=0) + 2), np.inf
    )
    for i, feature_edges in edges_by_feature.items():
        table[i, 1 : len(feature_edges) + 1] = feature_edges
    return table


def decode_tree_thresholds(tree: Tree, table: np.ndarray) -> Tree:
    """Decode one tree's thresholds like ``decode_thresholds``, using its key's table from ``build_threshold_table``."""
    threshold = np.where(tree.feature == LEAF, 0.0, 0.5)
    is_numeric_split = (tree.feature != LEAF) & (tree.feature < len(table))
    threshold[is_numeric_split] = table[
        tree.feature[is_numeric_split], tree.threshold[is_numeric_split].astype(np.intp)
    ]
    return tree._replace(threshold=threshold)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray | None:
    if not len(values):
        return None
    distinct, counts = np.unique(values, return_counts=True)
    counts_below = counts.cumsum() - counts
    bin_ids = (
        counts_below
        if len(distinct) <= max_bins
        else np.floor((counts_below + counts / 2) * max_bins / len(values))
    )
    bin_ends = np.flatnonzero(np.diff(bin_ids))
    return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2
