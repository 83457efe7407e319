"""Distributed connected components for near-duplicate graphs, without collecting the graph on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.operators.skew import Lookup, lookup_join
from galeframe.runtime.workspace import materialize


class UnionFind:
    """Task-local union-find over the nodes ``0`` to ``size - 1``.

    Lets a task reduce a dense subgraph to one edge per node while preserving connectivity.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the given pairs. Afterwards ``roots`` maps each node to the minimum node in its component."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def smallest(self, labels: np.ndarray) -> np.ndarray:
        """Return, for each node, the minimum of ``labels`` over its component."""
        min_labels = labels.copy()
        np.minimum.at(min_labels, self.roots, labels)
        return min_labels[self.roots]


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Contract the undirected edges ``(node, other)`` until each node points to the minimum node in its component.

    The minimum node itself has no row. Large-star and small-star steps alternate (Kiveris et al., SoCC 2014),
    so the number of iterations is logarithmic in the component size, even for a path graph.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbor = F.col("least")
    oriented_df = edges_df.select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    edges_df = materialize(oriented_df.filter(node != other).distinct())
    while True:
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        neighbor_stats_df = symmetric_df.groupBy("node").agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        internal_nodes_df = neighbor_stats_df.filter(
            (min_neighbor < node) & (F.col("degree") > 1)
        )
        unconverged_lookup = Lookup(
            internal_nodes_df.select(node.alias("other"), min_neighbor), ["other"]
        )
        if not unconverged_lookup.size:
            return edges_df
        # Large-star: connect each node's larger neighbors to its minimum neighbor.
        edges_df = unconverged_lookup.join(edges_df).select(
            node, F.coalesce(min_neighbor, other).alias("other")
        )
        # Small-star: connect each node and its smaller neighbors to the minimum among them.
        neighbor_range_df = edges_df.groupBy("node").agg(
            F.min("other").alias("least"), F.max("other").alias("most")
        )
        joined_df = lookup_join(
            edges_df,
            neighbor_range_df.filter(min_neighbor < F.col("most")).drop("most"),
            ["node"],
        )
        rewired_df = joined_df.select(
            F.when(other > min_neighbor, other).otherwise(node),
            F.coalesce(min_neighbor, other),
        )
        edges_df = materialize(rewired_df.toDF("node", "other").distinct())


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``smallest_id`` in each connected component. Nodes must be distinct."""
    with_root_df = Lookup(
        contract_to_stars(edges_df), ["node"], unique_facts=True
    ).join(nodes_df)
    leaves_by_root = with_root_df.filter(F.col("other").isNotNull()).groupBy(
        F.col("other").alias("node")
    )
    root_lookup = Lookup(
        leaves_by_root.agg(F.min("smallest_id").alias("leaf_id")),
        ["node"],
        unique_facts=True,
    )
    components_df = root_lookup.join(nodes_df, "inner").select(
        F.col("node").alias("other"),
        F.least("smallest_id", "leaf_id").alias("component_id"),
    )
    labelled_df = lookup_join(
        with_root_df.withColumn("other", F.coalesce("other", "node")),
        components_df,
        ["other"],
    )
    return labelled_df.select(
        *nodes_df.columns,
        F.coalesce("component_id", "smallest_id").alias("component_id"),
    )
