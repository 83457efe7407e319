"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., SoCG 2004) and exact cosine checks.

For unit vectors, cosine similarity determines Euclidean distance. Each hash table quantizes several Gaussian
projections into intervals, and vectors that collide in all of them share a bucket. Adding projections keeps buckets
small as the dataset grows, and adding hash tables keeps recall at the threshold constant.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.arrays import splitmix64_mix
from galeframe.llm.components import UnionFind, assign_component_ids
from galeframe.llm.tiles import Tile, compare_in_buckets
from galeframe.llm.vector_sketches import (
    COSINES_PER_STEP,
    compute_candidate_mask,
    build_sketches,
)
from galeframe.operators.projection import union_all
from galeframe.operators.skew import Lookup, lookup_join
from galeframe.runtime.workspace import materialize

BUCKET_COLS = ("bucket", "table", "size")
BUCKET_ROWS = 1024
MIN_PROJECTIONS = 4
# Ratio of the quantization width to the distance between two vectors at the similarity threshold.
WIDTH_RATIO = 4.0


@dataclass(frozen=True)
class LSHFamily:
    """An LSH family of ``tables`` hash tables, each with ``projections`` projections quantized by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 42
    _by_size: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, bucket_rows: int
    ) -> Self:
        """Size the family to reach ``recall`` with about ``bucket_rows`` unrelated collisions per vector and table."""
        width = WIDTH_RATIO * math.sqrt(max(2 - 2 * threshold, 1e-6))
        required_projections = math.log(bucket_rows / max(num_vectors, 1)) / math.log(
            _collision_probability(width / math.sqrt(2))
        )
        num_projections = max(math.ceil(required_projections), MIN_PROJECTIONS)
        num_tables = math.log1p(-recall) / math.log1p(
            -(_collision_probability(WIDTH_RATIO) ** num_projections)
        )
        return cls(math.ceil(num_tables), num_projections, width)

    def buckets(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return each unit vector's bucket in each of ``tables``. Projections are sampled per vector dimension."""
        hashes = np.uint64(0)
        projection_params = self._drawn(unit_vectors.shape[1])
        for directions, offsets in zip(
            *(param[..., tables.start : tables.stop] for param in projection_params)
        ):
            hashes = splitmix64_mix(
                hashes
                + (np.floor(unit_vectors @ directions + offsets) + 2**32).astype(
                    np.uint64
                )
            )
        return hashes.astype(np.int32)

    def _drawn(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached projection directions and offsets, in units of ``width``. The last axis is the table."""
        if dim not in self._by_size:
            rng = np.random.default_rng([self.seed, dim])
            directions = (
                rng.normal(size=(self.projections, dim, self.tables)) / self.width
            )
            self._by_size[dim] = directions, rng.random((self.projections, self.tables))
        return self._by_size[dim]


def find_embedding_components(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    bucket_rows: int = BUCKET_ROWS,
    tables_per_pass: int = 16,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each input row of ``vec_id`` and ``embedding``.

    Pairs with a double-precision cosine similarity below ``threshold`` are never linked. A pair at the threshold is
    found with probability ``recall``, and closer pairs with higher probability. ``n_links`` counts the other rows
    linked directly, and ``component_id`` is the minimum id in the connected component, ignoring nulls.

    Identical vectors, including duplicate rows, are always linked and are deduplicated before the search. Vectors of
    different dimensions are never linked. A vector that is null, empty or zero, or contains a null or non-finite
    element, has no links. Empty input produces empty output.

    Only a small sketch is shuffled once per hash table, and ``tables_per_pass`` bounds the size of each shuffle.
    Full vectors are shuffled only to buckets with a candidate match, which loses no links (see ``vector_sketches``).
    """
    digests_df = _with_digests(vectors_df)
    distinct_df = (
        digests_df.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("smallest_id"), F.count("*").alias("copies"))
    )
    indexed_df = distinct_df.sortWithinPartitions("digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes_df = materialize(indexed_df)
    family = LSHFamily.sized_for(nodes_df.count(), threshold, recall, bucket_rows)
    table_ranges = (
        range(family.tables)[start:][:tables_per_pass]
        for start in range(0, family.tables, tables_per_pass)
    )
    edges_df = union_all(
        *(
            _find_neighbors(nodes_df, family, tables, threshold, 4 * bucket_rows)
            for tables in table_ranges
        )
    )

    components_df = assign_component_ids(
        nodes_df.drop("vector"), edges_df.select("node", "other")
    )
    degree_lookup = Lookup(
        edges_df.groupBy("node").agg(F.sum("partners").alias("partners")),
        ["node"],
        unique_facts=True,
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    linked_df = (
        degree_lookup.join(components_df)
        .select("digest", n_links.alias("n_links"), "component_id")
        .filter("n_links > 0")
    )
    return lookup_join(digests_df.drop("vector"), linked_df, ["digest"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _with_digests(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its hash ``digest``, which is null where cosine similarity is undefined."""
    element_type = (
        "float" if dict(vectors_df.dtypes)["embedding"] == "array<float>" else "double"
    )
    zero = F.lit(0).cast(element_type)
    # Adding zero normalizes -0.0 to 0.0, so that vectors that compare equal have equal digests.
    vector = F.transform(
        F.col("embedding").cast(f"array<{element_type}>"), lambda value: value + zero
    )
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    digest = F.struct(
        F.xxhash64("vector").alias("low"),
        F.xxhash64(F.size("vector"), "vector").alias("high"),
    )
    return typed_df.withColumn("digest", F.when(is_finite & is_nonzero, digest))


def _find_neighbors(
    nodes_df: DataFrame,
    family: LSHFamily,
    tables: range,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return, per tile and linked ``node``, its neighbor count ``partners`` and its local component root ``other``."""
    candidate_lookup = _find_candidate_buckets(
        nodes_df, family, tables, threshold, block_rows
    )
    entries_df = candidate_lookup.join(nodes_df, "inner").select(
        "node", "copies", "vector", F.inline("buckets")
    )
    verify_pairs = partial(_verify_cosine_pairs, family=family, threshold=threshold)
    return materialize(
        compare_in_buckets(
            entries_df,
            BUCKET_COLS,
            block_rows,
            verify_pairs,
            "node long, other long, partners long",
        )
    )


def _find_candidate_buckets(
    nodes_df: DataFrame,
    family: LSHFamily,
    tables: range,
    threshold: float,
    block_rows: int,
) -> Lookup:
    """Return, per ``node``, the ``buckets`` in which sketches cannot rule out a match (at most one per table)."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["size"].unique():
                rows = batch.filter(pc.equal(batch["size"], dim))
                unit_vectors = _l2_normalize(rows["vector"])
                offsets = np.arange(len(rows) + 1) * len(tables)
                buckets = pa.ListArray.from_arrays(
                    offsets, family.buckets(unit_vectors, tables).ravel()
                )
                sketches = build_sketches(unit_vectors).cast(pa.binary())
                yield rows.select(["node", "size"]).append_column(
                    "sketch", sketches
                ).append_column("buckets", buckets)

    def filter_candidates(tile: Tile) -> pa.RecordBatch:
        return tile.rows.select(["node", *BUCKET_COLS]).filter(
            compute_candidate_mask(tile, threshold)
        )

    with_size_df = nodes_df.select("node", "vector", F.size("vector").alias("size"))
    hashed_df = with_size_df.mapInArrow(
        hash_vectors, "node long, size int, sketch binary, buckets array<int>"
    )
    entries_df = materialize(hashed_df).select(
        "node", "size", "sketch", F.posexplode("buckets").alias("table", "bucket")
    )
    entries_df = entries_df.withColumn("table", F.col("table") + tables.start)
    candidates_df = compare_in_buckets(
        entries_df,
        BUCKET_COLS,
        block_rows,
        filter_candidates,
        "node long, bucket int, table int, size int",
    )
    node_buckets_df = candidates_df.groupBy("node").agg(
        F.collect_set(F.struct(*BUCKET_COLS)).alias("buckets")
    )
    return Lookup(node_buckets_df, ["node"], unique_facts=True)


def _verify_cosine_pairs(
    tile: Tile, *, family: LSHFamily, threshold: float
) -> pa.RecordBatch:
    """Verify a tile's pairs by exact cosine similarity, counting each only in the first table in which it collides.

    The few linked vectors are rehashed for this check, which is cheaper than shuffling all bucket ids with every copy.
    """
    nodes = tile.rows["node"].to_numpy()
    duplicate_counts = tile.rows["copies"].to_numpy()
    unit_vectors = _l2_normalize(tile.rows["vector"])
    table_idx = tile.rows["table"][0].as_py()
    prior_buckets = np.zeros((table_idx, len(nodes)), np.int32)
    is_hashed = np.zeros(len(nodes), bool)
    union_find = UnionFind(len(nodes))
    neighbor_counts = np.zeros(len(nodes), np.int64)
    step = max(COSINES_PER_STEP // len(nodes), 1)
    for start in range(0, tile.left.stop, step):
        right_start = max(tile.right.start, start + 1)
        left_idx, right_idx = np.nonzero(
            unit_vectors[tile.left][start : start + step] @ unit_vectors[right_start:].T
            >= threshold
        )
        pairs = np.stack([left_idx + start, right_idx + right_start])
        pairs = pairs[:, pairs[0] < pairs[1]]
        if table_idx and len(unhashed := np.unique(pairs[~is_hashed[pairs]])):
            prior_buckets[:, unhashed], is_hashed[unhashed] = (
                family.buckets(unit_vectors[unhashed], range(table_idx)).T,
                True,
            )
        for buckets in prior_buckets:
            pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
        np.add.at(neighbor_counts, pairs.ravel(), duplicate_counts[pairs[::-1]].ravel())
        union_find.link(*pairs)
    return pa.record_batch(
        {
            "node": nodes,
            "other": union_find.smallest(nodes),
            "partners": neighbor_counts,
        }
    ).filter(neighbor_counts > 0)


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as a matrix of unit rows. Max-abs scaling first avoids overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given the width-to-distance ``ratio``."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(
        2 / math.pi
    ) / ratio * -math.expm1(-(ratio**2) / 2)
