"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints are within a small Hamming distance."""

import math
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.llm.arrays import iter_bounded_slices, concat_ranges
from galeframe.llm.components import UnionFind, assign_component_ids
from galeframe.llm.pigeonhole import (
    FINGERPRINT_BITS,
    BitPartition,
    enumerate_flip_masks,
    build_bitmask,
    plan_partitions,
)
from galeframe.llm.text import id_and_text_columns, map_texts
from galeframe.llm.tiles import Tile, compare_in_buckets
from galeframe.operators.skew import lookup_join
from galeframe.runtime.workspace import materialize

HASH_SEED = 42
BUCKET_ROWS = 8192
# Small enough that the per-bit counts of one step fit in a uint16.
SHINGLES_PER_STEP = 2**15
CANDIDATES_PER_STEP = 2**20


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute a text's fingerprint as a signed long. A bit is 1 if set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_size`` words is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_size) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(compute_fingerprints, "long", text)


def find_simhash_components(
    documents_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    The result is exact. Fingerprints are deduplicated before the search, so all empty and null texts form one
    component. Rows with the same ID are linked only by their texts. Null IDs are ignored when taking the minimum;
    a component with only null IDs has a null ``component_id``. Empty input returns no rows.
    """
    fingerprint = simhash(F.col("text"), shingle_size).alias("node")
    fingerprints_df = materialize(
        documents_df.select(id_and_text_columns()).select("doc_id", fingerprint)
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("smallest_id"), F.count("*").alias("copies")
        )
    )
    components_df = assign_component_ids(
        nodes_df, find_hamming_edges(nodes_df.select("node"), max_distance)
    )
    duplicates_df = components_df.filter(
        (F.col("copies") > 1) | ~F.col("component_id").eqNullSafe(F.col("smallest_id"))
    )
    return lookup_join(
        fingerprints_df, duplicates_df.select("node", "component_id"), ["node"]
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_hamming_edges(
    nodes_df: DataFrame, max_distance: int, rows_per_bucket: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``(node, other)`` that yield the same connected components as all pairs within ``max_distance``.

    ``node`` holds distinct fingerprints. The leading bits of each bit partition route them to buckets of about
    ``rows_per_bucket`` rows: for each allowed flip mask, a fingerprint is co-located with those whose routing bits
    differ by exactly that mask. The remaining bits are probed within the bucket, and every candidate pair is
    verified on all 64 bits.
    """
    partitions = plan_partitions(nodes_df, max_distance)
    routing_bits = math.ceil(math.log2(max(nodes_df.count() / rows_per_bucket, 1)))
    routes_sql = ", ".join(
        f"named_struct('partition', {partition_index}, 'routing', {build_bitmask(bits[:routing_bits])}L, 'flip', {flip_mask}L)"
        for partition_index, (bits, threshold) in enumerate(partitions)
        for flip_mask in enumerate_flip_masks(bits[:routing_bits], threshold)
    )
    routing_key = F.col("node").bitwiseAND(F.col("routing"))
    routed_df = nodes_df.select(
        "node", F.inline(F.expr(f"array({routes_sql})"))
    ).select(
        "node",
        "partition",
        "flip",
        F.least(routing_key, routing_key.bitwiseXOR(F.col("flip"))).alias("home"),
    )
    probe_fn = partial(
        _probe_and_verify,
        partitions=partitions,
        routing_bits=routing_bits,
        max_distance=max_distance,
    )
    return compare_in_buckets(
        routed_df,
        ["home", "flip", "partition"],
        4 * rows_per_bucket,
        probe_fn,
        "node long, other long",
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_STEP].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _probe_and_verify(
    tile: Tile, *, partitions: list[BitPartition], routing_bits: int, max_distance: int
) -> pa.RecordBatch:
    bits, threshold = partitions[tile.rows["partition"][0].as_py()]
    routing_distance = (tile.rows["flip"][0].as_py() % 2**FINGERPRINT_BITS).bit_count()
    nodes = tile.rows["node"].to_numpy()
    local_bits = bits[routing_bits:]
    keys = nodes & build_bitmask(bits)
    left_order, right_order = (
        side.start + keys[side].argsort() for side in (tile.left, tile.right)
    )
    probe_keys = keys[left_order] ^ tile.rows["flip"][0].as_py()
    index_keys = keys[right_order]
    union_find = UnionFind(len(nodes))
    for flip_mask in enumerate_flip_masks(local_bits, threshold - routing_distance):
        match_starts = index_keys.searchsorted(probe_keys ^ flip_mask)
        match_counts = (
            index_keys.searchsorted(probe_keys ^ flip_mask, "right") - match_starts
        )
        for chunk in iter_bounded_slices(match_counts, CANDIDATES_PER_STEP):
            src = left_order[chunk].repeat(match_counts[chunk])
            dst = right_order[concat_ranges(match_starts[chunk], match_counts[chunk])]
            is_edge = (src < dst) & (
                np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64))
                <= max_distance
            )
            union_find.link(src[is_edge], dst[is_edge])
    component_min = union_find.smallest(nodes)
    return pa.record_batch({"node": nodes, "other": component_min}).filter(
        nodes != component_min
    )
