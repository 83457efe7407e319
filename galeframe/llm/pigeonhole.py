"""Plan Hamming searches over 64-bit fingerprints using the general pigeonhole principle (Qin et al., ICDE 2018).

If the bits are split into partitions whose thresholds ``t`` satisfy ``sum(t + 1) > distance``, two fingerprints
within ``distance`` bits differ by at most ``t`` in some partition. Any such partitioning finds all pairs;
fingerprint statistics are used to choose the cheapest one.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Partitions consist of consecutive groups of this many correlated bits, whose joint distribution is computed exactly.
GROUP_BITS = 8
# Approximate cost of a probe (a binary search and possibly a shuffled row) relative to verifying one candidate.
PROBE_COST = 4


class BitPartition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance over them for a candidate pair."""

    bits: tuple[int, ...]
    threshold: int


def build_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with exactly the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def enumerate_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return a mask for every combination of up to ``max_flips`` of ``bits``."""
    return [
        build_bitmask(flipped_bits)
        for num_flips in range(max_flips + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]


def plan_partitions(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Plan the cheapest exact search of a single-column DataFrame of distinct fingerprints, without sampling."""
    cooccurrences = _sum_over_fingerprints(
        fingerprints,
        _count_bit_cooccurrences,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    order = order_bits_by_correlation(cooccurrences)
    histograms = _sum_over_fingerprints(
        fingerprints,
        partial(_compute_group_histograms, order=order),
        (FINGERPRINT_BITS // GROUP_BITS, 2**GROUP_BITS),
    )
    return allocate_thresholds(order, histograms, max_distance)


def order_bits_by_correlation(cooccurrences: np.ndarray) -> list[int]:
    """Order all bit positions greedily, each time picking the bit most correlated with the last few picked.

    ``cooccurrences`` counts the fingerprints with both bits set; its last row and column represent a constant 1.
    """
    joint_probs = cooccurrences / max(cooccurrences[-1, -1], 1)
    covariance = joint_probs[:-1, :-1] - np.outer(
        joint_probs[-1, :-1], joint_probs[-1, :-1]
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    order = [int(abs_correlation.max(axis=1).argmax())]
    while len(order) < FINGERPRINT_BITS:
        scores = abs_correlation[order[-GROUP_BITS:]].sum(axis=0)
        scores[order] = -1
        order.append(int(scores.argmax()))
    return order


def allocate_thresholds(
    order: Sequence[int], histograms: np.ndarray, max_distance: int
) -> list[BitPartition]:
    """Split ``order`` into partitions and allocate thresholds, minimizing expected cost by dynamic programming.

    The state is the number of bit groups used and the running sum of ``threshold + 1``. A partition's cost is its
    probe cost plus its expected candidates per fingerprint. Partitions with threshold -1 are never searched and
    are omitted.
    """
    num_fingerprints = histograms[0].sum()
    distance_probs = [
        _hamming_distance_distribution(histogram) for histogram in histograms
    ]
    best_plans: list[dict[int, tuple[float, list[BitPartition]]]] = [{0: (0.0, [])}]
    for end in range(1, len(histograms) + 1):
        best_plans.append({})
        for start in range(end):
            bits = tuple(order[start * GROUP_BITS : end * GROUP_BITS])
            probe_counts = [
                math.comb(len(bits), num_flips) for num_flips in range(len(bits) + 1)
            ]
            cost_by_distance = PROBE_COST * np.array(
                probe_counts, float
            ) + num_fingerprints * reduce(np.convolve, distance_probs[start:end])
            for used_budget, (cost, partitions) in best_plans[start].items():
                for allocation in range(max_distance + 2 - used_budget):
                    plan = cost + cost_by_distance[:allocation].sum(), [
                        *partitions,
                        BitPartition(bits, allocation - 1),
                    ]
                    best_plans[end][used_budget + allocation] = min(
                        plan, best_plans[end].get(used_budget + allocation, plan)
                    )
    return [
        partition
        for partition in best_plans[-1][max_distance + 1][1]
        if partition.threshold >= 0
    ]


def _hamming_distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of fingerprint pairs at each Hamming distance within one bit group."""
    values = np.arange(len(histogram))
    probs = histogram / max(histogram.sum(), 1)
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(probs, probs).ravel(),
    )


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    with_constant = np.column_stack([bits, np.ones(len(bits))])
    return (with_constant.T @ with_constant).astype(np.int64)


def _compute_group_histograms(bits: np.ndarray, *, order: list[int]) -> np.ndarray:
    return np.stack(
        [
            np.bincount(group, minlength=2**GROUP_BITS)
            for group in np.packbits(bits[:, order], axis=1).T
        ]
    )


def _sum_over_fingerprints(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints, unpacked into rows of bits, and sum the results."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            fingerprint_bytes = batch.column(0).to_numpy().astype("<i8").view(np.uint8)
            counts += count_fn(
                np.unpackbits(fingerprint_bytes, bitorder="little").reshape(
                    -1, FINGERPRINT_BITS
                )
            )
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    cell_counts = (
        fingerprints.mapInArrow(aggregate_partition, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    total = np.zeros(shape, np.int64)
    total.put(cell_counts.column(0).to_numpy(), cell_counts.column(1).to_numpy())
    return total
