"""4-bit quantized vector sketches, which are precise enough to prune most dissimilar pairs.

A sketch stores its angular quantization error as ``ERROR``, followed by the quantized components.
Angles satisfy the triangle inequality, so pruning by sketch produces no false negatives.
"""

import math

import numpy as np
import pyarrow as pa

from galeframe.llm.arrays import to_binary_array, flatten_binary_array
from galeframe.llm.tiles import Tile

ERROR = np.dtype("<f4")
MAX_QUANTIZATION_LEVEL = 7
# Upper bound on the float32 rounding error of a cosine similarity.
ROUNDING_TOLERANCE = 1e-3
COSINES_PER_STEP = 2**19


def build_sketches(unit_vectors: np.ndarray) -> pa.LargeBinaryArray:
    """Quantize unit vectors of the same dimension into packed sketches."""
    quantized = np.rint(
        unit_vectors
        * (MAX_QUANTIZATION_LEVEL / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    errors = np.arccos(
        np.minimum(
            (unit_vectors * quantized).sum(axis=1) / np.linalg.norm(quantized, axis=1),
            1,
        )
    ).astype(ERROR)
    nibbles = (
        np.pad(quantized, ((0, 0), (0, unit_vectors.shape[1] % 2)))
        + MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    packed = np.hstack(
        [errors[:, None].view(np.uint8), nibbles[:, 0::2] << 4 | nibbles[:, 1::2]]
    )
    return to_binary_array(
        packed.tobytes(), np.arange(len(packed) + 1) * packed.shape[1]
    )


def compute_candidate_mask(tile: Tile, threshold: float) -> np.ndarray:
    """Return a mask of rows whose ``sketch`` allows a cosine similarity >= ``threshold`` in any of the tile's pairs."""
    unit_vectors, errors = _unpack_sketches(tile.rows["sketch"])
    max_angles = math.acos(np.clip(threshold, -1, 1)) + errors + errors.max()
    min_cosines = np.cos(np.minimum(max_angles, np.pi)) - ROUNDING_TOLERANCE
    is_candidate = np.zeros(len(errors), bool)
    batch_size = max(COSINES_PER_STEP // len(errors), 1)
    for start in range(0, tile.left.stop, batch_size):
        left = slice(start, min(start + batch_size, tile.left.stop))
        right_start = max(tile.right.start, start)
        is_close = (
            unit_vectors[left] @ unit_vectors[right_start:].T >= min_cosines[left, None]
        )
        if right_start == start:
            np.fill_diagonal(is_close, False)
        is_candidate[left] |= is_close.any(axis=1)
        is_candidate[right_start:] |= is_close.any(axis=0)
    return is_candidate


def _unpack_sketches(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized quantized vectors (even-indexed components first) and their angular errors."""
    data, _ = flatten_binary_array(sketches.cast(pa.large_binary()))
    errors, packed = np.hsplit(
        np.frombuffer(data, np.uint8).reshape(len(sketches), -1), [ERROR.itemsize]
    )
    quantized = (
        np.hstack([packed >> 4, packed & 15]).astype(np.float32)
        - MAX_QUANTIZATION_LEVEL
    )
    return (
        quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
        errors.copy().view(ERROR).ravel(),
    )
