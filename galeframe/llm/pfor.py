"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values (Zukowski et al., ICDE 2006).

Each block stores 128 values as deltas from the block minimum:

======================  ===================================================================================
header                  ``HEADER_DTYPE``: the minimum, the bit width, and the count and size of exceptions
``width`` * 16 bytes    the low bits of the deltas as consecutive bit planes, least significant first
exceptions              for each delta that needs more bits, its position and its ``high_bytes`` high part
======================  ===================================================================================

Encoding and decoding are vectorized: blocks are laid out as equal-length rows, and a mask selects the used bytes.
"""

import math

import numpy as np

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, and return the encoded blocks and each block's size in bytes.

    The last block is padded with the last value. Each block uses the smallest bit width that fits ``percentile``
    percent of its deltas.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), mode="edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    base = sorted_blocks[:, 0]
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["base"] = base
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - base
    )
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - base) - headers["width"] + 7
    ) // 8

    deltas = blocks - base[:, None]
    high_bits = deltas >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    rows, planes, exceptions, used_mask = _allocate_block_layout(headers)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (deltas & (1 << bit)) != 0, bitorder="little"
        ).reshape(-1, PLANE_BYTES)
    exception_mask = _prefix_mask(headers["exceptions"])
    exceptions["position"][exception_mask], exceptions["high"][exception_mask] = (
        positions,
        high_bits[block_indices, positions],
    )
    return rows[used_mask].tobytes(), np.count_nonzero(used_mask, axis=1)


def decode_blocks(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more blocks starting at the given byte offsets. The blocks must span all of ``data``."""
    encoded = np.frombuffer(data, np.uint8)
    headers = (
        encoded[block_offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    rows, planes, exceptions, used_mask = _allocate_block_layout(headers)
    rows[used_mask] = encoded

    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], bitorder="little").reshape(
            -1, BLOCK_SIZE
        )
    exception_mask = _prefix_mask(headers["exceptions"])
    block_indices = exception_mask.nonzero()[0]
    patches = exceptions[exception_mask]
    deltas[block_indices, patches["position"]] |= (
        patches["high"] << headers["width"][block_indices]
    )
    return (deltas + headers["base"][:, None]).ravel()


def _allocate_block_layout(headers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return block rows with only the headers set, views of their planes and exceptions, and the used-byte mask."""
    num_blocks = len(headers)
    exception_byte_mask = (
        np.arange(EXCEPTION_DTYPE.itemsize) <= headers["high_bytes"][:, None, None]
    )
    used_mask = np.hstack(
        [
            np.ones((num_blocks, HEADER_DTYPE.itemsize), bool),
            _prefix_mask(headers["width"]).repeat(PLANE_BYTES, axis=1),
            (
                _prefix_mask(headers["exceptions"])[:, :, None] & exception_byte_mask
            ).reshape(num_blocks, -1),
        ]
    )
    rows = np.zeros(used_mask.shape, np.uint8)
    max_width = int(headers["width"].max())
    header_bytes, planes, exceptions = np.hsplit(
        rows, [HEADER_DTYPE.itemsize, HEADER_DTYPE.itemsize + max_width * PLANE_BYTES]
    )
    header_bytes[:] = headers.view(np.uint8).reshape(num_blocks, -1)
    return (
        rows,
        planes.reshape(num_blocks, max_width, PLANE_BYTES),
        exceptions.view(EXCEPTION_DTYPE),
        used_mask,
    )


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a boolean matrix in which the first ``counts[i]`` elements of row ``i`` are true."""
    return np.arange(counts.max()) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1]
