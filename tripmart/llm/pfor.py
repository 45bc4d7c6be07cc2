"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block minimum. The bit width is chosen to
fit a given percentile of the deltas, and the high bits of larger deltas are stored as exceptions.
Each block has this little-endian layout::

    minimum u32, width u8, exceptions u8, high_bytes u8
    width x 16 bytes                 bit plane b holds bit b of every delta, the first in its low bit
    exceptions x (u8, high_bytes)    the value's position in the block and its bits above the width
"""

from __future__ import annotations

import math

import numpy as np

from tripmart.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
PERCENTILE = 90

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_IN_HEADER, _IN_PLANES, _IN_EXCEPTIONS = _SECTIONS = np.arange(3, dtype=np.uint8)


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte sizes. The last block is padded with its last value."""
    if not len(values):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_lengths(np.sort(deltas, axis=1)[:, rank])

    high_bits = deltas >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    exceptions = np.empty(len(positions), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high"] = (
        positions,
        high_bits[block_indices, positions],
    )

    plane_mask = _bit_plane_mask(headers)
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )

    sizes = _section_sizes(headers)
    section_ids = _byte_section_ids(sizes)
    data = np.empty(len(section_ids), np.uint8)
    data[section_ids == _IN_HEADER] = headers.view(np.uint8)
    data[section_ids == _IN_PLANES] = planes[plane_mask].ravel()
    data[section_ids == _IN_EXCEPTIONS] = exceptions.view(np.uint8)[
        _exception_byte_mask(headers)
    ]
    return data.tobytes(), sizes.sum(axis=1)


def decode_blocks(encoded: bytes, block_sizes: np.ndarray) -> np.ndarray:
    """Decode all values from a run of consecutive blocks."""
    data = np.frombuffer(encoded, np.uint8)
    starts = lengths_to_offsets(block_sizes)[:-1]
    headers = data[
        concat_ranges(starts, np.full(len(starts), _HEADER_DTYPE.itemsize))
    ].view(_HEADER_DTYPE)
    sizes = _section_sizes(headers)
    if not np.array_equal(sizes.sum(axis=1), block_sizes):
        raise ValueError("The blocks do not have the sizes that their index gives")
    section_ids = _byte_section_ids(sizes)

    plane_mask = _bit_plane_mask(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = data[section_ids == _IN_PLANES].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(plane_mask.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")

    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    exceptions = np.zeros(len(block_indices), _EXCEPTION_DTYPE)
    exceptions.view(np.uint8)[_exception_byte_mask(headers)] = data[
        section_ids == _IN_EXCEPTIONS
    ]
    deltas[block_indices, exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _exception_byte_mask(headers: np.ndarray) -> np.ndarray:
    high_bytes = np.repeat(headers["high_bytes"], headers["exceptions"])
    return (np.arange(_EXCEPTION_DTYPE.itemsize) <= high_bytes[:, None]).ravel()


def _bit_plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    plane_bytes = headers["width"].astype(int) * _PLANE_BYTES
    exception_bytes = headers["exceptions"] * (1 + headers["high_bytes"].astype(int))
    return np.column_stack(
        [np.full(len(headers), _HEADER_DTYPE.itemsize), plane_bytes, exception_bytes]
    )


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(_SECTIONS, len(sizes)), sizes.ravel())
