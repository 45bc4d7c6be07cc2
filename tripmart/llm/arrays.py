"""NumPy and Arrow helpers for vectorized processing within a single task."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

_MAX_LETTER_CODE_POINT = 0x3FFFF
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with total weight at most ``limit``; an oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, splitting runs at each offset."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[:-1] & mask[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash of each non-empty span, reading eight bytes at a time."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)

    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, counts)
    offset = 8 * concat_ranges(np.ones_like(counts), counts)
    chunks = (
        u64_view[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
    )
    np.add.at(hashes, span, mix64(mix64(chunks) + offset.astype(np.uint64)))
    return mix64(hashes)


def encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 16-bit character codes and the offset of each text.

    Letters and combining marks map to their lowercase code. All other characters map to 0.
    """
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast("binary").to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return _build_letter_table().take(code_points, mode="clip"), lengths_to_offsets(
        list(map(len, decoded))
    )


@cache
def _build_letter_table() -> np.ndarray:
    table = np.zeros(_MAX_LETTER_CODE_POINT + 2, np.uint16)
    for code_point in range(_MAX_LETTER_CODE_POINT + 1):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            # Map letters above U+FFFF into the surrogate range, which decoded text never uses.
            table[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
    return table


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in first-seen order and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table from 64-bit hashes to numbers, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> SortedHashTable:
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(hashes.shape, default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)
