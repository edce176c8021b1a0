"""Array utilities used within a task: hashing, ragged arrays, and conversion between NumPy and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 output function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. A single prefix sum supports any window width."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), self._BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(self._BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows that begin at ``starts``."""
        return splitmix64(
            (self._sums[starts + width] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row. The offsets must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal elements, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into consecutive chunks of total size at most ``max_size``. An oversized row gets its own chunk."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sort_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes by their high bits, returning the sort indices and the sorted high bits.

    The low bits of each hash are replaced by its index, because a plain sort is several times faster than argsort.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    return (keys & (1 << index_bits) - 1).view(np.int64), keys >> index_bits


def find_first_occurrences(
    hashes: np.ndarray, equals: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the index of each item's first occurrence.

    Hashes only generate candidate index pairs, which ``equals`` verifies, so collisions do not affect the result.
    """
    first_indices = np.arange(len(hashes))
    order, keys = sort_by_hash(hashes)
    while len(order):
        candidates = np.flatnonzero(~run_starts(keys))
        group_offsets = run_offsets(keys[candidates])
        group_heads = np.repeat(
            order[candidates[group_offsets[:-1]] - 1], np.diff(group_offsets)
        )
        order, keys = order[candidates], keys[candidates]
        is_match = equals(order, group_heads)
        first_indices[order[is_match]] = group_heads[is_match]
        order, keys = order[~is_match], keys[~is_match]
    return first_indices


def span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = (
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(stops, minlength=size)[:size]
    )
    return np.cumsum(deltas) > 0


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array with one element per row, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary_array``, returning values and offsets. Also accepts strings; nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
