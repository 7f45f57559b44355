"""Small NumPy and Arrow helpers for the kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def to_binary_array(values: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    values = values.cast(pa.large_binary())
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def buffers(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets at which they start and end."""
    values = to_binary_array(values)
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of `buffers`. The offsets count items of `data`, whatever their type."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    content = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, bounds, content]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """0 and the running totals of `sizes`."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the index of the stretch between two offsets that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many of each, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that the given ones cover; spans that touch become one."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[apart + 1]), np.append(ends[apart], ends[-1:])


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """A mask of the rows that differ from the row before in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def rank_within_groups(groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, among the rows of its group in the order of these columns."""
    in_order = np.lexsort((*reversed(order), groups))
    places = np.empty(len(groups), np.int64)
    places[in_order] = np.arange(len(groups)) - np.searchsorted(
        groups[in_order], groups[in_order]
    )
    return places


def iter_chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut a row of stretches into spans of about `size` items, never inside a stretch."""
    cuts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist()
    return zip(cuts, [*cuts[1:], len(offsets) - 1])


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit values."""
    mixed = first * _HASH_MULTIPLIER
    mixed += second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _reduce_windows_by_doubling(
    values: np.ndarray, length: int, merge, reach: int = 1
) -> np.ndarray:
    """Fold every window of `length` from values that each stand for `reach` items."""
    while reach < length:
        step = min(reach, length - reach)
        values = merge(values[:-step], values[step:])
        reach += step
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive hashes."""
    return _reduce_windows_by_doubling(hashes, length, combine)


def rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    """The least value in each run of `length` consecutive values."""
    return _reduce_windows_by_doubling(values, length, np.minimum)


def read_big_endian_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """At each position, the next `width` bytes (at most 8) as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=(1,))
    return words.astype(np.uint64) >> np.uint64(64 - 8 * width)


def hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of `length` bytes in `data`."""
    width = min(length, 8)
    words = read_big_endian_windows(data, width)
    return _reduce_windows_by_doubling(
        combine(words, _HASH_MULTIPLIER), length, combine, width
    )
