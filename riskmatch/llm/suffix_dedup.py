"""Byte-level substring deduplication using a depth-limited radix sort of suffixes.

Two suffixes with the same first `depth` bytes form a repeated window, so suffixes only need to be
sorted to that depth. The sort is most-significant-digit (MSD) first and discards a suffix as soon
as it is the only one in its group.

To distribute the sort, windows are partitioned by their anchor (minimizer): the substring with the
smallest hash, which is the same for equal windows. Adjacent windows usually share an anchor too,
and are shuffled as one segment. Anchors are counted first, because a window with a unique anchor
needs no sorting. To limit skew, the windows of an anchor that is too frequent for one task are
repartitioned by a longer anchor.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmatch.llm import arrays
from riskmatch.llm.blocks import Block, BlockRequest, ExchangeRound, run_block_protocol

_ANCHOR_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_SEGMENT_DTYPE = np.dtype([("size", "<u4"), ("repeats", "?")])
_DIGIT_BYTES = 8
# Windows are hashed in slices that fit in the CPU cache.
_SLICE_SIZE = 1 << 15
_MAX_RUN_LENGTH = 1024


class _AnchorRuns(NamedTuple):
    """Spans of window start positions that share an anchor hash, with each span's anchor count."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray

    def where(self, indexer: np.ndarray) -> _AnchorRuns:
        return _AnchorRuns(*(column[indexer] for column in self))


def remove_repeated_bytes(
    docs: DataFrame, depth: int = 200, crowd: int = 8192, block_bytes: int | None = None
) -> DataFrame:
    """Remove every byte of `text` covered by a `depth`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same document.
    Substrings never cross document boundaries and are matched on the original input. An anchor
    that occurs more than `crowd` times is replaced by a longer one, up to the whole window. Hashes
    are only used for partitioning: a byte is removed only if the sort finds an exact match for
    its window.

    Returns every row with `kept` (binary, since a removal can split a multi-byte character) and
    `removed_spans` (maximal spans as `start` and `end` byte offsets), replacing any existing
    columns with those names. Null texts are treated as empty, texts shorter than `depth` are
    unchanged, and long texts are not split. Ids are ignored, so they may be null or non-unique,
    and duplicate rows count as repeats of each other. Empty input returns an empty DataFrame.
    """
    if depth < 2 or crowd < 1:
        raise ValueError("depth must be at least 2 and crowd at least 1")
    anchor_lengths = sorted({max(depth * 8 // 25, 1), max(depth * 4 // 5, 1), depth})
    count_round = ExchangeRound(_ANCHOR_DTYPE, partial(_count_anchors, crowd=crowd), 4)
    sort_round = ExchangeRound(
        _SEGMENT_DTYPE, partial(_flag_repeated_windows, depth=depth), 1
    )
    return run_block_protocol(
        docs,
        partial(_find_repeats, depth=depth, anchor_lengths=anchor_lengths),
        [count_round] * len(anchor_lengths) + [sort_round],
        "kept binary, removed_spans array<struct<start: long, end: long>>",
        block_bytes,
    )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first `depth` bytes with another, in sorted order."""
    width = min(depth, _DIGIT_BYTES)
    digits = arrays.read_big_endian_windows(data, width)
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, width):
        digit = digits[suffixes + min(offset, depth - width)]
        is_split = arrays.run_start_mask(digit) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            suffixes = suffixes.copy()
            suffixes[to_sort], digit[to_sort] = suffixes[order], digit[order]
            is_group_start |= arrays.run_start_mask(digit)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        suffixes = suffixes[~is_singleton]
        is_group_start = is_group_start[~is_singleton]
    return suffixes


def _find_repeats(block: Block, depth: int, anchor_lengths: list[int]):
    data, offsets = arrays.buffers(block.texts)
    is_long_enough = np.diff(offsets) >= depth
    starts = offsets[:-1][is_long_enough]
    ends = offsets[1:][is_long_enough] - depth + 1

    runs_to_sort = []
    for length in anchor_lengths:
        runs = _split_by_anchor(data, starts, ends, depth, length)
        hashes, hash_indices = np.unique(runs.hashes, return_inverse=True)
        counts = np.bincount(hash_indices, runs.anchors, len(hashes))
        flags = yield BlockRequest(
            hashes, np.rec.fromarrays([hashes, counts], dtype=_ANCHOR_DTYPE)
        )
        is_repeated, is_hot_key = flags.reshape(-1, 2)[hash_indices].T
        runs_to_sort.append(runs.where(is_repeated & ~is_hot_key))
        starts = runs.starts[is_hot_key]
        ends = runs.ends[is_hot_key]
    # The remaining windows are themselves frequent, so their segments are mostly duplicates, and
    # a block sends only one copy of each.
    runs_to_sort.append(_split_by_anchor(data, starts, ends, depth, anchor_lengths[-2]))

    runs = _AnchorRuns(*map(np.concatenate, zip(*runs_to_sort)))
    runs = runs.where(np.argsort(runs.hashes, kind="stable"))
    segments = pa.array(
        _slice_bytes(data, runs.starts, runs.ends + depth - 1), pa.large_binary()
    )
    segments = segments.dictionary_encode()
    segment_ids = segments.indices.to_numpy()
    _, first_indices, n_copies = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    n_windows = runs.ends - runs.starts
    records = np.rec.fromarrays(
        [n_windows[first_indices] + depth - 1, n_copies > 1], dtype=_SEGMENT_DTYPE
    )
    flags = yield BlockRequest(runs.hashes[first_indices], records, segments.dictionary)

    flags = flags[
        arrays.ranges(
            arrays.sizes_to_offsets(n_windows[first_indices])[segment_ids], n_windows
        )
    ]
    duplicate_starts = arrays.ranges(runs.starts, n_windows)[flags]
    return _remove_spans(data, offsets, duplicate_starts, duplicate_starts + depth)


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    content = data.tobytes()
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _split_by_anchor(data, starts, ends, depth: int, length: int) -> _AnchorRuns:
    """Split the spans of window start positions wherever the `length`-byte anchor changes."""
    starts, ends = arrays.merge_spans(starts, ends)
    text = np.frombuffer(
        b"".join(_slice_bytes(data, starts, ends + depth - 1)), np.uint8
    )
    span_offsets = arrays.sizes_to_offsets(ends - starts + depth - 1)
    n_windows = max(len(text) - depth + 1, 0)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[span_offsets] = is_boundary[span_offsets[1:] - depth + 1] = True

    # Replace the low bits of each hash with its position, so ties resolve to the leftmost anchor.
    position_mask = np.uint64((1 << (_SLICE_SIZE + depth).bit_length()) - 1)
    run_starts = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, _SLICE_SIZE):
        candidates = arrays.hash_byte_windows(
            text[offset : offset + _SLICE_SIZE + depth - 1], length
        )
        packed_keys = candidates & ~position_mask | np.arange(
            len(candidates), dtype=np.uint64
        )
        min_keys = arrays.rolling_min(packed_keys, depth - length + 1)
        changes = np.flatnonzero(
            arrays.run_start_mask(min_keys)
            | is_boundary[offset : offset + len(min_keys)]
        )
        run_starts.append(changes + offset)
        hashes.append(candidates[min_keys[changes] & position_mask])
    run_starts = np.concatenate(run_starts)
    hashes = np.concatenate(hashes)

    span_indices = np.searchsorted(span_offsets, run_starts, "right") - 1
    shift = starts[span_indices] - span_offsets[span_indices]
    # Minimum hashes are biased towards small values, so rehash them before assigning buckets.
    hashes = arrays.combine(hashes, np.uint64(length))
    run_ends = np.append(run_starts, n_windows)[1:]
    runs = _AnchorRuns(
        run_starts + shift, run_ends + shift, hashes, np.ones_like(run_starts)
    )
    return _merge_periodic_runs(runs.where(runs.starts < ends[span_indices]))


def _merge_periodic_runs(runs: _AnchorRuns) -> _AnchorRuns:
    """Merge adjacent runs with equal anchors; periodic text produces one such run per period."""
    is_start = arrays.run_start_mask(runs.hashes, runs.starts // _MAX_RUN_LENGTH)
    is_start[1:] |= runs.starts[1:] != runs.ends[:-1]
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    return _AnchorRuns(
        runs.starts[is_start],
        runs.ends[bounds[1:] - 1],
        runs.hashes[is_start],
        np.diff(bounds),
    )


def _count_anchors(
    anchors: np.ndarray, senders: np.ndarray, payload: np.ndarray, crowd: int
):
    _, hash_indices = np.unique(anchors["hash"], return_inverse=True)
    totals = np.bincount(hash_indices, anchors["count"])[hash_indices]
    return np.column_stack([totals > 1, totals > crowd]).ravel(), 2


def _flag_repeated_windows(
    records: np.ndarray, senders: np.ndarray, payload: np.ndarray, depth: int
):
    """Flag the repeated windows of each segment. Segments are deduplicated before sorting."""
    segments = arrays.from_buffers(
        payload, arrays.sizes_to_offsets(records["size"])
    ).dictionary_encode()
    segment_ids = segments.indices.to_numpy()
    data, offsets = arrays.buffers(segments.dictionary)
    n_copies = np.bincount(segment_ids, 1 + records["repeats"])

    is_repeated = np.repeat(n_copies > 1, np.diff(offsets))
    suffixes = arrays.ranges(offsets[:-1], np.diff(offsets) - depth + 1)
    is_repeated[find_repeated_suffixes(data, suffixes, depth)] = True
    n_windows = records["size"].astype(np.int64) - depth + 1
    return is_repeated[arrays.ranges(offsets[segment_ids], n_windows)], n_windows


def _remove_spans(data, offsets, starts, ends) -> list[pa.Array]:
    """Return each text with the given spans removed, along with the merged spans."""
    # Shift each document by its index so that spans in adjacent documents are not merged.
    shifted_offsets = offsets + np.arange(len(offsets))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + doc_indices, ends + doc_indices)
    span_offsets = np.searchsorted(starts, shifted_offsets)
    doc_indices = arrays.offsets_to_segment_ids(span_offsets)

    kept_bytes = data[
        ~arrays.span_mask(len(data), starts - doc_indices, ends - doc_indices)
    ]
    kept_offsets = offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    spans = [starts - shifted_offsets[doc_indices], ends - shifted_offsets[doc_indices]]
    spans = pa.StructArray.from_arrays(spans, ["start", "end"])
    return [
        arrays.from_buffers(kept_bytes, kept_offsets).cast(pa.binary()),
        arrays.to_list_array(spans, span_offsets),
    ]
