"""Split rows into shards of near-equal byte size by histogram sort, using only DataFrame functions.

Rows are ordered by a key. Each round counts the exact bytes between candidate boundaries across all
partitions, and the next round probes only the intervals that still contain an unresolved splitter.
The counts also give each key range's starting offset within its shard, so the rows are shuffled
only once and many tasks can work on the same shard.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.llm.texts import unique_column_name, utf8
from riskmatch.operators.ordered import search_sorted
from riskmatch.session import get_shuffle_partitions
from riskmatch.sources.files import stage

ROW_OVERHEAD_BYTES = 8

# The sort key is a hash of the text followed by a hash of the id, so identical texts are adjacent.
_TEXT_BITS, _ID_BITS = 40, 20
_BITS_PER_ROUND = 10
_RANGES_PER_TASK = 4


class _Interval(NamedTuple):
    """The key range from `start` up to the next interval, with its exact byte and row counts."""

    start: int
    size: int
    rows: int


def shard_by_bytes(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add `size` (the bytes of `text` plus 8), `shard` and `slot` (contiguous from 0 in each shard).

    Each splitter lies within `tolerance` times the mean shard size of its ideal position, or else
    within half of the largest row. Identical texts share a shard unless that violates this bound.

    Null text is treated as empty, and long texts are never split. Rows with null or duplicate ids
    need no special handling; rows with the same id and text get consecutive slots in one shard.
    Existing columns with the output names are overwritten. Empty input gives empty output, and
    small inputs can leave shards empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "part")
    text_hash = F.shiftrightunsigned(F.xxhash64(utf8("text")), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    keyed = docs.withColumns(
        {
            "size": F.length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES,
            key_col: F.shiftleft(text_hash, _ID_BITS) + id_hash,
        }
    )
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    keys = stage(keyed.select(F.col(key_col).alias("key"), "size"))
    intervals = _refine_intervals(keys, n_shards, n_ranges, tolerance)
    starts, shards, first_slots = _build_task_ranges(intervals, n_shards, n_ranges)

    keyed = keyed.withColumn(
        range_col,
        search_sorted(_long_array_literal(starts), F.col(key_col), len(starts)) - 1,
    )
    offset_in_range = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    sharded = keyed.withColumns(
        {
            "shard": F.get(_long_array_literal(shards), F.col(range_col)).cast("int"),
            "slot": F.get(_long_array_literal(first_slots), F.col(range_col))
            + offset_in_range,
        }
    )
    return sharded.drop(key_col, range_col)


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write the output of `shard_by_bytes` to a new Parquet directory partitioned by shard."""
    sharded = shard_by_bytes(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)


def _refine_intervals(
    keys: DataFrame, n_shards: int, n_ranges: int, tolerance: float
) -> list[_Interval]:
    """Subdivide the key space until all splitters are resolved and no interval overloads a task.

    A round probes at most `n_shards + n_ranges` intervals, which bounds what the driver collects.
    """
    intervals, probe_starts, max_row_size = [], {0}, 0
    for shift in range(_TEXT_BITS + _ID_BITS, 0, -_BITS_PER_ROUND):
        next_shift = shift - _BITS_PER_ROUND
        probed_keys = keys.where(
            F.shiftright("key", shift).isin([start >> shift for start in probe_starts])
        )
        histogram = probed_keys.groupBy(F.shiftright("key", next_shift))
        histogram = histogram.agg(F.sum("size"), F.count("*"), F.max("size")).collect()
        max_row_size = max([max_row_size, *(row[3] for row in histogram)])
        subintervals = [
            _Interval(prefix << next_shift, size, rows)
            for prefix, size, rows, _ in histogram
        ]
        intervals = sorted(
            [interval for interval in intervals if interval.start not in probe_starts]
            + subintervals
        )

        byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
        unresolved_starts = {
            intervals[idx].start
            for idx, left_gap, right_gap in _locate_splitters(byte_offsets, n_shards)
            if min(left_gap, right_gap) > tolerance * byte_offsets[-1] / n_shards
            and (next_shift > _ID_BITS or intervals[idx].size > max_row_size)
        }
        max_interval_size = max(byte_offsets[-1] / n_ranges, max_row_size)
        probe_starts = {
            interval.start
            for interval in subintervals
            if interval.rows > 1
            and (
                interval.start in unresolved_starts or interval.size > max_interval_size
            )
        }
        if not probe_starts:
            break
    return intervals


def _locate_splitters(byte_offsets: list[int], n_shards: int):
    """Yield each ideal splitter's interval index and its distances from both ends of the interval."""
    for shard in range(1, n_shards if byte_offsets[-1] else 0):
        ideal_offset = byte_offsets[-1] * shard / n_shards
        idx = bisect_right(byte_offsets, ideal_offset) - 1
        yield idx, ideal_offset - byte_offsets[idx], byte_offsets[
            idx + 1
        ] - ideal_offset


def _build_task_ranges(
    intervals: list[_Interval], n_shards: int, n_ranges: int
) -> list[list[int]]:
    """Merge intervals into task-sized ranges and return their start keys, shards and first slots."""
    byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
    splitters = [
        idx + (right_gap < left_gap)
        for idx, left_gap, right_gap in _locate_splitters(byte_offsets, n_shards)
    ]
    ranges = []
    current_shard = None
    slot = 0
    range_size = 0
    for idx, interval in enumerate(intervals):
        shard = bisect_right(splitters, idx)
        if shard != current_shard:
            slot = 0
        if (
            shard != current_shard
            or range_size + interval.size > byte_offsets[-1] / n_ranges
        ):
            ranges.append((interval.start, shard, slot))
            current_shard, range_size = shard, 0
        slot = slot + interval.rows
        range_size = range_size + interval.size
    return [list(column) for column in zip(*ranges or [(0, 0, 0)])]


def _long_array_literal(values: list[int]) -> Column:
    """Build a constant array from one JSON string, because a literal per value is slow to build."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
