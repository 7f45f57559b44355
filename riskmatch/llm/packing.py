"""Pack tokenised documents into training sequences using best-fit decreasing and local search.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, and each group is packed with best-fit decreasing. If that misses the lower bound,
underfull sequences swap pieces for as long as this increases the sum of their squared loads. That
objective favours moving tokens from emptier to fuller sequences, until some are left empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.text_encoder import TextEncoder
from riskmatch.llm.texts import iter_text_chunks, unique_column_name, utf8
from riskmatch.llm.word_cache import cache_per_worker
from riskmatch.sources.files import stage

CAPACITY = 4096

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each `text`, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `ids` (32-bit little-endian); other
    columns are ignored. A null or empty text yields only `eos_id`. Null document ids are preserved,
    duplicate rows are tokenised separately, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer_json, TextEncoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker retains memory freed by earlier tasks; release it before tokenising.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in batches:
            texts = arrays.to_binary_array(batch["text"])
            for start, stop in iter_text_chunks(texts):
                ids, offsets = get_encoder().ids(texts[start:stop])
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                piece_idx = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
                lengths = np.minimum(
                    doc_lengths[row_idx] - piece_idx * capacity, capacity
                )
                id_bytes = arrays.from_buffers(
                    ids, arrays.sizes_to_offsets(lengths)
                ).cast(pa.binary())
                columns = [
                    piece_idx.astype(np.int32),
                    piece_idx * capacity,
                    lengths,
                    id_bytes,
                ]
                yield pa.record_batch(
                    [batch["doc_id"].take(start + row_idx), *columns],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_size: int = 32_768
) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to rows with `length` from 1 to `capacity`.

    Each task packs about `group_size` pieces, which costs at most one partially filled sequence per
    group compared with packing globally. The search stops only at the lower bound or at a local
    optimum, and only the lengths are sent to it. Ties and duplicate rows are separate pieces,
    existing columns with the output names are overwritten, and empty input gives empty output.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    pieces = stage(pieces)
    n_groups = max(math.ceil(pieces.count() / group_size), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(row_id_col)
        lengths = group["length"].to_numpy()
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"every length must be from 1 to {capacity}")
        bins = pack_lengths(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        bin_offsets = arrays.sizes_to_offsets(list(map(len, bins)))
        bin_ids = arrays.offsets_to_segment_ids(bin_offsets)
        token_offsets = arrays.sizes_to_offsets(lengths[order])
        sequence_ids = bin_ids * n_groups + group["group"][0].as_py()
        offsets = token_offsets[:-1] - token_offsets[bin_offsets][bin_ids]
        return pa.table(
            [group[row_id_col].take(order), sequence_ids, offsets],
            [row_id_col, "sequence_id", "offset"],
        )

    lengths = pieces.select(
        row_id_col,
        "length",
        F.pmod(F.xxhash64(row_id_col), F.lit(n_groups)).alias("group"),
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, f"{row_id_col} long, sequence_id long, offset long"
    )
    return pieces.join(assignments, row_id_col).drop(row_id_col)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `ids`, `doc_ids` and their `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack `lengths` into bins and return the item indices in each bin."""
    bins = best_fit_decreasing(lengths, capacity)
    lower_bound = math.ceil(sum(lengths) / capacity)
    while len(bins) > lower_bound and _improve_bins(bins, lengths, capacity):
        bins = [items for items in bins if items]
    return bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        pos = bisect_left(open_bins, (lengths[item], 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def _iter_item_subsets(
    items: list[int], lengths: Sequence[int]
) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Yield (total length, items) for subsets of one or two items, deduplicated by item lengths."""
    items_by_length = defaultdict(list)
    for item in items:
        items_by_length[lengths[item]].append(item)
    for length, same_length_items in items_by_length.items():
        yield length, (same_length_items[0],)
    for length_a, length_b in combinations_with_replacement(items_by_length, 2):
        if items_by_length[length_a][0] != items_by_length[length_b][-1]:
            yield length_a + length_b, (
                items_by_length[length_a][0],
                items_by_length[length_b][-1],
            )


class _SwapCandidates:
    """Swappable item subsets of one size, indexed by total length, with the emptiest donor last."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
        self.lengths: list[int] = []

    def add(self, length: int, donor: int, items: tuple[int, ...]) -> None:
        if length not in self.by_length:
            insort(self.lengths, length)
        self.by_length[length].append((donor, items))

    def longest(self, lower: int, upper: int, is_valid):
        """Return (length, donor, items) of the longest valid candidate in (lower, upper], if any."""
        while (pos := bisect_right(self.lengths, upper) - 1) >= 0 and self.lengths[
            pos
        ] > lower:
            candidates = self.by_length[self.lengths[pos]]
            while candidates and not is_valid(*candidates[-1]):
                candidates.pop()
            if candidates:
                return self.lengths[pos], *candidates[-1]
            del self.by_length[self.lengths.pop(pos)]
        return None


def _improve_bins(bins: list[list[int]], lengths: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from emptier ones; return whether anything changed.

    A step is a move, a one-for-one swap, or a two-for-one swap in either direction. The bin that
    gains is the fuller of the two, so each step increases the sum of squared loads.
    """
    loads = [sum(lengths[item] for item in items) for items in bins]
    underfull = [bin_id for bin_id, load in enumerate(loads) if load < capacity]
    underfull.sort(key=lambda bin_id: -loads[bin_id])
    donors = set(underfull)
    candidates = {1: _SwapCandidates(), 2: _SwapCandidates()}
    item_to_bin = {item: bin_id for bin_id in underfull for item in bins[bin_id]}
    for bin_id in underfull:
        for length, items in _iter_item_subsets(bins[bin_id], lengths):
            candidates[len(items)].add(length, bin_id, items)

    def is_valid(donor: int, items: tuple[int, ...]) -> bool:
        return donor in donors and all(item_to_bin[item] == donor for item in items)

    def find_best_step(target: int):
        free_space = capacity - loads[target]
        best = (0, None, (), ())
        for outgoing_length, outgoing in [
            (0, ()),
            *_iter_item_subsets(bins[target], lengths),
        ]:
            for size in (1, 2) if len(outgoing) == 1 else (1,):
                candidate = candidates[size].longest(
                    outgoing_length + best[0], outgoing_length + free_space, is_valid
                )
                if (
                    candidate
                    and loads[target] + candidate[0] - outgoing_length
                    > loads[candidate[1]]
                ):
                    best = (candidate[0] - outgoing_length, *candidate[1:], outgoing)
        return best

    changed = False
    for target in underfull:
        donors.remove(target)
        while bins[target] and (step := find_best_step(target))[0]:
            gain, donor, incoming, outgoing = step
            for items, source, destination in (
                (incoming, donor, target),
                (outgoing, target, donor),
            ):
                for item in items:
                    bins[source].remove(item)
                    bins[destination].append(item)
                    item_to_bin[item] = destination
            loads[target], loads[donor], changed = (
                loads[target] + gain,
                loads[donor] - gain,
                True,
            )
    return changed
