"""K2-treap representation of a sparse matrix (Brisaboa, de Bernardo, Konow and Navarro, 2014).

The matrix is stored as a quadtree. Each non-empty cell stores its maximum point and distributes the
remaining points among its four quadrants, so a cell's value is an upper bound for its subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskmatch.llm import arrays

# The serialised format has four byte strings per tree level.
_N_SECTIONS = 4
# Minimum number and fraction of a query's ranges to expand per iteration; the larger applies.
_LEAST_OPENED, _SHARE_OPENED = 16, 0.5


def serialise_treap(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> list[bytes]:
    """Serialise a non-empty sparse matrix. All three arrays must hold non-negative integers.

    Each level stores, in the narrowest dtype that fits, the row and column of each cell's point
    relative to the cell and the delta from the parent's value, followed by a four-bit child mask
    per parent. No pointers are needed because counting the set bits locates a cell's children.
    """
    z_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(z_codes)
    z_codes = z_codes[order]
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    keys = values.astype(np.int64) << 32 | np.arange(len(z_codes))
    height = int(max(rows.max(), columns.max())).bit_length()

    sections, parent_level = [], None
    for shift in range(height, -1, -1):
        cell_starts = np.flatnonzero(arrays.run_start_mask(z_codes >> 2 * shift))
        cells = z_codes[cell_starts] >> 2 * shift
        max_keys = np.maximum.reduceat(keys, cell_starts)
        argmax = max_keys & 0xFFFFFFFF
        maxima = max_keys >> 32
        mask = (1 << shift) - 1
        if parent_level is None:
            deltas, child_bitmap = maxima, bytes([height])
        else:
            parent = np.searchsorted(parent_level[0], cells >> 2)
            has_child = np.zeros(4 * len(parent_level[0]), bool)
            has_child[4 * parent + (cells & 3)] = True
            deltas = parent_level[1][parent] - maxima
            child_bitmap = np.packbits(has_child).tobytes()
        sections += [
            *map(_encode_uints, (rows[argmax] & mask, columns[argmax] & mask, deltas)),
            child_bitmap,
        ]
        remaining = keys != np.repeat(max_keys, np.diff(cell_starts, append=len(keys)))
        z_codes = z_codes[remaining]
        keys = keys[remaining]
        parent_level = (cells, maxima)
        if not len(z_codes):
            break
    return sections


class QueryBatch(NamedTuple):
    """A batch of weighted row sets, where query `i` spans `offsets[i]` to `offsets[i + 1]`."""

    rows: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


class _ColumnRanges(NamedTuple):
    """Ranges of 2^`shift` columns, each with one query's traversal paths that intersect it.

    A path pairs a query term with a position in `places`. Position 2c is cell c, which the term's
    row intersects. Position 2c + 1 is the single point that ancestor cell c stores in that row.
    """

    query: np.ndarray
    shift: np.ndarray
    bound: np.ndarray
    n_paths: np.ndarray
    terms: np.ndarray
    places: np.ndarray

    def where(self, mask: np.ndarray) -> _ColumnRanges:
        path_mask = np.repeat(mask, self.n_paths)
        return _ColumnRanges(
            *(field[mask] for field in self[:4]),
            self.terms[path_mask],
            self.places[path_mask],
        )


class K2Treap:
    """A deserialised K2-treap for top-k search. Cells are numbered in level order from the root."""

    def __init__(self, sections: Sequence[bytes]):
        self.height = sections[_N_SECTIONS - 1][0]
        levels = [[_decode_uints(data, 1) for data in sections[: _N_SECTIONS - 1]]]
        child_masks = []
        for i in range(_N_SECTIONS, len(sections), _N_SECTIONS):
            rows, columns, values = levels[-1]
            bits = np.frombuffer(sections[i + _N_SECTIONS - 1], np.uint8)
            child_masks.append(np.unpackbits(bits, count=4 * len(rows)).view(bool))
            parent, quadrant = np.divmod(np.flatnonzero(child_masks[-1]), 4)
            row, column, delta = (
                _decode_uints(data, len(parent))
                for data in sections[i : i + _N_SECTIONS - 1]
            )
            shift = self.height - len(levels)
            row |= (rows[parent] >> shift & ~1 | quadrant >> 1) << shift
            column |= (columns[parent] >> shift & ~1 | quadrant & 1) << shift
            levels.append([row, column, values[parent] - delta])
        self.rows, self.columns, self.values = map(np.concatenate, zip(*levels))
        has_child = np.concatenate(
            [*child_masks, np.zeros(4 * len(levels[-1][0]), bool)]
        )
        # The root is never a child, so index 0 is a safe sentinel for an empty quadrant.
        self.children = np.cumsum(has_child, dtype=np.int32) * has_child

    def top(self, queries: QueryBatch, k: int, min_scores: np.ndarray) -> np.ndarray:
        """Return (query, column, score) rows that include each query's top `k` weighted sums.

        Runs a branch-and-bound search that traverses all of a query's rows together, bisecting a
        column range at each step. The maxima of the current cells give an upper bound on every
        score in the range. Ranges with the highest bounds are expanded first, and a range is
        pruned once its bound is below the query's minimum score or its current k-th best score.
        Ties are kept. Weights must be non-negative.
        """
        n_queries = len(min_scores)
        n_terms = len(queries.rows)
        root_paths = np.arange(n_terms, dtype=np.int32), np.zeros(n_terms, np.int32)
        root_ranges = np.arange(n_queries), np.full(n_queries, self.height, np.int32)
        frontier = self._bounded(
            queries, *root_ranges, np.diff(queries.offsets), *root_paths
        )
        results = np.zeros((0, 3), np.int64)
        min_scores = np.maximum(min_scores, 1)
        while len(frontier.query):
            is_leaf = frontier.shift == 0
            hits = np.flatnonzero(
                is_leaf & (frontier.bound >= min_scores[frontier.query])
            )
            cells = (
                frontier.places[arrays.sizes_to_offsets(frontier.n_paths)[hits]] >> 1
            )
            new_results = [
                frontier.query[hits],
                self.columns[cells],
                frontier.bound[hits],
            ]
            results = np.vstack([results, np.column_stack(new_results)])
            kth = results[
                arrays.rank_within_groups(results[:, 0], -results[:, 2]) == k - 1
            ]
            min_scores[kth[:, 0]] = kth[:, 2]
            results = results[results[:, 2] >= min_scores[results[:, 0]]]

            active = ~is_leaf & (frontier.bound >= min_scores[frontier.query])
            query = frontier.query[active]
            to_expand = active.copy()
            quota = np.maximum(np.bincount(query) * _SHARE_OPENED, _LEAST_OPENED)
            to_expand[active] = (
                arrays.rank_within_groups(query, -frontier.bound[active]) < quota[query]
            )
            halves = self._halves(queries, frontier.where(to_expand))
            frontier = _ColumnRanges(
                *map(np.concatenate, zip(frontier.where(active & ~to_expand), *halves))
            )
        return results

    def _halves(
        self, queries: QueryBatch, ranges: _ColumnRanges
    ) -> list[_ColumnRanges]:
        """Split each range into its left and right halves."""
        shift = np.repeat(ranges.shift - 1, ranges.n_paths)
        cells = ranges.places >> 1
        rows = queries.rows.take(ranges.terms)
        is_cell = ranges.places & 1 == 0
        children = self.children.reshape(-1, 2).take(
            2 * cells + (rows >> shift & 1), axis=0
        )
        row_matches = np.flatnonzero(self.rows.take(cells) == rows)
        point_halves = self.columns[cells[row_matches]] >> shift[row_matches] & 1
        slot_offsets = 2 * arrays.sizes_to_offsets(ranges.n_paths)

        halves = []
        for half in (0, 1):
            # Each path gets two slots, since it can continue to both a child and its own cell's point.
            positions = np.zeros(2 * len(cells), np.int32)
            points = row_matches[point_halves == half]
            positions[::2] = 2 * children[:, half] * is_cell
            positions[2 * points + 1] = ranges.places[points] | 1
            occupied = np.flatnonzero(positions > 0)
            n_paths = np.diff(np.searchsorted(occupied, slot_offsets))
            paths = n_paths, ranges.terms.take(occupied >> 1), positions.take(occupied)
            halves.append(
                self._bounded(queries, ranges.query, ranges.shift - 1, *paths)
            )
        return halves

    def _bounded(
        self, queries: QueryBatch, query, shift, n_paths, terms, positions
    ) -> _ColumnRanges:
        term_bounds = queries.weights.take(terms) * self.values.take(positions >> 1)
        bounds = np.diff(
            arrays.sizes_to_offsets(term_bounds)[arrays.sizes_to_offsets(n_paths)]
        )
        return _ColumnRanges(query, shift, bounds, n_paths, terms, positions)


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Interleave each number's bits with zeros to form one axis of a Z-order (Morton) code."""
    domain = np.arange(int(numbers.max()) + 1)
    lookup = np.zeros_like(domain)
    for bit in range(len(domain).bit_length()):
        lookup |= (domain >> bit & 1) << 2 * bit
    return lookup[numbers]


def _encode_uints(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.min_scalar_type(numbers.max()).newbyteorder("<")).tobytes()


def _decode_uints(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int32)
