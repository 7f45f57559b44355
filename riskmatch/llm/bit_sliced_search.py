"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap that holds one bit of one attribute for all rows. A query's weighted sum is
worked out on the slices with full adders, 64 rows to a machine word, and comes out as slices too.
Going down from the most significant one separates the best rows without ever forming their scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.sources.files import stage

# If two vectors both have a smaller squared length, their inner product fits 64 bits.
_MAX_SQUARED_NORM = float(2**62)
# Queries are added up together until their bitmaps have so many words, which fills the cache.
_WORDS_PER_BATCH = 512
_MIN_ROWS_PER_BLOCK = 1024


class BitSlicedIndex:
    """The slices of a matrix of whole numbers, one row per vector."""

    def __init__(self, matrix: np.ndarray):
        self.n_rows, self.n_dimensions = matrix.shape
        # Distances from the least value serve positive weights, and those from the greatest serve
        # negative ones. Either shifts all of a query's sums alike. The last attribute is zero.
        rising = matrix - matrix.min(axis=0)
        falling = matrix.max(axis=0) - matrix
        attributes = np.vstack([rising.T, falling.T, np.zeros(self.n_rows, np.int64)])
        depth = int(attributes.max()).bit_length()
        self.slices = [
            _pack_bitmaps((attributes >> bit & 1).astype(bool)) for bit in range(depth)
        ]
        self.n_words = math.ceil(self.n_rows / 64)

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """The slices of each query's weighted sum, least significant first: (query, word) each."""
        attribute = np.arange(self.n_dimensions) + self.n_dimensions * (weights < 0)
        sizes = np.abs(weights)
        terms = []
        for bit in range(int(sizes.max(initial=0)).bit_length()):
            is_set = sizes >> bit & 1 == 1
            picked = np.sort(np.where(is_set, attribute, 2 * self.n_dimensions), axis=1)
            terms.append(picked[:, : is_set.sum(axis=1).max()].T)

        result, carries = [], []
        while carries or len(result) < len(terms) + len(self.slices) - 1:
            place = len(result)
            column = [np.zeros((0, len(weights), self.n_words), np.uint64), *carries]
            for bit, picked in enumerate(terms):
                if 0 <= place - bit < len(self.slices):
                    column.append(self.slices[place - bit][picked])
            digit, carries = _carry_save_add(np.concatenate(column))
            result.append(digit)
        return result

    def top(self, weights: np.ndarray, k: int, eligible: np.ndarray) -> np.ndarray:
        """A (query, row) mask of each query's `k` best eligible rows; ties go to earlier rows."""
        tied = _pack_bitmaps(eligible)
        above = np.zeros_like(tied)
        for digit in reversed(self.sums(weights)):
            trial = above | tied & digit
            too_many = np.bitwise_count(trial).sum(axis=1, keepdims=True) > k
            above = np.where(too_many, above, trial)
            tied &= np.where(too_many, digit, ~digit)
        above, tied = (
            _unpack_bitmaps(bitmaps, self.n_rows) for bitmaps in (above, tied)
        )
        missing = k - above.sum(axis=1, keepdims=True)
        return above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= missing)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256,
    rows_per_block: int = 16_384,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Each query's `k` highest inner products: (`query_id`, `rank`, `vec_id`, `score`).

    Both tables have `vec_id` and `embedding`; other columns are ignored. A component x counts as
    floor(`scale` * x). Every block of queries meets every block of rows in one task, so neither
    side is broadcast. A query does not find its own id, and ties go to the smaller id.

    A vector takes no part if it or its id is null, or if it holds a null or non-finite component.
    All others do, however large, and the search fails only if a score that it should return does
    not fit 64 bits. Missing trailing components count as 0. Of the vectors under one id the
    smallest stands. With few rows a query gets fewer than `k`, and an empty table gives no rows.
    """
    rows = stage(_prepare_vectors(vectors))
    asked = stage(_prepare_vectors(queries))
    n_rows = rows.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    for_all_cores = min(parallelism, n_rows // _MIN_ROWS_PER_BLOCK)
    blocks = {
        "row_block": max(math.ceil(n_rows / rows_per_block), for_all_cores, 1),
        "query_block": max(math.ceil(asked.count() / queries_per_block), 1),
    }

    def on_grid(side: DataFrame, own: str, other: str):
        side = side.withColumn(
            own, F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        )
        side = side.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        )
        return side.groupBy(*blocks)

    cells = on_grid(rows, "row_block", "query_block").cogroup(
        on_grid(asked, "query_block", "row_block")
    )
    found = cells.applyInArrow(
        lambda rows, asked: _search_block(rows, asked, k, scale),
        "query_id long, vec_id long, overflow long, score long",
    )
    order = F.desc("overflow"), F.desc("score"), "vec_id"
    best_first = Window.partitionBy("query_id").orderBy(*order)
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(
        F.col("rank") <= k
    )
    failure = F.format_string(
        "the score of %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(failure)
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # NaN is greater than infinity.
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    by_id = usable.groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min(vector).alias("vector"))


def _search_block(rows: pa.Table, asked: pa.Table, k: int, scale: float) -> pa.Table:
    """A score beyond 64 bits is given as 0, with its sign as the `overflow`."""
    found = [np.zeros((4, 0), np.int64)]
    for ids, matrix in _quantise_vectors(rows.sort_by("id"), scale):
        index = BitSlicedIndex(matrix)
        step = max(_WORDS_PER_BATCH // index.n_words, 1)
        for query_ids, weights in _quantise_vectors(asked, scale, matrix.shape[1]):
            for at in range(0, len(query_ids), step):
                own = query_ids[at : at + step]
                vectors = weights[at : at + step]
                query, row = np.nonzero(index.top(vectors, k, ids != own[:, None]))
                scores = (vectors[query] * matrix[row]).sum(axis=1)
                overflow = (scores >= 2**63).astype(np.int64) - (scores < -(2**63))
                scores = np.where(overflow, 0, scores).astype(np.int64)
                found.append([own[query], ids[row], overflow, scores])
    return pa.table(list(np.hstack(found)), ["query_id", "vec_id", "overflow", "score"])


def _quantise_vectors(
    rows: pa.Table, scale: float, width: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids with their vectors as rows of whole numbers, filled up with zeros or cut to `width`.

    Very long vectors come apart from the others, in Python's integers.
    """
    if not len(rows):
        return
    ids = rows["id"].to_numpy()
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    with np.errstate(over="ignore"):
        whole = np.floor(matrix[:, :width] * scale)
        is_short = np.square(whole).sum(axis=1) < _MAX_SQUARED_NORM
    if is_short.any():
        yield ids[is_short], whole[is_short].astype(np.int64)
    if not is_short.all():
        exactly = np.frompyfunc(
            lambda x: math.floor(Fraction(x) * Fraction(scale)), 1, 1
        )
        yield ids[~is_short], exactly(matrix[~is_short, :width])


def _pack_bitmaps(masks: np.ndarray) -> np.ndarray:
    packed = np.packbits(masks, axis=1)
    return np.ascontiguousarray(
        np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
    ).view(np.uint64)


def _unpack_bitmaps(bitmaps: np.ndarray, n_rows: int) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, count=n_rows).view(bool)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight: the sum's bitmap of that weight, and the carries."""
    carries = []
    while len(bitmaps) > 2:
        n = len(bitmaps) // 3
        first = bitmaps[:n]
        second = bitmaps[n : 2 * n]
        third = bitmaps[2 * n : 3 * n]
        carry = first & second
        first ^= second
        carry |= np.bitwise_and(first, third, out=second)
        third ^= first
        carries.append(carry)
        bitmaps = bitmaps[2 * n :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), carries
