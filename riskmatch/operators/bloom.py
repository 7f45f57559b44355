"""A Bloom filter that is built and probed with plain DataFrame operations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.sources.files import stage

# 64 MB, enough for 44 million keys at the target false positive rate. More keys raise the rate.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.5%.
_BITS_PER_KEY = 12


class BloomFilter:
    """A blocked Bloom filter over a table's integer keys, with a fixed maximum size.

    Each key hashes to one block and sets one bit in each of its words (Putze, Sanders and Singler,
    2007). Each block is a row, so the filter is built by an aggregation and probed by a broadcast
    join.
    """

    def __init__(self, keys: DataFrame, key: str):
        n_blocks = math.ceil(keys.count() * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
        key_expr = f"try_cast({key} AS BIGINT)"
        self.block = F.expr(
            f"pmod(xxhash64({key_expr}), {min(max(n_blocks, 1), MAX_BLOCKS)})"
        )
        hash_expr = f"xxhash64({key_expr}, 1)"
        self.bits = {
            f"_word_{word_idx}": f"shiftleft(1L, int(shiftright({hash_expr}, {6 * word_idx}) & 63))"
            for word_idx in range(_WORDS_PER_BLOCK)
        }
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word_col}")
            for word_col, mask in self.bits.items()
        )
        # Shuffle keys before aggregating, or every task would emit its own copy of each block.
        partitioned_df = keys.select(key).distinct().repartition(self.block)
        self.blocks = stage(
            partitioned_df.groupBy(self.block.alias("_block")).agg(*word_aggs)
        )

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return self._join(rows, "left_semi")

    def sift_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `sift` drops, whose keys are definitely not in the filter."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        join_condition = self.block == self.blocks["_block"]
        for word_col, mask in self.bits.items():
            join_condition &= self.blocks[word_col].bitwiseAND(F.expr(mask)) != 0
        return rows.join(F.broadcast(self.blocks), join_condition, how)
