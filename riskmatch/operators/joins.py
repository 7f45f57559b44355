"""Skew-resistant joins, and key pushdown filters that avoid full table scans."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.operators.bloom import BloomFilter
from riskmatch.operators.sketches import frequent_values
from riskmatch.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

# Maximum number of rows to broadcast, assuming a few numeric columns per row.
BROADCAST_ROWS = 2_000_000

# A key with fewer rows than this is not worth salting, whatever its share of the data.
MIN_HOT_ROWS = 10_000

# A hot key holds at least a thousandth of the rows, which also bounds the number of hot keys.
_HOT_KEY_PRECISION = 1_000

_BLOCK_BITS = 20
_MAX_BLOCKS = 20_000
_MAX_PUSHED_RANGES = 16


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys`, with `also` as an optional extra join condition."""
    if also is None:
        return rows.join(table, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), keys_match & also, how
    ).drop(*key_aliases.values())


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a table with few rows per key.

    Hot keys are detected first by scanning the keys of `rows`. Each is salted by hashing `salt_by`
    into a bucket count proportional to its frequency. Only hot keys are replicated in `table`.
    """
    rows, table, keys = _salt_hot_keys(rows, table, keys, salt_by)
    return join_on(rows, table, keys, how, also).drop("_salt")


def join_as_of(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    since: str,
    salt_by: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the `table` row with the same keys and the highest `since` <= `as_of_col`.

    With `forward`, match the lowest `since` >= `as_of_col` instead. Unmatched rows get nulls. Both
    sides are unioned and sorted, so multiple candidates cause no join fan-out. Hot keys are salted
    as in `join_skewed`. `since` must be unique within `keys`, and neither time column may be null.
    """
    value_cols = [name for name in table.columns if name not in keys]
    left_cols = rows.columns
    rows, table, keys = _salt_hot_keys(rows, table.dropna(subset=keys), keys, salt_by)
    candidates_df = table.select(
        *keys, F.col(since).alias(as_of_col), F.struct(*value_cols).alias("_candidate")
    )
    is_left_row = F.col("_candidate").isNull()
    sort_order = (
        F.desc_nulls_first(as_of_col) if forward else F.asc_nulls_first(as_of_col)
    )
    key_window = Window.partitionBy(*keys).orderBy(sort_order, is_left_row)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn(
            "_match", F.last("_candidate", ignorenulls=True).over(running_window)
        )
        .where(is_left_row)
        .select(*left_cols, "_match.*")
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and their join keys, with a `_salt` key added if any key is hot."""
    # Cast the keys so that both sides hash identically even if their type widths differ.
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    map_entries = [
        f"{key}L, {num_salts}"
        for key, num_salts in _find_hot_keys(rows, key_hash).items()
    ]
    if not map_entries:
        return rows, table, list(keys)
    _log.info("splitting %d hot values of %s", len(map_entries), ", ".join(keys))
    num_salts_sql = (
        f"coalesce(try_element_at(map({', '.join(map_entries)}), {key_hash}), 1)"
    )
    salted_df = rows.withColumn(
        "_salt", F.expr(f"pmod(hash({salt_by}), {num_salts_sql})")
    )
    replicated_df = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts_sql} - 1))")
    )
    return salted_df, replicated_df, [*keys, "_salt"]


def _find_hot_keys(rows: DataFrame, value: str) -> dict[int, int]:
    """Map each value that is too frequent for one task to the number of salt buckets it needs."""
    row_count = rows.count()
    # Target half an average partition per bucket, leaving room for other keys in the same partition.
    bucket_size = max(
        row_count // (2 * get_shuffle_partitions(rows.sparkSession)), MIN_HOT_ROWS
    )
    if row_count <= bucket_size:
        return {}
    threshold = max(bucket_size, row_count // _HOT_KEY_PRECISION)
    hot_keys_df = frequent_values(rows, value, _HOT_KEY_PRECISION).where(
        f"n_estimate > {threshold}"
    )
    return {
        row.value: math.ceil(row.n_estimate / bucket_size)
        for row in hot_keys_df.collect()
    }


class KeyPushdownFilter:
    """Filter large tables by the keys present in a batch.

    Spark does not push join keys into a scan. The keys are therefore summarised as a few range
    predicates, which Parquet statistics and database indexes can use for data skipping. If the
    batch is small enough, its keys are also broadcast in a semi-join to avoid shuffling the table.
    For a larger batch, a Bloom filter of bounded size approximates the semi-join.
    """

    def __init__(self, batch: DataFrame, key: str = "id"):
        self.key, self.keys = key, batch.select(key)
        blocks = (
            self.keys.groupBy(F.shiftright(key, _BLOCK_BITS))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count("*").alias("size"),
            )
            .take(_MAX_BLOCKS + 1)
        )
        has_all_blocks = len(blocks) <= _MAX_BLOCKS
        self.ranges = (
            _coalesce_ranges([(block.low, block.high) for block in blocks])
            if has_all_blocks
            else None
        )
        self.is_small = (
            has_all_blocks and sum(block.size for block in blocks) <= BROADCAST_ROWS
        )

        def count_rows(key_range: tuple[int, int]) -> int:
            return sum(
                block.size
                for block in blocks
                if key_range[0] <= block.low <= key_range[1]
            )

        self.busiest_range = max(self.ranges or (), key=count_rows, default=None)

    def prune(self, table: DataFrame) -> DataFrame:
        """Return the rows that match the batch's keys, possibly with false positives."""
        if self.ranges is not None:
            range_predicates = (
                f"{self.key} BETWEEN {low}L AND {high}L" for low, high in self.ranges
            )
            table = table.where(" OR ".join(range_predicates) or "false")
        if self.is_small:
            return table.join(F.broadcast(self.keys), self.key, "left_semi")
        return self._bloom_filter.sift(table)

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.keys, self.key)


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint `ranges` into at most `_MAX_PUSHED_RANGES`, splitting at the widest gaps."""
    ranges = sorted(ranges)
    if not ranges:
        return []
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_PUSHED_RANGES - 1])]
    ends = [*starts[1:], len(ranges)]
    return [(ranges[start][0], ranges[end - 1][1]) for start, end in zip(starts, ends)]
