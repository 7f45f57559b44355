"""2D dominance sums: the total weight of points at or below a query, without a pairwise join.

The distinct values of x are ranked, and the ranks are grouped into the dyadic spans of a Fenwick
tree. Each point is replicated to every span that contains its rank, with prefix sums along y. The
ranks up to a query's rank decompose into a few disjoint spans, and a binary search finds the
prefix sum in each. Both sides therefore grow by a factor of only O(log n) for n points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.operators import joins, ordered
from riskmatch.sources.files import stage

# Arrays too large to broadcast are split into this many ranges per `joins.BROADCAST_ROWS` entries.
_RANGES_PER_BROADCAST = 32


def partial_dominance_sums(
    queries_df: DataFrame, points_df: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Return one or more rows per query, whose `weight` values add up to its dominance sum.

    Both inputs need `keys` and numeric `x` and `y` columns; points also need an integer `weight`.
    A point counts if its keys match and neither coordinate exceeds the query's. Queries with a
    null match no points, and points must not contain nulls or NaNs. `salt_col` spreads identical
    queries across partitions to mitigate skew.
    """
    points_df = stage(
        points_df.groupBy(*keys, "x", "y").agg(F.sum("weight").alias("weight"))
    )
    n_points = points_df.count()
    levels = range(max(n_points.bit_length(), 1))

    distinct_x_df = points_df.selectExpr(*keys, "x AS _at", "1L AS weight").distinct()
    x_ranks = _PrefixSums(distinct_x_df, keys, n_points, n_points)
    # A span is identified by its last rank, whose lowest set bit gives the span's length.
    update_spans = (
        f"if(getbit(_rank - 1, {n}) = 0, shiftleft(shiftright(_rank - 1, {n}) + 1, {n}), 0)"
        for n in levels
    )
    points_df = x_ranks.add(points_df, "x", "_rank", "y").withColumn(
        "_span", _explode_nonzero_spans(update_spans)
    )
    deltas = points_df.groupBy(*keys, "_span", F.col("y").alias("_at"))
    deltas = deltas.agg(F.sum("weight").alias("weight")).where("weight != 0")
    span_sums = _PrefixSums(deltas, [*keys, "_span"], n_points * len(levels), n_points)

    query_spans = (
        f"getbit(_rank, {n}) * shiftleft(shiftright(_rank, {n}), {n})" for n in levels
    )
    probes_df = x_ranks.add(queries_df, "x", "_rank", salt_col).withColumn(
        "_span", _explode_nonzero_spans(query_spans)
    )
    return span_sums.add(probes_df, "y", "weight", salt_col).select(
        *queries_df.columns, "weight"
    )


def _explode_nonzero_spans(span_exprs):
    """Explode to one row per nonzero span, or a single null row if there are none."""
    return F.expr(f"explode_outer(array_remove(array({', '.join(span_exprs)}), 0L))")


class _PrefixSums:
    """Per-key prefix sums of `weight`, ordered by `_at`, which must be unique within a key.

    `max_rows` and `max_rows_per_key` are upper bounds on the size of `deltas_df`. If it is small
    enough, the per-key arrays are broadcast. Otherwise they are range-partitioned and joined, and
    each lookup adds the total of all preceding ranges to the prefix sum within its own range.
    """

    def __init__(
        self,
        deltas_df: DataFrame,
        keys: Sequence[str],
        max_rows: int,
        max_rows_per_key: int,
    ):
        self.steps = deltas_df
        self.keys = list(keys)
        self.longest = max_rows_per_key
        self.cuts = None
        if max_rows > joins.BROADCAST_ROWS:
            n_ranges = math.ceil(
                max_rows / joins.BROADCAST_ROWS * _RANGES_PER_BROADCAST
            )
            deltas_df = stage(deltas_df)
            self.cuts = ordered.sample_range_bounds(
                deltas_df, "_at", min(n_ranges, ordered.MAX_RANGES)
            )
            self.steps = ordered.with_range_id(deltas_df, "_at", self.cuts, "_range")

    def add(
        self, df: DataFrame, bound_col: str, output_col: str, salt_col: str
    ) -> DataFrame:
        if self.cuts is None:
            joined_df = df.join(
                F.broadcast(_collect_prefix_arrays(self.steps, self.keys)),
                self.keys,
                "left",
            )
            return _lookup_prefix_sum(joined_df, bound_col, self.longest, output_col)

        def join_prefix_arrays(
            df: DataFrame, deltas_df: DataFrame, keys: list[str]
        ) -> DataFrame:
            return joins.join_skewed(
                stage(df),
                _collect_prefix_arrays(deltas_df, keys),
                keys,
                salt_col,
                "left",
            )

        range_totals = self.steps.groupBy(*self.keys, F.expr("_range + 1 AS _at"))
        range_totals = range_totals.agg(F.sum("weight").alias("weight"))
        joined_df = join_prefix_arrays(
            ordered.with_range_id(df, bound_col, self.cuts, "_range"),
            range_totals,
            self.keys,
        )
        df = _lookup_prefix_sum(joined_df, "_range", len(self.cuts) + 1, "_below")
        joined_df = join_prefix_arrays(df, self.steps, [*self.keys, "_range"])
        df = _lookup_prefix_sum(joined_df, bound_col, self.longest, output_col)
        return df.withColumn(output_col, F.col(output_col) + F.col("_below")).drop(
            "_range", "_below"
        )


def _collect_prefix_arrays(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_total = F.sum("weight").over(Window.partitionBy(*keys).orderBy("_at"))
    entries = F.sort_array(F.collect_list(F.struct("_at", "_total"))).alias("_entries")
    arrays_df = (
        deltas_df.withColumn("_total", running_total).groupBy(*keys).agg(entries)
    )
    return arrays_df.selectExpr(
        *keys, "_entries._at AS _ats", "_entries._total AS _totals"
    )


def _lookup_prefix_sum(
    df: DataFrame, bound_col: str, max_length: int, output_col: str
) -> DataFrame:
    df = ordered.with_searchsorted_index(df, "_ats", bound_col, max_length, "_passed")
    prefix_sum = F.expr("coalesce(get(_totals, _passed - 1), 0)")
    return df.withColumn(output_col, prefix_sum).drop("_ats", "_totals", "_passed")
