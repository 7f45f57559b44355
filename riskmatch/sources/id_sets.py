"""A persistent, interval-encoded id set whose size grows with the number of gaps, not of ids."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.operators import joins, ordered
from riskmatch.schemas import LONG, create_local_df, build_schema
from riskmatch.sources.files import stage
from riskmatch.sources.tables import DELETED_COL, ParquetTable

# A step of 1 marks an interval's inclusive start, and a step of -1 its exclusive end.
EDGES_SCHEMA = build_schema(edge=LONG, step=LONG)

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1
# An interval containing the maximum id has no closing edge, but no such interval can start this low.
_MAX_CLOSED_ID = 2**63 - 2**56
_EDGES_PER_LIST = 4096
# Number of blocks to group edges into when finding the widest intervals, and how many to keep.
_BLOCKS, _SKIPPED_INTERVALS = 4096, 32


class IdSet:
    """Disjoint id intervals, stored as a table of their boundaries (edges).

    The table is a sparse difference array: adding an id records a step of 1 at `id` and -1 at
    `id + 1`, so the steps of adjacent ids cancel out. A run of consecutive ids takes only two rows,
    and the number of gaps is unlimited.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.edges = ParquetTable(spark, path, EDGES_SCHEMA, ["edge"])

    def add(self, ids_df: DataFrame, tag: str) -> None:
        """Add ids, which must be distinct and not yet in the set. Idempotent for a given `tag`."""
        steps_df = ids_df.selectExpr(
            "stack(2, id, 1L, try_add(id, 1), -1L) AS (edge, step)"
        ).dropna()
        steps_df = stage(_sum_steps_by_edge(steps_df).where("step != 0"))
        matched_df = self.edges.lookup(joins.KeyPushdownFilter(steps_df, "edge")).join(
            steps_df, "edge", "left_semi"
        )
        changes_df = _sum_steps_by_edge(matched_df.unionByName(steps_df))
        self.edges.merge(changes_df.withColumn(DELETED_COL, F.col("step") == 0), tag)

    def add_up_to(self, max_id: int) -> None:
        """Add all ids up to and including `max_id`, closing every gap below it."""
        new_edges = [{"edge": _LOWEST_ID, "step": 1}, {"edge": max_id + 1, "step": -1}]
        clamped_df = self.edges.read().withColumn(
            "edge", F.greatest("edge", F.lit(max_id + 1))
        )
        steps_df = clamped_df.unionByName(
            create_local_df(self.spark, new_edges, EDGES_SCHEMA)
        )
        self.edges.replace(_sum_steps_by_edge(steps_df).where("step != 0"))

    def others(self, df: DataFrame, min_id: int | None = None) -> DataFrame:
        """Return the rows whose `id` is not in the set.

        The widest intervals become a pushdown filter that can use Parquet statistics and database
        indexes. The remaining rows are checked against the edges by binary search. If `min_id`, the
        lowest id in `df`, is given, the edges below it are not read.
        """
        edges_df = (
            self.edges.read()
            if min_id is None
            else self._from(min(min_id, _MAX_CLOSED_ID))
        )
        non_sentinel_edge = F.when(F.col("edge") > _LOWEST_ID, F.col("edge"))
        n_edges, min_edge, max_edge = edges_df.agg(
            F.count("*"), F.min(non_sentinel_edge), F.max(non_sentinel_edge)
        ).first()
        if not n_edges:
            return df
        block_width = 1 if n_edges <= _BLOCKS else (max_edge - min_edge) // _BLOCKS + 1
        for start, end in _find_widest_intervals(edges_df, block_width):
            df = df.where((F.col("id") < start) | (F.col("id") > end))
        return (
            df
            if n_edges <= 2 * _SKIPPED_INTERVALS
            else _filter_to_gaps(df, edges_df, n_edges)
        )

    def _from(self, min_id: int) -> DataFrame:
        """Return the edges of the set after excluding ids below `min_id`."""
        edges_df = self.edges.read_from(min_id + 1)
        if edges_df.agg(F.min_by("step", "edge")).first()[0] != -1:
            return edges_df
        return edges_df.unionByName(
            create_local_df(self.spark, [{"edge": min_id, "step": 1}], EDGES_SCHEMA)
        )


def _sum_steps_by_edge(steps_df: DataFrame) -> DataFrame:
    return steps_df.groupBy("edge").agg(F.sum("step").alias("step"))


def _find_widest_intervals(
    edges_df: DataFrame, block_width: int
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of the widest intervals that cross a block boundary."""
    blocks = edges_df.groupBy(F.expr(f"edge DIV {block_width}L"))
    blocks = blocks.agg(
        F.min("edge"), F.max("edge"), F.max_by("step", "edge")
    ).collect()
    blocks = [*sorted(block[1:] for block in blocks), (_HIGHEST_ID + 1,)]
    intervals = [
        (max_edge, next_block[0] - 1)
        for (_, max_edge, step), next_block in pairwise(blocks)
        if step > 0
    ]
    return sorted(intervals, key=lambda bounds: bounds[0] - bounds[1])[
        :_SKIPPED_INTERVALS
    ]


def _filter_to_gaps(df: DataFrame, edges_df: DataFrame, n_edges: int) -> DataFrame:
    n_ranges = min(math.ceil(n_edges / _EDGES_PER_LIST), ordered.MAX_RANGES)
    # Every range bound is an edge, so only the range below the first bound can lack an edge list.
    range_bounds = (
        ordered.sample_range_bounds(edges_df, "edge", n_ranges) if n_ranges > 1 else []
    )
    edge_lists = ordered.with_range_id(
        edges_df, "edge", range_bounds, "_range"
    ).groupBy("_range")
    edge_lists = edge_lists.agg(
        F.sort_array(F.collect_list("edge")).alias("_edges"),
        (F.min_by("step", "edge") > 0).alias("_starts_in_gap"),
    )
    ranged_df = ordered.with_range_id(df, "id", range_bounds, "_range")
    if n_edges <= joins.BROADCAST_ROWS:
        ranged_df = ranged_df.join(F.broadcast(edge_lists), "_range", "left")
    else:
        ranged_df = joins.join_skewed(
            stage(ranged_df), edge_lists, ["_range"], "id", "left"
        )
    ranged_df = ordered.with_searchsorted_index(
        ranged_df, "_edges", "id", n_edges, "_passed"
    )
    return ranged_df.where("((_passed % 2 = 0) = _starts_in_gap) IS NOT FALSE").select(
        df.columns
    )
