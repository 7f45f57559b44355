"""Prefix filtering for set similarity, without pairwise comparisons (Xiao et al., 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.llm.components import components
from riskmatch.llm.groups import GroupedRows
from riskmatch.sources.files import stage


def find_candidate_clusters(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster (`node`, `elements`) rows so pairs meeting the Jaccard `threshold` share a component.

    Each set is ordered rarest element first. The overlap of two sets cannot exceed what either has
    remaining at their first common element, and must be at least t / (1 + t) of their combined
    size for threshold t. Pages that share only a template have their first common element too late
    in that order, so they are not assigned to any cluster.
    """
    size, remaining = F.col("size"), F.col("left")
    element_cols = F.size("elements").cast("long").alias("size"), F.explode(
        "elements"
    ).alias("element")
    postings = GroupedRows(stage(sets.select("node", *element_cols)), "element", "node")
    postings = postings.with_aggregates(F.count("*").alias("holders"))
    rarest_first = Window.partitionBy("node").orderBy("holders", "element")
    postings = postings.withColumn("left", size - F.row_number().over(rarest_first) + 1)
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = stage(
        postings.where(
            (F.col("holders") > 1) & (remaining * denominator >= size * numerator)
        )
    )

    def can_reach_threshold(other_size):
        return remaining * (numerator + denominator) >= (size + other_size) * numerator

    # The smaller set of a matching pair also satisfies the bound against a set of its own size.
    smallest = F.min(F.when(can_reach_threshold(size), F.struct("size", "node"))).alias(
        "smallest"
    )
    candidates = GroupedRows(prefixes, "element", "node").with_aggregates(smallest)
    return components(
        candidates.where(can_reach_threshold(F.col("smallest.size"))).select(
            "node", "smallest.node"
        )
    )
