"""Single-pass approximate aggregations that do not shuffle the input rows.

A plain global aggregate would merge every partition's sketch in a single task. These functions
use a two-stage aggregation that first merges groups of partitions in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

_TASKS_PER_GROUP = 256

# A KLL sketch of this size has a normalised rank error below 0.04% at 99% confidence.
_KLL_SIZE = 8192


def frequent_values(rows: DataFrame, value: str, precision: int) -> DataFrame:
    """Return the most frequent values of a SQL expression as (value, n_estimate).

    The count error is at most about 1 / `precision` of the row count; rarer values may be omitted.
    """
    top_k = F.expr(f"approx_top_k({value}, {precision}, {10 * precision}) AS leaders")
    return (
        _group_by_partition_range(rows)
        .agg(top_k)
        .select(F.inline("leaders").alias("value", "n"))
        .groupBy("value")
        .agg(F.sum("n").alias("n_estimate"))
    )


def estimated_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return approximate quantiles per column as (measure, n_values, estimates).

    The columns must contain finite doubles. Empty input produces an empty result.
    """
    sketch_exprs = ", ".join(
        f"struct('{name}' AS measure, kll_sketch_agg_double({name}, {_KLL_SIZE}) AS sketch)"
        for name in columns
    )
    return (
        _group_by_partition_range(rows)
        .agg(F.expr(f"array({sketch_exprs}) AS sketches"))
        .select(F.inline("sketches"))
        .groupBy("measure")
        .agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "measure",
            F.kll_sketch_get_n_double("sketch").alias("n_values"),
            F.kll_sketch_get_quantile_double(
                "sketch", F.lit(list(probabilities))
            ).alias("estimates"),
        )
    )


def _group_by_partition_range(rows: DataFrame) -> GroupedData:
    return rows.groupBy(F.expr(f"spark_partition_id() div {_TASKS_PER_GROUP}"))
