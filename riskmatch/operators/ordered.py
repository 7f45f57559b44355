"""Window computations over partitions that are too large for one task.

A plain window sorts each key's rows in a single task. Here the rows are range-partitioned on the
sort column and processed in parallel, and only a summary of each range is carried to the next.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.operators.evaluation import with_columns_no_pushdown
from riskmatch.session import get_shuffle_partitions

MAX_RANGES = 16_384
_RANGES_PER_TASK = 4

# This many samples per range keeps range sizes within about 10% of the target.
_SAMPLES_PER_RANGE = 100


def sample_range_bounds(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Return bounds that split a numeric column into ranges of about equal size.

    The bounds are estimated from a sample whose size does not depend on the data. They affect only
    partitioning: every row is still processed, and results do not depend on the bounds chosen.
    """
    num_ranges = num_ranges or min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    values_df = df.select(column)
    sample_size = _SAMPLES_PER_RANGE * num_ranges
    sample = values_df.sample(
        sample_size / max(values_df.count(), sample_size), seed=0
    ).toArrow()[column]
    sorted_sample = np.sort(sample.drop_null().to_numpy().astype(float))
    bound_indices = np.arange(1, num_ranges) * len(sorted_sample) // num_ranges
    return (
        sorted_distinct_finite(sorted_sample[bound_indices].tolist())
        if len(sorted_sample)
        else []
    )


def sorted_distinct_finite(values: Sequence[float]) -> list[float]:
    """Return the distinct finite values in ascending order, normalising -0.0 to 0.0."""
    return sorted({value + 0.0 for value in values if math.isfinite(value)})


def with_range_id(
    df: DataFrame, value: Column | str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Set `output_col` to the number of `bounds` at or below `value`, using binary search."""
    passthrough_cols = [f"`{name}`" for name in df.columns if name != output_col]
    value = F.expr(value) if isinstance(value, str) else value
    # Adding 0.0 casts to double and normalises -0.0, which the search would order below 0.0.
    df = df.withColumn("_value", value + 0.0)
    if not bounds:
        return df.selectExpr(
            *passthrough_cols, f"if(_value IS NULL, NULL, 0) AS {output_col}"
        )
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_value",
        outputCol="_found",
        handleInvalid="keep",
    )
    return bucketizer.transform(df).selectExpr(
        *passthrough_cols, f"int(_found) AS {output_col}"
    )


def search_sorted(sorted_array: Column, target: Column, max_length: int) -> Column:
    """Count the elements at or below `target` in a sorted array of up to `max_length`; 0 for null."""
    steps = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= target, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_searchsorted_index(
    df: DataFrame, array_col: str, target: str, max_length: int, output_col: str
) -> DataFrame:
    """Set `output_col` to the result of `search_sorted`, for an array produced directly by a join.

    Each binary search step is a projection, which keeps it in the join's whole-stage codegen and
    avoids copying the array for every row. Each step references the previous one twice, so a
    pushed-down filter would double in size per step; predicate pushdown is therefore blocked.
    """
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        should_advance = f"get({array_col}, {output_col} + {step - 1}) <= {target}"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({should_advance}, {step}, 0)")
        )
    return with_columns_no_pushdown(df, {output_col: F.col(output_col)})


def running(
    df: DataFrame,
    order_col: str,
    bounds: Sequence[float],
    keys: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima ordered by `order_col`, including the current row.

    `order_col` must be unique within `keys`, and `keys` must have low cardinality. Without `bounds`
    this is a plain window; with them `df` is read twice, so stage it first if it is expensive.
    """
    measures = {name: (F.sum, value) for name, value in (sums or {}).items()}
    measures |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    partition_cols = [*keys, "_range"]
    bucketed_df = with_range_id(df, order_col, bounds, "_range")
    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = bucketed_df.withColumns(
        {
            name: agg_fn(value).over(range_window)
            for name, (agg_fn, value) in measures.items()
        }
    )
    if not bounds:
        return partial_df.drop("_range")

    # One row per key and range, so each window partition holds at most MAX_RANGES rows.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_exprs = {
        name: agg_fn(agg_fn(value)).over(preceding_window)
        for name, (agg_fn, value) in measures.items()
    }
    carry_over_df = bucketed_df.groupBy(*partition_cols).agg(
        *(carry_over_exprs[name].alias(f"_{name}") for name in measures)
    )
    total_exprs = {name: F.greatest(name, f"_{name}") for name in maxima or ()}
    total_exprs |= {
        name: F.coalesce(F.col(name) + F.col(f"_{name}"), name, f"_{name}")
        for name in sums or ()
    }
    joined_df = partial_df.join(carry_over_df, partition_cols).withColumns(total_exprs)
    return joined_df.drop("_range", *(f"_{name}" for name in measures))


def with_consecutive_ids(
    df: DataFrame, order_col: str, after: int, output_col: str = "id"
) -> DataFrame:
    """Assign consecutive ids starting at `after + 1`, ordered by the unique column `order_col`."""
    numbered_df = running(
        df, order_col, sample_range_bounds(df, order_col), sums={output_col: F.lit(1)}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + after)


def with_previous_row(
    df: DataFrame,
    key: str,
    order_col: str,
    bounds: Sequence[float],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row; null for its first row."""
    row_struct = F.struct(*columns)
    range_window = Window.partitionBy(key, "_range").orderBy(order_col)
    lagged_df = with_range_id(df, order_col, bounds, "_range").withColumns(
        {
            "previous": F.lag(row_struct).over(range_window),
            "_next": F.lead(order_col).over(range_window),
        }
    )
    # Only the first and last row of each range share a window partition with the key's other ranges.
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        key, F.when(is_interior, F.col("_range"))
    ).orderBy(order_col)
    result_df = lagged_df.withColumn(
        "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
    )
    return result_df.drop("_range", "_next")
