"""Exact quantiles without sorting the data or collecting a column on one node."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of histogram bins per value range in each pass.
BINS = 2048


@dataclass(frozen=True)
class ValueRange:
    """A range [`low`, `high`] holding `size` values of a column; `below` counts the smaller values."""

    low: float
    high: float
    size: int
    below: int = 0


def exact_quantiles(
    rows: DataFrame, ranges: Mapping[str, ValueRange], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of finite columns; `ranges` must cover each column fully."""
    positions = {
        name: [p * (ranges[name].size - 1) for p in probabilities] for name in ranges
    }
    ranks = {
        (name, rank)
        for name, col_positions in positions.items()
        for position in col_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    values_by_rank = _find_values_at_ranks(rows, ranges, ranks)

    def interpolate(name: str, position: float) -> float:
        lower = values_by_rank[name, math.floor(position)]
        upper = values_by_rank[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, pos) for pos in col_positions]
        for name, col_positions in positions.items()
    }


def lower_medians(rows: DataFrame) -> dict[str, tuple[float | None, int]]:
    """Return each column's lower median and non-null count. Values must be finite doubles or null."""
    stats = (
        f"struct(min({name}), max({name}), count({name}))" for name in rows.columns
    )
    stats = rows.selectExpr(*stats).first()
    ranges = {
        name: ValueRange(*col_stats) for name, col_stats in zip(rows.columns, stats)
    }
    ranks = {
        name: (value_range.size - 1) // 2
        for name, value_range in ranges.items()
        if value_range.size
    }
    values_by_rank = _find_values_at_ranks(rows, ranges, ranks.items())
    return {
        name: (values_by_rank.get((name, ranks.get(name))), value_range.size)
        for name, value_range in ranges.items()
    }


def _find_values_at_ranks(
    rows: DataFrame, ranges: Mapping[str, ValueRange], ranks: Iterable[tuple[str, int]]
) -> dict[tuple[str, int], float]:
    """Return the value at each (column, 0-based rank).

    Each pass computes a histogram of every range containing a requested rank and narrows it to the
    bin with that rank, until the bin holds one distinct value. A pass is one scan with a small
    aggregation, and a trillion rows take about five passes.
    """
    candidates = {(name, rank): ranges[name] for name, rank in ranks}
    while unresolved := {
        (name, value_range)
        for (name, _), value_range in candidates.items()
        if value_range.low < value_range.high
    }:
        bins = _compute_histograms(rows, list(unresolved))
        for (name, rank), value_range in candidates.items():
            if (name, value_range) in bins:
                candidates[name, rank] = next(
                    b for b in bins[name, value_range] if rank < b.below + b.size
                )
    return {key: value_range.low for key, value_range in candidates.items()}


def _compute_histograms(
    rows: DataFrame, ranges: Sequence[tuple[str, ValueRange]]
) -> dict[tuple[str, ValueRange], list[ValueRange]]:
    """Return the non-empty bins of each range in ascending order. A column's ranges must not overlap."""
    cases = defaultdict(list)
    for range_id, (name, value_range) in enumerate(ranges):
        low = f"{value_range.low!r}D"
        high = f"{value_range.high!r}D"
        if value_range.size <= BINS:
            # The range is small enough for one bin per distinct value.
            bin_sql = name
        else:
            # Halve the operands so that the width of an extreme range does not overflow to infinity.
            fraction_sql = f"try_divide({name} / 2 - {low} / 2, {high} / 2 - {low} / 2)"
            bin_sql = f"coalesce(double(floor({fraction_sql} * {BINS})), {name})"
        cases[name].append(
            f"WHEN {name} BETWEEN {low} AND {high} "
            f"THEN struct({range_id} AS span, {bin_sql} AS place, {name} AS value)"
        )
    binning_sql = ", ".join(
        f"CASE {' '.join(when_clauses)} END" for when_clauses in cases.values()
    )
    bin_stats = (
        rows.selectExpr(f"inline(array({binning_sql}))")
        .where(F.col("span").isNotNull())
        .groupBy("span", "place")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .toArrow()
        .sort_by("low")
    )
    bins = {key: [] for key in ranges}
    for row in bin_stats.to_pylist():
        key = ranges[row["span"]]
        count_below = (
            bins[key][-1].below + bins[key][-1].size if bins[key] else key[1].below
        )
        bins[key].append(ValueRange(row["low"], row["high"], row["size"], count_below))
    return bins
