"""Top-N and deduplication per key. Rows are reduced map-side before the shuffle, so hot keys are cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lifetime limit on the number of admitted requests per client.
DEFAULT_QUOTA = 5


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark applies the limit before the shuffle if it is at most
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.withColumn(rank_col, F.expr(row_number_sql)).where(
        f"{rank_col} <= {limit}"
    )


def apply_quota(
    events_df: DataFrame,
    quota: int = DEFAULT_QUOTA,
    keys: Sequence[str] = ("client_id",),
    order: str = "seq",
) -> DataFrame:
    """Return the first `quota` events per key, each with its 1-based `slot`."""
    return top_n_per_key(events_df, keys, [order], quota, "slot")


def apply_remaining_quota(
    events_df: DataFrame, usage_df: DataFrame, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Like `apply_quota`, but count each client's `n_events` in `usage_df` as slots already used."""
    slot = F.col("slot") + F.coalesce("n_events", F.lit(0))
    admitted_df = (
        apply_quota(events_df, quota)
        .join(usage_df, "client_id", "left")
        .where(slot <= quota)
    )
    return admitted_df.select(*events_df.columns, slot.cast("int").alias("slot"))


def latest_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the row with the highest `order` values per key. Ties must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, "max_by", order)


def earliest_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the row with the lowest `order` values per key. Ties must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, "min_by", order)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: str, order: Sequence[str]
) -> DataFrame:
    # Aggregate each column separately, rather than one struct, so Spark can prune unused columns.
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    value_cols = [name for name in rows.columns if name not in keys]
    agg_exprs = (
        F.expr(f"{agg_fn}({name}, {sort_key}) AS {name}") for name in value_cols
    )
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*rows.columns)
