"""Current and point-in-time state from change feeds with out-of-order or duplicate delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.functions.features import finite_or_null
from riskmatch.functions.suitability import GOAL_FLAGS, PRODUCT_FLAGS
from riskmatch.functions.times import epoch_microseconds
from riskmatch.operators.dominance import partial_dominance_sums
from riskmatch.operators.per_key import latest_per_key
from riskmatch.operators.scoring import SCORE_COL
from riskmatch.schemas import PRODUCTS_SCHEMA

_MIN_TIMESTAMP = -(2**63)


def get_latest_scores(updates_df: DataFrame) -> DataFrame:
    """Return the latest external score per request, breaking ties by highest `update_no`."""
    return latest_per_key(updates_df, ["id"], "scored_at", "update_no")


def get_latest_product_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per product, breaking ties by highest `change_no`."""
    return latest_per_key(changes_df, ["product_id"], "changed_at", "change_no")


def get_current_products(products_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the product catalogue with all changes applied."""
    return (
        build_product_versions(products_df, changes_df)
        .where("valid_until IS NULL")
        .select(PRODUCTS_SCHEMA.names)
    )


def is_valid_at(timestamp_col: str) -> Column:
    """Check whether a row from `build_product_versions` was valid at `timestamp_col`."""
    return F.expr(
        f"(valid_from IS NULL OR valid_from <= {timestamp_col})"
        f" AND (valid_until IS NULL OR {timestamp_col} < valid_until)"
    )


def count_suitable_products_as_of(
    versions_df: DataFrame, requests_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add `n_products`, the number of products suitable for each request as of `timestamp_col`.

    `versions_df` comes from `build_product_versions`. Each version contributes +1 at its start and
    -1 at its end, so the count is a dominance sum up to the request's time and score. This avoids
    a pairwise join of requests and versions. Requests must have a unique `id`.
    """
    start_time = F.coalesce(epoch_microseconds("valid_from"), F.lit(_MIN_TIMESTAMP))
    endpoints = {1: start_time, -1: epoch_microseconds("valid_until")}
    endpoints = (
        F.struct(time.alias("x"), F.lit(delta).alias("step"))
        for delta, time in endpoints.items()
    )
    points_df = (
        versions_df.where("NOT isnan(risk)")
        .select("*", F.inline(F.array(*endpoints)))
        .select("x", "step", "risk", _goal_keys(PRODUCT_FLAGS))
        .selectExpr("_flags", "_goal", "x", "risk AS y", "step * _sign AS weight")
        .dropna()
    )
    query_coords = epoch_microseconds(timestamp_col).alias("x"), finite_or_null(
        SCORE_COL
    ).alias("y")
    queries_df = requests_df.select("*", *query_coords, _goal_keys(GOAL_FLAGS))
    partial_sums_df = partial_dominance_sums(
        queries_df, points_df, ["_flags", "_goal"], "id"
    )
    passthrough_cols = (
        F.first(name).alias(name) for name in requests_df.columns if name != "id"
    )
    counts_df = partial_sums_df.groupBy("id").agg(
        *passthrough_cols, F.sum("weight").alias("n_products")
    )
    return counts_df.select(*requests_df.columns, "n_products")


def _goal_keys(flag_cols: Sequence[str]) -> Column:
    """Expand a match on either flag into three signed join keys, using inclusion-exclusion."""
    flag_a, flag_b = (f"bigint({name})" for name in flag_cols)
    signed_keys = [
        (flag_a, 1),
        (flag_b, 1),
        (f"shiftleft({flag_a}, 32) | {flag_b} & {2**32 - 1}", -1),
    ]
    structs = (
        f"struct({key_idx} AS _flags, {key_expr} AS _goal, {sign} AS _sign)"
        for key_idx, (key_expr, sign) in enumerate(signed_keys)
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def build_product_versions(products_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, excluding periods when a product was withdrawn.

    Each version is valid over [`valid_from`, `valid_until`). A null bound means unbounded.
    """
    history_df = products_df.withColumn("withdrawn", F.lit(False)).unionByName(
        latest_per_key(changes_df, ["product_id", "changed_at"], "change_no"),
        allowMissingColumns=True,
    )
    product_window = Window.partitionBy("product_id").orderBy(
        F.col("changed_at").asc_nulls_first()
    )
    return (
        history_df.withColumn("valid_until", F.lead("changed_at").over(product_window))
        .where(~F.col("withdrawn"))
        .select(
            *PRODUCTS_SCHEMA.names,
            F.col("changed_at").alias("valid_from"),
            "valid_until",
        )
    )
