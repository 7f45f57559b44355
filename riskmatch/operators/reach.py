"""Per-product aggregates over matching requests.

A product matches the requests that share one of its goals and score at or above its risk. Running
totals are therefore computed by descending score, and each product looks up the total at its risk.
No request-product pairs are generated, unless the catalogue has no enumerated goals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.functions.features import finite_or_null
from riskmatch.functions.suitability import GOAL_FLAGS, PRODUCT_FLAGS, shares_goal
from riskmatch.operators import ordered
from riskmatch.operators.joins import join_skewed
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.scoring import SCORE_COL
from riskmatch.sources.files import stage


def aggregate_product_demand(
    catalogue: ProductCatalogue,
    requests_df: DataFrame,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    score: str = SCORE_COL,
) -> DataFrame:
    """Compute sums and maxima over each product's matching requests; null or no row if none match."""
    maxima = maxima or {}
    if not catalogue.goals:
        pairs_df = catalogue.pairs(_ensure_id_column(requests_df), score).withColumns(
            {**sums, **maxima}
        )
        return pairs_df.groupBy("product_id").agg(
            *_build_agg_exprs(list(sums), list(maxima))
        )
    measures_df = requests_df.select(
        catalogue.goal().alias("goal"),
        finite_or_null(score).alias("level"),
        *(value.alias(name) for name, value in {**sums, **maxima}.items()),
    )
    totals_df = _aggregate_at_or_above_risk(
        measures_df, catalogue.offers, catalogue.steps, list(sums), list(maxima)
    )
    return totals_df.groupBy("product_id").agg(
        *_build_agg_exprs(list(sums), list(maxima))
    )


def count_distinct_clients(
    catalogue: ProductCatalogue, requests_df: DataFrame, score: str = SCORE_COL
) -> DataFrame:
    """Compute `n_clients` per product: the exact number of distinct clients with a matching request.

    For products with the same flags, only a client's maximum score among requests that share a goal
    with those flags matters. That leaves one score per client and flag pair, so counting the scores
    at or above a risk needs no distinct aggregation.
    """
    if not catalogue.goals:
        pairs_df = catalogue.pairs(_ensure_id_column(requests_df), score)
        return pairs_df.groupBy("product_id").agg(
            F.count_distinct("client_id").alias("n_clients")
        )
    goals = sorted(map(catalogue.goals.index, catalogue.flag_pairs)) or [0]
    max_scores_sql = ", ".join(
        f"struct({goal} AS goal, max(level) FILTER"
        f" (WHERE {shares_goal(GOAL_FLAGS, catalogue.flags_of(goal))}) AS level)"
        for goal in goals
    )
    measures_df = (
        requests_df.withColumn("level", finite_or_null(score))
        .groupBy("client_id")
        .agg(F.expr(f"array({max_scores_sql}) AS highest"))
        .selectExpr("inline(highest)", "1 AS n_clients")
    )
    products_df = catalogue.products.withColumn("goal", catalogue.goal(PRODUCT_FLAGS))
    totals_df = _aggregate_at_or_above_risk(
        measures_df, products_df, catalogue.steps, ["n_clients"], []
    )
    return totals_df.select("product_id", "n_clients")


def _ensure_id_column(requests_df: DataFrame) -> DataFrame:
    """Add a row hash as `id` if the column is missing, so that joins can salt on it."""
    return (
        requests_df
        if "id" in requests_df.columns
        else requests_df.withColumn("id", F.xxhash64("*"))
    )


def _aggregate_at_or_above_risk(
    measures_df: DataFrame,
    products_df: DataFrame,
    steps: Sequence[float] | None,
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """For each product, aggregate the measures with the same `goal` and a `level` at or above its `risk`."""
    keys = ["goal", "risk"]
    products_df = products_df.where("risk < double('inf')").select("product_id", *keys)
    thresholds_df = products_df.selectExpr(*keys, "risk AS level")
    combined_df = measures_df.where("level IS NOT NULL").unionByName(
        thresholds_df, allowMissingColumns=True
    )
    if steps is not None:
        # Scores between adjacent risks are equivalent, so bucket them to pre-aggregate before the shuffle.
        combined_df = ordered.with_range_id(combined_df, "level", steps, "level")
    per_level_df = combined_df.groupBy("goal", F.expr("-level AS depth")).agg(
        F.max("risk").alias("risk"), *_build_agg_exprs(sums, maxima)
    )
    per_level_df = stage(per_level_df) if steps is None else per_level_df
    totals_df = ordered.running(
        per_level_df,
        "depth",
        ordered.sample_range_bounds(per_level_df, "depth") if steps is None else [],
        ["goal"],
        sums={name: F.col(name) for name in sums},
        maxima={name: F.col(name) for name in maxima},
    ).where("risk IS NOT NULL")
    if steps is None:
        return join_skewed(products_df, totals_df, keys, "product_id")
    # A catalogue has `steps` only if one row per goal and step fits within the broadcast limit.
    return products_df.join(F.broadcast(totals_df), keys)


def _build_agg_exprs(sums: Sequence[str], maxima: Sequence[str]) -> list[Column]:
    agg_fns = {name: "sum" for name in sums} | {name: "max" for name in maxima}
    return [F.expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in agg_fns.items()]
