"""Client and segment reports built from the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.suitability import GOAL_FLAGS, age_band
from riskmatch.models.segments import assign_segments
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.ordered import sample_range_bounds, with_previous_row
from riskmatch.operators.per_key import latest_per_key
from riskmatch.operators.scoring import (
    SCORE_COL,
    FEATURE_COLS,
    score,
    with_scaled_features,
)
from riskmatch.operators.sketches import frequent_values
from riskmatch.schemas import PROFILE_SCHEMA
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset


def client_current_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one recommendation per client, based on their latest scorable request.

    The result is for display to advisers, so no quota applies. The best product is the suitable
    product with the highest risk, with ties broken by lowest id.
    """
    dataset = Dataset(spark, data_dir)
    scored_df = score(dataset["needs"], dataset.model()).select(
        "client_id", "id", SCORE_COL, *GOAL_FLAGS
    )
    catalogue = ProductCatalogue(dataset["products"])
    advice_df = catalogue.best(
        catalogue.count(latest_per_key(scored_df, ["client_id"], "id")), 1
    )
    best_product_id = F.get("best", 0)["product_id"].alias("best_product_id")
    return advice_df.select("client_id", "id", SCORE_COL, "n_products", best_product_id)


def client_risk_jumps(
    spark: SparkSession, data_dir: str, min_jump: float = 0.15
) -> DataFrame:
    """Find requests that score at least `min_jump` higher than the client's previous request.

    A jump can mean that a client is adjusting their answers to qualify for riskier products.
    Requests are ordered by id, and those that cannot be scored are skipped.
    """
    dataset = Dataset(spark, data_dir)
    model, range_bounds = run_concurrently(
        spark, dataset.model, lambda: sample_range_bounds(dataset["needs"], "id")
    )
    scored_df = score(dataset["needs"], model).select("id", "client_id", SCORE_COL)
    previous = F.col("previous")
    return (
        with_previous_row(scored_df, "client_id", "id", range_bounds, ["id", SCORE_COL])
        .where(F.col(SCORE_COL) - previous[SCORE_COL] >= min_jump)
        .select(
            "id",
            "client_id",
            previous["id"].alias("previous_id"),
            previous[SCORE_COL].alias("previous_risk"),
            SCORE_COL,
        )
    )


def repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate requests with the same client and an identical profile.

    Each duplicate uses quota on advice that the client already has. The comparison is null-safe,
    treats NaN as equal to NaN and ignores stored scores.
    """
    return (
        Dataset(spark, data_dir)["needs"]
        .groupBy("client_id", *PROFILE_SCHEMA.names)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_requests"),
        )
        .where(F.col("n_requests") > 1)
        .select("first_id", "client_id", "last_id", "n_requests")
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return approximate request counts for clients with at least `min_share` of all requests.

    The estimation error is about `min_share` / 20, so clients below half of `min_share` are never
    reported.
    """
    needs_df = Dataset(spark, data_dir)["needs"]
    total_count = needs_df.count()
    return (
        frequent_values(needs_df, "client_id", precision=int(20 / min_share))
        .where(F.col("n_estimate") >= 0.75 * min_share * total_count)
        .selectExpr("value AS client_id", "n_estimate", f"{total_count}L AS n_total")
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean risk and product count by age band, gender and goals, with all subtotals.

    Shows which segments the catalogue serves well. In subtotal rows, rolled-up dimensions are
    labelled 'all'. Goals are formatted as income/accumulation flags, such as '1/0'.
    """
    dataset = Dataset(spark, data_dir)
    product_counts_df = ProductCatalogue(dataset["products"]).count(
        score(dataset["needs"], dataset.model())
    )
    # Pre-aggregate the requests because the cube expands each input row into eight.
    aggregated_df = product_counts_df.groupBy(age_band(), "gender", *GOAL_FLAGS).agg(
        F.count("*").alias("n"),
        F.sum(SCORE_COL).alias("risk"),
        F.sum("n_products").alias("products"),
    )
    dimensions = {
        "age_band": F.col("age_band").cast("string"),
        "gender": F.col("gender").cast("string"),
        "goals": F.format_string("%d/%d", *GOAL_FLAGS),
    }
    return (
        aggregated_df.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("n").alias("n_requests"),
            (F.sum("risk") / F.sum("n")).alias("mean_risk"),
            (F.sum("products") / F.sum("n")).alias("mean_products"),
        )
        .fillna("all", list(dimensions))
    )


def client_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Cluster clients with k-means on the scaled features of their latest scorable request.

    The segments support product planning. A large `distance` to the centroid indicates an outlier
    that fits no segment well.
    """
    dataset = Dataset(spark, data_dir)
    features_df = with_scaled_features(dataset["needs"], dataset.model()).select(
        "client_id", "id", *FEATURE_COLS
    )
    segmented_df = assign_segments(
        latest_per_key(features_df, ["client_id"], "id"), FEATURE_COLS, n_segments
    )
    return segmented_df.select("client_id", "id", "segment", "distance")
