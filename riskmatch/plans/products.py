"""Product catalogue updates and reports on matching requests to products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import has_valid_risk_label
from riskmatch.functions.suitability import GOAL_FLAGS, PRODUCT_FLAGS
from riskmatch.operators.changes import get_current_products, get_latest_product_changes
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.reach import aggregate_product_demand, count_distinct_clients
from riskmatch.operators.scoring import SCORE_COL, score
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.tables import DELETED_COL, Table


def merge_product_changes(changes_df: DataFrame, products_table: Table) -> None:
    """Apply each product's latest change as an upsert or delete in a single merge."""
    products_table.merge(
        get_latest_product_changes(changes_df).withColumnRenamed(
            "withdrawn", DELETED_COL
        )
    )


def _load_market_products(data: Dataset) -> DataFrame:
    """Load the open-market products, deduplicated by product id."""
    return stage(
        data["market_products"].drop("product_name").dropDuplicates(["product_id"])
    )


def _load_scores_and_catalogue(
    data: Dataset, products_df: DataFrame
) -> tuple[DataFrame, ProductCatalogue]:
    model, catalogue = run_concurrently(
        data.spark, data.model, lambda: ProductCatalogue(products_df)
    )
    return (
        score(data["needs"], model).select("id", "client_id", *GOAL_FLAGS, SCORE_COL),
        catalogue,
    )


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a copy of the in-house catalogue and return the result.

    The change with the latest effective time wins for each product, so duplicate and late-arriving
    changes are handled safely.
    """
    data = Dataset(spark, data_dir)
    products_table = data.working_copy("products", new_work_folder(spark, "catalogue"))
    merge_product_changes(data["product_changes"], products_table)
    return products_table.read()


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled request and product that is suitable for its stored score.

    Matches are based on the advisers' own scores; the model is not used.
    """
    data = Dataset(spark, data_dir)
    matches_df = ProductCatalogue(data["products"]).pairs(
        data["needs"].where(has_valid_risk_label())
    )
    return matches_df.select("id", "product_id", F.col("risk").alias("product_risk"))


def count_market_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suitable open-market products for each scorable request.

    The market grows with the number of requests, so matches are counted without materialising
    the request-product pairs.
    """
    data = Dataset(spark, data_dir)
    scored_df, catalogue = _load_scores_and_catalogue(data, _load_market_products(data))
    return catalogue.count(scored_df).select("id", SCORE_COL, "n_products")


def best_market_products(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top `places` suitable market products for each scorable request.

    Products are ranked by descending risk without exceeding the request's score, so place 1 is the
    riskiest suitable product. Ties are broken by lowest product id.
    """
    data = Dataset(spark, data_dir)
    scored_df, catalogue = _load_scores_and_catalogue(data, _load_market_products(data))
    ranked_df = catalogue.best(scored_df, places).select(
        "id", F.posexplode("best").alias("rank", "product")
    )
    return ranked_df.select(
        "id",
        (F.col("rank") + 1).alias("place"),
        "product.product_id",
        F.col("product.risk").alias("product_risk"),
    )


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching request count, client count and mean score for each in-house product.

    Products with very few matches are candidates for withdrawal. All scorable requests are
    included, regardless of the quota.
    """
    data = Dataset(spark, data_dir)
    scored_df, catalogue = _load_scores_and_catalogue(data, data["products"])
    scored_df = stage(scored_df.drop("id"))
    demand_df = aggregate_product_demand(
        catalogue,
        scored_df,
        sums={"n_requests": F.lit(1), "total_risk": F.col(SCORE_COL)},
    )
    return (
        data["products"]
        .join(demand_df, "product_id", "left")
        .join(count_distinct_clients(catalogue, scored_df), "product_id", "left")
        .withColumn("mean_risk", F.col("total_risk") / F.col("n_requests"))
        .select("product_id", "n_requests", "n_clients", "mean_risk")
        .fillna(0, ["n_requests", "n_clients"])
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct clients that match each open-market product.

    An approximation would be acceptable, but the exact count needs only one value per client and
    flag pair, whereas a sketch-based count would need one sketch per risk level.
    """
    data = Dataset(spark, data_dir)
    products_df = _load_market_products(data)
    scored_df, catalogue = _load_scores_and_catalogue(data, products_df)
    client_counts_df = count_distinct_clients(catalogue, scored_df)
    return (
        products_df.select("product_id")
        .join(client_counts_df, "product_id", "left")
        .fillna(0)
    )


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the requests with no suitable in-house product, per combination of goals.

    A new product for those goals with a risk of `lowest_unserved_score` would close the gap.
    """
    data = Dataset(spark, data_dir)
    scored_df, catalogue = _load_scores_and_catalogue(data, data["products"])
    # A product can match on either flag, so find the minimum risk per flag and take the lower one.
    for goal_flag, product_flag in zip(GOAL_FLAGS, PRODUCT_FLAGS):
        min_risk_df = catalogue.products.groupBy(F.col(product_flag).alias(goal_flag))
        min_risk_df = min_risk_df.agg(F.min("risk").alias(f"lowest_{product_flag}"))
        scored_df = scored_df.join(
            F.broadcast(min_risk_df) if catalogue.goals else min_risk_df,
            goal_flag,
            "left",
        )
    is_unserved = F.col("lowest_risk").isNull() | (
        F.col(SCORE_COL) < F.col("lowest_risk")
    )
    return (
        scored_df.withColumn(
            "lowest_risk", F.least(*(f"lowest_{flag}" for flag in PRODUCT_FLAGS))
        )
        .groupBy(*GOAL_FLAGS)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_unserved).alias("n_unserved"),
            F.first("lowest_risk").alias("lowest_risk"),
            F.min(F.when(is_unserved, F.col(SCORE_COL))).alias("lowest_unserved_score"),
        )
    )


def catalogue_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suitable products each scorable request gains and loses from the change feed.

    Equal before and after counts can hide a replacement, so gains and losses are counted by
    product id.
    """
    data = Dataset(spark, data_dir)
    old_df = data["products"]
    new_df = get_current_products(data["products"], data["product_changes"])
    versions_df = old_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true AS is_new")
    )
    scored_df, combined_catalogue = _load_scores_and_catalogue(data, versions_df)
    n_before = F.count_if(~F.col("is_new"))
    n_after = F.count_if("is_new")
    n_distinct = F.size(F.collect_set("product_id"))
    agg_exprs = {
        "n_before": n_before,
        "n_after": n_after,
        "n_gained": n_distinct - n_before,
        "n_lost": n_distinct - n_after,
    }
    summary_df = combined_catalogue.summarise(
        scored_df, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return summary_df.select("id", *agg_exprs).fillna(0)
