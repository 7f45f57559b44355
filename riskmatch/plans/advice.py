"""Batch jobs that generate and report on advice from a stored message log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.suitability import (
    GOAL_FLAGS,
    shares_goal,
    within_risk_appetite,
)
from riskmatch.functions.times import sent_on
from riskmatch.models.network import Scorer
from riskmatch.models.store import LIVE
from riskmatch.operators.advice import (
    WRITE_BACK_COLUMNS,
    advise,
    advised,
    score_message_log,
    get_rejected_outcomes,
)
from riskmatch.operators.changes import (
    count_suitable_products_as_of,
    get_current_products,
    is_valid_at,
    build_product_versions,
)
from riskmatch.operators.events import decode, get_malformed_messages
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.per_key import DEFAULT_QUOTA, apply_quota
from riskmatch.operators.scoring import SCORE_COL, with_scores
from riskmatch.schemas import ADVICE_SCHEMA, PROFILE_SCHEMA
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.folders import DailyPartitionedFolder
from riskmatch.sources.tables import Table, write_table

REPORT_COLS = ("id", "seq", "client_id", "financial_status", SCORE_COL, "n_products")


def backfill(
    messages: DataFrame,
    needs_table: Table,
    products: DataFrame,
    model: Scorer,
    output_dir: str,
    quota: int = DEFAULT_QUOTA,
    quota_usage: DataFrame | None = None,
) -> DataFrame:
    """Rebuild all advice from a message log, write the scores back and return the stored advice.

    Writes the `advice`, `rejected_messages` and `rejected_requests` tables under `output_dir`.
    The job is idempotent: rerunning it on the same input produces the same table contents.
    """
    spark = messages.sparkSession
    outcomes_df, catalogue, _ = run_concurrently(
        spark,
        lambda: stage(
            score_message_log(messages, needs_table.read(), model, quota, quota_usage)
        ),
        lambda: ProductCatalogue(products),
        lambda: write_table(
            get_malformed_messages(messages), f"{output_dir}/rejected_messages"
        ),
    )
    scored_df = advised(outcomes_df)
    matched_df = catalogue.summarise(
        scored_df, F.expr("sort_array(collect_list(product_id)) AS suitable")
    )
    product_ids = F.coalesce("suitable", F.array())
    advice_df = matched_df.withColumns(
        {"n_products": F.size(product_ids).cast("long"), "product_ids": product_ids}
    ).select(*ADVICE_SCHEMA.names, "product_ids")
    stored_df, _, _ = run_concurrently(
        spark,
        lambda: write_table(advice_df, f"{output_dir}/advice"),
        lambda: write_table(
            get_rejected_outcomes(outcomes_df), f"{output_dir}/rejected_requests"
        ),
        lambda: needs_table.update(scored_df.select("id", *WRITE_BACK_COLUMNS)),
    )
    return stored_df


def write_daily_report(
    advice: DataFrame, path: str, day: date | None = None
) -> DailyPartitionedFolder:
    """Write advice partitioned by event date. If `day` is given, write only that partition."""
    report = DailyPartitionedFolder(advice.sparkSession, path, ADVICE_SCHEMA)
    dated_df = advice.withColumn("sent_on", sent_on())
    if day is None:
        report.write(dated_df)
    else:
        report.write_day(dated_df, day)
    return report


def batch_advice(
    spark: SparkSession,
    data_dir: str,
    quota: int = DEFAULT_QUOTA,
    model_name: str = LIVE,
) -> DataFrame:
    """Return the risk score and product count for each client's first `quota` requests.

    Writes nothing. The result matches the advice stream's output for the same log, so this is a
    cheap way to try a different quota (five by default) or model.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model(model_name)
    advice_df = advise(
        dataset["notifications"], dataset["needs"], dataset["products"], model, quota
    )
    return advice_df.select(*REPORT_COLS)


def advice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all advice from the log in one run, including each request's suitable products.

    Use this when a model or catalogue change makes past advice stale. Scores are written back to a
    copy of the request table, and records that get no advice are quarantined with a reason.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "backfill")
    needs_table = dataset.working_copy("needs", work_dir)
    advice_df = backfill(
        dataset["notifications"],
        needs_table,
        dataset["products"],
        dataset.model(),
        work_dir,
    )
    return advice_df.select(*REPORT_COLS, "product_ids")


def daily_advice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report, overwrite its latest partition and summarise the stored data.

    Partitioning by send date allows a bad day to be reprocessed on its own. The daily summary has
    counts of requests, requests with no suitable product and products advised, plus the mean score.
    """
    dataset = Dataset(spark, data_dir)
    path = new_work_folder(spark, "daily-report")
    advice_df = stage(
        advise(
            dataset["notifications"],
            dataset["needs"],
            dataset["products"],
            dataset.model(),
        )
    )
    report = write_daily_report(advice_df, path)
    if days := report.days():
        write_daily_report(advice_df, path, max(days))
    return (
        report.read()
        .groupBy("sent_on")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("n_products") == 0).alias("n_unserved"),
            F.sum("n_products").alias("total_products"),
            F.avg(SCORE_COL).alias("mean_risk"),
        )
    )


def advice_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each advised request's suitable products in the catalogue as of its event time.

    Complaints and audits need a point-in-time view of what a client could have been offered.
    Product changes apply from their effective time, even if they arrived late.
    """
    dataset = Dataset(spark, data_dir)
    requests_df = advised(
        score_message_log(dataset["notifications"], dataset["needs"], dataset.model())
    )
    versions_df = build_product_versions(
        dataset["products"], dataset["product_changes"]
    )
    requests_df = requests_df.select("id", "sent_at", SCORE_COL, *GOAL_FLAGS)
    return count_suitable_products_as_of(versions_df, requests_df, "sent_at").drop(
        *GOAL_FLAGS
    )


def advice_recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients to contact about products that were suitable at event time but no longer are.

    Returns one row per advised request and product. `cause` is 'withdrawn' if the product was
    removed, or 'changed' if its goals or risk no longer match the request.
    """
    dataset = Dataset(spark, data_dir)
    products_df = dataset["products"]
    changes_df = dataset["product_changes"]
    current_df = get_current_products(products_df, changes_df).selectExpr(
        "product_id",
        "income AS income_now",
        "accumulation AS accumulation_now",
        "risk AS risk_now",
    )
    superseded_df = (
        build_product_versions(products_df, changes_df)
        .where("valid_until IS NOT NULL")
        .join(current_df.withColumn("cause", F.lit("changed")), "product_id", "left")
        .fillna("withdrawn", ["cause"])
    )
    goal_matches = shares_goal(("income_now", "accumulation_now"), GOAL_FLAGS)
    is_unsuitable = F.expr(
        f"(({goal_matches}) AND {within_risk_appetite('risk_now', SCORE_COL)}) IS NOT TRUE"
    )
    requests_df = advised(
        score_message_log(dataset["notifications"], dataset["needs"], dataset.model())
    )
    recalled_df = ProductCatalogue(superseded_df).pairs(
        requests_df, also=is_valid_at("sent_at") & is_unsuitable
    )
    return recalled_df.select("id", "client_id", "product_id", "cause")


def advice_funnel(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Count the messages that pass each stage per day, from raw record to product match.

    A sudden drop at one stage points to the cause: producers, quota, request table, profiles or
    catalogue. Duplicate messages are counted, and the quota does not reset between days.
    """
    dataset = Dataset(spark, data_dir)
    decoded_df = stage(decode(dataset["notifications"]).drop("payload", "status"))
    received_df = decoded_df.groupBy(sent_on()).agg(
        F.count("*").alias("n_records"), F.count("id").alias("n_events")
    )
    # Pre-aggregate events per id so that a hot key cannot skew the join.
    admitted_df = apply_quota(decoded_df.where("id IS NOT NULL"), quota).groupBy(
        "id", sent_on()
    )
    admitted_df = admitted_df.agg(F.count("*").alias("n"))
    profiles_df = dataset["needs"].select(
        "id", *PROFILE_SCHEMA.names, F.lit(True).alias("found")
    )
    scored_df = with_scores(
        admitted_df.join(profiles_df, "id", "left"), {SCORE_COL: dataset.model()}
    )
    stage_conditions = {
        "n_admitted": F.lit(True),
        "n_found": F.col("found"),
        "n_scorable": F.col(SCORE_COL).isNotNull(),
        "n_served": F.col("n_products") > 0,
    }
    stage_counts_df = (
        ProductCatalogue(dataset["products"])
        .count(scored_df)
        .groupBy("sent_on")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n"))).alias(name)
                for name, condition in stage_conditions.items()
            )
        )
    )
    return received_df.join(stage_counts_df, "sent_on", "left").fillna(0)
