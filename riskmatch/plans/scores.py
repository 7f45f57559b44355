"""Feature engineering, batch scoring without quota checks, and score write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import derived_features, is_finite
from riskmatch.models.external import ModelFiles, extract_model_files
from riskmatch.models.network import RiskModel, Scorer
from riskmatch.operators.advice import WRITE_BACK_COLUMNS
from riskmatch.operators.changes import get_latest_scores
from riskmatch.operators.evaluation import with_columns_no_pushdown
from riskmatch.operators.joins import join_skewed
from riskmatch.operators.scoring import (
    SCORE_COL,
    FEATURE_COLS,
    with_risk_assessment,
    score,
    with_scaled_features,
)
from riskmatch.session import run_concurrently
from riskmatch.sources.buckets import Buckets
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.tables import Table, write_table

SQL_SCORER_NAME = "risk_score"


def register_scorer(
    spark: SparkSession, model: RiskModel, name: str = SQL_SCORER_NAME
) -> None:
    """Register a model as a SQL UDF that takes the nine unscaled features."""
    spark.udf.register(name, model.scoring_udf())


def write_scores(needs_df: DataFrame, model: Scorer, path: str) -> DataFrame:
    """Write the score of every scorable request to a table and return the written rows."""
    return write_table(
        score(needs_df, model).select("id", "client_id", SCORE_COL), path
    )


def score_pending(needs_table: Table, model: Scorer, output_dir: str) -> DataFrame:
    """Score requests with a null risk score, update the table, and return the updated ids."""
    pending_df = needs_table.read().where(F.col(SCORE_COL).isNull())
    assessed_df = stage(
        with_risk_assessment(pending_df, model).select(
            "id", *WRITE_BACK_COLUMNS, "reason", "bad_column"
        )
    )
    scored_df = assessed_df.where(F.col(SCORE_COL).isNotNull()).select(
        "id", *WRITE_BACK_COLUMNS
    )
    rejected_df = assessed_df.where(F.col(SCORE_COL).isNull()).select(
        "id", "reason", "bad_column"
    )
    run_concurrently(
        pending_df.sparkSession,
        lambda: needs_table.update(scored_df),
        lambda: write_table(rejected_df, f"{output_dir}/rejected_requests"),
    )
    return scored_df.select("id")


def merge_score_updates(
    updates_df: DataFrame, needs_table: Table, output_dir: str
) -> None:
    """Update each request with its latest valid external score, leaving other columns unchanged.

    Updates with a null or non-finite value, or an unknown id, are written to `rejected_updates`.
    """
    is_valid = F.coalesce(
        is_finite(SCORE_COL) & is_finite("financial_status"), F.lit(False)
    )
    known_ids_df = needs_table.read().select("id", F.lit(True).alias("known"))

    def write_rejected_updates() -> None:
        joined_df = join_skewed(updates_df, known_ids_df, ["id"], "update_no", "left")
        reason = F.when(~is_valid, "not_finite").when(
            F.col("known").isNull(), "unknown_id"
        )
        rejected_df = (
            joined_df.withColumn("reason", reason)
            .where("reason IS NOT NULL")
            .drop("known")
        )
        write_table(
            rejected_df.dropDuplicates(["update_no"]), f"{output_dir}/rejected_updates"
        )

    latest_df = get_latest_scores(updates_df.where(is_valid)).select(
        "id", *WRITE_BACK_COLUMNS
    )
    run_concurrently(
        updates_df.sparkSession,
        write_rejected_updates,
        lambda: needs_table.update(latest_df),
    )


def join_outside_scores(needs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Full outer join requests to external scores (one per id); `side` shows which have the id."""
    stored_df = needs_df.select(
        "id", "client_id", F.col(SCORE_COL).alias("stored_risk")
    )
    external_df = scores_df.select(
        "id", "update_no", F.col(SCORE_COL).alias("outside_risk")
    )
    side = (
        F.when(F.col("update_no").isNull(), "request_only")
        .when(F.col("client_id").isNull(), "score_only")
        .otherwise("both")
    )
    return stored_df.join(external_df, "id", "full_outer").select(
        "id",
        side.alias("side"),
        "client_id",
        "stored_risk",
        "update_no",
        "outside_risk",
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's financial status and Box-Cox transformed income and wealth.

    These are the model's three derived features, for use in other tools. A feature is null when
    any of its inputs is missing or outside its domain.
    """
    features = derived_features()
    return (
        Dataset(spark, data_dir)["needs"].withColumns(features).select("id", *features)
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable request's nine features in input order, scaled for the live model.

    This is the network's exact input vector, useful for validating it against another runtime.
    """
    dataset = Dataset(spark, data_dir)
    scaled_df = with_scaled_features(dataset["needs"], dataset.model())
    return scaled_df.select("id", F.array(*FEATURE_COLS).alias("scaled"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole request table with the live model and store the scores.

    No quota applies. Scores are written to a separate table and the requests are not modified.
    """
    dataset = Dataset(spark, data_dir)
    return write_scores(
        dataset["needs"], dataset.model(), new_work_folder(spark, "scores")
    )


def score_with_own_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    scaler_path: str | None = None,
) -> DataFrame:
    """Score the whole request table with a custom model and scaler, and store the scores.

    The files may be Keras, ONNX, joblib or pickle. The model's first output is the risk score.
    If `model_path` is omitted, both are loaded from the dataset's `model_files` table.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "own-model")
    if model_path is None:
        paths = extract_model_files(dataset.as_delivered("model_files"), work_dir)
        model_path = paths["model"]
        scaler_path = paths.get("scaler")
    model = ModelFiles(spark, model_path, scaler_path)
    return write_scores(dataset["needs"], model, f"{work_dir}/scores")


def quote_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote a risk score for each incoming form using the SQL UDF; null if it is not scorable.

    Quotes are not persisted and use no quota, so they can be given before a form is accepted.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    register_scorer(spark, model)
    score_expr = F.call_function(SQL_SCORER_NAME, *model.inputs())
    forms_df = dataset["new_requests"].dropDuplicates(["form_no"])
    return forms_df.select("form_no", "client_id", score_expr.alias(SCORE_COL))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score, the score with each feature ablated, and the most influential feature.

    Used to explain a rating to a client. A feature is ablated by setting it to its scaler's
    center; `main_slot` is the index of the feature that changes the score the most.
    """
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    inputs = model.inputs()
    score_exprs = {
        SCORE_COL: model.score(inputs),
        "score_without": model.scores_without_each(inputs),
    }
    deltas = F.array(
        *(
            F.abs(F.col("score_without")[i] - F.col(SCORE_COL))
            for i in range(len(FEATURE_COLS))
        )
    )
    top_feature_index = F.array_position(deltas, F.array_max(deltas)).cast("int") - 1
    return (
        with_columns_no_pushdown(dataset["needs"], score_exprs)
        .where(F.col(SCORE_COL).isNotNull())
        .select("id", *score_exprs, top_feature_index.alias("main_slot"))
    )


def attach_outside_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its latest external score, keeping unmatched ids from both sides.

    The `side` column flags requests that the external service has not scored yet ('request_only')
    and scores with no matching request ('score_only').
    """
    dataset = Dataset(spark, data_dir)
    return join_outside_scores(
        dataset["needs"], get_latest_scores(dataset["outside_scores"])
    )


def attach_scores_by_bucket(
    spark: SparkSession, data_dir: str, buckets: str | None = None
) -> DataFrame:
    """Join external scores to a bucketed copy of the requests without shuffling the requests.

    Scores arrive far more often than the request table is rebuilt. If `buckets` points to the
    output of the `bucket` command, only the scores are shuffled. Otherwise the bucketed copy is
    written first.
    """
    dataset = Dataset(spark, data_dir)
    if buckets is None:
        needs_table = Buckets.write(dataset["needs"], new_work_folder(spark, "buckets"))
    else:
        needs_table = Buckets.open(spark, buckets)
    return join_outside_scores(
        needs_table.rows,
        needs_table.align(get_latest_scores(dataset["outside_scores"])),
    )


def apply_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the request table updated with the external scores.

    Only risk and financial status change. The latest score is chosen by scoring time, not by
    arrival order.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "score-updates")
    needs_table = dataset.working_copy("needs", work_dir)
    merge_score_updates(dataset["outside_scores"], needs_table, work_dir)
    return needs_table.read()


def score_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing scores in a copy of the request table and flag the updated rows.

    Any non-null value counts as scored, so values entered by advisers are never overwritten.
    Pending requests that cannot be scored are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "pending")
    needs_table = dataset.working_copy("needs", work_dir)
    updated_df = score_pending(needs_table, dataset.model(), work_dir).withColumn(
        "updated", F.lit(True)
    )
    stored_df = needs_table.read().select("id", *WRITE_BACK_COLUMNS)
    return stored_df.join(updated_df, "id", "left").fillna(False, ["updated"])
