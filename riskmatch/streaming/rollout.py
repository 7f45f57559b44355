"""Model deployment and rollback while the advice stream is running."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskmatch.models.store import CANDIDATE, FollowedModel, model_version
from riskmatch.operators.scoring import SCORE_COL
from riskmatch.plans.refresh import deploy_model
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.sources.topics import FolderTopic
from riskmatch.streaming.advice import dataset_job
from riskmatch.streaming.batches import scoped_shuffle_partitions
from riskmatch.streaming.replay import split_log

ROLL_OUT_AT = datetime(2025, 9, 11)
ROLL_BACK_AT = datetime(2025, 9, 21)


def stream_model_rollback(
    spark: SparkSession,
    data_dir: str,
    rollout_at: datetime = ROLL_OUT_AT,
    rollback_at: datetime = ROLL_BACK_AT,
) -> DataFrame:
    """Deploy the candidate model to the running stream, roll it back, and correct its advice.

    The stream reloads from the model table, so neither step needs a restart. Returns, per advised
    request, the `first_risk` reported, a `corrected` flag, and the current score and product count.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "rollback")
    models_table = dataset.working_copy("risk_models", work_dir)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    job = dataset_job(dataset, work_dir, FollowedModel(models_table.read))
    before_rollout_df, remaining_df = split_log(dataset["notifications"], rollout_at)
    during_rollout_df, after_rollback_df = split_log(remaining_df, rollback_at)

    with scoped_shuffle_partitions(spark, dataset.size("notifications")):
        query = job.start(topic.stream())

        def publish_and_process(messages_df: DataFrame, batch_name: str) -> None:
            topic.publish(messages_df, batch_name)
            query.processAllAvailable()

        try:
            publish_and_process(before_rollout_df, "before")
            previous_model = deploy_model(models_table, CANDIDATE)
            publish_and_process(during_rollout_df, "during")
            deploy_model(models_table, previous_model)
            publish_and_process(after_rollback_df, "after")
        finally:
            query.stop()
    job.correct(model_version(dataset.model(CANDIDATE)))

    initial_scores_df = job.report.read().selectExpr(
        "id", "seq", f"{SCORE_COL} AS first_risk"
    )
    current_advice_df = job.standing_advice().selectExpr(
        "id", "revision > 0 AS corrected", "n_products"
    )
    return initial_scores_df.join(current_advice_df, "id").join(
        job.needs.read().select("id", SCORE_COL), "id"
    )
