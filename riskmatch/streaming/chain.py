"""End-to-end pipeline that runs the loader, relay and advice job, from forms to stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmatch.models.network import Scorer
from riskmatch.operators.advice import WRITE_BACK_COLUMNS
from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.operators.per_key import DEFAULT_QUOTA
from riskmatch.plans.intake import get_max_id, load_forms
from riskmatch.plans.messages import publish_new_inserts
from riskmatch.sources import files
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.locations import open_topic
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.tables import Table
from riskmatch.streaming.advice import AdviceStream
from riskmatch.streaming.batches import scoped_shuffle_partitions


def run_advice_pipeline(
    forms: DataFrame,
    needs: Table,
    products: Table,
    model: Scorer,
    folder: str,
    quota: int = DEFAULT_QUOTA,
    erased_up_to: int | None = None,
    topic_address: str | None = None,
) -> DataFrame:
    """Load forms, publish the new requests, generate advice, and return the cumulative report.

    Requests already in `needs` before the first run are not published and use no quota. Each step
    checkpoints its progress in `folder`, so the pipeline can be rerun after a crash or with more
    forms. Messages go through a plain folder topic there, or the topic at `topic_address`. If the
    pipeline runs often, use a numbered topic from the first run so that no run lists old messages.
    """
    spark = forms.sparkSession
    job = AdviceStream(spark, needs, products, model, f"{folder}/advice", quota)
    topic = open_topic(
        spark, topic_address or f"{folder}/topic", checkpoint=job.quota.checkpoint
    )
    high_water_mark = HighWaterMark(spark, f"{folder}/mark")
    high_water_mark.start_at(get_max_id(needs.read()))
    load_forms(forms, needs, f"{folder}/loader", erased_up_to)
    publish_new_inserts(needs.read(), high_water_mark, topic)
    job.catch_up_with(topic)
    return job.report.read()


def request_to_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the incoming forms and read the scores back from the request table.

    This runs the service end to end: only new requests are published, and each client's first
    five of those receive advice.
    """
    dataset = Dataset(spark, data_dir)
    folder = files.new_work_folder(spark, "chain")
    needs, products = (
        dataset.working_copy(name, folder) for name in ("needs", "products")
    )
    forms = dataset.as_delivered("new_requests")
    with scoped_shuffle_partitions(
        spark, dataset.size("needs") + dataset.size("new_requests")
    ):
        report_df = run_advice_pipeline(forms, needs, products, dataset.model(), folder)
    scores_df = needs.lookup(KeyPushdownFilter(report_df)).select(
        "id", "client_id", *WRITE_BACK_COLUMNS
    )
    return scores_df.join(report_df.select("id", "n_products"), "id").select(
        "id", "client_id", "financial_status", "risk_propensity", "n_products"
    )
