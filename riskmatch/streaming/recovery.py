"""Recovery for the advice job: restarting after a failure and retrying rejected requests."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.plans.advice import REPORT_COLS
from riskmatch.plans.intake import upsert_dump
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.streaming.advice import AdviceStream, dataset_job, replay_through
from riskmatch.streaming.replay import TableReplay


class InjectedFailure(Exception):
    """Simulates a worst-case crash: after a batch's writes but before its checkpoint commit."""


def run_until_injected_failure(
    job: AdviceStream, replay: TableReplay, batches: int
) -> None:
    """Run `job` for the given number of batches and fail it before the last one is committed."""
    processed_batches = []

    def process_batch(admitted_df: DataFrame, batch_name: str) -> None:
        job.handle(admitted_df, batch_name)
        processed_batches.append(batch_name)
        if len(processed_batches) == batches:
            raise InjectedFailure(batch_name)

    with replay.running(lambda: job.quota.start(replay.stream(), process_batch)) as (
        query,
    ):
        try:
            for _ in range(batches):
                replay.deliver()
                query.processAllAvailable()
        except StreamingQueryException:
            if len(processed_batches) < batches:
                raise


def stream_advice_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the advice job midway, restart it, and return each request with its report count.

    The restarted job relies only on persisted state. It reprocesses the interrupted batch, then
    the messages that arrived in the meantime, and must match the result of an uninterrupted run.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "advice-resume")
    replay = TableReplay(dataset, "notifications", min_batches=3)
    run_until_injected_failure(
        dataset_job(dataset, work_dir), replay, batches=len(replay.undelivered) // 2 + 1
    )
    job = dataset_job(dataset, work_dir)
    replay.play(lambda: job.start(replay.stream()))
    report_counts_df = (
        job.report.read().groupBy("id").agg(F.count("*").alias("n_reports"))
    )
    return (
        job.needs.read().join(report_counts_df, "id", "left").fillna(0, ["n_reports"])
    )


def stream_advice_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the rejected requests that a later branch export inserts or corrects.

    They already hold a slot, so no further quota is consumed. Returns the newly added advice.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "advice-retry")
    job = dataset_job(dataset, work_dir)
    replay_through(job, dataset)
    upsert_dump(dataset["needs_dump"], job.needs, f"{work_dir}/dump")
    return job.retry_refused().select(*REPORT_COLS)
