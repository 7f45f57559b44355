"""Purge dormant clients' data after the advice job has run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskmatch.plans.advice import REPORT_COLS
from riskmatch.plans.retention import DORMANT_SINCE, ROW_KEYS, RetentionPurge
from riskmatch.sources import files
from riskmatch.sources.dataset import Dataset
from riskmatch.streaming.advice import dataset_job, replay_through


def purge_advice_report(
    spark: SparkSession, data_dir: str, dormant_since: datetime = DORMANT_SINCE
) -> DataFrame:
    """Run the advice job on the full log, purge dormant clients, and return the remaining report.

    The report is purged too, because a risk score is personal data like the profile it is derived
    from. Retained advice is unchanged and stays in its original batch.
    """
    dataset = Dataset(spark, data_dir)
    folder = files.new_work_folder(spark, "purged-advice")
    job = dataset_job(dataset, folder)
    replay_through(job, dataset)
    tables = {name: dataset.working_copy(name, folder) for name in ROW_KEYS} | {
        "needs": job.needs
    }
    # Safe to delete: all of these paths are under the work folder created by this run.
    for superseded_path in RetentionPurge(
        spark, tables, f"{folder}/purge", job.traces()
    ).run(dormant_since):
        files.delete_temp_path(spark, superseded_path)
    return job.report.read().select(*REPORT_COLS)
