"""Helpers for measuring the shuffle write rows and bytes of a Spark action."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def count_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_stage_ids() -> set[int]:
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup("counted"))
        )
        return {stage_id for job in jobs for stage_id in job.stageIds}

    previous_stage_ids = get_stage_ids()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status_store, stages = jvm_sc.statusStore(), []
    for stage_id in get_stage_ids() - previous_stage_ids:
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; they wrote no shuffle data.
            if "No stage with id" not in str(error):
                raise
    return stages
