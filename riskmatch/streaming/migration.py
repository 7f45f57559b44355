"""Migrate the quota stream's lifetime counts to a checkpoint with more state partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.operators.per_key import DEFAULT_QUOTA
from riskmatch.session import settings
from riskmatch.sources import files
from riskmatch.sources.checkpoints import Checkpoint
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.topics import FolderTopic
from riskmatch.streaming.batches import AVAILABLE_NOW, start_foreach_batch
from riskmatch.streaming.quota import QuotaStream, aggregate_running_totals
from riskmatch.streaming.replay import split_log

MIGRATION_TIME = datetime(2025, 9, 16)


def read_checkpoint_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read `n_events` per key from a `QuotaStream` checkpoint, including rejected events."""
    return (
        Checkpoint(spark, checkpoint)
        .state()
        .selectExpr("key.*", "value.sum AS n_events")
    )


def migrate_checkpoint(
    spark: SparkSession, old_path: str, new_path: str, n_partitions: int
) -> None:
    """Migrate a stopped quota or advice stream to a new checkpoint with `n_partitions` partitions.

    A checkpoint's partition count cannot be changed. The old counts are therefore fed to the same
    aggregation as the first batch of a new checkpoint, and that batch is assigned the old source
    offsets. A stream started on the new checkpoint resumes from those offsets, whatever its source.

    The old checkpoint is only read, and the new one is committed in a single rename. If interrupted,
    either resume from the old checkpoint or rerun the migration. Never run streams on both.
    """
    old_checkpoint = Checkpoint(spark, old_path)
    if old_checkpoint.committed is None:
        raise FileNotFoundError(f"no stream has finished a batch in {old_path}")
    if old_checkpoint.planned != old_checkpoint.committed:
        raise RuntimeError(
            f"let the stream in {old_path} finish batch {old_checkpoint.planned}, then stop it"
        )
    if files.exists(spark, new_path):
        raise FileExistsError(f"there is something at {new_path} already")

    staging_path = files.new_staging_path(files.get_parent_path(new_path))
    try:
        _bootstrap_state(
            read_checkpoint_counts(spark, old_path), staging_path, n_partitions
        )
        _restore_offsets(Checkpoint(spark, staging_path), old_checkpoint)
        if Checkpoint(spark, old_path).planned != old_checkpoint.planned:
            raise RuntimeError(f"the stream in {old_path} is still running")
        if not files.commit_staging(spark, staging_path, new_path):
            raise FileExistsError(f"there is something at {new_path} already")
    finally:
        files.delete_temp_path(spark, staging_path)


def _bootstrap_state(counts_df: DataFrame, checkpoint: str, n_partitions: int) -> None:
    spark = counts_df.sparkSession
    # A state store left open could write to the checkpoint after it has been renamed.
    unload_conf = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    with files.scratch_scope(spark):
        source = BatchFolder(
            spark, files.new_scratch_folder(spark, "counts"), counts_df.schema
        )
        source.publish(counts_df, "all")
        totals_df = aggregate_running_totals(source.stream())
        with settings(
            spark, {"spark.sql.shuffle.partitions": n_partitions, **unload_conf}
        ):
            query = start_foreach_batch(
                totals_df, checkpoint, lambda df, _: df.count(), AVAILABLE_NOW
            )
        query.awaitTermination()


def _restore_offsets(target: Checkpoint, source: Checkpoint) -> None:
    """Overwrite the offsets and source metadata in `target` with those from `source`."""
    spark = target.spark
    offsets_path = f"{target.path}/offsets/{target.planned}"
    (target_header, _), (_, source_offsets) = target.offsets(), source.offsets()
    for path in (offsets_path, f"{target.path}/sources"):
        files.delete_temp_path(spark, path)
    files.write_text(spark, offsets_path, "\n".join(target_header + source_offsets))
    files.copy(spark, f"{source.path}/sources", f"{target.path}/sources")


def migrate_quota_state(
    spark: SparkSession,
    data_dir: str,
    quota: int = DEFAULT_QUOTA,
    migration_time: datetime = MIGRATION_TIME,
    partitions_before: int = 2,
    partitions_after: int = 16,
) -> DataFrame:
    """Stop the quota stream at `migration_time`, migrate it to more partitions, and resume it.

    The state holds a count for every client ever seen, so it outgrows any initial partition count.
    Returns one row per client: the quota slots `carried` over, the events admitted by the second
    run, and the total slots `used`.
    """
    folder = files.new_work_folder(spark, "migration")
    topic = FolderTopic(spark, f"{folder}/topic")
    old_stream, new_stream = (
        QuotaStream(spark, f"{folder}/{run}", quota) for run in ("first", "second")
    )
    before_df, after_df = split_log(
        Dataset(spark, data_dir)["notifications"], migration_time
    )

    topic.publish(before_df, "earlier")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions_before}):
        old_stream.start(topic.stream(), trigger=AVAILABLE_NOW).awaitTermination()
    topic.publish(after_df, "later")
    migrate_checkpoint(
        spark, old_stream.checkpoint, new_stream.checkpoint, partitions_after
    )
    new_stream.start(topic.stream(), trigger=AVAILABLE_NOW).awaitTermination()

    def read_quota_usage(stream: QuotaStream, output_col: str) -> DataFrame:
        used_slots = F.least("n_events", F.lit(quota)).cast("int")
        return read_checkpoint_counts(spark, stream.checkpoint).select(
            "client_id", used_slots.alias(output_col)
        )

    admitted = new_stream.admitted.read().groupBy("client_id")
    admitted = admitted.agg(F.sort_array(F.collect_list("seq")).alias("new_seqs"))
    usage_df = read_quota_usage(new_stream, "used").join(
        read_quota_usage(old_stream, "carried"), "client_id", "left"
    )
    return usage_df.join(admitted, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(carried, 0) AS carried",
        "coalesce(new_seqs, array()) AS new_seqs",
        "used",
    )
