"""Streaming per-key quota enforcement."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmatch.functions.times import sent_on, utc_literal
from riskmatch.operators.events import OK, decode, parse_events, rejected
from riskmatch.operators.per_key import DEFAULT_QUOTA, apply_quota
from riskmatch.plans.retention import DORMANT_SINCE, create_purged_copies, spent_quota
from riskmatch.schemas import (
    DATE,
    EVENTS_SCHEMA,
    INT,
    LONG,
    REJECTED_MESSAGES_SCHEMA,
    build_schema,
)
from riskmatch.session import run_concurrently
from riskmatch.sources.checkpoints import Checkpoint
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.numbered import NumberedTopic
from riskmatch.sources.topics import FolderTopic
from riskmatch.streaming.batches import (
    BatchHandler,
    Trigger,
    drain_and_stop,
    scoped_shuffle_partitions,
    start_foreach_batch,
)
from riskmatch.streaming.replay import TableReplay, split_log

ADMITTED_SCHEMA = build_schema(EVENTS_SCHEMA, sent_on=DATE, slot=INT)

CLIENT_KEYS = ("client_id",)
CLIENT_DAY_KEYS = ("client_id", "sent_on")
REQUEST_KEYS = ("id",)

HANDOVER_TIME = datetime(2025, 9, 16)

_REPORT_COLS = ("seq", "id", "client_id", "slot")


class QuotaStream:
    """Admits the first `quota` events per key and drops the rest. Counts never expire.

    Events are ordered by micro-batch, then by `seq`. All output is stored under `base_dir`: the
    `admitted` events, the `rejected` messages (which consume no quota), and the `checkpoint`,
    unless it has been migrated to a higher partition count.

    The only state is a running count per key, maintained by a built-in streaming aggregation. Each
    micro-batch contains its events and the updated counts for their keys, from which the number
    of previously used slots is derived. Unlike a Python stateful function, this never collects a
    key's events in a single task, and the cost of a batch is independent of the keys seen so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        quota: int = DEFAULT_QUOTA,
        keys: Sequence[str] = CLIENT_KEYS,
        checkpoint: str | None = None,
    ):
        self.spark = spark
        self.quota = quota
        self.keys = list(keys)
        self.checkpoint = checkpoint or f"{base_dir}/checkpoint"
        self.admitted = BatchFolder(spark, f"{base_dir}/admitted", ADMITTED_SCHEMA)
        self.rejected = BatchFolder(
            spark, f"{base_dir}/rejected_messages", REJECTED_MESSAGES_SCHEMA
        )
        counts_schema = build_schema(
            **{key: ADMITTED_SCHEMA[key].dataType for key in keys}, n_events=LONG
        )
        self.history = BatchFolder(spark, f"{base_dir}/history", counts_schema)

    def take_over(self, history_df: DataFrame) -> None:
        """Backfill the counts from previously processed messages. Call before the first start."""
        counts_df = (
            parse_events(history_df)
            .withColumn("sent_on", sent_on())
            .groupBy(self.keys)
            .count()
        )
        self.history.publish(
            counts_df.withColumnRenamed("count", "n_events"), "handover"
        )

    def start_from(self, used_quota_df: DataFrame) -> None:
        """Seed the state with an initial `n_events` per key, e.g. to account for purged events.

        No-op if the stream has run before, because its state already includes those events.
        """
        if Checkpoint(self.spark, self.checkpoint).planned is None:
            self.history.publish(used_quota_df, "spent")

    def start(
        self,
        messages_df: DataFrame,
        on_admitted: BatchHandler | None = None,
        trigger: Trigger = None,
    ) -> StreamingQuery:
        """Start on raw messages. `on_admitted` gets each batch's admitted events after the write."""
        # Retain the raw payload only for malformed messages, which are quarantined.
        malformed_payload = F.when(F.col("status") != OK, F.col("payload"))
        return self._start(
            decode(messages_df).withColumn("payload", malformed_payload),
            on_admitted,
            trigger,
        )

    def start_after(
        self, upstream: QuotaStream, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start on the events admitted by an upstream quota stream."""
        upstream_df = upstream.admitted.stream().select(
            *EVENTS_SCHEMA.names,
            F.lit(OK).alias("status"),
            F.lit(None).cast("binary").alias("payload"),
        )
        return self._start(upstream_df, None, trigger)

    def _start(
        self, decoded_df: DataFrame, on_admitted: BatchHandler | None, trigger: Trigger
    ) -> StreamingQuery:
        decoded_df = decoded_df.withColumn("sent_on", sent_on())
        increments_df = decoded_df.where(F.col("status") == OK).selectExpr(
            *self.keys, "1 AS n_events"
        )
        totals_df = aggregate_running_totals(
            increments_df.unionByName(self.history.stream())
        )

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            admitted_df = self._store(batch_df, batch_name)
            if on_admitted is not None:
                on_admitted(admitted_df, batch_name)

        combined_df = decoded_df.unionByName(totals_df, allowMissingColumns=True)
        return start_foreach_batch(combined_df, self.checkpoint, process_batch, trigger)

    def _store(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        batch_df.persist()
        try:
            # Force the aggregation to run: it must commit its state even for a replayed batch.
            batch_df.count()
            admitted_df, _ = run_concurrently(
                self.spark,
                lambda: self.admitted.publish(self._admit(batch_df), batch_name),
                lambda: self.rejected.publish(rejected(batch_df), batch_name),
            )
            return admitted_df
        finally:
            batch_df.unpersist()

    def _admit(self, batch_df: DataFrame) -> DataFrame:
        is_event = F.col("status") == OK
        prior_counts_df = (
            batch_df.where(is_event | F.col("total").isNotNull())
            .groupBy(self.keys)
            .agg((F.max("total") - F.count("seq")).alias("taken"))
        )
        return (
            apply_quota(batch_df.where(is_event), self.quota, self.keys)
            .join(prior_counts_df, self.keys)
            .where(F.col("taken") + F.col("slot") <= self.quota)
            .withColumn("slot", (F.col("taken") + F.col("slot")).cast("int"))
        )


def aggregate_running_totals(increments_df: DataFrame) -> DataFrame:
    """Compute the quota state: `n_events` summed as `total`, grouped by all other columns."""
    return increments_df.groupBy(increments_df.drop("n_events").columns).agg(
        F.sum("n_events").alias("total")
    )


def _replay_quota_stream(
    dataset: Dataset, quota: int, keys: Sequence[str]
) -> DataFrame:
    work_dir = new_work_folder(dataset.spark, "quota")
    replay = TableReplay(dataset, "notifications")
    stream = QuotaStream(dataset.spark, work_dir, quota, keys)
    replay.play(lambda: stream.start(replay.stream()))
    return stream.admitted.read()


def stream_quota(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Stream the notification log and admit the first `quota` events per client.

    Prevents a few clients from exhausting the service's capacity. Each admitted event includes its
    assigned `slot`.
    """
    return _replay_quota_stream(Dataset(spark, data_dir), quota, CLIENT_KEYS).select(
        *_REPORT_COLS
    )


def stream_daily_quota(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Apply the quota per client and day. Late events count towards the day they were sent."""
    admitted_df = _replay_quota_stream(Dataset(spark, data_dir), quota, CLIENT_DAY_KEYS)
    return admitted_df.select("seq", "id", "client_id", "sent_on", "slot")


def stream_quota_handover(
    spark: SparkSession,
    data_dir: str,
    quota: int = DEFAULT_QUOTA,
    cutover_at: datetime = HANDOVER_TIME,
) -> DataFrame:
    """Backfill counts in batch from the messages sent before `cutover_at`, then stream the rest.

    Quota usage carries over, so a long history does not have to be replayed through the stream.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "handover")
    stream = QuotaStream(spark, work_dir, quota)
    is_history = F.col("sent_at") < utc_literal(cutover_at)
    replay, _ = run_concurrently(
        spark,
        lambda: TableReplay(dataset, "notifications", where=~is_history),
        lambda: stream.take_over(dataset["notifications"].where(is_history)),
    )
    replay.play(lambda: stream.start(replay.stream()))
    return stream.admitted.read().select(*_REPORT_COLS)


def stream_quota_without_repeats(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Deduplicate redelivered messages before applying the quota, so that retries use no slots.

    `dropDuplicates` keeps an arbitrary duplicate within a batch; a quota of one per id keeps the first.
    """
    work_dir = new_work_folder(spark, "quota-without-repeats")
    replay = TableReplay(Dataset(spark, data_dir), "notifications")
    dedup_stream = QuotaStream(spark, f"{work_dir}/originals", 1, REQUEST_KEYS)
    stream = QuotaStream(spark, f"{work_dir}/quota", quota)
    replay.play(
        lambda: dedup_stream.start(replay.stream()),
        lambda: stream.start_after(dedup_stream),
    )
    return stream.admitted.read().select(*_REPORT_COLS)


def stream_quota_after_purge(
    spark: SparkSession,
    data_dir: str,
    quota: int = DEFAULT_QUOTA,
    dormant_since: datetime = DORMANT_SINCE,
) -> DataFrame:
    """Purge dormant clients, then start a new quota stream on the remaining log.

    The stream is seeded with the purge's recorded counts, so deleted events still use up quota.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "quota-after-purge")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    stream = QuotaStream(spark, work_dir, quota)
    topic.publish(
        create_purged_copies(dataset, f"{work_dir}/purge", dormant_since)[
            "notifications"
        ].read(),
        "kept",
    )
    stream.start_from(spent_quota(spark, f"{work_dir}/purge"))
    with scoped_shuffle_partitions(spark, dataset.size("notifications")):
        drain_and_stop(stream.start(topic.stream()))
    return stream.admitted.read().select(*_REPORT_COLS)


def stream_quota_by_offset(
    spark: SparkSession,
    data_dir: str,
    quota: int = DEFAULT_QUOTA,
    restart_at: datetime = HANDOVER_TIME,
) -> DataFrame:
    """Run the quota stream on an offset-based topic, stopping and restarting it at `restart_at`.

    This setup suits a long-running service without a message broker: the restarted stream resumes
    from its checkpointed offset and never rescans earlier batches.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "quota-by-offset")
    stream = QuotaStream(spark, work_dir, quota)
    topic = NumberedTopic(spark, f"{work_dir}/topic", stream.checkpoint)
    for batch_name, messages_df in zip(
        ("earlier", "later"), split_log(dataset["notifications"], restart_at)
    ):
        topic.publish(messages_df, batch_name)
        with scoped_shuffle_partitions(spark, dataset.size("notifications")):
            drain_and_stop(stream.start(topic.stream()))
    return stream.admitted.read().select(*_REPORT_COLS)
