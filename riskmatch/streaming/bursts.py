"""Detect clients that send bursts of requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmatch.functions.times import period_index
from riskmatch.operators.events import parse_events
from riskmatch.operators.joins import join_on, join_skewed
from riskmatch.operators.per_key import DEFAULT_QUOTA
from riskmatch.schemas import LONG, TIMESTAMP_NTZ, build_schema
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import DELETED_COL, ParquetTable
from riskmatch.streaming.batches import Trigger, start_foreach_batch
from riskmatch.streaming.replay import TableReplay

SESSION_GAP = timedelta(minutes=30)

BURSTS_SCHEMA = build_schema(
    client_id=LONG, started_at=TIMESTAMP_NTZ, ended_at=TIMESTAMP_NTZ, n_events=LONG
)
OCCURRENCES_SCHEMA = build_schema(client_id=LONG, period=LONG, id=LONG)


class BurstStream:
    """Sessionizes each client's events into bursts: runs with no gap longer than `session_gap`.

    `session_window` would require a watermark, which drops late events, and would sort all of a
    hot client's events in one task. Instead, time is bucketed into periods as long as the gap. A
    client's events in one period always belong to the same burst, so they are pre-aggregated, and
    only the aggregates are merged with adjacent or overlapping stored bursts. Stored bursts are
    range-partitioned by end period, so a batch prunes those that closed before its earliest event.
    """

    def __init__(
        self, spark: SparkSession, folder: str, session_gap: timedelta = SESSION_GAP
    ):
        self.spark = spark
        self.folder = folder
        self.pause = session_gap
        table_schema = build_schema(BURSTS_SCHEMA, last_period=LONG)
        self.bursts = ParquetTable(
            spark, f"{folder}/bursts", table_schema, ["last_period", "client_id"]
        )
        self.sightings = BatchFolder(spark, f"{folder}/sightings", OCCURRENCES_SCHEMA)

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        events_df = parse_events(messages).withColumn(
            "period", period_index("sent_at", self.pause)
        )
        return start_foreach_batch(
            events_df, f"{self.folder}/checkpoint", self._handle, trigger
        )

    def floods(self, more_than: int = DEFAULT_QUOTA) -> DataFrame:
        """Return the bursts whose event count exceeds `more_than`, with their distinct id counts."""
        first_period, last_period = (
            period_index(name, self.pause) for name in ("started_at", "ended_at")
        )
        large_bursts = self.bursts.read().where(F.col("n_events") > more_than)
        burst_periods = large_bursts.withColumn(
            "period", F.explode(F.sequence(first_period, last_period))
        )
        return (
            join_skewed(
                self.sightings.read(), burst_periods, ["client_id", "period"], "id"
            )
            .groupBy(BURSTS_SCHEMA.names)
            .agg(F.count_distinct("id").alias("n_ids"))
        )

    def _handle(self, batch_df: DataFrame, batch_name: str) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.sightings.publish(
                    batch_df.select(OCCURRENCES_SCHEMA.names).distinct(), batch_name
                ),
                lambda: self.bursts.merge(
                    stage(self._changes(batch_df)), tag=batch_name
                ),
            )
        finally:
            batch_df.unpersist()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return upserts for new or extended bursts, and tombstones for the rows they supersede."""
        started_at = F.col("started_at")
        ended_at = F.col("ended_at")
        session_gap = F.lit(self.pause)
        new_intervals = batch_df.groupBy("client_id", "period").agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("n_events"),
        )
        earliest_times = batch_df.groupBy("client_id").agg(
            F.min("sent_at").alias("since")
        )
        is_within_gap = ended_at + session_gap >= F.col("since")
        first_period = batch_df.agg(F.min("period")).first()[0] or 0
        recent_bursts = self.bursts.read_from(first_period - 1)
        affected_bursts = join_on(
            recent_bursts, earliest_times, ["client_id"], "left_semi", is_within_gap
        )
        # A client has at most one new and one stored interval per period in this window.
        client_window = Window.partitionBy("client_id").orderBy("started_at")
        prev_max_end = F.max(ended_at).over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = (
            affected_bursts.unionByName(new_intervals, allowMissingColumns=True)
            .withColumn(
                "opens",
                F.coalesce(started_at > prev_max_end + session_gap, F.lit(True)),
            )
            .withColumn(
                "burst_start",
                F.max(F.when(F.col("opens"), started_at)).over(client_window),
            )
        )
        # A stored interval is deleted unless a burst still ends in the same period.
        burst_end = F.max(ended_at).over(Window.partitionBy("client_id", "burst_start"))
        intervals = intervals.withColumn("burst_end", burst_end)
        partial_count = F.struct(
            period_index("burst_end", self.pause).alias("last_period"), "n_events"
        )
        tombstone = F.struct("last_period", F.lit(0).cast("long").alias("n_events"))
        is_stored = F.col("period").isNull()
        entries = F.when(is_stored, F.array(partial_count, tombstone)).otherwise(
            F.array(partial_count)
        )
        return (
            intervals.select("client_id", "burst_start", "burst_end", F.inline(entries))
            .groupBy("client_id", "last_period")
            .agg(
                F.min("burst_start").alias("started_at"),
                F.max("burst_end").alias("ended_at"),
                F.sum("n_events").alias("n_events"),
            )
            .withColumn(DELETED_COL, F.col("n_events") == 0)
        )


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the bursts whose event count exceeds the lifetime quota.

    A burst is a run of one client's events with no gap longer than 30 minutes. Many events with
    few distinct ids suggest a sender that keeps retrying.
    """
    folder = new_work_folder(spark, "bursts")
    log_replay = TableReplay(Dataset(spark, data_dir), "notifications")
    stream = BurstStream(spark, folder)
    log_replay.play(lambda: stream.start(log_replay.stream()))
    return stream.floods()
