"""Join the message stream with the stream of external scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmatch.functions.times import period_index
from riskmatch.operators.events import parse_events
from riskmatch.operators.joins import KeyPushdownFilter, join_as_of
from riskmatch.operators.per_key import earliest_per_key
from riskmatch.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, build_schema
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.tables import ParquetTable
from riskmatch.streaming.batches import Trigger, start_foreach_batch
from riskmatch.streaming.replay import TableReplay

MAX_RESPONSE_TIME = timedelta(hours=1)

SCORE_REQUESTS_SCHEMA = build_schema(seq=LONG, id=LONG, sent_at=TIMESTAMP_NTZ)
_RESPONSE_FIELDS_SCHEMA = build_schema(
    update_no=LONG, scored_at=TIMESTAMP_NTZ, risk_propensity=DOUBLE
)
RESPONSES_SCHEMA = build_schema(SCORE_REQUESTS_SCHEMA, _RESPONSE_FIELDS_SCHEMA)

_JOIN_KEYS = ["id", "period"]


def join_first_responses(
    events: DataFrame, updates: DataFrame, max_wait: timedelta = MAX_RESPONSE_TIME
) -> DataFrame:
    """Join each event to the earliest update for its id within `max_wait` after `sent_at`."""
    candidates_df = _explode_by_period(
        earliest_per_key(updates, ["id", "scored_at"], "update_no"), max_wait
    )
    bucketed_df = events.withColumn("period", period_index("sent_at", max_wait))
    joined_df = join_as_of(
        bucketed_df,
        candidates_df,
        _JOIN_KEYS,
        "sent_at",
        "scored_at",
        "seq",
        forward=True,
    )
    is_on_time = F.col("scored_at") <= F.col("sent_at") + F.lit(max_wait)
    response_cols = (
        F.when(is_on_time, F.col(name)).alias(name)
        for name in _RESPONSE_FIELDS_SCHEMA.names
    )
    return joined_df.select(*SCORE_REQUESTS_SCHEMA.names, *response_cols)


def _explode_by_period(updates: DataFrame, max_wait: timedelta) -> DataFrame:
    """Emit each update for the two periods of length `max_wait` whose events it can match."""
    period = period_index("scored_at", max_wait)
    return updates.withColumn("period", F.explode(F.array(period - 1, period)))


class ScoreResponseStream:
    """Maintains one row per event in `answers`, with its matching score update if one has arrived.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Here either
    stream may lag by any amount: each micro-batch joins its new events and reprocesses the
    earlier events that its updates might match.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = MAX_RESPONSE_TIME
    ):
        self.spark = spark
        self.folder = folder
        self.wait = max_wait
        self.received = ParquetTable(
            spark, f"{folder}/received", RESPONSES_SCHEMA, ["id", "seq"]
        )
        self.answers = ParquetTable(
            spark, f"{folder}/answers", RESPONSES_SCHEMA, ["seq"]
        )

    def start(
        self, messages: DataFrame, updates: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        combined_df = parse_events(messages).unionByName(
            updates, allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_df, f"{self.folder}/checkpoint", self._handle, trigger
        )

    def _handle(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df = stage(batch_df)
        self.received.append(new_df, tag=batch_name)
        history_df = stage(self.received.lookup(KeyPushdownFilter(new_df)))
        period = period_index("sent_at", self.wait)
        affected_keys = _explode_by_period(_select_updates(new_df), self.wait).select(
            _JOIN_KEYS
        )
        affected_keys = affected_keys.union(
            _select_events(new_df).select("id", period)
        ).distinct()
        pending_df = (
            _select_events(history_df)
            .withColumn("period", period)
            .join(affected_keys, _JOIN_KEYS, "left_semi")
        )
        responses_df = join_first_responses(
            pending_df.drop("period"), _select_updates(history_df), self.wait
        )
        self.answers.merge(stage(responses_df), tag=batch_name)


def _select_events(received_df: DataFrame) -> DataFrame:
    return received_df.where("seq IS NOT NULL").selectExpr(*SCORE_REQUESTS_SCHEMA.names)


def _select_updates(received_df: DataFrame) -> DataFrame:
    return received_df.where("update_no IS NOT NULL").selectExpr(
        "id", *_RESPONSE_FIELDS_SCHEMA.names
    )


def stream_attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and the external scores, and report which events were scored within an hour.

    Checks the external service against its response-time SLA. Returns one row per event, with the
    earliest on-time update, or nulls if there is none.
    """
    dataset = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "answers")
    log_replay, score_replay = run_concurrently(
        spark,
        lambda: TableReplay(dataset, "notifications"),
        lambda: TableReplay(dataset, "outside_scores"),
    )
    stream = ScoreResponseStream(spark, folder)
    log_replay.play(
        lambda: stream.start(log_replay.stream(), score_replay.stream()),
        alongside=[score_replay],
    )
    return stream.answers.read()
