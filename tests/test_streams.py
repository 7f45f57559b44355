"""Streaming tests across micro-batches, stops and restarts. Each `feed` call restarts its query."""

from __future__ import annotations

import os
import uuid
from itertools import count

import pytest
from riskmatch.operators.events import parse_events
from riskmatch.schemas import (
    FORMS_SCHEMA,
    NEEDS_SCHEMA,
    OUTSIDE_SCORES_SCHEMA,
    PRODUCTS_SCHEMA,
)
from riskmatch.session import settings
from riskmatch.sources import folders
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.topics import FolderTopic
from riskmatch.streaming.answers import ScoreResponseStream
from riskmatch.streaming.batches import AVAILABLE_NOW
from riskmatch.streaming.bursts import BurstStream
from riskmatch.streaming.quota import CLIENT_DAY_KEYS, REQUEST_KEYS, QuotaStream
from riskmatch.streaming.transport import start_archive, start_relay
from tests import samples
from tests.samples import (
    at,
    create_df,
    make_message,
    messages,
    product,
    request,
    reference_score,
    values,
)

MODEL = samples.model()


def raise_failure(advice_df, batch):
    raise RuntimeError("the machine is gone")


@pytest.fixture(autouse=True)
def two_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def feed(spark, folder):
    """Return a helper that publishes messages and runs a query until the topic is consumed."""
    topic = FolderTopic(spark, f"{folder}/topic")
    batch_ids = count()

    def publish_and_run(start_query, *new_messages) -> None:
        if new_messages:
            topic.publish(messages(spark, new_messages), str(next(batch_ids)))
        start_query(topic.stream(), trigger=AVAILABLE_NOW).awaitTermination()

    return publish_and_run


def test_quota_admits_lowest_seq_first_across_restarts(spark, folder, feed):
    stream = QuotaStream(spark, folder)
    feed(
        stream.start,
        make_message(3, 1),
        samples.make_raw_message(2, b'{"client_id": 1}'),
        make_message(1, 1),
    )
    feed(
        stream.start,
        *(make_message(seq, seq) for seq in (9, 4, 8, 5, 7, 6)),
        make_message(10, 1, 2),
    )
    feed(stream.start, make_message(11, 11), make_message(12, 12, 2))
    assert values(stream.admitted.read(), "client_id", "slot", "seq") == [
        *((1, slot, seq) for slot, seq in enumerate([1, 3, 4, 5, 6], start=1)),
        (2, 1, 10),
        (2, 2, 12),
    ]
    assert values(stream.rejected.read(), "seq", "payload", "reason") == [
        (2, b'{"client_id": 1}', "bad_id")
    ]


def test_quota_recovers_from_lost_cache_and_shuffle_output(
    spark, folder, feed, monkeypatch
):
    stream = QuotaStream(spark, folder, quota=3)
    original_admit = stream._admit
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def admit_after_executor_loss(batch):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_admit(batch)

    monkeypatch.setattr(stream, "_admit", admit_after_executor_loss)
    for first_seq in (0, 2, 4):
        feed(stream.start, make_message(first_seq, 1), make_message(first_seq + 1, 1))
    assert values(stream.admitted.read(), "seq", "slot") == [(0, 1), (1, 2), (2, 3)]


def test_late_event_counts_toward_quota_of_its_event_date(spark, folder, feed):
    stream = QuotaStream(spark, folder, 1, CLIENT_DAY_KEYS)
    minutes_per_day = 24 * 60
    feed(
        stream.start,
        make_message(1, 1, minute=0),
        make_message(2, 2, minute=300 * minutes_per_day),
    )
    feed(
        stream.start,
        make_message(3, 3, minute=minutes_per_day - 1),
        make_message(4, 4, minute=minutes_per_day),
    )
    assert values(stream.admitted.read(), "seq") == [1, 2, 4]


def test_history_is_counted_once_across_restarts(spark, folder, feed):
    stream = QuotaStream(spark, folder, 4)
    for seq in (10, 11, 12):
        stream.take_over(
            messages(
                spark, [make_message(1, 1), make_message(2, 2), make_message(3, 3, 2)]
            )
        )
        feed(stream.start, make_message(seq, seq))
    assert values(stream.admitted.read(), "seq", "slot") == [(10, 3), (11, 4)]


def test_duplicate_after_restart_does_not_consume_quota(spark, folder, feed):
    dedup_stream = QuotaStream(spark, f"{folder}/originals", 1, REQUEST_KEYS)
    stream = QuotaStream(spark, f"{folder}/quota", 2)
    for batch in (
        [make_message(1, 7)],
        [
            make_message(2, 7),
            make_message(3, 7, 2),
            make_message(4, 8),
            make_message(5, 9),
        ],
    ):
        feed(dedup_stream.start, *batch)
        stream.start_after(dedup_stream, AVAILABLE_NOW).awaitTermination()
    assert values(stream.admitted.read(), "seq", "id", "slot") == [(1, 7, 1), (4, 8, 2)]


def test_late_event_merges_two_bursts(spark, folder, feed):
    stream = BurstStream(spark, folder)
    minutes = [0, 30, 31, 91, 92, 123]
    feed(
        stream.start,
        *(make_message(n, n % 3, minute=minute) for n, minute in enumerate(minutes)),
    )
    assert values(stream.floods(more_than=1), "started_at", "n_events") == [
        (at(0), 3),
        (at(91), 2),
    ]
    feed(stream.start, make_message(6, 0, minute=61), make_message(7, 9, minute=-30))
    assert values(stream.floods(), "started_at", "ended_at", "n_events", "n_ids") == [
        (at(-30), at(92), 7, 4)
    ]


def test_score_responses_are_independent_of_stream_arrival_order(spark, folder, feed):
    stream = ScoreResponseStream(spark, folder)
    updates = BatchFolder(spark, f"{folder}/updates", OUTSIDE_SCORES_SCHEMA)

    def publish_updates(*score_updates: tuple[int, int, float]) -> None:
        rows = [
            {"update_no": n, "id": id, "scored_at": at(minute)}
            for n, id, minute in score_updates
        ]
        updates.publish(
            create_df(spark, OUTSIDE_SCORES_SCHEMA, rows), str(score_updates[0][0])
        )

    def start_query(messages_df, trigger):
        return stream.start(messages_df, updates.stream(), trigger)

    publish_updates((1, 2, 70), (2, 1, 50), (3, 3, 71), (4, 3, 9))
    feed(start_query, make_message(1, 1, minute=10))
    publish_updates((6, 1, 20), (5, 1, 20))
    feed(start_query, make_message(2, 2, minute=10), make_message(3, 3, minute=10))
    assert values(stream.answers.read(), "seq", "update_no") == [
        (1, 5),
        (2, 1),
        (3, None),
    ]


def test_relay_publishes_rows_inserted_while_stopped(spark, folder):
    inserts = BatchFolder(spark, f"{folder}/needs", NEEDS_SCHEMA)
    topic = FolderTopic(spark, f"{folder}/topic")
    for ids in ((1, 2), (3,), ()):
        inserts.publish(
            create_df(spark, NEEDS_SCHEMA, map(request, ids)), str(len(ids))
        )
        start_relay(
            inserts.stream(), topic, f"{folder}/relay", AVAILABLE_NOW
        ).awaitTermination()
    assert values(parse_events(topic.read()), "id") == [1, 2, 3]


def test_relay_splits_large_backlog_into_multiple_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(folders, "_BATCH_BYTES_PER_CORE", 1)
    create_df(spark, NEEDS_SCHEMA, map(request, range(9))).repartition(3).write.parquet(
        f"{folder}/needs"
    )
    inserts_df = folders.stream_parquet(spark, f"{folder}/needs", NEEDS_SCHEMA)
    topic = FolderTopic(spark, f"{folder}/topic")
    start_relay(inserts_df, topic, f"{folder}/relay", AVAILABLE_NOW).awaitTermination()
    assert len(topic.batches()) == 3 and values(
        parse_events(topic.read()), "id"
    ) == list(range(9))


def test_archive_writes_each_record_exactly_once_across_restarts(spark, folder, feed):
    def start_query(messages_df, trigger):
        return start_archive(
            messages_df, f"{folder}/days", f"{folder}/checkpoint", trigger
        )

    feed(start_query, samples.make_raw_message(1, None, minute=0))
    feed(start_query, samples.make_raw_message(2, b"\xff", minute=-1))
    feed(start_query)
    assert values(
        spark.read.parquet(f"{folder}/days"), "seq", "payload", "sent_on"
    ) == [
        (1, None, at(0).date()),
        (2, b"\xff", at(-1).date()),
    ]
