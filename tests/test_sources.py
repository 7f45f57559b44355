from __future__ import annotations

import json
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskmatch.schemas import DATE, LONG, NEEDS_SCHEMA, conform_to_schema, build_schema
from riskmatch.session import run_concurrently, settings
from riskmatch.sources import files
from riskmatch.sources.folders import BatchFolder, DailyPartitionedFolder
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.topics import from_kafka_records, to_kafka_records
from tests.samples import create_df, make_message, messages, records, request, values

ID_SCHEMA = build_schema(id=LONG)


def test_conform_to_schema_resolves_columns_by_name(spark):
    df = create_df(spark, NEEDS_SCHEMA, [request(1)])
    reordered_df = df.select(*reversed(NEEDS_SCHEMA.names)).withColumnRenamed(
        "age", "AGE"
    )
    assert records(conform_to_schema(reordered_df, NEEDS_SCHEMA)) == [request(1)]
    with pytest.raises(ValueError, match="wealth"):
        conform_to_schema(df.drop("wealth"), NEEDS_SCHEMA)
    with pytest.raises(AnalysisException):
        conform_to_schema(df.withColumn("age", df.age.cast("string")), NEEDS_SCHEMA)


def test_published_batch_is_immutable(spark, folder):
    batches = BatchFolder(spark, f"{folder}/batches", ID_SCHEMA)
    assert batches.read().isEmpty()
    batches.publish(spark.range(2), "first")
    assert values(batches.publish(spark.range(7, 9), "first"), "id") == [0, 1]
    batches.publish(spark.range(2, 3), "second")
    files.write_staging(spark.range(7, 9), batches.path)
    assert values(batches.read(), "id") == [0, 1, 2]


def test_rewriting_a_day_overwrites_only_its_partition(spark, folder):
    def create_dated_df(*id_day_pairs):
        rows = ({"id": id, "sent_on": date(2025, 9, day)} for id, day in id_day_pairs)
        return create_df(spark, build_schema(ID_SCHEMA, sent_on=DATE), rows)

    report = DailyPartitionedFolder(spark, f"{folder}/report", ID_SCHEMA)
    report.write(create_dated_df((1, 1), (2, 2), (3, 2)))
    report.write(create_dated_df((4, 2)))
    stored_rows = values(spark.read.parquet(report.path), "id", "sent_on")
    assert stored_rows == [(1, date(2025, 9, 1)), (4, date(2025, 9, 2))]
    report.write_day(create_dated_df((5, 2)), date(2025, 9, 1))
    assert (
        values(report.read(), "id")
        == values(spark.read.parquet(report.path), "id")
        == [4]
    )
    assert report.days() == [date(2025, 9, 1), date(2025, 9, 2)]


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = files.stage(spark.range(3))
    assert values(staged_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_df = files.stage(spark.range(3))
    with files.scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: files.stage(spark.range(3)).inputFiles()
        )
        assert files.exists(spark, scoped_files[0])
    assert not files.exists(spark, scoped_files[0]) and unscoped_df.count() == 3


def test_high_water_mark_keeps_only_latest_marker_file(spark, folder):
    high_water_mark = HighWaterMark(spark, folder)
    for id in (3, 8, 9):
        high_water_mark.plan(id)
        high_water_mark.reach(id)
    assert files.names(spark, folder) == ["reached=9"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "any")


@pytest.mark.parametrize("mounted", [False, True])
def test_commit_staging_never_overwrites_published_data(spark, folder, mounted):
    if mounted:
        # Use a ViewFS mount table to simulate a non-local file system.
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set("fs.viewfs.mounttable.cluster.link./shared", f"file://{folder}")
        folder = "viewfs://cluster/shared"
    first, second = (files.write_staging(spark.range(size), folder) for size in (1, 2))
    assert files.commit_staging(spark, first, f"{folder}/published")
    assert not files.commit_staging(spark, second, f"{folder}/published")
    assert spark.read.parquet(f"{folder}/published").count() == 1 and files.exists(
        spark, second
    )


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def try_commit(target: Path, staging_dir: Path) -> bool:
        staging_dir.mkdir()
        (staging_dir / "rows").write_text(staging_dir.name)
        barrier.wait()
        return files.commit_staging(spark, str(staging_dir), str(target))

    for attempt in range(150):
        target = tmp_path / f"published-{attempt}"
        staging_dirs = [
            tmp_path / f"_draft-{attempt}-{n}" for n in range(barrier.parties)
        ]
        committed = run_concurrently(
            spark, *(partial(try_commit, target, path) for path in staging_dirs)
        )
        assert [not path.exists() for path in staging_dirs] == committed and sum(
            committed
        ) == 1
        assert [file.read_text() for file in target.iterdir()] == [
            staging_dirs[committed.index(True)].name
        ]


def test_kafka_records_preserve_order_within_partition(spark):
    timestamp = datetime(2025, 9, 1, 23, 30, tzinfo=timezone.utc)
    kafka_df = spark.createDataFrame(
        [
            (1, 7, timestamp, b"second"),
            (1, 6, timestamp, b"first"),
            (0, 8, timestamp, b"third"),
        ],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    actual = values(from_kafka_records(kafka_df), "seq", "payload", "sent_at")
    assert [payload for _, payload, _ in actual] == [b"first", b"second", b"third"]
    assert {sent_at for _, _, sent_at in actual} == {timestamp.replace(tzinfo=None)}


def test_kafka_messages_can_be_keyed_by_client(spark):
    message = make_message(1, id=5, client_id=9)
    messages_df = messages(spark, [message])
    assert records(to_kafka_records(messages_df)) == [{"value": message["payload"]}]
    assert records(to_kafka_records(messages_df, keyed=True)) == [
        {"key": "9", "value": message["payload"]}
    ]


def test_keyed_messages_are_partitioned_by_client_and_ordered(spark):
    messages_df = messages(
        spark, [make_message(seq, seq, seq % 3) for seq in range(60, 0, -1)]
    ).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        kafka_records = records(
            to_kafka_records(messages_df, keyed=True).withColumn(
                "task", F.spark_partition_id()
            )
        )
    for client_key in "012":
        client_records = [
            record for record in kafka_records if record["key"] == client_key
        ]
        ids = [json.loads(record["value"])["id"] for record in client_records]
        assert len({record["task"] for record in client_records}) == 1
        assert ids == sorted(ids) and len(ids) == 20
