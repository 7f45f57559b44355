"""Tests for purging dormant clients, using a message log small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskmatch.cli import main
from riskmatch.operators.advice import score_message_log
from riskmatch.plans import retention
from riskmatch.plans.retention import (
    ROW_KEYS,
    RetentionPurge,
    purge_dormant_clients,
    spent_quota,
)
from riskmatch.sources.dataset import SCHEMAS, Dataset
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import ParquetTable, read_table
from riskmatch.sources.topics import FolderTopic
from riskmatch.streaming.batches import drain_and_stop
from riskmatch.streaming.quota import QuotaStream
from tests import samples
from tests.samples import at, make_message, messages, request, values

RETENTION_CUTOFF = at(100)

# Clients 1 and 2 are dormant. Client 3 has a request with no published event. One recent event
# references client 4, and another references a request of client 5. Client 6 has no requests.
CLIENT_ID_BY_REQUEST_ID = {10: 1, 11: 1, 20: 2, 30: 3, 31: 3, 40: 4, 50: 5}
MESSAGE_LOG = [
    make_message(1, 10, 1),
    make_message(2, 10, 1),
    make_message(3, 11, 4, minute=99.9),
    make_message(4, 999, 1),
    make_message(5, 20, 2, minute=50),
    make_message(6, 30, 3),
    make_message(7, 40, 4),
    make_message(8, 998, 4, minute=100),
    make_message(9, 50, 6, minute=101),
    samples.make_raw_message(10, b'{"id": "10", "client_id": 1}', minute=200),
]
SCORED_IDS = [(1, 10), (1, 10), (2, 20), (3, 30), (3, 30), (4, 999)]

EXPECTED_RETAINED_KEYS = {
    "needs": [30, 31, 40, 50],
    "notifications": [6, 7, 8, 9, 10],
    "outside_scores": [3, 3, 4],
}
EXPECTED_SPENT_QUOTA = [(1, 3), (2, 1), (4, 1)]
EXPECTED_REPORT = sorted(
    [
        (name, key, keys.count(key))
        for name, keys in EXPECTED_RETAINED_KEYS.items()
        for key in set(keys)
    ]
    + [("spent_quota", *usage) for usage in EXPECTED_SPENT_QUOTA]
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_dataset(
        tmp_path_factory.mktemp("dormant"),
        needs=[
            request(id, client_id) for id, client_id in CLIENT_ID_BY_REQUEST_ID.items()
        ],
        notifications=MESSAGE_LOG,
        outside_scores=[
            {"update_no": update_no, "id": id} for update_no, id in SCORED_IDS
        ],
    )


def read_keys_from_all_files(base_dir: Path) -> dict[str, list[int]]:
    """Return each table's keys from all its Parquet files, including hidden and outdated ones."""
    return {
        name: sorted(
            value
            for file in (base_dir / name).rglob("*.parquet")
            for value in pq.ParquetFile(file).read()[key].to_pylist()
        )
        for name, key in ROW_KEYS.items()
    }


def test_purge_deletes_rows_from_all_files_and_leaves_input_unchanged(
    spark, data_dir, tmp_path
):
    input_snapshot = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    report_df = purge_dormant_clients(spark, data_dir, RETENTION_CUTOFF, str(tmp_path))
    assert values(report_df, *report_df.columns) == EXPECTED_REPORT
    assert read_keys_from_all_files(tmp_path) == EXPECTED_RETAINED_KEYS
    assert {
        file: file.read_bytes() for file in Path(data_dir).iterdir()
    } == input_snapshot

    output_paths = set(tmp_path.rglob("*"))
    purge_dormant_clients(spark, data_dir, RETENTION_CUTOFF, str(tmp_path))
    assert set(tmp_path.rglob("*")) == output_paths


def test_purge_recovers_from_failure_at_each_step(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_with_failure(owner, step_name: str, *path_suffixes: str) -> None:
        original = getattr(owner, step_name)

        def failing_step(target, *args):
            if target.path.endswith(path_suffixes):
                raise RuntimeError("the machine is gone")
            return original(target, *args)

        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="gone"):
            patch.setattr(owner, step_name, failing_step)
            purge_dormant_clients(spark, data_dir, RETENTION_CUTOFF, str(tmp_path))

    run_with_failure(BatchFolder, "publish", "plans")
    run_with_failure(BatchFolder, "publish", "spent_quota")
    run_with_failure(retention, "delete_keys", *ROW_KEYS)
    run_with_failure(retention, "delete_keys", "needs", "outside_scores")
    run_with_failure(retention, "delete_keys", "outside_scores")
    run_with_failure(BatchFolder, "mark_done", "plans")
    report_df = purge_dormant_clients(spark, data_dir, RETENTION_CUTOFF, str(tmp_path))
    assert values(report_df, *report_df.columns) == EXPECTED_REPORT
    assert read_keys_from_all_files(tmp_path) == EXPECTED_RETAINED_KEYS


def test_spent_quota_accumulates_across_purges_and_is_enforced(
    spark, data_dir, tmp_path
):
    dataset = Dataset(spark, data_dir)
    folder = str(tmp_path)
    tables = {}
    for name, key in ROW_KEYS.items():
        tables[name] = ParquetTable(spark, f"{folder}/{name}", SCHEMAS[name], [key])
        tables[name].create(dataset[name])
    assert RetentionPurge(spark, tables, folder).run(at(60)) == []
    assert values(spent_quota(spark, folder), "client_id", "n_events") == [(2, 1)]
    assert RetentionPurge(spark, tables, folder).run(RETENTION_CUTOFF) == []
    assert read_keys_from_all_files(tmp_path) == EXPECTED_RETAINED_KEYS

    spent_quota_df = spent_quota(spark, folder)
    new_messages_df = messages(
        spark, (make_message(seq, seq, client_id=1) for seq in range(20, 24))
    )
    scored_df = score_message_log(
        new_messages_df, dataset["needs"], samples.model(), spent=spent_quota_df
    )
    assert values(scored_df, "seq") == [20, 21]
    topic = FolderTopic(spark, f"{folder}/topic")
    stream = QuotaStream(spark, f"{folder}/quota")
    topic.publish(new_messages_df, "comeback")
    stream.start_from(spent_quota_df)
    drain_and_stop(stream.start(topic.stream()))
    assert values(stream.admitted.read(), "seq", "slot") == [(20, 4), (21, 5)]


def test_purge_command_lists_table_versions_from_earlier_runs(
    spark, data_dir, folder, capsys
):
    main(
        [
            "init",
            data_dir,
            "--tables",
            folder,
            "--also",
            "notifications",
            "outside_scores",
        ]
    )
    main(
        [
            "purge",
            "--tables",
            folder,
            "--since",
            RETENTION_CUTOFF.isoformat(),
            "--state",
            f"{folder}/state",
        ]
    )
    assert capsys.readouterr().out.split() == [
        f"{folder}/{name}/version=1" for name in ROW_KEYS
    ]
    for name, key in ROW_KEYS.items():
        assert (
            values(read_table(spark, f"{folder}/{name}"), key)
            == EXPECTED_RETAINED_KEYS[name]
        )
