"""Tests for erasure beyond the three main tables: published batches, late data and loader IDs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskmatch.cli import main
from riskmatch.plans.intake import get_receipts_purge_target
from riskmatch.plans.retention import ROW_KEYS, RetentionPurge, spent_quota
from riskmatch.schemas import FORMS_SCHEMA, LONG, build_schema
from riskmatch.sources import files
from riskmatch.sources.dataset import SCHEMAS, Dataset
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import read_table
from tests import samples
from tests.samples import at, form, create_df, make_message, request, values

RETENTION_CUTOFF = at(100)
ID_SCHEMA = build_schema(id=LONG)
IDS_BY_BATCH = {"007": [1, 2], "a-1": [4], "clean": [3, 5]}


def read_ids_from_files(folder: str, excluded_dirs: list[str]) -> list[int]:
    """Return sorted IDs from all Parquet files under `folder` (even hidden), except `excluded_dirs`."""
    all_files = Path(folder).rglob("*.parquet")
    included_files = (
        file for file in all_files if not any(map(file.is_relative_to, excluded_dirs))
    )
    return sorted(
        id
        for file in included_files
        for id in pq.ParquetFile(file).read()["id"].to_pylist()
    )


@pytest.fixture
def batches(spark, folder) -> BatchFolder:
    batch_folder = BatchFolder(spark, folder, ID_SCHEMA)
    for name, ids in IDS_BY_BATCH.items():
        batch_folder.publish(
            create_df(spark, ID_SCHEMA, ({"id": id} for id in ids)), name
        )
    batch_folder.mark_done("a-1")
    return batch_folder


def test_next_purge_deletes_late_data_for_erased_clients(spark, tmp_path):
    needs = [request(10, 1), request(20, 2)]
    notifications = [make_message(1, 10, 1), make_message(2, 20, 2)]
    dataset = Dataset(
        spark, samples.write_dataset(tmp_path, needs=needs, notifications=notifications)
    )
    folder = str(tmp_path / "work")
    tables = {name: dataset.working_copy(name, folder) for name in ROW_KEYS}
    RetentionPurge(spark, tables, folder).run(RETENTION_CUTOFF)

    # Client 2 submits a new request, so their events are retained, except those for the erased ID.
    late_events = [(10, 1, 200), (99, 1, 50), (98, 1, 200), (97, 2, 50), (20, 2, 200)]
    late_rows_by_table = {
        "needs": [request(21, 2)],
        "notifications": [
            make_message(seq, *event) for seq, event in enumerate(late_events, start=3)
        ],
        "outside_scores": [{"update_no": 1, "id": 10}, {"update_no": 2, "id": 21}],
    }
    for name, rows in late_rows_by_table.items():
        tables[name].append(create_df(spark, SCHEMAS[name], rows))
    assert RetentionPurge(spark, tables, folder).run(RETENTION_CUTOFF) == []
    remaining_keys = {
        name: values(tables[name].read(), key) for name, key in ROW_KEYS.items()
    }
    assert remaining_keys == {
        "needs": [21],
        "notifications": [5, 6],
        "outside_scores": [2],
    }
    assert values(spent_quota(spark, folder), "client_id", "n_events") == [
        (1, 3),
        (2, 2),
    ]


def test_erased_form_is_not_reloaded_and_its_id_is_not_reused(spark, tmp_path):
    data_dir = samples.write_dataset(
        tmp_path,
        needs=[request(1, 7)],
        new_requests=[form(1)],
        notifications=[make_message(1, 2, 1)],
    )
    tables_dir = f"{tmp_path}/tables"
    loader_dir = f"{tmp_path}/loader"
    purges_dir = f"{tmp_path}/purges"
    forms_dir = f"{tmp_path}/forms"
    for name in ROW_KEYS:
        Dataset(spark, data_dir).working_copy(name, tables_dir)
    load_args = [
        "load",
        "--tables",
        tables_dir,
        "--state",
        loader_dir,
        "--purges",
        purges_dir,
        "--forms",
    ]
    main([*load_args, f"{data_dir}/new_requests.parquet"])

    purge_args = [
        "purge",
        "--tables",
        tables_dir,
        "--since",
        RETENTION_CUTOFF.isoformat(),
        "--state",
        purges_dir,
    ]
    with pytest.raises(FileNotFoundError, match="no job keeps"):
        main([*purge_args, "--advice", f"{tmp_path}/mistyped"])
    main([*purge_args, "--loader", loader_dir])
    create_df(spark, FORMS_SCHEMA, [form(1), form(2, client_id=3)]).write.parquet(
        forms_dir
    )
    main([*load_args, forms_dir])

    assert values(read_table(spark, f"{tables_dir}/needs"), "id", "client_id") == [
        (1, 7),
        (3, 3),
    ]
    receipts_df = get_receipts_purge_target(spark, loader_dir).records.read()
    expected = [(2, 1, None, None), (3, 2, 3, 100.0)]
    assert values(receipts_df, "id", "form_no", "client_id", "wealth") == expected
