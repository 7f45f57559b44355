"""Tests for keyed tables backed by Parquet or an embedded database."""

from __future__ import annotations

import uuid
from collections import Counter
from functools import partial
from pathlib import Path
from random import Random
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskmatch.operators.bloom import BloomFilter
from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.schemas import DOUBLE, INT, LONG, build_schema
from riskmatch.session import run_concurrently, settings
from riskmatch.sources import files, tables
from riskmatch.sources.tables import ParquetTable, delete_keys, read_table, write_table
from tests.samples import create_df, values
from tests.shuffles import count_shuffle_bytes, count_shuffle_rows

SCHEMA = build_schema(id=LONG, age=INT, risk=DOUBLE)
INITIAL_ROWS = [(1, 30, 0.1), (2, None, 0.2), (2**40, 50, None)]


def rows(spark, *tuples, **column_types):
    schema = build_schema(**column_types) if column_types else SCHEMA
    return create_df(spark, schema, (dict(zip(schema.names, row)) for row in tuples))


def content(table) -> list[tuple]:
    return values(table.read(), *SCHEMA.names)


@pytest.fixture
def parquet(spark, folder) -> ParquetTable:
    table = ParquetTable(spark, f"{folder}/table", SCHEMA)
    table.create(rows(spark, *INITIAL_ROWS))
    return table


@pytest.fixture(params=["parquet", "database"])
def table(request):
    return request.getfixturevalue(request.param)


def test_read_snapshot_is_isolated_from_later_update(spark, parquet):
    snapshot_df = parquet.read()
    parquet.update(rows(spark, (1, 0.9), id=LONG, risk=DOUBLE))
    assert values(snapshot_df, *SCHEMA.names) == INITIAL_ROWS


def test_updating_working_copy_does_not_modify_source(spark, folder):
    rows(spark, *INITIAL_ROWS).write.parquet(f"{folder}/source")
    working_copy = ParquetTable(spark, f"{folder}/copy", SCHEMA).start_from(
        f"{folder}/source"
    )
    working_copy.update(rows(spark, (1, 31), id=LONG, age=INT))
    assert values(read_table(spark, f"{folder}/copy"), "age") == [31, 50, None]
    assert values(read_table(spark, f"{folder}/source"), *SCHEMA.names) == INITIAL_ROWS


def test_write_table_overwrites_previous_data_for_all_readers(spark, folder):
    write_table(rows(spark, *INITIAL_ROWS), f"{folder}/result")
    assert values(
        write_table(rows(spark, INITIAL_ROWS[0]), f"{folder}/result"), "id"
    ) == [1]
    assert (
        values(spark.read.parquet(f"{folder}/result"), *SCHEMA.names)
        == INITIAL_ROWS[:1]
    )


def test_writes_and_lookups_prune_unrelated_key_ranges(spark, folder, monkeypatch):
    def get_input_dirs(df) -> set[str]:
        return {file.rpartition("/")[0] for file in df.inputFiles()}

    monkeypatch.setattr(tables, "RANGE_BYTES", 200_000)
    table = ParquetTable(spark, folder, SCHEMA)
    table.create(spark.range(200_000).selectExpr("id", "1 AS age", "rand(0) AS risk"))
    table.update(rows(spark, (7, 2), id=LONG, age=INT))
    range_dirs = get_input_dirs(table.read())
    for age in range(3, 9):
        table.update(rows(spark, (7, age), id=LONG, age=INT))
        matched_df = table.lookup(KeyPushdownFilter(rows(spark, (7,), id=LONG)))
        assert (
            values(matched_df, "age") == [age] and len(get_input_dirs(matched_df)) == 1
        )
    assert len(get_input_dirs(table.read())) == len(range_dirs) > 8
    assert len(get_input_dirs(table.read()) - range_dirs) == 1
    assert (
        len(get_input_dirs(table.read_from(199_999))) == 1
        and table.read().count() == 200_000
    )


def test_concurrent_scopes_use_separate_scratch_folders(spark):
    barrier = Barrier(2, timeout=60)

    def get_scratch_root() -> str:
        with files.scratch_scope(spark):
            barrier.wait()
            folder = files.new_scratch_folder(spark, "rows")
            barrier.wait()
        return files.get_parent_path(folder)

    assert len(set(run_concurrently(spark, get_scratch_root, get_scratch_root))) == 2


def test_concurrent_appends_lose_no_rows(spark, parquet):
    def append_row(id: int) -> None:
        ParquetTable(spark, parquet.path, SCHEMA).append(rows(spark, (id, 0, 0.0)))

    run_concurrently(spark, *(partial(append_row, id) for id in (5, 6, 7)))
    assert values(parquet.read(), "id") == [1, 2, 5, 6, 7, 2**40]


@pytest.mark.parametrize("range_bytes", [1 << 20, 300])
def test_random_writes_match_dict_reference_model(
    spark, parquet, monkeypatch, range_bytes
):
    monkeypatch.setattr(tables, "RANGE_BYTES", range_bytes)
    rng, expected = Random(2), {
        id: {"age": age, "risk": risk} for id, age, risk in INITIAL_ROWS
    }
    for step in range(14):
        # Use a new table instance for each write to simulate separate jobs.
        table = ParquetTable(spark, parquet.path, SCHEMA)
        ids, operation = rng.sample(range(8), 3), rng.choice(
            ["append", "merge", "age", "risk"]
        )
        new_values = {"age": rng.choice([step, None]), "risk": step / 16}
        if operation == "append":
            new_ids = [id for id in ids if id not in expected]
            table.append(rows(spark, *((id, *new_values.values()) for id in new_ids)))
            expected |= dict.fromkeys(new_ids, new_values)
        elif operation == "merge":
            changes_df = rows(spark, *((id, *new_values.values()) for id in ids))
            table.merge(changes_df.withColumn("deleted", F.col("id") == ids[0]))
            expected |= dict.fromkeys(ids, new_values)
            del expected[ids[0]]
        else:
            table.update(
                rows(spark, *((id, *new_values.values()) for id in ids)).select(
                    "id", operation
                )
            )
            expected |= {
                id: expected[id] | {operation: new_values[operation]}
                for id in ids
                if id in expected
            }
    assert content(parquet) == [(id, *expected[id].values()) for id in sorted(expected)]


@pytest.mark.parametrize("range_bytes", [1 << 30, 100_000])
def test_sparse_updates_cap_disk_usage_at_twice_table_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    def get_total_bytes(paths) -> int:
        return sum(Path(path).stat().st_size for path in paths)

    monkeypatch.setattr(tables, "RANGE_BYTES", range_bytes)
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    table.create(spark.range(40_000).selectExpr("id", "0 AS age", "rand(0) AS risk"))
    for step in range(1, 21):
        table.update(
            spark.range(step, 40_000 // (1 + step % 2), 1000).selectExpr(
                "id", "1 AS age"
            )
        )
    current_files = [file.removeprefix("file:") for file in table.read().inputFiles()]
    assert get_total_bytes(tmp_path.rglob("*.parquet")) < 2.05 * get_total_bytes(
        current_files
    )
    assert read_table(spark, str(tmp_path)).where("age = 1").count() == 600


def test_empty_write_is_noop(spark, parquet, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    for write in (parquet.append, parquet.update, parquet.merge):
        write(rows(spark), tag="idle")
    assert set(tmp_path.rglob("*")) == paths_before


def test_writer_cleans_up_only_own_versions_and_stale_writer_catches_up(spark, parquet):
    other_writer = ParquetTable(spark, parquet.path, SCHEMA)
    for id in (3, 4, 5):
        other_writer.append(rows(spark, (id, 0, 0.0)))
    assert other_writer.superseded() == [
        f"{parquet.path}/version={version}" for version in (1, 3)
    ]
    parquet.append(rows(spark, (6, 0, 0.0)))
    assert values(other_writer.read(), "id") == [1, 2, 3, 4, 5, 6, 2**40]


@pytest.mark.parametrize(("grace", "attempts"), [(0, 2), (600, 1)])
def test_stale_read_is_retried_unless_within_grace_period(
    spark, parquet, grace, attempts
):
    snapshots, row_counts = [], []

    def read_with_interleaved_writes() -> None:
        snapshots.append(parquet.read())
        for id in (3, 4):
            parquet.append(rows(spark, (id, 0, 0.0)), tag=str(id))
        row_counts.append(snapshots[-1].count())

    with settings(spark, {tables.GRACE_PERIOD_CONF_KEY: grace}):
        tables.retry_on_stale_read(parquet, read_with_interleaved_writes)
    assert len(snapshots) == attempts and row_counts == [3 if grace else 5]


@pytest.mark.parametrize("range_bytes", [1 << 30, 2 << 20])
def test_sparse_update_shuffles_only_changed_rows(
    spark, folder, monkeypatch, range_bytes
):
    monkeypatch.setattr(tables, "RANGE_BYTES", range_bytes)
    table = ParquetTable(spark, folder, SCHEMA)
    table.create(spark.range(1_500_000).selectExpr("id", "0 AS age", "rand(0) AS risk"))
    changes_df = spark.range(0, 1_600_000, 1000).selectExpr("id", "1 AS age")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffle_rows(spark, lambda: table.update(changes_df)) < 100_000
    assert values(table.read().where("age = 1"), "id") == list(
        range(0, 1_500_000, 1000)
    )
    assert (
        table.read().agg(F.count("*"), F.count_distinct("id")).first()
        == (1_500_000,) * 2
    )


@pytest.mark.parametrize("files_per_range", [2, 100])
def test_unshuffled_rows_are_written_to_correct_key_ranges(
    spark, folder, monkeypatch, files_per_range
):
    monkeypatch.setattr(tables, "RANGE_BYTES", 4000)
    monkeypatch.setattr(tables, "_SHUFFLED_WHOLE_BYTES", 0)
    monkeypatch.setattr(tables, "_FILES_PER_RANGE", files_per_range)
    initial_rows = [(id, 0, (id or 0) / 7) for id in [None, 5, *range(2000)]]
    rows(spark, *initial_rows).repartition(8).write.parquet(f"{folder}/source")
    table = ParquetTable(spark, f"{folder}/copy", SCHEMA).start_from(f"{folder}/source")
    table.update(rows(spark, (5, 1), (None, 1), (4000, 1), id=LONG, age=INT))
    max_file_count = max(
        Counter(file.rpartition("/")[0] for file in table.read().inputFiles()).values()
    )
    assert max_file_count <= 2 if files_per_range == 2 else max_file_count > 2

    table.append(rows(spark, (6, 2, 0.0), (3000, 2, 0.0)))
    table.merge(rows(spark, (1500, 3, 0.0), (-1, 3, 0.0)))
    delete_keys(table, rows(spark, (7,), (1999,), id=LONG))
    expected = [
        (id, int(id == 5), risk)
        for id, _, risk in initial_rows
        if id not in (7, 1500, 1999)
    ]
    expected += [(3000, 2, 0.0), (1500, 3, 0.0), (-1, 3, 0.0)]
    assert Counter(map(tuple, table.read().collect())) == Counter(expected)
    assert values(table.read_from(1997), "id") == [1997, 1998, 3000]


def test_update_shuffles_each_row_and_change_once(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "RANGE_BYTES", 40_000)
    monkeypatch.setattr(tables, "_SHUFFLED_WHOLE_BYTES", 0)
    table = ParquetTable(spark, f"{folder}/table", SCHEMA)
    table.create(
        spark.range(0, 20_000, 1, 2).selectExpr("id", "0 AS age", "id / 7 AS risk")
    )
    changes_df = spark.range(0, 20_000, 2, 2).withColumn("age", F.lit(1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        update_bytes = count_shuffle_bytes(spark, lambda: table.update(changes_df))
        combined_df = (
            table.read()
            .where("age = 1")
            .unionByName(changes_df, allowMissingColumns=True)
        )
        single_shuffle_bytes = count_shuffle_bytes(
            spark, combined_df.repartition("id").collect
        )
        bloom_filter_bytes = count_shuffle_bytes(
            spark, lambda: BloomFilter(changes_df, "id")
        )
    assert update_bytes < 1.3 * single_shuffle_bytes + bloom_filter_bytes
    assert content(table) == [(id, 1 - id % 2, id / 7) for id in range(20_000)]


@pytest.mark.parametrize("changes_per_task", [1, 100, 10_000])
def test_update_result_is_independent_of_partitioning(
    spark, folder, monkeypatch, changes_per_task
):
    monkeypatch.setattr(tables, "RANGE_BYTES", 4000)
    monkeypatch.setattr(tables, "_CHANGES_PER_TASK", changes_per_task)
    initial_rows = [
        (None, 1, 0.5),
        (4, 2, 0.5),
        (5, 3, 0.5),
        *((id, 0, id / 7) for id in range(2000)),
    ]
    table = ParquetTable(spark, f"{folder}/table", SCHEMA)
    table.create(rows(spark, *initial_rows))
    new_ages = {id: id % 3 or None for id in range(0, 2100, 2)}
    table.update(
        rows(
            spark,
            (None, 9),
            *new_ages.items(),
            *[(4, new_ages[4])] * 200,
            id=LONG,
            age=INT,
        )
    )
    expected = [(id, new_ages.get(id, age), risk) for id, age, risk in initial_rows]
    assert Counter(map(tuple, table.read().collect())) == Counter(expected)
    assert values(table.read_from(1998), "id") == [1998, 1999]


@pytest.mark.parametrize(
    ("chosen", "codec"), [({}, "ZSTD"), ({"codec": "gzip"}, "GZIP")]
)
def test_rewritten_files_use_zstd_unless_session_sets_codec(
    spark, parquet, chosen, codec
):
    with settings(
        spark, {f"spark.sql.parquet.compression.{key}": chosen[key] for key in chosen}
    ):
        parquet.update(rows(spark, (1, 31), id=LONG, age=INT))
    footers = map(pq.read_metadata, Path(parquet.path).glob("version=2/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
