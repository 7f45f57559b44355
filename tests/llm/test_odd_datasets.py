"""Test the corpus jobs with null texts, empty tables and modified held-out labels."""

from __future__ import annotations

import zlib
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq

from riskmatch.llm import queries
from riskmatch.session import run_concurrently
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, in_order

TABLES = ("documents", "embeddings", "labels", "benchmark")
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each job for ID 0, whose text or vector is null. None means no output row.
EXPECTED_FOR_NULL = {
    queries.toxicity_scores: {"predicted": 0},
    queries.byte_balanced_shards: {"size": 8, "text_crc32": 0},
    queries.repeated_passages: {"n_words": 0, "kept_sha256": EMPTY_SHA256},
    queries.nearest_vectors: None,
    queries.near_duplicate_components: {"n_shingles": 0, "kept": True},
    queries.packed_pieces: {"piece": 0, "length": 1},
    queries.document_languages: {"lang_pred": "und", "score": 0.0},
    queries.piece_ids: {"n_ids": 0, "round_trips": True},
    queries.repeated_bytes: {"n_bytes": 0, "kept_sha256": EMPTY_SHA256},
    queries.benchmark_matches: None,
    queries.near_vector_components: {"n_links": 0, "kept": True},
}


def write_modified_corpus(source_dir, output_dir, transform) -> str:
    """Copy the corpus tables, applying `transform` to their rows and adding colliding columns."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.Table.from_pylist(transform(table.to_pylist()), table.schema)
        for column_name in set(COLLIDING_COLUMN_NAMES) - set(table.column_names):
            table = table.append_column(column_name, pa.repeat("mine", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_nulls(rows):
    """Set every column except the ID to null in every seventh row."""
    rows[::7] = ({**row, **dict.fromkeys(list(row)[1:])} for row in rows[::7])
    return rows


def results(spark, jobs, data_dir):
    def run_job(job):
        return job(spark, data_dir).collect()

    return run_concurrently(spark, *(partial(run_job, job) for job in jobs))


def test_null_texts_and_vectors_produce_expected_results(spark, tiny_dir, tmp_path):
    outputs = results(
        spark, EXPECTED_FOR_NULL, write_modified_corpus(tiny_dir, tmp_path, with_nulls)
    )
    for (job, expected), rows in zip(EXPECTED_FOR_NULL.items(), outputs):
        actual = [
            {name: row[name] for name in expected or ()} for row in rows if row[0] == 0
        ]
        assert rows and actual == ([expected] if expected else []), job.__name__


def test_empty_tables_produce_no_rows(spark, tiny_dir, tmp_path):
    assert not any(
        results(
            spark,
            EXPECTED_FOR_NULL,
            write_modified_corpus(tiny_dir, tmp_path, lambda rows: []),
        )
    )


def test_held_out_labels_do_not_affect_results(spark, tiny_dir, tmp_path):
    def corrupt_held_out_labels(rows):
        for row in rows:
            checksum = zlib.crc32(str(row.get("doc_id")).encode())
            if "toxic" in row and checksum % 5 == 0:
                row["toxic"] = 1 - row["toxic"]
            if "lang" in row and checksum % 4 == 2:
                row["lang"] = "wrong"
        return rows

    jobs = queries.toxicity_scores, queries.document_languages
    actual = results(
        spark, jobs, write_modified_corpus(tiny_dir, tmp_path, corrupt_held_out_labels)
    )
    assert list(map(in_order, actual)) == list(
        map(in_order, results(spark, jobs, tiny_dir))
    )
