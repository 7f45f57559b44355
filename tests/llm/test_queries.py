"""Validate the corpus jobs on a full dataset against SQL, brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskmatch.llm import queries
from riskmatch.registry import get_sql_definition
from tests.comparison import assert_same_table
from tests.llm import test_packing, test_suffix_dedup
from tests.llm.corpora import in_order


def column(data_dir, column_name, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.nearest_vectors,
        queries.near_duplicate_components,
        queries.benchmark_matches,
        queries.near_vector_components,
    ],
)
def test_job_matches_sql_definition(spark, small_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_sql_definition(job)).to_arrow_table()
    assert_same_table(job(spark, small_dir).toArrow(), expected)


def test_repeated_bytes_matches_brute_force(spark, tiny_dir):
    texts, expected = column(tiny_dir, "text"), []
    for doc_id, kept_bytes, spans in test_suffix_dedup.brute_force(texts.items(), 200):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert in_order(queries.repeated_bytes(spark, tiny_dir).collect()) == in_order(
        expected
    )


def test_toxicity_accuracy_and_recall_on_held_out_set(spark, small_dir):
    labels = column(small_dir, "toxic", "labels")
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([label == predicted for label, predicted in eval_pairs]) >= 0.93
    assert np.mean([predicted for label, predicted in eval_pairs if label]) >= 0.6


def test_language_id_accuracy_on_held_out_set(spark, small_dir):
    labels = column(small_dir, "lang")
    rows = queries.document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_shards_contain_each_text_once_and_are_balanced_by_bytes(spark, small_dir):
    texts = column(small_dir, "text")
    rows = queries.byte_balanced_shards(spark, small_dir).collect()
    checksums = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()]
    assert in_order((row.doc_id, row.text_crc32) for row in rows) == in_order(checksums)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 24 and abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )


def test_packing_reaches_lower_bound_and_preserves_token_ids(spark, small_dir):
    texts = column(small_dir, "text")
    rows = queries.packed_pieces(spark, small_dir).collect()
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    for row in rows:
        expected_ids = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + 4096], "<u4"
        )
        assert (row.length, row.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids.tobytes()),
        )
    sequence_lengths = test_packing.get_sequence_lengths(rows, 4096)
    assert sum(sequence_lengths) == sum(map(len, ids_by_doc.values()))
    assert len(sequence_lengths) == math.ceil(sum(sequence_lengths) / 4096)


def test_piece_ids_match_sentencepiece(spark, small_dir):
    texts = column(small_dir, "text")
    rows = queries.piece_ids(spark, small_dir).collect()
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trips and row.n_ids == len(row.ids) for row in rows)
