from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_packing
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    make_edge_case_rows,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_its_target_content(spark, small_dir):
    source_docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    english_texts = [
        doc["text"]
        for doc in source_docs
        if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    ]
    word_pool = " ".join(english_texts).split()
    rng = random.Random(0)
    first, second, third, passage = (
        " ".join(rng.sample(word_pool, n)) for n in (200, 90, 90, 60)
    )
    # The toxic and noisy texts are synthetic test data.
    texts = [first, f"{second}\n{passage}", "4711 0815", "жжж ъъъ"]
    texts += [
        f"{third} idiot moron scum",
        f"{first} more",
        f"{passage}\n{third}",
        passage,
    ]
    rows = [(n, text, "en", "test", len(text)) for n, text in enumerate(texts)]
    docs = create_df(spark, rows, SCHEMA)

    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, small_dir).collect()
        docs = create_df(spark, rows, SCHEMA)
        retained_ids_by_stage.append(sorted(row.doc_id for row in rows))
    assert retained_ids_by_stage == [
        [0, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6],
    ]
    assert {row.doc_id: row.text for row in rows} == {
        0: texts[0],
        1: texts[1],
        6: third,
    }
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, tiny_dir, name
):
    docs = with_colliding_columns(
        create_df(
            spark, [(*row, None, None, None) for row in make_edge_case_rows()], SCHEMA
        )
    )
    result_df = STAGES[name](spark, docs, tiny_dir)
    if name == "packing":
        assert {row.doc_id for row in result_df.collect()} == {
            row[0] for row in make_edge_case_rows()
        }
    else:
        assert result_df.dtypes == docs.dtypes
        assert_columns_preserved(result_df.collect())
    assert STAGES[name](spark, docs.limit(0), tiny_dir).collect() == []


def test_end_to_end_pipeline_packs_most_documents(spark, tiny_dir):
    pieces = corpus_pipeline.run(spark, tiny_dir).collect()
    assert min(sorted(test_packing.get_sequence_lengths(pieces, 4096))[1:]) > 4000
    assert 130 < len({piece.doc_id for piece in pieces}) < 190
