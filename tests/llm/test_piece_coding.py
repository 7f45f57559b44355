from __future__ import annotations

import tracemalloc
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskmatch.llm.piece_coding import PieceTokenizer, StreamingViterbi
from riskmatch.llm.piece_model import PieceModel
from riskmatch.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.corpora import create_df, make_edge_case_rows, with_colliding_columns

# A serialized TrainerSpec that overrides the model type with "unigram" when appended to a model.
UNIGRAM_SPEC_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def content():
    return Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module")
def bpe(content):
    return StreamingViterbi(PieceModel.parse(content)), SentencePieceProcessor(
        model_proto=content
    )


@pytest.fixture(scope="module")
def unigram(content):
    content += UNIGRAM_SPEC_BYTES
    return StreamingViterbi(PieceModel.parse(content)), SentencePieceProcessor(
        model_proto=content
    )


@settings(deadline=None, max_examples=300)
@given(st.text("aeinrst -=\né梦\U0001f9ff", max_size=120) | st.text(max_size=40))
def test_bpe_ids_match_sentencepiece(bpe, text):
    viterbi, reference = bpe
    assert list(viterbi.encode(reference.normalize(text))) == reference.encode(text)


@settings(deadline=None)
@given(st.text("aeinrsth", min_size=1, max_size=120))
def test_unigram_path_score_matches_sentencepiece(unigram, text):
    viterbi, reference = unigram
    ids = list(viterbi.encode(reference.normalize(text)))
    assert reference.decode(ids) == text
    assert sum(reference.get_score(ids)) == sum(
        reference.get_score(reference.encode(text))
    )


def test_unigram_breaks_ties_by_longer_last_piece():
    pieces = {"a": 0, "c": 1, "ab": 2, "bc": 3}
    model = PieceModel(
        pieces, [-1.0] * 4, [], [], is_bpe=False, adds_leading_space=False
    )
    assert list(StreamingViterbi(model).encode("abc")) == [0, 3]


def test_encodes_unbounded_stream_in_bounded_memory(bpe):
    ids = bpe[0].encode(cycle("theinternationalstreams"))
    assert len(list(islice(ids, 100))) == 100
    tracemalloc.start()
    for _ in islice(ids, 10_000):
        pass
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100_000


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, bpe):
    tokenizer = PieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL_FILE))
    docs = with_colliding_columns(
        create_df(spark, [*make_edge_case_rows(), (12, "a▁b")])
    )
    encoded_df = docs.select(
        "text", tokenizer.encode("text").alias("ids"), tokenizer.encode_checked("text")
    )
    for text, ids, checked, decoded in encoded_df.withColumn(
        "back", tokenizer.decode("ids")
    ).collect():
        assert ids == checked.ids == bpe[1].encode(text or "")
        assert decoded == (text or "").replace("▁", " ")
        assert checked.round_trips == (text != "a▁b")
    assert docs.limit(0).select(tokenizer.encode("text")).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark, bpe):
    tokenizer = PieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL_FILE))
    word_ids = bpe[1].encode("word")
    ids_df = create_df(
        spark,
        [(None,), ([1, *word_ids, None, -1, 10**6, 2],), ([258],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "word",
        "�",
    ]
