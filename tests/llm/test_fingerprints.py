from __future__ import annotations

import base64

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskmatch.llm import arrays
from riskmatch.llm.fingerprints import SyncmerFingerprinter
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

SYNCMERS = SyncmerFingerprinter()


def is_syncmer(kmer: bytes, s: int) -> bool:
    smer_hashes = arrays.hash_byte_windows(np.frombuffer(kmer, np.uint8), s).tolist()
    return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])


def compare_fingerprints(spark, pairs):
    texts_df = create_df(spark, pairs, "one string, other string")
    fingerprints_df = texts_df.select(
        *(SYNCMERS.fingerprint(name).alias(name) for name in texts_df.columns)
    )
    functions = SYNCMERS.likeness, SYNCMERS.shared_passages
    return fingerprints_df.select(
        *(function("one", "other") for function in functions)
    ).collect()


@given(st.binary(max_size=150), st.integers(1, 10), st.integers(1, 15))
def test_syncmer_selection_is_context_independent_with_bounded_gaps(text, s, extra):
    k = s + extra
    positions = (
        SyncmerFingerprinter(k, s).positions(np.frombuffer(text, np.uint8)).tolist()
    )
    assert positions == [
        i for i in range(len(text) - k + 1) if is_syncmer(text[i : i + k], s)
    ]
    assert max(np.diff([-1, *positions, len(text) - k + 1])) <= k - s


def test_fingerprint_encodes_syncmers_independently_of_other_rows(spark):
    docs = with_colliding_columns(create_df(spark, make_edge_case_rows())).coalesce(1)
    seen = {}
    for text, fingerprint in docs.select(
        "text", SYNCMERS.fingerprint("text")
    ).collect():
        data = np.frombuffer((text or "").encode(), np.uint8)
        expected = SYNCMERS.positions(data).tolist() or [0] * bool(text)
        assert np.cumsum(list(base64.b64decode(fingerprint)[4::5])).tolist() == expected
        assert seen.setdefault(text, fingerprint) == fingerprint
    assert docs.limit(0).select(SYNCMERS.fingerprint("text")).collect() == []


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 400)
    unrelated = generate_text(2, 400)
    pairs = [(text, text), (text, text[:1500] + unrelated[1500:]), (text, unrelated)]
    pairs += [(None, ""), ("", "a"), ("ab", "ab"), ("ab", "ac")]
    similarities = [row[0] for row in compare_fingerprints(spark, pairs)]
    assert similarities[:3] == [
        1,
        pytest.approx(0.5, abs=0.06),
        pytest.approx(0, abs=0.01),
    ]
    assert similarities[3:] == [1, 0, 1, 0]


def test_locates_moved_passage_in_both_texts(spark):
    passage = generate_text(3, 50, "ab cd ef gh ij kl")
    left = "x" * 7 + passage + generate_text(4, 30)
    right = generate_text(5, 20, "mn op qr") + passage
    (_, [span]), (_, null_text_spans) = compare_fingerprints(
        spark, [(left, right), (None, left)]
    )
    assert span.other_start - span.start == right.index(passage) - 7
    assert span.start - 7 <= 16 and len(passage) - 32 <= span.length <= len(passage)
    assert null_text_spans == []


def test_compare_matches_separate_fingerprint_and_similarity_calls(spark):
    docs = create_df(spark, make_edge_case_rows(500)).selectExpr(
        "text", "left(text, 99) AS start"
    )
    text_fingerprint = SYNCMERS.fingerprint("text")
    prefix_fingerprint = SYNCMERS.fingerprint("start")
    fingerprints_df = docs.select(
        text_fingerprint.alias("own"), prefix_fingerprint.alias("other")
    )
    expected = fingerprints_df.select("*", SYNCMERS.likeness("own", "other")).collect()
    actual = docs.select(SYNCMERS.compare("text", start="start")).collect()
    assert [(row.fingerprint, *row.start) for (row,) in actual] == list(
        map(tuple, expected)
    )


def test_similarity_equals_fraction_of_bytes_covered_by_shared_syncmers(spark):
    def extract_syncmers(text):
        data, k = text.encode(), SYNCMERS.k
        starts = [
            n
            for n in range(len(data) - k + 1)
            if is_syncmer(data[n : n + k], SYNCMERS.s)
        ]
        return [
            (data[n : n + k], end - n)
            for n, end in zip(starts, [*starts[1:], starts[-1] + k])
        ]

    def compute_similarity(left, right):
        shared = dict(left).keys() & dict(right).keys()
        combined = left + right
        return sum(n_bytes for kmer, n_bytes in combined if kmer in shared) / sum(
            n for _, n in combined
        )

    text = generate_text(1, 150)
    pairs = [
        (text, text[:end] + generate_text(end, 60) + text[:end])
        for end in range(0, 1000, 90)
    ]
    expected = [compute_similarity(*map(extract_syncmers, pair)) for pair in pairs]
    assert [row[0] for row in compare_fingerprints(spark, pairs)] == pytest.approx(
        expected
    )
