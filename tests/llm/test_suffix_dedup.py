from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskmatch.llm.suffix_dedup import remove_repeated_bytes, find_repeated_suffixes
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def brute_force(rows, depth):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + depth] for _, t in texts for i in range(len(t) - depth + 1)
    )
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - depth + 1):
            if counts[text[i : i + depth]] > 1:
                removed_mask[i : i + depth] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append((doc_id, kept_bytes, [(run[0], run[-1] + 1) for run in runs]))
    return in_order(results)


def found(docs, **options):
    rows = remove_repeated_bytes(docs, **options).collect()
    return in_order(
        (r.doc_id, bytes(r.kept), list(map(tuple, r.removed_spans))) for r in rows
    )


@given(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=120).map(bytes), st.integers(1, 20)
)
def test_suffix_sort_returns_exactly_the_repeated_windows_in_order(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    windows = [text[i : i + depth] for i in starts]
    repeated_starts = find_repeated_suffixes(
        np.frombuffer(text, np.uint8), starts, depth
    )
    assert [windows[i] for i in repeated_starts] == sorted(
        w for w in windows if windows.count(w) > 1
    )


@pytest.mark.parametrize(("depth", "crowd"), [(200, 8192), (200, 3), (37, 5), (5, 2)])
def test_matches_brute_force_with_skewed_anchors(spark, depth, crowd):
    rng = random.Random(depth + crowd)
    source = generate_text(0, 300)
    rows = []
    for doc_id in range(120):
        starts = [
            rng.choice([0, rng.randrange(2000)]) for _ in range(rng.randint(0, 2))
        ]
        passages = [
            source[start : start + rng.randint(depth // 2, 2 * depth)]
            for start in starts
        ]
        rows.append(
            (
                doc_id,
                generate_text(doc_id + 1, rng.randint(0, 40)).join(["", *passages, ""]),
            )
        )
    actual = found(create_df(spark, rows), depth=depth, crowd=crowd, block_bytes=8000)
    assert actual == brute_force(rows, depth)


def test_matches_brute_force_on_edge_case_rows(spark):
    assert found(create_df(spark, make_edge_case_rows())) == brute_force(
        make_edge_case_rows(), 200
    )


def test_match_requires_full_window_within_one_document(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "xabcx"),
        (5, "yyyyy"),
        (6, "zzzz"),
    ]
    kept_bytes_by_doc = {
        row[0]: row[1] for row in found(create_df(spark, rows), depth=4)
    }
    assert kept_bytes_by_doc == {
        1: b"abcd",
        2: b"efgh",
        3: b"cdef",
        4: b"xabcx",
        5: b"",
        6: b"zzzz",
    }


def test_handles_column_collisions_and_empty_input(spark):
    docs = with_colliding_columns(create_df(spark, make_edge_case_rows(50)))
    assert_columns_preserved(remove_repeated_bytes(docs).collect(), "kept")
    assert remove_repeated_bytes(docs.limit(0)).collect() == []
