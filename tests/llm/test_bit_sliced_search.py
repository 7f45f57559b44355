from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from riskmatch.llm.bit_sliced_search import BitSlicedIndex, top_k
from tests.llm.corpora import create_df, in_order, with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>"
MAGNITUDES = st.sampled_from([0, 1, 200, 10**8])


def brute_force(query_ids, rows, k):
    quantized = {
        vec_id: [math.floor(256 * Fraction(x)) for x in vector]
        for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], v))
            for vec_id, v in quantized.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return in_order(results)


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(1, 150), st.integers(0, 9), MAGNITUDES)
def test_index_selects_top_k_eligible_rows(seed, n_rows, n_dimensions, max_abs):
    rng = np.random.default_rng(seed)
    matrix, weights = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dimensions)) for n in (n_rows, 4)
    )
    eligible = rng.random((4, n_rows)) < 0.9
    top_masks = BitSlicedIndex(matrix).top(weights, 5, eligible)
    for scores, is_eligible, mask in zip(weights @ matrix.T, eligible, top_masks):
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable") if is_eligible[row]
        ][:5]
        assert np.flatnonzero(mask).tolist() == sorted(expected_rows)


def test_top_k_matches_brute_force_across_blocks_with_ties(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.choice([-0.51, 0.0, 0.3]) for _ in range(4)])
        for vec_id in range(-100, 400)
    ]
    vectors_df = create_df(spark, rows, SCHEMA)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    result_df = top_k(queries_df, vectors_df, rows_per_block=200, queries_per_block=20)
    assert in_order(result_df.collect()) == brute_force(range(-100, 400, 10), rows, 5)


def test_top_k_handles_edge_case_vectors_column_collisions_and_empty_input(spark):
    valid_rows = [(1, [1.0, -2.0]), (2, [0.5]), (3, []), (4, [1e6, 1e6, 3.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [-math.inf]),
    ]
    rows = [*valid_rows, *invalid_rows, (None, [1.0]), (2, [0.5]), (2, [0.75])]
    vectors_df = with_colliding_columns(create_df(spark, rows, SCHEMA))
    assert in_order(top_k(vectors_df, vectors_df).collect()) == brute_force(
        [1, 2, 3, 4], valid_rows, 5
    )
    assert top_k(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k(vectors_df.limit(0), vectors_df).collect() == []


def test_top_k_ranks_large_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [
        (1, [0.5, 0.5, 0.0]),
        (2, [1e7, 0.0]),
        (3, [1e30, -1e30]),
        (4, [-1e30, 0.0]),
    ]
    rows += [(5, [0.25, 0.0, 1.7e308]), (6, [-1.0, -1.0])]
    vectors_df = create_df(spark, rows, SCHEMA)
    result = in_order(top_k(vectors_df.where("vec_id = 1"), vectors_df, 4).collect())
    assert result == brute_force([1], rows, 4) and result[0] == (
        1,
        1,
        2,
        327_680_000_000,
    )
    result = top_k(vectors_df.where("vec_id = 3"), vectors_df.where("vec_id IN (1, 6)"))
    assert in_order(result.collect()) == [(3, 1, 1, 0), (3, 2, 6, 0)]
    with pytest.raises(SparkRuntimeException, match="of 1 and 4 does not fit"):
        top_k(vectors_df.where("vec_id = 1"), vectors_df, 5).collect()
