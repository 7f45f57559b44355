from __future__ import annotations

import math

import numpy as np
import pytest

from riskmatch.llm.embedding_dedup import EmbeddingDeduplicator
from tests.llm.corpora import create_df, in_order, with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(ids, matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return in_order(zip(*(column.tolist() for column in columns)))


def perturb_vectors(vectors, cosine, rng):
    """Return random unit vectors with the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_vector_clusters(rng, n_base=600):
    """Generate singletons, pairs on both sides of the threshold, a loose cluster, duplicates and a chain."""
    base = rng.normal(size=(n_base, 32))
    parts = [
        base,
        perturb_vectors(base[:40], 0.9801, rng),
        perturb_vectors(base[40:80], 0.9799, rng),
    ]
    parts += [
        perturb_vectors(base[[80] * 400], 0.986, rng),
        base[[81] * 200],
        3 * base[81:90],
    ]
    chain = [base[[90]]]
    for _ in range(30):
        chain.append(perturb_vectors(chain[-1], 0.985, rng))
    matrix = np.vstack([*parts, *chain])
    return (
        rng.permutation(9999)[: len(matrix)],
        matrix,
        rng.choice([0, 0, 0, 1], len(matrix)),
    )


def table(spark, ids, matrix, labels):
    return create_df(
        spark, list(zip(ids.tolist(), matrix.tolist(), labels.tolist())), SCHEMA
    )


@pytest.mark.parametrize(
    "finder", [EmbeddingDeduplicator(), EmbeddingDeduplicator(window=8, tile_rows=40)]
)
def test_matches_brute_force_when_cluster_exceeds_window_and_tile_size(spark, finder):
    dataset = make_vector_clusters(np.random.default_rng(0))
    assert in_order(finder.components(table(spark, *dataset)).collect()) == brute_force(
        *dataset
    )


def test_recall_at_threshold_respects_miss_rate(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(3000, 48))
    matrix = np.vstack([base, perturb_vectors(base, 0.98001, rng)])
    vectors_df = table(spark, np.arange(6000), matrix, np.zeros(6000, int))
    duplicates = (
        EmbeddingDeduplicator(miss_rate=0.05)
        .components(vectors_df)
        .where("NOT kept")
        .collect()
    )
    assert len(duplicates) >= 0.95 * 3000
    assert all(
        (row.component_id, row.n_links) == (row.vec_id - 3000, 1) for row in duplicates
    )


def test_prefix_length_and_pass_count_grow_with_table_size():
    plans = [EmbeddingDeduplicator().passes(n) for n in (1, 10**4, 10**9)]
    assert plans == [(4, 1), (13, 9), (47, 25)]


def test_handles_edge_case_vectors_column_collisions_and_empty_input(spark):
    linked = [
        (1, [7.0, 1.0, 0.0], 0),
        (2, [7.0, 0.0, 1.0], 0),
        (None, [7.0, 0.0, 1.0], 0),
    ]
    linked += [
        (3, [1e300, 1e300], 0),
        (4, [1e-320, 1e-320], 0),
        (4, [1e-320, 1e-320], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 0) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 1), ([1.0, 1.0, 0.0], 0), ([1.0] * 5000, 0)]
    rows = linked + [(10 + n, *row) for n, row in enumerate(singletons)]
    vectors_df = create_df(spark, rows, "vec_id long, embedding array<double>, own int")
    vectors_df = (
        with_colliding_columns(vectors_df)
        .drop("label")
        .withColumnRenamed("own", "label")
    )

    expected = [(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False)]
    expected += [(3, 2, 3, True), (4, 2, 3, False), (4, 2, 3, False)]
    expected += [(10 + n, 0, 10 + n, True) for n in range(len(singletons))]
    assert in_order(
        EmbeddingDeduplicator().components(vectors_df).collect()
    ) == in_order(expected)
    assert EmbeddingDeduplicator().components(vectors_df.limit(0)).collect() == []
