from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskmatch.llm import components as graphs
from riskmatch.llm.components import components
from riskmatch.llm.near_dedup import MinHashDeduplicator
from riskmatch.llm.prefix_filter import find_candidate_clusters
from riskmatch.session import settings
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, shingle_size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    results = []
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        component_id = min(ids, default=None)
        results.append(
            (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        )
    return in_order(results)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("tile_bytes", [2 << 20, 20_000])
def test_matches_brute_force_on_clusters_and_chains_near_threshold(spark, tile_bytes):
    rng, texts = random.Random(1), [generate_text(seed, 80) for seed in range(30)]
    texts += [apply_random_edits(texts[0], rng, rng.randint(0, 4)) for _ in range(150)]
    texts += [apply_random_edits(texts[seed], rng, 2) for seed in range(1, 20)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    actual = (
        MinHashDeduplicator(4, tile_bytes=tile_bytes)
        .components(create_df(spark, rows))
        .collect()
    )
    assert in_order(actual) == brute_force(rows, 4)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A B C D E F G H j"),
        (3, "k l m n"),
        (4, "k l m o"),
    ]
    rows += [(5, "Ä"), (6, "ä")]
    actual = MinHashDeduplicator(1).components(create_df(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }


def test_matches_brute_force_on_edge_case_rows(spark):
    actual = (
        MinHashDeduplicator()
        .components(create_df(spark, make_edge_case_rows()))
        .collect()
    )
    assert in_order(actual) == brute_force(make_edge_case_rows(), 5)


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = with_colliding_columns(create_df(spark, make_edge_case_rows(50)))
    deduplicated = MinHashDeduplicator().drop(docs).collect()
    assert_columns_preserved(deduplicated)
    expected = {row for row in make_edge_case_rows(50) if row[0] != 8}
    assert in_order(row[:2] for row in deduplicated) == in_order(expected)
    assert MinHashDeduplicator().drop(docs.limit(0)).collect() == []


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    deduplicator = MinHashDeduplicator()
    rng = random.Random(2)
    errors = []
    for seed in range(200):
        pair = [
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), rng, rng.randint(1, 7)),
        ]
        sketches = deduplicator.signatures(pa.array(pair)).field("sketch").to_pylist()
        left_sketch, right_sketch = (
            np.frombuffer(sketch, np.uint64) for sketch in sketches
        )
        left_shingles, right_shingles = (shingles(text, 5) for text in pair)
        similarity = len(left_shingles & right_shingles) / len(
            left_shingles | right_shingles
        )
        errors.append(
            deduplicator.estimate(left_sketch, right_sketch[None])[0] - similarity
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(3).sample(range(100, 160), 60)
    edges = [*zip(path, path[1:]), *((50, leaf) for leaf in range(10, 30)), (7, 7)]
    labels = dict(components(create_df(spark, edges, "a long, b long")).collect())
    expected = dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        [*range(11, 30), 50], 10
    )
    assert labels == expected


def test_connected_components_of_random_graph_and_sorted_path_across_partitions(spark):
    rng = np.random.default_rng(0)
    path = np.arange(3000, 3500)
    src, dst = np.hstack([rng.integers(0, 3000, (2, 1700)), [path[:-1], path[1:]]])
    component_ids = np.arange(3500)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(
            component_ids, np.append(src, dst), component_ids[np.append(dst, src)]
        )
    edges_df = create_df(
        spark, (np.column_stack([src, dst]) - 1000).tolist(), "a long, b long"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 23}):
        labels = in_order(components(edges_df).collect())
    non_roots = np.flatnonzero(component_ids != np.arange(3500))
    assert labels == in_order(
        (np.column_stack([non_roots, component_ids[non_roots]]) - 1000).tolist()
    )


def test_prefix_filter_assigns_similar_pairs_to_same_cluster(spark):
    rng, sets = random.Random(4), []
    for cluster in range(60):
        universe = range(20 * cluster, 20 * cluster + rng.randint(4, 14))
        sets += [
            set(rng.sample(universe, rng.randint(3, len(universe)))) for _ in range(5)
        ]
    sets_df = create_df(
        spark, list(enumerate(map(list, sets))), "node long, elements array<long>"
    )
    labels = dict(find_candidate_clusters(sets_df, Fraction(4, 5)).collect())
    for (left_id, left_set), (right_id, right_set) in combinations(enumerate(sets), 2):
        if 5 * len(left_set & right_set) >= 4 * len(left_set | right_set):
            assert labels.get(left_id, left_id) == labels[right_id]


def test_templated_pages_are_not_replicated_across_tiles(spark, monkeypatch):
    def spy_on_links(tiled_df, match_fn):
        row_counts.append(tiled_df.count() if "text" in tiled_df.columns else 0)
        return original_links(tiled_df, match_fn)

    row_counts = []
    original_links = graphs._links
    rng = random.Random(5)
    monkeypatch.setattr(graphs, "_links", spy_on_links)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 20)}" for seed in range(1, 400)
    ]
    texts += [apply_random_edits(text, rng, 1) for text in texts[:20]]
    rows = list(enumerate(texts))
    actual = (
        MinHashDeduplicator(4, tile_bytes=20_000)
        .components(create_df(spark, rows))
        .collect()
    )
    assert in_order(actual) == brute_force(rows, 4)
    # The pages fill 40 tiles, so an all-pairs comparison would replicate each page 40 times.
    assert sum(row_counts) < 1.5 * len(rows)
