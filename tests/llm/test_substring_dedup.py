from __future__ import annotations

import random

import pytest

from riskmatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
    split_words,
)


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, kept_words, len(words), len(removed)))
    return in_order(results)


def found(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return in_order(
        (r.doc_id, split_words(r.text), r.n_words, r.n_removed) for r in rows
    )


@pytest.mark.parametrize(("window", "levels"), [(20, 3), (7, 3), (6, 1), (1, 2)])
def test_matches_brute_force_across_many_blocks(spark, window, levels):
    rng = random.Random(window)
    source = generate_text(0, 400, "a b c").split()
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        starts = [rng.randrange(380) for _ in range(rng.randint(0, 3))]
        passages = [
            " ".join(source[start : start + rng.randint(3, 30)]) for start in starts
        ]
        rows.append(
            (doc_id, "\n".join([generate_text(doc_id, rng.randint(0, 15)), *passages]))
        )
    actual = found(
        create_df(spark, rows), window=window, levels=levels, block_bytes=3000
    )
    assert actual == brute_force(rows, window)


def test_matches_brute_force_on_edge_case_rows(spark):
    assert found(create_df(spark, make_edge_case_rows())) == brute_force(
        make_edge_case_rows(), 20
    )


def test_handles_skew_from_identical_rows(spark):
    rows = [(n, generate_text(n, 25)) for n in range(200)] + [
        (None, generate_text(999, 25))
    ] * 100
    assert found(create_df(spark, rows), block_bytes=4000) == brute_force(rows, 20)


def test_preserves_nulls_and_whitespace_outside_removed_passages(spark):
    rows = [(1, " a b\tc \n"), (2, "x\n\na  b c\ny "), (3, None), (4, "z a b c")]
    deduplicated_df = remove_repeated_passages(create_df(spark, rows), window=3)
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: " a b\tc \n",
        2: "x\n\ny ",
        3: None,
        4: "z ",
    }


def test_handles_column_collisions_and_empty_input(spark):
    docs = with_colliding_columns(create_df(spark, make_edge_case_rows(50)))
    assert_columns_preserved(remove_repeated_passages(docs).collect(), "n_words")
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_text_is_shuffled_once(spark):
    deduplicated_df = remove_repeated_passages(
        create_df(spark, make_edge_case_rows(50))
    )
    deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Scan ExistingRDD") == 1
