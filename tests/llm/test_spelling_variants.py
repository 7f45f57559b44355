from __future__ import annotations

import random
from itertools import combinations, product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmatch.llm.spelling_variants import (
    MinimalAcceptor,
    group_variants,
    extract_words,
    vocabulary,
)
from tests.llm.corpora import create_df, in_order, with_colliding_columns

SCHEMA = "word string, n long"


def is_one_edit_apart(left, right):
    left, right = sorted((left, right), key=len)
    prefix_len = len(commonprefix([left, right]))
    return (
        left != right
        and left[prefix_len + (len(left) == len(right)) :] == right[prefix_len + 1 :]
    )


def brute_force(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return in_order(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


@settings(deadline=None)
@given(st.sets(st.text("abé", max_size=5), min_size=1, max_size=60).map(sorted))
def test_one_edit_pairs_returns_each_pair_once(words):
    actual = sorted(
        tuple(sorted(pair)) for pair in MinimalAcceptor(words).one_edit_pairs()
    )
    pairs = combinations(range(len(words)), 2)
    assert actual == [(i, j) for i, j in pairs if is_one_edit_apart(words[i], words[j])]


@settings(deadline=None)
@given(st.sets(st.text("ab", max_size=6), min_size=1).map(sorted))
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(
            word.removeprefix(prefix) for word in words if word.startswith(prefix)
        )
        for prefix in prefixes
    }
    assert len(MinimalAcceptor(words).arcs) == len(suffix_sets)


@pytest.mark.parametrize("partition_size", [1 << 20, 40])
def test_matches_brute_force_with_long_common_prefixes(spark, partition_size):
    rng = random.Random(0)
    suffixes = [
        "".join(letters) for size in range(5) for letters in product("abÿ", repeat=size)
    ]
    words = {
        *suffixes,
        *(f"sharedbyall{suffix}" for suffix in suffixes),
        *(f"xx{suffix}yy" for suffix in suffixes),
    }
    words |= {
        "".join(rng.choices("ab\U0001f600", k=rng.randint(5, 7))) for _ in range(400)
    }
    counts = {word: rng.choice([3, 3, 5, 6, 12, 24, 50]) for word in sorted(words)}
    words_df = create_df(spark, list(counts.items()), SCHEMA)
    variants_df = group_variants(words_df, partition_size=partition_size)
    assert in_order(variants_df.collect()) == brute_force(counts)


def test_preferred_form_requires_twice_the_count_and_resolves_to_root(spark):
    rows = [("colour", 40), ("color", 20), ("colon", 20), ("colo", 10), ("cola", 6)]
    assert in_order(group_variants(create_df(spark, rows, SCHEMA)).collect()) == [
        ("cola", None, "cola", 6, 1, None),
        ("colo", "colon", "colon", 10, 3, 20),
        ("colon", None, "colon", 20, 2, None),
        ("color", "colour", "colour", 20, 3, 40),
        ("colour", None, "colour", 40, 1, None),
    ]


def test_vocabulary_lowercases_only_ascii_and_excludes_short_or_rare_words(spark):
    rows = [
        (1, "ÉCOLE École,écolE4école"),
        (2, None),
        (3, ""),
        (None, "tiny tiny tiny rarely"),
    ]
    docs = with_colliding_columns(create_df(spark, [*rows, rows[0]]))
    assert in_order(vocabulary(extract_words(docs)).collect()) == [
        ("École", 4),
        ("école", 4),
    ]


def test_handles_edge_case_words_column_collisions_and_empty_input(spark):
    counts = {
        "a" * 20_000: 9,
        "a" * 20_001: 3,
        "a" * 9999 + "b" + "a" * 10_000: 3,
        "twice": 4,
    }
    rows = [*counts.items(), ("twice", 4), (None, 5), ("twine", None), ("twite", 0)]
    words_df = with_colliding_columns(create_df(spark, rows, SCHEMA))
    assert in_order(group_variants(words_df).collect()) == brute_force(
        counts | {"twice": 8}
    )
    assert group_variants(words_df.limit(0)).collect() == []
