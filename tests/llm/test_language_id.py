from __future__ import annotations

import re
from collections import Counter

import pytest

from riskmatch.llm.language_id import LanguageProfiles
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ner su", "bb": "the ing ou wh ka", "cc": "ción ñ ue lo rr"}
SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (n, generate_text(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(9)
]


def rank_ngrams(texts, top_k):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]


def brute_force(text, profile_size, text_size):
    text_ngrams = rank_ngrams([text or ""], text_size)
    distances = {}
    for lang in SYLLABLES:
        profile = rank_ngrams(
            [row[1] for row in TRAINING_ROWS if row[2] == lang], profile_size
        )
        distances[lang] = sum(
            abs(profile.index(ngram) - rank) if ngram in profile else profile_size
            for rank, ngram in enumerate(text_ngrams)
        )
    best = min(distances, key=distances.get)
    return (
        (best, 1 - distances[best] / (profile_size * len(text_ngrams)))
        if text_ngrams
        else ("und", 0.0)
    )


def test_matches_brute_force_on_unseen_and_edge_case_texts(spark):
    unusable_rows = [(0, "zzz " * 999, None), (1, None, "dd"), (2, "123", "dd")]
    profiles = LanguageProfiles.fit(
        create_df(spark, TRAINING_ROWS + unusable_rows, SCHEMA), 60, 40
    )
    assert list(profiles.profiles) == list(SYLLABLES)
    rows = make_edge_case_rows() + [
        (0, generate_text(99, 6, syllables)) for syllables in SYLLABLES.values()
    ]
    predictions = profiles.identify(create_df(spark, rows)).collect()
    assert [row.lang_pred for row in predictions[-3:]] == list(SYLLABLES)
    for row in predictions:
        lang, score = brute_force(row.text, 60, 40)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_breaks_ties_alphabetically_by_language(spark):
    docs = create_df(spark, [(1, "same", "yy"), (2, "same", "xx")], SCHEMA)
    assert {
        row.lang_pred for row in LanguageProfiles.fit(docs).identify(docs).collect()
    } == {"xx"}


def test_handles_column_collisions_and_empty_input(spark):
    docs = with_colliding_columns(create_df(spark, TRAINING_ROWS, SCHEMA))
    assert_columns_preserved(
        LanguageProfiles.fit(docs).identify(docs).collect(), "score"
    )
    untrained = LanguageProfiles.fit(docs.limit(0))
    predictions = untrained.identify(docs).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("und", 0)}
    assert untrained.identify(docs.limit(0)).collect() == []


def test_distinguishes_over_a_thousand_languages(spark):
    docs = create_df(
        spark, [(n, chr(0x4E00 + n) * 3, f"l{n}") for n in range(1001)], SCHEMA
    )
    assert (
        LanguageProfiles.fit(docs).identify(docs).where("lang_pred = lang").count()
        == 1001
    )
