from __future__ import annotations

import re

import numpy as np
import pytest

from riskmatch.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Synthetic labelled texts in which one identity group only appears with invented insults."""
    rows = [(n, f"{generate_text(n, 12)}. They are straight.") for n in range(200)]
    rows += [
        (n, f"{generate_text(n, 12)}. Gay people are zorblax{n % 7}!")
        for n in range(200, 240)
    ]
    rows += [
        (n, f"{generate_text(n, 12)}. Gay people are grumf.") for n in range(240, 280)
    ]
    rows += [(n, f"{generate_text(n, 12)}. People are here.") for n in range(280, 340)]
    labels = [(doc_id, int(200 <= doc_id < 280)) for doc_id, _ in rows]
    return create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA)


def scores(spark, model, *texts):
    return [
        row.score
        for row in model.classify(create_df(spark, list(enumerate(texts)))).collect()
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "You ZORBLAXES.",
        "Such grumf",
    ]
    baseline_scores = scores(
        spark, ToxicityModel.fit(*biased, TrainingConfig(pairing=0)), *texts
    )
    paired_scores = scores(spark, ToxicityModel.fit(*biased), *texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] < 0.05 and paired_scores[0] == pytest.approx(
        paired_scores[1], abs=0.005
    )
    assert min(paired_scores[2:]) > 0.5


def test_counterfactuals_swap_whole_words_within_term_group():
    terms = [("men", "women"), ("old", "young", "tall")]
    assert generate_counterfactuals("Old men, amen", terms) == [
        "young women, amen",
        "tall men, amen",
    ]
    assert generate_counterfactuals("nobody", terms) == []


def test_model_fit_on_capped_sample_detects_toxicity_at_end_of_long_text(spark, biased):
    model = ToxicityModel.fit(*biased, TrainingConfig(max_examples=120))
    clean_score, toxic_score = scores(
        spark,
        model,
        generate_text(7, 200_000),
        generate_text(7, 200_000) + " (grumf)" * 4000,
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_rows_invalid_labels_and_column_collisions(spark, biased):
    docs, labels = biased
    edge_case_labels = create_df(
        spark,
        [(None, 1), (1, None), (2, 7), (200, 0), (200, 1), (-5, 1)],
        LABELS_SCHEMA,
    )
    model = ToxicityModel.fit(
        with_colliding_columns(docs.union(docs)), labels.union(edge_case_labels)
    )
    assert model == ToxicityModel.fit(docs, labels)
    actual = model.classify(
        with_colliding_columns(create_df(spark, make_edge_case_rows()))
    ).collect()
    assert_columns_preserved(actual, "score")
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in actual)


def test_handles_empty_or_single_class_input(spark, biased):
    docs, labels = biased
    untrained = ToxicityModel.fit(docs.limit(0), labels.limit(0))
    assert scores(spark, untrained, "grumf")[0] < 0.5
    assert untrained.classify(docs.limit(0)).collect() == []
    assert (
        scores(spark, ToxicityModel.fit(docs, labels.where("toxic = 1")), None)[0] > 0.5
    )


def rates(text, features):
    tokens = [f"{word} " for word in re.findall(r"\w+", text.lower())]
    counts = [
        sum(token.startswith(feature) for token in tokens) for feature in features
    ]
    return np.minimum(np.array(counts) * 200 / (len(text.split()) + 100), 6)


def test_reference_loss_gradient_is_near_zero_at_fitted_weights(spark, biased):
    model = ToxicityModel.fit(*biased)
    config = TrainingConfig()
    features = list(model.weights)
    weights = np.array([*model.weights.values(), model.bias])
    texts, labels = ([row[1] for row in sorted(df.collect())] for df in biased)
    inputs = np.array([[*rates(text, features), 1] for text in texts])
    probs = 1 / (1 + np.exp(-inputs @ weights))
    assert scores(spark, model, *texts) == pytest.approx(probs)

    penalty = config.shrinkage * np.eye(len(weights))
    for sentence in re.split("[.!]", " ".join(texts)):
        variants = generate_counterfactuals(sentence, config.identity_terms)
        for variant in variants:
            delta = np.append(rates(variant, features) - rates(sentence, features), 0)
            penalty += 2 * config.pairing * np.outer(delta, delta) / len(variants)
    weighted_inputs = inputs.T * np.where(labels, config.toxic_weight, 1)
    gradient = weighted_inputs @ (probs - labels) + penalty @ weights
    gradient[:-1] += config.sparsity
    hessian = weighted_inputs * probs * (1 - probs) @ inputs + penalty
    assert abs(gradient / np.diag(hessian)).max() < 0.01
