from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmatch.functions.features import INCOME_EXPONENT, box_cox, derived_features
from riskmatch.models import store
from riskmatch.models.network import Layer, Scaler
from riskmatch.operators.scoring import (
    FEATURE_COLS,
    with_risk_assessment,
    score,
    with_features,
)
from riskmatch.plans.scores import register_scorer
from riskmatch.schemas import NEEDS_SCHEMA
from riskmatch.session import settings
from tests import samples
from tests.samples import (
    INF,
    NAN,
    create_df,
    inputs_of,
    records,
    request,
    reference_score,
    values,
)


def features(spark, **overrides) -> dict:
    feature_cols = derived_features()
    df = create_df(spark, NEEDS_SCHEMA, [request(1, **overrides)])
    return records(df.withColumns(feature_cols).select(*feature_cols))[0]


def test_financial_status_uses_raw_wealth_and_overwrites_stored_value(spark):
    status = features(spark, financial_status=9.0)["financial_status"]
    assert status == pytest.approx(0.5 * math.log(100))


def test_features_at_domain_boundaries(spark):
    assert features(spark, income=0.0, wealth=1.0) == {
        "financial_status": 0.0,
        "income_bc": -1 / INCOME_EXPONENT,
        "wealth_bc": 0.0,
    }


def test_invalid_value_nulls_only_dependent_features(spark):
    actual = features(spark, wealth=0.0, income=1.0)
    assert actual == {"financial_status": None, "income_bc": 0.0, "wealth_bc": None}


def test_box_cox_with_zero_exponent_is_natural_log(spark):
    assert spark.range(1).select(box_cox(F.lit(math.e), 0)).first()[0] == 1


@pytest.mark.parametrize("widths, last", [((1,), "linear"), ((16, 8, 3), "sigmoid")])
def test_scores_match_row_by_row_reference_implementation(
    spark, awkward_dir, widths, last
):
    model = samples.model("any", widths, last)
    needs = samples.stored(awkward_dir, "needs")
    expected = {
        row["id"]: reference_score(row, model) for row in needs if inputs_of(row)
    }
    actual = values(
        score(create_df(spark, NEEDS_SCHEMA, needs), model), "id", "risk_propensity"
    )
    assert dict(actual) == pytest.approx(expected, rel=1e-9)


def test_scores_are_identical_across_arrow_batch_sizes(spark):
    df = create_df(spark, NEEDS_SCHEMA, map(request, range(50)))
    model = samples.model(widths=(33, 17, 1))
    distinct_scores = set()
    for batch_size in (1, 7, 10_000):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            distinct_scores.update(values(score(df, model), "risk_propensity"))
    assert len(distinct_scores) == 1


def test_first_validation_error_is_reported(spark):
    cases = [
        ({"age": 130, "income": 0.0, "income_investment": 2}, None, None),
        ({"gender": None, "wealth": NAN}, "missing", "gender"),
        ({"income": -INF}, "not_finite", "income"),
        ({"income": -1.0, "wealth": None}, "out_of_domain", "income"),
        ({"wealth": -0.0}, "out_of_domain", "wealth"),
        ({"financial_education": 1e308}, "overflow", "financial_status"),
    ]
    df = create_df(
        spark, NEEDS_SCHEMA, (request(n, **case[0]) for n, case in enumerate(cases))
    )
    result_df = with_risk_assessment(df, samples.model())
    assert values(result_df, "id", "reason", "bad_column") == [
        (n, reason, column) for n, (_, reason, column) in enumerate(cases)
    ]
    assert values(result_df.dropna(subset="risk_propensity"), "id") == [0]


def test_scorer_udf_is_callable_from_sql(spark):
    model = samples.model()
    register_scorer(spark, model, "test_risk")
    features_df = with_features(create_df(spark, NEEDS_SCHEMA, [request(1)]))
    valid_score, null_input_score = spark.sql(
        f"SELECT test_risk({', '.join(FEATURE_COLS)}), test_risk(int(NULL), {', '.join(FEATURE_COLS[1:])})"
        " FROM {inputs}",
        inputs=features_df,
    ).first()
    assert (valid_score, null_input_score) == (
        pytest.approx(reference_score(request(1), model)),
        None,
    )


@pytest.mark.parametrize(
    "layers",
    [
        (),
        (Layer("linear", np.ones((1, 8)), np.ones(1)),),
        (Layer("linear", np.ones((2, 9)), np.ones(1)),),
        (
            Layer("linear", np.ones((2, 9)), np.ones(2)),
            Layer("relu", np.ones((1, 3)), np.ones(1)),
        ),
        (Layer("softmax", np.ones((1, 9)), np.ones(1)),),
        (Layer("linear", np.full((1, 9), NAN), np.ones(1)),),
    ],
)
def test_invalid_layers_are_rejected(layers):
    with pytest.raises(ValueError, match="model 'live'"):
        replace(samples.model(), layers=layers)


@pytest.mark.parametrize("scales", [np.ones(8), np.zeros(9), np.full(9, INF)])
def test_invalid_scalers_are_rejected(scales):
    with pytest.raises(ValueError, match="a scaler needs"):
        Scaler(np.zeros(9), scales)


def test_model_serialization_round_trip(spark):
    model = samples.model("kept", (3, 2))
    models_df = store.models_to_df(spark, [model, samples.model()])
    assert store.to_record(store.load_model(models_df, "kept")) == store.to_record(
        model
    )
    with pytest.raises(ValueError, match="found none"):
        store.load_model(models_df, "unknown")
