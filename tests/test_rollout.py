"""Tests for swapping the advice job's live model and correcting advice from a withdrawn model."""

from __future__ import annotations

from dataclasses import replace

import pytest
from riskmatch.functions.features import PRETRAINED_TRANSFORMS
from riskmatch.models import store
from riskmatch.models.store import FollowedModel, model_version
from riskmatch.plans.refresh import deploy_model
from riskmatch.schemas import RISK_MODELS_SCHEMA
from riskmatch.sources import tables
from riskmatch.sources.tables import ParquetTable
from tests import samples
from tests.samples import make_message, product, request, reference_score, values

LIVE = samples.model()
CANDIDATE = samples.model(store.CANDIDATE, seed=1)
LIVE_RISK, CANDIDATE_RISK = (
    reference_score(request(1), model) for model in (LIVE, CANDIDATE)
)


@pytest.fixture
def models(spark, folder) -> ParquetTable:
    table = ParquetTable(
        spark, f"{folder}/risk_models", RISK_MODELS_SCHEMA, ["model_name"]
    )
    table.create(store.models_to_df(spark, [LIVE, CANDIDATE]))
    return table


def test_model_version_depends_on_parameters_not_name():
    refitted_model = replace(
        LIVE, transforms=replace(PRETRAINED_TRANSFORMS, income_exponent=0.5)
    )
    assert model_version(replace(LIVE, name="retired-1")) == model_version(LIVE)
    assert (
        len({model_version(model) for model in (LIVE, CANDIDATE, refitted_model)}) == 3
    )


def test_deployment_reloads_live_model_and_keeps_retired_models(models):
    reloading_model = FollowedModel(models.read)
    retired_name = deploy_model(models, store.CANDIDATE)
    assert reloading_model.current().name == model_version(CANDIDATE)
    assert [deploy_model(models, retired_name) for _ in range(2)] == [
        "retired-2",
        store.LIVE,
    ]
    assert reloading_model.current().name == model_version(LIVE)
    assert values(models.read(), "model_name") == [
        "candidate",
        "live",
        "retired-1",
        "retired-2",
    ]
