"""Add feature and score columns to requests without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.functions.features import (
    INPUT_NAMES,
    PRETRAINED_TRANSFORMS,
    FeatureTransforms,
    derived_features,
    model_inputs,
    get_unscored_reason,
)
from riskmatch.models.network import RiskModel, Scaler, Scorer
from riskmatch.operators.evaluation import with_columns_no_pushdown

SCORE_COL = "risk_propensity"
FEATURE_COLS = tuple(f"slot_{slot}" for slot in range(len(INPUT_NAMES)))


def with_features(
    requests: DataFrame,
    scaler: Scaler | None = None,
    transforms: FeatureTransforms = PRETRAINED_TRANSFORMS,
) -> DataFrame:
    """Return scorable requests with features `slot_0` to `slot_8`, scaled if `scaler` is given."""
    features = model_inputs(transforms)
    features = (
        scaler.columns(features)
        if scaler
        else [feature.cast("double") for feature in features]
    )
    features_df = with_columns_no_pushdown(requests, dict(zip(FEATURE_COLS, features)))
    return features_df.where(
        " AND ".join(f"abs({col_name}) < double('inf')" for col_name in FEATURE_COLS)
    )


def with_scaled_features(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Apply `with_features` using the model's own scaler and feature transforms."""
    return with_features(requests, model.scaler, model.transforms)


def with_scores(requests: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Add one score column per model. The score is null for requests that cannot be scored."""
    score_cols = {name: model.score(model.inputs()) for name, model in models.items()}
    return with_columns_no_pushdown(requests, score_cols)


def score(requests: DataFrame, model: Scorer, output_col: str = SCORE_COL) -> DataFrame:
    """Return only the scorable requests, with the score in `output_col`."""
    return with_scores(requests, {output_col: model}).where(f"{output_col} IS NOT NULL")


def with_risk_assessment(requests: DataFrame, model: Scorer) -> DataFrame:
    """Add the write-back columns and any scoring error details to every request.

    Recomputes `risk_propensity` and `financial_status`. For requests that cannot be scored,
    `reason` and `bad_column` describe the error.
    """
    financial_status = derived_features()["financial_status"]
    assessment_cols = {
        SCORE_COL: model.score(model.inputs()),
        "financial_status": financial_status,
    }
    scored_df = with_columns_no_pushdown(requests, assessment_cols)
    unscored_reason = F.when(F.col(SCORE_COL).isNull(), get_unscored_reason())
    return scored_df.withColumn("_fault", unscored_reason).selectExpr(
        *scored_df.columns, "_fault.*"
    )
