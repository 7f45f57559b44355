"""Retrain the transforms, scaler and network together, and promote the model if it performs better."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import (
    PRETRAINED_TRANSFORMS,
    FeatureTransforms,
    has_valid_risk_label,
)
from riskmatch.models import store
from riskmatch.models.box_cox import fit_exponents
from riskmatch.models.network import RiskModel
from riskmatch.models.training import Hyperparameters, TrainingDataset
from riskmatch.operators.scoring import SCORE_COL, score, with_scores
from riskmatch.plans.fitting import (
    TRAINING_DESIGNS,
    is_holdout,
    build_labelled_features,
)
from riskmatch.plans.scores import write_scores
from riskmatch.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    PROFILE_SCHEMA,
    RISK_MODELS_SCHEMA,
    build_schema,
)
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import Table

_logger = logging.getLogger(__name__)

REFRESHED_MODEL_NAME = "refreshed"
MIN_TRAINING_ROWS = 1000

DECISION_SCHEMA = build_schema(
    n_training=LONG, n_test=LONG, live_rmse=DOUBLE, new_rmse=DOUBLE, promoted=BOOLEAN
)

# Far above any realistic input, but small enough that sums of squares do not overflow.
_MAX_INPUT_MAGNITUDE = 1e100
# Round exponents so that near-zero values, which would lose precision in the transform, become 0.
_EXPONENT_DIGITS = 6


@dataclass(frozen=True)
class RefreshResult:
    """The persisted outputs of a refresh. `challenger` is None if there were too few labelled rows."""

    incumbent: RiskModel
    challenger: RiskModel | None
    decision: Row
    scores: DataFrame


def fit_transforms(training_df: DataFrame) -> FeatureTransforms:
    """Fit maximum-likelihood Box-Cox exponents; zero income maps to the lowest positive income.

    A constant feature fits every exponent equally well, so it keeps the pretrained exponent.
    """
    exponents = {
        f"{fit.feature}_exponent": round(fit.exponent, _EXPONENT_DIGITS)
        for fit in fit_exponents(training_df, ["income", "wealth"])
        if fit.exponent is not None
    }
    min_income = training_df.where("income > 0").agg(F.min("income")).first()[0]
    return replace(
        PRETRAINED_TRANSFORMS,
        **exponents,
        zero_income=min_income or 0.0,
        input_limit=_MAX_INPUT_MAGNITUDE,
    )


def fit_model(
    training_df: DataFrame, param_grid: Sequence[Hyperparameters] = TRAINING_DESIGNS
) -> RiskModel:
    """Fit the transforms, scaler and network using only the labelled requests in `training_df`."""
    transforms = fit_transforms(training_df)
    training_data = TrainingDataset(
        build_labelled_features(training_df, transforms), n_folds=5
    )
    return replace(
        training_data.train_best(param_grid, REFRESHED_MODEL_NAME),
        transforms=transforms,
    )


def promote_challenger(
    models_table: Table, incumbent: RiskModel, challenger: RiskModel
) -> str:
    """Make the challenger live and archive the incumbent as 'retired-<n>' in a single write.

    Returns the archived name, or 'live' without writing if the challenger is already live. Raises
    RuntimeError if a third model is live, since the challenger has not been compared with it.
    """
    models_df = models_table.read()
    new_live_model = replace(challenger, name=store.LIVE)
    live_record = store.to_record(store.load_model(models_df))
    if live_record == store.to_record(new_live_model):
        return store.LIVE
    if live_record != store.to_record(incumbent):
        raise RuntimeError(
            "the live model has changed since the comparison; start a new refresh"
        )
    existing_names = set(
        models_df.select("model_name").toArrow()["model_name"].to_pylist()
    )
    retired_name = next(
        name
        for name in map("retired-{}".format, count(1))
        if name not in existing_names
    )
    models_table.merge(
        store.models_to_df(
            models_df.sparkSession,
            [new_live_model, replace(incumbent, name=retired_name)],
        )
    )
    return retired_name


def deploy_model(models_table: Table, model_name: str) -> str:
    """Make a stored model live without evaluating it, and return the model name to roll back to."""
    models_df = models_table.read()
    return promote_challenger(
        models_table,
        store.load_model(models_df),
        store.load_model(models_df, model_name),
    )


def refresh(
    needs: DataFrame,
    models_table: Table,
    output_dir: str,
    param_grid: Sequence[Hyperparameters] = TRAINING_DESIGNS,
    min_training_rows: int = MIN_TRAINING_ROWS,
) -> RefreshResult:
    """Train a challenger, promote it if it beats the live model on holdout clients, and rescore.

    Writes three outputs under `output_dir`: `models` (incumbent and challenger), `decision` (both
    RMSEs and the outcome) and `scores` (from the resulting live model). The first two are
    immutable once written, so rerunning after an interruption applies the same decision. Each new
    attempt needs its own directory.
    """
    spark = needs.sparkSession
    model_snapshots = BatchFolder(spark, f"{output_dir}/models", RISK_MODELS_SCHEMA)
    live_model_df = models_table.read().where(F.col("model_name") == store.LIVE)
    incumbent = store.load_model(model_snapshots.publish(live_model_df, "incumbent"))

    labelled_df = needs.where(has_valid_risk_label()).select(
        "client_id", SCORE_COL, *PROFILE_SCHEMA.names
    )
    labelled_df = stage(score(labelled_df, incumbent, "live_risk"))
    n_training, n_test = labelled_df.agg(
        F.count_if(~is_holdout()), F.count_if(is_holdout())
    ).first()
    if not model_snapshots.has("challenger"):
        has_enough_rows = n_training >= min_training_rows and n_test > 0
        fitted_models = (
            [fit_model(labelled_df.where(~is_holdout()), param_grid)]
            if has_enough_rows
            else []
        )
        model_snapshots.publish(store.models_to_df(spark, fitted_models), "challenger")
    challenger = store.load_models(model_snapshots.read_batch("challenger")).get(
        REFRESHED_MODEL_NAME
    )

    metrics_df = _with_challenger_score(
        labelled_df.where(is_holdout()), challenger
    ).selectExpr(
        f"{n_training}L AS n_training",
        "count(*) AS n_test",
        *(
            f"sqrt(avg(pow({prefix}_risk - {SCORE_COL}, 2))) AS {prefix}_rmse"
            for prefix in ("live", "new")
        ),
    )
    decision_df = metrics_df.withColumn(
        "promoted", F.expr("(new_rmse < live_rmse) IS TRUE")
    )
    decision = (
        BatchFolder(spark, f"{output_dir}/decision", DECISION_SCHEMA)
        .publish(decision_df, "final")
        .first()
    )
    _logger.info("model refresh: %s", decision.asDict())

    if decision.promoted:
        promote_challenger(models_table, incumbent, challenger)
    scores_df = write_scores(
        needs, store.load_model(models_table.read()), f"{output_dir}/scores"
    )
    return RefreshResult(incumbent, challenger, decision, scores_df)


def _with_challenger_score(
    requests_df: DataFrame, challenger: RiskModel | None
) -> DataFrame:
    if challenger is None:
        return requests_df.withColumn("new_risk", F.lit(None).cast("double"))
    return with_scores(requests_df, {"new_risk": challenger})


def refresh_risk_model(
    spark: SparkSession, data_dir: str, min_training_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Run a refresh on a copy of the model table and return each request's old and new scores.

    As income and wealth distributions drift, the exponents go stale along with the weights, so both
    are refitted. `risk_propensity` is the stored score, which comes from the new model only if it
    was `promoted`.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "refresh")
    models_table = data.working_copy("risk_models", work_dir)
    result = refresh(
        data["needs"], models_table, work_dir, min_training_rows=min_training_rows
    )

    transform_params = vars(result.challenger.transforms) if result.challenger else {}
    exponent_names = ("income_exponent", "wealth_exponent")
    comparison_df = _with_challenger_score(
        score(data["needs"], result.incumbent, "live_risk"), result.challenger
    )
    return comparison_df.select(
        "id",
        *(
            F.lit(transform_params.get(name)).cast("double").alias(name)
            for name in exponent_names
        ),
        "live_risk",
        "new_risk",
        F.lit(result.decision.promoted).alias("promoted"),
    ).join(result.scores.select("id", SCORE_COL), "id")
