"""Jobs that fit feature transforms, scalers and models to the current requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import (
    PRETRAINED_TRANSFORMS,
    FeatureTransforms,
    has_valid_risk_label,
)
from riskmatch.models import scalers, store
from riskmatch.models.box_cox import fit_exponents
from riskmatch.models.linear import fit_logistic, fit_ridge
from riskmatch.models.network import RiskModel
from riskmatch.models.training import (
    Hyperparameters,
    TrainingDataset,
    select_best_hyperparameters,
)
from riskmatch.operators.scoring import (
    SCORE_COL,
    FEATURE_COLS,
    score,
    with_features,
    with_scaled_features,
)
from riskmatch.plans.monitoring import compute_model_errors
from riskmatch.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    create_local_df,
    build_schema,
)
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.tables import write_table

# Always include a linear baseline so that a network is selected only if the data supports it.
LINEAR_DESIGN = Hyperparameters((), penalty=1e-6)
TRAINING_DESIGNS = (LINEAR_DESIGN, Hyperparameters((8,), penalty=0.1))
TUNING_DESIGNS = (
    LINEAR_DESIGN,
    *(
        Hyperparameters(hidden_sizes, penalty)
        for hidden_sizes in ((4,), (8,), (8, 4))
        for penalty in (0.1, 1.0)
    ),
)

_BOX_COX_SCHEMA = build_schema(
    feature=STRING, n_values=LONG, exponent=DOUBLE, log_likelihood=DOUBLE
)
_COEFFICIENTS_SCHEMA = build_schema(slot=INT, coefficient=DOUBLE, n_rows=LONG)
_TUNING_SCHEMA = build_schema(
    shape=STRING, penalty=DOUBLE, n_rows=LONG, cv_rmse=DOUBLE, chosen=BOOLEAN
)


def is_holdout() -> Column:
    """Return true for every fifth client, held out to evaluate models on unseen clients."""
    return F.col("client_id") % 5 == 0


def build_labelled_features(
    needs: DataFrame, transforms: FeatureTransforms = PRETRAINED_TRANSFORMS
) -> DataFrame:
    features_df = with_features(
        needs.where(has_valid_risk_label()), transforms=transforms
    )
    return features_df.withColumnRenamed(SCORE_COL, "label")


def save_model(spark: SparkSession, model: RiskModel, output_dir: str) -> RiskModel:
    """Save a model to the `risk_models` table under `output_dir` and return the reloaded model."""
    saved_df = write_table(
        store.models_to_df(spark, [model]), f"{output_dir}/risk_models"
    )
    return store.load_model(saved_df, model.name)


def train(
    needs: DataFrame,
    output_dir: str,
    param_grid: Sequence[Hyperparameters] = TRAINING_DESIGNS,
    model_name: str = "trained",
) -> RiskModel:
    """Train and save a scaler and network, using the advisers' assessments as labels.

    Holdout clients are excluded from fitting both. The holdout error is saved as `held_out_error`.
    """
    training_data = TrainingDataset(
        build_labelled_features(needs.where(~is_holdout())), n_folds=5
    )
    model = save_model(
        needs.sparkSession, training_data.train_best(param_grid, model_name), output_dir
    )
    write_table(
        compute_model_errors(needs.where(is_holdout()), [model]),
        f"{output_dir}/held_out_error",
    )
    return model


def tune_and_save_model(
    needs: DataFrame,
    output_dir: str,
    param_grid: Sequence[Hyperparameters] = TUNING_DESIGNS,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate `param_grid` by client, refit the best on all rows and save it as candidate."""
    spark = needs.sparkSession
    training_data = TrainingDataset(build_labelled_features(needs), n_folds)
    evaluations = training_data.evaluate(param_grid, range(n_folds))
    best_params = select_best_hyperparameters(evaluations)
    save_model(spark, training_data.train(best_params, store.CANDIDATE), output_dir)
    records = [
        {
            "shape": "-".join(
                map(str, (len(FEATURE_COLS), *evaluation.design.hidden, 1))
            ),
            "penalty": evaluation.design.penalty,
            "n_rows": evaluation.n_rows,
            "cv_rmse": evaluation.rmse,
            "chosen": evaluation.design == best_params,
        }
        for evaluation in evaluations
    ]
    return write_table(
        create_local_df(spark, records, _TUNING_SCHEMA), f"{output_dir}/comparison"
    )


def fit_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Box-Cox exponents for income and wealth to the current requests.

    The exponents in production were fitted once. A large difference from them indicates
    distribution drift, and the model should be retrained.
    """
    fits = fit_exponents(Dataset(spark, data_dir)["needs"], ["income", "wealth"])
    return create_local_df(spark, [asdict(fit) for fit in fits], _BOX_COX_SCHEMA)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save standard, min-max and robust scalers, and return their parameters per feature.

    A new model needs a scaler fitted to the current features. The robust scaler uses the median and
    quartiles, so it is the least sensitive to outliers. Load them with `scalers.load_scaler`.
    """
    features_df = with_features(Dataset(spark, data_dir)["needs"]).select(*FEATURE_COLS)
    fitted_scalers = scalers.fit_scalers(stage(features_df))
    saved_df = write_table(
        scalers.scalers_to_df(spark, fitted_scalers), new_work_folder(spark, "scalers")
    )
    exploded_df = saved_df.select(
        "kind", "scales", F.posexplode("centers").alias("slot", "center")
    )
    return exploded_df.select(
        "kind", "slot", "center", F.get("scales", "slot").alias("scale")
    )


def fit_linear_risk(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of the risk labels on the scaled features; slot -1 is the intercept.

    This is an interpretable baseline that a network must outperform to be worth using.
    """
    dataset = Dataset(spark, data_dir)
    training_df = with_scaled_features(
        dataset["needs"].where(has_valid_risk_label()), dataset.model()
    )
    fit = fit_ridge(training_df, FEATURE_COLS, SCORE_COL, penalty)
    records = [
        {"slot": slot, "coefficient": coefficient, "n_rows": fit.n_rows}
        for slot, coefficient in enumerate(
            (fit.intercept, *fit.weights) if fit else (), start=-1
        )
    ]
    return create_local_df(spark, records, _COEFFICIENTS_SCHEMA)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, then score the holdout clients' labelled requests with it.

    The scaler and network are saved with the `risk_models` schema. Predictions come from the
    reloaded model, so they show how the persisted model performs on unseen clients.
    """
    needs_df = Dataset(spark, data_dir)["needs"]
    model = train(needs_df, new_work_folder(spark, "training"))
    holdout_df = needs_df.where(
        is_holdout() & has_valid_risk_label()
    ).withColumnRenamed(SCORE_COL, "label")
    return score(holdout_df, model, "prediction").select("id", "label", "prediction")


def tune_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of each hyperparameter set and flag the selected one.

    Folds are grouped by client. The best model is refitted on all labelled requests and saved under
    the name 'candidate'.
    """
    return tune_and_save_model(
        Dataset(spark, data_dir)["needs"], new_work_folder(spark, "tuning")
    )


def predict_investment_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each investment goal per request from the client's profile.

    Provides suggestions for forms with blank goals. One logistic regression per goal flag is
    trained on the requests where that flag is 0 or 1, excluding the `held_out` clients.
    """
    features = {
        "age": F.col("age"),
        "gender": F.col("gender"),
        "family_members": F.col("family_members"),
        "financial_education": F.col("financial_education"),
        "log_income": F.when(F.col("income") >= 0, F.log1p("income")),
        "log_wealth": F.ln("wealth"),
    }
    label_cols = {
        "p_income": "income_investment",
        "p_accumulation": "accumulation_investment",
    }
    features_df = Dataset(spark, data_dir)["needs"].select(
        "id",
        is_holdout().alias("held_out"),
        *label_cols.values(),
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    )
    valid_df = stage(
        features_df.where(
            " AND ".join(f"abs({name}) < double('inf')" for name in features)
        )
    )
    training_df = valid_df.where(~F.col("held_out"))
    fits = run_concurrently(
        spark,
        *(
            partial(fit_logistic, training_df, list(features), label_col)
            for label_col in label_cols.values()
        ),
    )
    probability_cols = (
        fit.probability(list(features)).alias(name)
        for name, fit in zip(label_cols, fits)
    )
    return valid_df.select("id", "held_out", *probability_cols)
