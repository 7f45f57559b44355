"""Reports on model performance, input drift and changes in recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import INPUT_NAMES, has_valid_risk_label, is_finite
from riskmatch.functions.suitability import age_band, risk_band
from riskmatch.models.network import RiskModel
from riskmatch.models.store import CANDIDATE, LIVE, load_models
from riskmatch.operators.changes import get_latest_scores
from riskmatch.operators.evaluation import with_columns_no_pushdown
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.scoring import (
    SCORE_COL,
    FEATURE_COLS,
    score,
    with_features,
    with_scaled_features,
    with_scores,
)
from riskmatch.operators.sketches import estimated_quantiles
from riskmatch.sources.dataset import Dataset

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_DRIFT_BINS = 9

# Each model adds columns to the query plan, so long model lists are scored in several scans.
MODELS_PER_SCAN = 25


def score_labelled_requests(needs: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Return one (model_name, score, label) row per model and labelled request it can score."""
    if len(models) > MODELS_PER_SCAN:
        offsets = range(0, len(models), MODELS_PER_SCAN)
        batch_dfs = (
            score_labelled_requests(needs, models[i : i + MODELS_PER_SCAN])
            for i in offsets
        )
        return reduce(DataFrame.union, batch_dfs)
    models_by_col = {f"score_{i}": model for i, model in enumerate(models)}
    score_structs = [
        F.struct(model.label().alias("model_name"), F.col(col_name).alias("score"))
        for col_name, model in models_by_col.items()
    ]
    return (
        with_scores(needs.where(has_valid_risk_label()), models_by_col)
        .select(F.inline(F.array(*score_structs)), F.col(SCORE_COL).alias("label"))
        .where(F.col("score").isNotNull())
    )


def compute_model_errors(needs: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Compute error metrics per model against adviser labels, omitting models with no scored rows."""
    error = F.col("score") - F.col("label")
    mse = F.avg(error * error)
    has_label_variance = F.min("label") < F.max("label")
    return (
        score_labelled_requests(needs, models)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(has_label_variance, 1 - F.try_divide(mse, F.var_pop("label"))).alias(
                "r2"
            ),
        )
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's bias, MAE, RMSE and R-squared against adviser labels.

    Run this before promoting a candidate. A positive bias means the model estimates a higher risk
    propensity than the advisers do.
    """
    data = Dataset(spark, data_dir)
    metrics_df = compute_model_errors(
        data["needs"], list(load_models(data["risk_models"]).values())
    )
    model_names_df = data["risk_models"].select("model_name")
    return model_names_df.join(metrics_df, "model_name", "left").fillna(
        0, ["n_requests"]
    )


def score_calibration(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Compare the mean score with the mean adviser label per model and risk band.

    A model can be unbiased overall but miscalibrated at the extremes. `n_overrated` counts errors
    in the unsafe direction: scores more than `tolerance` above the label.
    """
    data = Dataset(spark, data_dir)
    return (
        score_labelled_requests(
            data["needs"], list(load_models(data["risk_models"]).values())
        )
        .groupBy("model_name", risk_band("score").alias("band"))
        .agg(
            F.count("*").alias("n_requests"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("mean_label"),
            F.count_if(F.col("score") - F.col("label") > tolerance).alias(
                "n_overrated"
            ),
        )
    )


def model_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how risk bands and product counts would change under the candidate model.

    Shows the client impact of switching models, in particular how many requests would no longer
    match any product.
    """
    data = Dataset(spark, data_dir)
    catalogue = ProductCatalogue(data["products"])
    scored_df = with_scores(
        data["needs"], {name: data.model(name) for name in (LIVE, CANDIDATE)}
    )
    for name in (LIVE, CANDIDATE):
        scored_df = catalogue.count(
            scored_df.where(F.col(name).isNotNull()), name, f"{name}_products"
        )
    is_newly_unserved = (F.col("live_products") > 0) & (
        F.col("candidate_products") == 0
    )
    band_cols = (risk_band(name).alias(f"{name}_band") for name in (LIVE, CANDIDATE))
    return scored_df.groupBy(*band_cols).agg(
        F.count("*").alias("n_requests"),
        F.sum("live_products").alias("live_products"),
        F.sum("candidate_products").alias("candidate_products"),
        F.count_if(is_newly_unserved).alias("n_newly_unserved"),
    )


def stored_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose stored score allows products that the live model rates as too risky.

    A stored score may be stale or set by an adviser. `n_too_risky` counts the products that match
    the stored score but not the model's score.
    """
    data = Dataset(spark, data_dir)
    catalogue = ProductCatalogue(data["products"])
    labelled_df = (
        data["needs"]
        .where(has_valid_risk_label())
        .withColumnRenamed(SCORE_COL, "stored_risk")
    )
    scored_df = score(labelled_df, data.model(), "model_risk").where(
        "stored_risk > model_risk"
    )
    # Matches for the lower score are a subset of those for the higher, so counts can be subtracted.
    scored_df = catalogue.count(
        catalogue.count(scored_df, "stored_risk", "allowed"), "model_risk", "safe"
    )
    return scored_df.where("allowed > safe").selectExpr(
        "id", "client_id", "stored_risk", "model_risk", "allowed - safe AS n_too_risky"
    )


def outside_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the external service's latest finite scores with the live model's, per live risk band.

    Check this before writing the external scores back. A positive gap means the external score is
    higher.
    """
    data = Dataset(spark, data_dir)
    catalogue = ProductCatalogue(data["products"])
    external_df = get_latest_scores(data["outside_scores"].where(is_finite(SCORE_COL)))
    joined_df = data["needs"].join(
        external_df.select("id", F.col(SCORE_COL).alias("outside")), "id"
    )
    scored_df = catalogue.count(
        catalogue.count(score(joined_df, data.model())), "outside", "n_outside"
    )
    score_diff = F.col("outside") - F.col(SCORE_COL)
    return scored_df.groupBy(risk_band(SCORE_COL).alias("band")).agg(
        F.count("*").alias("n_requests"),
        F.avg(score_diff).alias("mean_gap"),
        F.avg(F.abs(score_diff)).alias("mean_absolute_gap"),
        F.count_if(F.col("n_outside") != F.col("n_products")).alias(
            "n_advised_differently"
        ),
    )


def gender_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counterfactual effect of gender on scores and product counts, by age band and gender.

    Gender is a model input, so the service must be able to quantify its effect. Each request is
    rescored with only that input swapped.
    """
    data = Dataset(spark, data_dir)
    model = data.model()
    catalogue = ProductCatalogue(data["products"])
    inputs = model.inputs()
    swapped_inputs = [
        1 - value if name == "gender" else value
        for name, value in zip(INPUT_NAMES, inputs)
    ]
    score_exprs = {
        SCORE_COL: model.score(inputs),
        "swapped": model.score(swapped_inputs),
    }
    scored_df = with_columns_no_pushdown(
        data["needs"].where("gender IN (0, 1)"), score_exprs
    )
    scored_df = catalogue.count(scored_df.dropna(subset=list(score_exprs)))
    scored_df = catalogue.count(scored_df, "swapped", "n_swapped")
    return scored_df.groupBy(age_band(), "gender").agg(
        F.count("*").alias("n_requests"),
        F.avg(SCORE_COL).alias("mean_risk"),
        F.avg(F.col("swapped") - F.col(SCORE_COL)).alias("mean_shift"),
        F.count_if(F.col("n_swapped") > F.col("n_products")).alias("n_more_products"),
        F.count_if(F.col("n_swapped") < F.col("n_products")).alias("n_fewer_products"),
    )


def wealth_shock_advice(
    spark: SparkSession, data_dir: str, drop_pcts: Sequence[int] = (10, 30, 50)
) -> DataFrame:
    """Stress test scores and product counts by reducing wealth by each percentage in `drop_pcts`.

    Shows how many clients a market downturn would leave with fewer products or none. All features
    derived from wealth are recomputed; a drop of 0 is the baseline.
    """
    data = Dataset(spark, data_dir)
    model, catalogue, drop_pcts = (
        data.model(),
        ProductCatalogue(data["products"]),
        (0, *drop_pcts),
    )
    score_exprs = {
        f"risk_{pct}": model.score(model.inputs(F.col("wealth") * ((100 - pct) / 100)))
        for pct in drop_pcts
    }
    scored_df = with_columns_no_pushdown(data["needs"], score_exprs).where(
        "risk_0 IS NOT NULL"
    )
    for pct in drop_pcts:
        scored_df = catalogue.count(scored_df, f"risk_{pct}", f"products_{pct}")

    def build_summary_sql(pct: int) -> str:
        risk_col = f"risk_{pct}"
        products_sql = f"if(risk_{pct} IS NULL, NULL, products_{pct})"
        return f"""struct(
            {pct} AS drop_percent,
            count({risk_col}) AS n_requests,
            avg({risk_col}) AS mean_risk,
            avg({products_sql}) AS mean_products,
            count_if({products_sql} = 0) AS n_unserved,
            count_if({products_sql} < products_0) AS n_fewer)"""

    summaries = F.expr(f"array({', '.join(map(build_summary_sql, drop_pcts))})").alias(
        "summaries"
    )
    return scored_df.agg(summaries).select(F.inline("summaries"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scaled feature's population stability index (PSI), new forms vs. stored requests.

    A model degrades as its inputs drift from the training distribution. As a rule of thumb, a
    `psi` below 0.1 is stable and one above 0.25 calls for retraining.
    """
    data = Dataset(spark, data_dir)
    model = data.model()

    def build_histogram(requests_df: DataFrame, population: str) -> DataFrame:
        exploded_features = F.posexplode(F.array(*FEATURE_COLS)).alias("slot", "z")
        values_df = with_scaled_features(requests_df, model).select(exploded_features)
        # The bin edges -1.75, -1.25, ... 1.75 are odd multiples of 0.25, which are exact in binary.
        quarter_index = F.floor(
            F.least(F.greatest(F.col("z") * 4, F.lit(-9)), F.lit(7))
        )
        return values_df.groupBy(
            "slot", F.floor((quarter_index + 9) / 2).alias("bin")
        ).agg(F.count("*").alias(population), F.sum("z").alias(f"{population}_total"))

    all_bins_df = spark.range(
        len(FEATURE_COLS) * _DRIFT_BINS, numPartitions=1
    ).selectExpr(f"int(id div {_DRIFT_BINS}) AS slot", f"id % {_DRIFT_BINS} AS bin")
    forms_df = data["new_requests"].dropDuplicates(["form_no"])
    bin_counts_df = (
        all_bins_df.join(build_histogram(data["needs"], "old"), ["slot", "bin"], "left")
        .join(build_histogram(forms_df, "new"), ["slot", "bin"], "left")
        .fillna(0, ["old", "new"])
    )
    # Additive smoothing: add 0.5 to every bin count so the logarithm is finite for empty bins.
    share_exprs = {
        f"{population}_share": F.expr(
            f"({population} + 0.5D) / sum({population} + 0.5D) OVER (PARTITION BY slot)"
        )
        for population in ("old", "new")
    }
    old_share = F.col("old_share")
    new_share = F.col("new_share")
    return (
        bin_counts_df.withColumns(share_exprs)
        .groupBy("slot")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            F.try_divide(F.sum("old_total"), F.sum("old")).alias("old_mean"),
            F.try_divide(F.sum("new_total"), F.sum("new")).alias("new_mean"),
            F.sum((new_share - old_share) * F.ln(new_share / old_share)).alias("psi"),
        )
    )


def approx_input_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of the nine unscaled features and the score in a single scan.

    The resulting normal ranges are useful for setting alert thresholds and sanity checks.
    """
    data = Dataset(spark, data_dir)
    scored_df = score(with_features(data["needs"]), data.model(), "score")
    return (
        estimated_quantiles(
            scored_df, [*FEATURE_COLS, "score"], [pct / 100 for pct in percentiles]
        )
        .select(
            "measure",
            "n_values",
            F.posexplode("estimates").alias("position", "estimate"),
        )
        .withColumn("percent", F.lit(list(percentiles))[F.col("position")])
        .select("measure", "percent", "n_values", "estimate")
    )
