"""Check the fitting and training jobs against single-node reference fits and holdout error."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmatch.models import scalers, store
from riskmatch.models.segments import assign_segments
from riskmatch.models.training import TrainingDataset
from riskmatch.operators.scoring import FEATURE_COLS, with_features
from riskmatch.plans import fitting
from riskmatch.plans.clients import client_segments
from riskmatch.schemas import NEEDS_SCHEMA
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.tables import read_table, write_table
from tests import samples
from tests.samples import create_df, inputs_of, records, request, stored, values


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_labelled_rows(data_dir: str) -> list[dict]:
    labelled_rows = (
        row for row in stored(data_dir, "needs") if row["risk_propensity"] is not None
    )
    return [
        row
        for row in labelled_rows
        if 0 <= row["risk_propensity"] <= 1 and inputs_of(row)
    ]


def add_intercept(rows) -> np.ndarray:
    return np.array([[1, *row] for row in rows], dtype=float)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_box_cox_exponents_maximise_likelihood(spark, data_dir):
    needs = stored(data_dir, "needs")
    for fit in records(fitting.fit_box_cox(spark, data_dir)):
        amounts = np.array([row[fit["feature"]] for row in needs], dtype=float)
        amounts = amounts[np.isfinite(amounts) & (amounts > 0)]

        def log_likelihood(exponent: float) -> float:
            variance = np.var((amounts**exponent - 1) / exponent)
            return (exponent - 1) * np.log(amounts).sum() - amounts.size / 2 * np.log(
                variance
            )

        other_exponents = [
            *np.linspace(-2, 2, 100),
            fit["exponent"] - 1e-4,
            fit["exponent"] + 1e-4,
        ]
        assert fit["n_values"] == amounts.size
        assert fit["log_likelihood"] == pytest.approx(
            log_likelihood(fit["exponent"]), rel=1e-9
        )
        assert fit["log_likelihood"] > max(map(log_likelihood, other_exponents))


def test_box_cox_requires_two_distinct_values(spark, tmp_path):
    needs = [request(1, wealth=-1.0), request(2, wealth=None)]
    result_df = fitting.fit_box_cox(spark, samples.write_dataset(tmp_path, needs=needs))
    assert values(result_df, *result_df.columns) == [
        ("income", 2, None, None),
        ("wealth", 0, None, None),
    ]


def test_linear_model_matches_ridge_solution(spark, data_dir):
    rows = load_labelled_rows(data_dir)
    scaler = Dataset(spark, data_dir).model().scaler
    features = add_intercept(
        (inputs_of(row) - scaler.centers) / scaler.scales for row in rows
    )
    labels = [row["risk_propensity"] for row in rows]
    expected = np.linalg.lstsq(
        np.vstack([features, np.eye(10)[1:]]), [*labels, *[0] * 9]
    )[0]
    assert values(
        fitting.fit_linear_risk(spark, data_dir), "slot", "coefficient", "n_rows"
    ) == [
        (slot, pytest.approx(value, rel=1e-6, abs=1e-12), len(rows))
        for slot, value in enumerate(expected, start=-1)
    ]


def test_saved_scaler_can_be_loaded_and_applied(spark, folder):
    needs_df = create_df(
        spark, NEEDS_SCHEMA, (request(age, age=age) for age in (20, 30, 60))
    )
    saved_df = write_table(
        scalers.scalers_to_df(spark, scalers.fit_scalers(with_features(needs_df))),
        folder,
    )
    scaled_df = with_features(needs_df, scalers.load_scaler(saved_df, "minmax"))
    assert values(scaled_df, "slot_0", "slot_1") == [
        (0.0, 0.0),
        (0.25, 0.0),
        (1.0, 0.0),
    ]


def test_trained_model_beats_linear_baseline_on_holdout(spark, small_dir):
    rows = load_labelled_rows(small_dir)
    holdout_mask = np.array([row["client_id"] % 5 == 0 for row in rows])
    features = add_intercept(map(inputs_of, rows))
    labels = np.array([row["risk_propensity"] for row in rows])
    baseline_preds = (
        features @ np.linalg.lstsq(features[~holdout_mask], labels[~holdout_mask])[0]
    )
    actual = records(fitting.train_risk_model(spark, small_dir))
    assert sorted(row["id"] for row in actual) == sorted(
        row["id"] for row, is_holdout in zip(rows, holdout_mask) if is_holdout
    )
    errors = [row["prediction"] - row["label"] for row in actual]
    assert rmse(errors) < rmse((baseline_preds - labels)[holdout_mask])


def test_every_holdout_row_gets_finite_prediction_on_edge_case_data(spark, awkward_dir):
    actual = values(
        fitting.train_risk_model(spark, awkward_dir), "id", "label", "prediction"
    )
    holdout_rows = (
        row for row in load_labelled_rows(awkward_dir) if row["client_id"] % 5 == 0
    )
    assert [row[:2] for row in actual] == sorted(
        (r["id"], r["risk_propensity"]) for r in holdout_rows
    )
    assert np.isfinite([prediction for _, _, prediction in actual]).all()


def test_holdout_clients_do_not_leak_into_training(spark, awkward_dir, folder):
    needs_df = Dataset(spark, awkward_dir)["needs"]
    perturbed_df = needs_df.withColumn(
        "age", F.when(fitting.is_holdout(), 999).otherwise(F.col("age"))
    )
    original_model, perturbed_model = (
        fitting.train(df, f"{folder}/{i}", [fitting.LINEAR_DESIGN])
        for i, df in enumerate((needs_df, perturbed_df))
    )
    assert original_model.scaler.centers == pytest.approx(
        perturbed_model.scaler.centers
    )
    assert original_model.layers[0].weights == pytest.approx(
        perturbed_model.layers[0].weights
    )
    report_df = read_table(spark, f"{folder}/0/held_out_error")
    assert values(report_df, "n_requests") == [
        sum(row["client_id"] % 5 == 0 for row in load_labelled_rows(awkward_dir))
    ]


def test_tuning_selects_and_saves_network_for_nonlinear_data(spark, folder):
    ages = np.random.default_rng(0).integers(18, 90, 900).tolist()
    nonlinear_rows = [
        request(id, id // 3, age=age, risk_propensity=0.1 + abs(age - 54) / 45)
        for id, age in enumerate(ages)
    ]
    param_grid = [fitting.LINEAR_DESIGN, fitting.Hyperparameters((8,), penalty=0.01)]
    cv_results_df = fitting.tune_and_save_model(
        create_df(spark, NEEDS_SCHEMA, nonlinear_rows), folder, param_grid
    )
    linear, network = records(cv_results_df.orderBy("shape"))
    assert (linear["chosen"], network["chosen"], network["n_rows"]) == (
        False,
        True,
        900,
    )
    assert network["cv_rmse"] < linear["cv_rmse"] / 3
    saved_model = store.load_model(
        read_table(spark, f"{folder}/risk_models"), store.CANDIDATE
    )
    assert (
        rmse(
            [
                samples.reference_score(row, saved_model) - row["risk_propensity"]
                for row in nonlinear_rows
            ]
        )
        < 0.05
    )


@pytest.mark.parametrize("goal", ["income", "accumulation"])
def test_goal_predictions_are_as_good_as_logistic_regression_baseline(
    spark, small_dir, goal
):
    zeroed_goals = {"income_investment": 0, "accumulation_investment": 0}
    valid_rows = [
        row for row in stored(small_dir, "needs") if inputs_of(row | zeroed_goals)
    ]
    probs_by_id = dict(
        values(fitting.predict_investment_goals(spark, small_dir), "id", f"p_{goal}")
    )
    assert probs_by_id.keys() == {row["id"] for row in valid_rows} and all(
        0 < p < 1 for p in probs_by_id.values()
    )

    rows = [row for row in valid_rows if row[f"{goal}_investment"] in (0, 1)]
    labels = np.array([row[f"{goal}_investment"] for row in rows])
    holdout_mask = np.array([row["client_id"] % 5 == 0 for row in rows])
    features = add_intercept(
        [
            *inputs_of(row | zeroed_goals)[:4],
            np.log1p(row["income"]),
            np.log(row["wealth"]),
        ]
        for row in rows
    )
    train_features = features[~holdout_mask]
    weights = np.zeros(7)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-train_features @ weights))
        hessian = train_features.T * (probs * (1 - probs)) @ train_features
        weights += np.linalg.solve(
            hessian, train_features.T @ (labels[~holdout_mask] - probs)
        )

    def log_loss(probs: np.ndarray) -> float:
        return -np.log(np.where(labels == 1, probs, 1 - probs))[holdout_mask].mean()

    actual_probs = np.array([probs_by_id[row["id"]] for row in rows])
    assert log_loss(actual_probs) <= 1.01 * log_loss(
        1 / (1 + np.exp(-features @ weights))
    )


def test_goal_training_excludes_invalid_labels_and_holdout_clients(spark, tmp_path):
    def make_row(id: int, client_id: int, label: int | None, **overrides) -> dict:
        return request(
            id, client_id, age=20 + id % 60, income_investment=label, **overrides
        )

    train_rows = [make_row(id, 1, int(id % 60 >= 30)) for id in range(240)]
    flipped_holdout_rows = [
        make_row(id, 5, int(id % 60 < 30)) for id in range(240, 1200)
    ]
    edge_case_rows = [
        make_row(1200, 1, None),
        make_row(1259, 1, 7),
        make_row(1260, 1, 0, wealth=1e300),
    ]
    invalid_rows = [
        make_row(2000, 1, 1, income=-1.0),
        make_row(2001, 1, 1, wealth=samples.NAN),
    ]
    data_dir = samples.write_dataset(
        tmp_path,
        needs=train_rows + flipped_holdout_rows + edge_case_rows + invalid_rows,
    )
    actual = {
        row["id"]: row
        for row in records(fitting.predict_investment_goals(spark, data_dir))
    }
    assert actual.keys() == {
        row["id"] for row in train_rows + flipped_holdout_rows + edge_case_rows
    }
    assert actual[1200]["p_income"] < 0.01 and actual[1259]["p_income"] > 0.99
    assert all(0 < row["p_income"] < 1 for row in actual.values())
    assert all(0 < row["p_accumulation"] < 0.5 for row in actual.values())


def test_segment_inertia_is_close_to_best_of_kmeans_restarts(spark, data_dir):
    scaler = Dataset(spark, data_dir).model().scaler
    sorted_rows = sorted(stored(data_dir, "needs"), key=lambda row: row["id"])
    latest_by_client = {row["client_id"]: row for row in sorted_rows if inputs_of(row)}
    actual = records(client_segments(spark, data_dir))
    assert {row["client_id"]: row["id"] for row in actual} == {
        c: r["id"] for c, r in latest_by_client.items()
    }
    points = np.array([inputs_of(latest_by_client[row["client_id"]]) for row in actual])
    points = (points - scaler.centers) / scaler.scales

    def centroid_distances(segments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[segments == n].mean(axis=0) for n in np.unique(segments)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        segments = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(25):
            segments = centroid_distances(segments).argmin(axis=1)
        return np.square(centroid_distances(segments).min(axis=1)).sum()

    segments = np.array([row["segment"] for row in actual])
    assigned_distances = centroid_distances(segments)[np.arange(len(actual)), segments]
    assert set(segments) == {0, 1, 2, 3}
    assert [row["distance"] for row in actual] == pytest.approx(
        assigned_distances, rel=1e-6, abs=1e-6
    )
    assert (
        np.mean(assigned_distances <= centroid_distances(segments).min(axis=1)) >= 0.99
    )
    assert np.square(assigned_distances).sum() <= 1.15 * min(
        map(kmeans_inertia, range(20))
    )


@pytest.mark.parametrize(
    "job",
    [
        fitting.fit_linear_risk,
        fitting.train_risk_model,
        fitting.predict_investment_goals,
        client_segments,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_tuning_cross_validates_every_candidate_on_all_labelled_rows(
    spark, awkward_dir
):
    actual = records(fitting.tune_risk_model(spark, awkward_dir).orderBy("cv_rmse"))
    assert [row["chosen"] for row in actual] == [True] + [False] * (
        len(fitting.TUNING_DESIGNS) - 1
    )
    assert {row["n_rows"] for row in actual} == {len(load_labelled_rows(awkward_dir))}


def test_tuning_on_empty_input_selects_simplest_model(spark, empty_dir):
    chosen_df = fitting.tune_risk_model(spark, empty_dir).where("chosen")
    assert values(chosen_df, "shape", "n_rows", "cv_rmse") == [("9-1", 0, None)]


def test_raises_when_fit_does_not_converge(spark, small_dir):
    features_df = fitting.build_labelled_features(Dataset(spark, small_dir)["needs"])
    with pytest.raises(RuntimeError, match="not settled"):
        TrainingDataset(features_df, 3, max_scans=3).evaluate(
            fitting.TUNING_DESIGNS, range(3)
        )
    with pytest.raises(RuntimeError, match="not settled"):
        assign_segments(features_df, FEATURE_COLS, 8, max_passes=1)
