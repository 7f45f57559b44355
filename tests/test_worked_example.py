"""Test the jobs on a small synthetic dataset against hand-calculated results.

The live model scores age / 100 + 0.2 * gender + 0.1 * financial status, and the candidate
model scores age / 100 - 0.1. The scorable requests are:

    id  goals  live  suitable  candidate  suitable
    1   1/0    0.25  1         0.15
    2   1/0    0.45  1, 2      0.35       1
    3   1/0    0.25  1         0.15
    4   0/1    0.75  2, 3      0.45       2, 3
    6   0/1    0.15            0.05
"""

from __future__ import annotations

import math
from concurrent.futures import wait
from datetime import date

import numpy as np
import pytest
from riskmatch.models.network import Layer, RiskModel, Scaler
from riskmatch.models.store import to_record
from riskmatch.plans.advice import advice_as_of_event
from riskmatch.plans.monitoring import evaluate_models
from tests import samples
from tests.samples import INF, NAN, at, form, make_message, product, values

SWITCHOVER_MINUTE = 2 * 24 * 60
UNNOTIFIED_REQUEST_CLIENTS = {10: 4, 11: 4, 12: 4, 13: 5, 14: 5}


def make_request(id, client_id, age, stored_risk=None, **overrides):
    defaults = {"gender": 0, "financial_education": 0.0, "risk_propensity": stored_risk}
    return samples.request(id, client_id, age=age, **defaults | overrides)


def linear(name, weights, bias):
    scaler = Scaler(np.zeros(9), np.array([100.0, *[1] * 8]))
    layer = Layer("linear", np.array([weights], float), np.array([bias]))
    return to_record(RiskModel(name, scaler, (layer,)))


def make_product_change(change_no, product_id, minute, *attributes):
    product_record = product(product_id, *attributes or (None, None, None))
    return product_record | {
        "change_no": change_no,
        "changed_at": at(minute),
        "withdrawn": not attributes,
    }


def update(update_no, id, risk, minute):
    return {
        "update_no": update_no,
        "id": id,
        "risk_propensity": risk,
        "scored_at": at(minute),
    }


ACCUMULATION_FLAGS = {"income_investment": 0, "accumulation_investment": 1}
TABLES = {
    "needs": [
        make_request(1, 1, 25, 0.65),
        make_request(2, 1, 45, 0.4, financial_education=1.0, wealth=1.0),
        make_request(3, 1, 25),
        make_request(4, 2, 55, 0.75, gender=1, **ACCUMULATION_FLAGS),
        make_request(5, 2, 30, NAN, wealth=None),
        make_request(6, 3, 15, 45.0, **ACCUMULATION_FLAGS),
        *(
            make_request(id, client_id, None)
            for id, client_id in UNNOTIFIED_REQUEST_CLIENTS.items()
        ),
    ],
    "risk_models": [
        linear("live", [1, 0.2, 0, 0, 0, 0, 0, 0, 0.1], 0.0),
        linear("candidate", [1.0, *[0] * 8], -0.1),
    ],
    "products": [
        product(1, 1, 0, 0.2),
        product(2, 1, 1, 0.42),
        product(3, 0, 1, 0.42),
        product(4, 1, 0, 0.6),
        product(5, None, None, 0.0),
    ],
    # Product 1 is withdrawn, reinstated, then made riskier. Product 2 ties on time; the higher change_no wins.
    "product_changes": [
        make_product_change(1, 1, 10),
        make_product_change(2, 1, 30, 1, 0, 0.2),
        make_product_change(4, 2, 20, 1, 1, 0.5),
        make_product_change(3, 2, 20, 1, 1, 0.1),
        make_product_change(5, 3, 5000),
        make_product_change(6, 6, 6000, 0, 0, 0.05),
        make_product_change(7, 1, 7000, 1, 0, 0.3),
    ],
    # Client 1 uses quota slots on a duplicate and an unknown ID, and has two late-arriving messages.
    "notifications": [
        make_message(1, 1, 1, 10),
        make_message(2, 1, 1, 11),
        make_message(3, 404, 1, 12),
        make_message(4, 2, 1, 20),
        samples.make_raw_message(5, b"{", 21),
        make_message(6, 4, 2, SWITCHOVER_MINUTE),
        make_message(7, 5, 2, SWITCHOVER_MINUTE + 1),
        make_message(8, 3, 1, 30),
        make_message(9, 6, 1, 5),
        make_message(10, 6, 3, SWITCHOVER_MINUTE + 20),
    ],
    "outside_scores": [
        update(1, 1, 0.9, 5),
        update(2, 1, 0.3, 5),
        update(2, 1, 0.3, 5),
        update(3, 1, 0.8, 1),
        update(4, 777, INF, 1),
        update(5, 4, 0.35, 1),
    ],
    "new_requests": [
        form(1, age=85),
        form(1, age=85),
        form(2, None, age=95),
        form(3, age=None),
    ],
}

# (request count, form count) for each of the nine scaled-age bins.
_AGE_BIN_COUNTS = [*[(0, 0)] * 4, (1, 0), (4, 0), (0, 2), (0, 0), (0, 0)]
_AGE_BIN_PROPORTIONS = [
    ((old + 0.5) / 9.5, (new + 0.5) / 6.5) for old, new in _AGE_BIN_COUNTS
]
EXPECTED_AGE_PSI = sum(
    (new - old) * math.log(new / old) for old, new in _AGE_BIN_PROPORTIONS
)


def approx_rows(rows):
    def approx_value(value):
        return (
            pytest.approx(value, nan_ok=True)
            if isinstance(value, float | list)
            else value
        )

    return [tuple(map(approx_value, row)) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)


def test_evaluate_models_handles_many_models(spark, tmp_path):
    models = [linear(f"model {n:03d}", [0.0] * 9, n / 100) for n in range(101)]
    folder = samples.write_dataset(tmp_path, needs=TABLES["needs"], risk_models=models)
    biases = [
        bias for _, bias in values(evaluate_models(spark, folder), "model_name", "bias")
    ]
    assert biases == pytest.approx([n / 100 - 0.6 for n in range(101)])
