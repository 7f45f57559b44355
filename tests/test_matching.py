"""Check each matching strategy against a brute-force cross join of requests and products."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from riskmatch.operators import joins, matching
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.reach import aggregate_product_demand, count_distinct_clients
from riskmatch.schemas import NEEDS_SCHEMA, PRODUCTS_SCHEMA
from tests.samples import (
    INF,
    NAN,
    create_df,
    product,
    records,
    request,
    is_suitable,
    values,
)

_random = Random(3)


def _level() -> float | None:
    edge_cases = [None, NAN, INF, -INF, 0.0, -0.0, 45.0]
    return _random.choice(
        [0.5, _random.randint(1, 40) / 40, _random.random(), _random.choice(edge_cases)]
    )


def _random_flag(*edge_cases: int | None) -> int | None:
    return _random.choice([0, 0, 1, 1, *edge_cases])


CATALOGUE = [
    product(id, _random_flag(None), _random_flag(None, 2), _level())
    for id in range(150)
]
REQUESTS = [
    request(
        id,
        _random.choice([0, _random.randint(1, 50)]),
        risk_propensity=_level(),
        income_investment=_random_flag(None, 7),
        accumulation_investment=_random_flag(None, 2),
    )
    for id in range(300)
]
SUITABLE_PAIRS = [
    (req, prod)
    for req in REQUESTS
    for prod in CATALOGUE
    if is_suitable(prod, req, req["risk_propensity"])
]


def suitable(req: dict) -> list[dict]:
    return [prod for pair_req, prod in SUITABLE_PAIRS if pair_req is req]


def get_matching_requests(prod: dict) -> list[dict]:
    return [req for req, pair_prod in SUITABLE_PAIRS if pair_prod is prod]


@pytest.fixture(params=["small", "few risks", "too large to broadcast", "no goals"])
def catalogue(request, spark, monkeypatch) -> ProductCatalogue:
    if request.param != "small":
        monkeypatch.setattr(matching, "SMALL_PRODUCTS", 10)
        monkeypatch.setattr(matching, "_MAX_CUTS", 8)
    if request.param == "too large to broadcast":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
        monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    if request.param == "no goals":
        monkeypatch.setattr(matching, "MAX_GOALS", 5)
    product_catalogue = ProductCatalogue(create_df(spark, PRODUCTS_SCHEMA, CATALOGUE))
    assert product_catalogue.is_small == (request.param == "small")
    assert (product_catalogue.steps is None) == (
        request.param in ("too large to broadcast", "no goals")
    )
    return product_catalogue


@pytest.fixture
def requests(spark):
    return create_df(spark, NEEDS_SCHEMA, REQUESTS)


def test_pairs(catalogue, requests):
    expected = [(req["id"], prod["product_id"]) for req, prod in SUITABLE_PAIRS]
    assert values(catalogue.pairs(requests), "id", "product_id") == expected


def test_count(catalogue, requests):
    expected = [(req["id"], len(suitable(req))) for req in REQUESTS]
    assert values(catalogue.count(requests), "id", "n_products") == expected


def test_summarise(catalogue, requests):
    summary_df = catalogue.summarise(requests, F.max("product_id").alias("newest"))
    assert values(summary_df, "id", "newest") == [
        (req["id"], max((prod["product_id"] for prod in suitable(req)), default=None))
        for req in REQUESTS
    ]


def test_best(catalogue, requests):
    def get_top_product_ids(req: dict) -> list[int]:
        ranked = sorted(
            suitable(req), key=lambda prod: (-prod["risk"], prod["product_id"])
        )
        return [prod["product_id"] for prod in ranked[:3]]

    actual = records(catalogue.best(requests, 3).select("id", "best.product_id"))
    assert {row["id"]: row["product_id"] or [] for row in actual} == {
        req["id"]: get_top_product_ids(req) for req in REQUESTS
    }


def test_aggregate_product_demand(catalogue, requests):
    demand_df = aggregate_product_demand(
        catalogue, requests, sums={"n": F.lit(1)}, maxima={"last": F.col("id")}
    )
    assert values(demand_df.dropna(), "product_id", "n", "last") == [
        (prod["product_id"], len(matches), matches[-1]["id"])
        for prod in CATALOGUE
        if (matches := get_matching_requests(prod))
    ]


def test_count_distinct_clients(catalogue, requests):
    assert values(
        count_distinct_clients(catalogue, requests).dropna(), "product_id", "n_clients"
    ) == [
        (prod["product_id"], len({req["client_id"] for req in matches}))
        for prod in CATALOGUE
        if (matches := get_matching_requests(prod))
    ]


def test_suitability_rule_edge_cases(spark):
    cases = {
        "zero equals zero": (0, 0, 0.1),
        "both flags are equal": (0, 1, 0.1),
        "the other flag decides": (None, 1, 0.1),
        "risk equals the score": (0, 1, 0.5),
        "opposite flags": (1, 0, 0.1),
        "null equals nothing": (None, 0, 0.1),
        "just too risky": (0, 1, 0.500001),
        "risk is no number": (0, 1, NAN),
    }
    products = (product(id, *fields) for id, fields in enumerate(cases.values()))
    req = request(
        1, risk_propensity=0.5, income_investment=0, accumulation_investment=1
    )
    pairs_df = ProductCatalogue(create_df(spark, PRODUCTS_SCHEMA, products)).pairs(
        create_df(spark, NEEDS_SCHEMA, [req])
    )
    assert values(pairs_df, "product_id") == [0, 1, 2, 3]


def test_count_handles_high_cardinality_flags(spark, requests):
    products = [product(id, id, 299 - id, 0.5) for id in range(300)]
    counts_df = ProductCatalogue(create_df(spark, PRODUCTS_SCHEMA, products)).count(
        requests
    )
    expected = [
        sum(is_suitable(prod, req, req["risk_propensity"]) for prod in products)
        for req in REQUESTS
    ]
    assert values(counts_df, "id", "n_products") == list(enumerate(expected))
