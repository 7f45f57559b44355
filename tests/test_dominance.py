"""Tests for point-in-time counts of suitable products over a large change feed."""

from __future__ import annotations

import re
from random import Random

import pytest

from riskmatch.operators import joins
from riskmatch.operators.changes import (
    count_suitable_products_as_of,
    build_product_versions,
)
from riskmatch.schemas import (
    NEEDS_SCHEMA,
    PRODUCT_CHANGES_SCHEMA,
    PRODUCTS_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from tests.samples import INF, NAN, at, create_df, product, request, is_suitable, values
from tests.test_plans import plan

RNG = Random(0)
FLAGS = [0, 0, 1, 1, -1, 2**31 - 1, None]


def risk() -> float | None:
    return RNG.choice(
        [*(round(RNG.random(), 3) for _ in range(20)), None, NAN, -INF, INF, -0.0]
    )


def random_product(product_id: int) -> dict:
    return product(product_id, RNG.choice(FLAGS), RNG.choice(FLAGS), risk())


CATALOGUE = [random_product(product_id) for product_id in range(300)]
CHANGES = [
    random_product(RNG.randrange(600))
    | {"change_no": change_no, "changed_at": at(RNG.randrange(5000))}
    | {"withdrawn": RNG.random() < 0.2}
    for change_no in range(10_000)
]
GOAL_COLS = ("income_investment", "accumulation_investment")
# A third of the requests differ only by ID, which skews the join keys.
REQUESTS = [
    request(
        id, risk_propensity=risk(), **{goal: RNG.choice(FLAGS) for goal in GOAL_COLS}
    )
    | {"sent_at": at(RNG.randrange(-50, 5050))}
    for id in range(600)
] + [request(id, risk_propensity=0.5) | {"sent_at": at(2500)} for id in range(600, 900)]


def compute_expected_counts() -> list[tuple[int, int]]:
    products_by_id = {item["product_id"]: item for item in CATALOGUE}
    counts = []
    pending_changes = sorted(
        CHANGES, key=lambda row: (row["changed_at"], row["change_no"]), reverse=True
    )
    for row in sorted(REQUESTS, key=lambda row: row["sent_at"]):
        while pending_changes and pending_changes[-1]["changed_at"] <= row["sent_at"]:
            change = pending_changes.pop()
            products_by_id[change["product_id"]] = change
        active_products = (
            item for item in products_by_id.values() if not item.get("withdrawn")
        )
        counts.append(
            (
                row["id"],
                sum(
                    is_suitable(item, row, row["risk_propensity"])
                    for item in active_products
                ),
            )
        )
    return sorted(counts)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 20_000])
def test_as_of_counts_match_reference_using_only_equi_joins(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    changes_df = create_df(spark, PRODUCT_CHANGES_SCHEMA, CHANGES + CHANGES[:50])
    versions_df = build_product_versions(
        create_df(spark, PRODUCTS_SCHEMA, CATALOGUE), changes_df
    )
    requests_df = create_df(
        spark, build_schema(NEEDS_SCHEMA, sent_at=TIMESTAMP_NTZ), REQUESTS
    )
    counts_df = count_suitable_products_as_of(versions_df, requests_df, "sent_at")
    assert values(counts_df, "id", "n_products") == compute_expected_counts()
    # Every join is an equi-join with no residual condition, so none can be filtering candidate pairs.
    conditions = re.findall(r"Join .*\], (LeftOuter.*)", plan(counts_df))
    assert set(conditions) <= {"LeftOuter", "LeftOuter, BuildRight, false"}
    assert len(conditions) == plan(counts_df).count("Join") > 0
