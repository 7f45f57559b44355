"""Compare approximate aggregation jobs with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from riskmatch.operators import sketches
from riskmatch.plans.clients import approx_heavy_clients
from riskmatch.plans.messages import approx_active_clients
from riskmatch.plans.monitoring import DEFAULT_PERCENTILES, approx_input_quantiles
from riskmatch.registry import prepend_shared_ctes
from riskmatch.sources.dataset import Dataset
from tests.comparison import query
from tests.samples import inputs_of, records, reference_score, stored, values


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sketches_are_merged_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_GROUP", 2)
    df = spark.range(300_000, numPartitions=9).selectExpr("double(id) AS x", "id")
    frequent_df = sketches.frequent_values(df, "if(id % 3 = 0, -1, id)", precision=100)
    assert values(frequent_df.where("n_estimate > 3000"), "value", "n_estimate") == [
        (-1, pytest.approx(100_000, abs=3000))
    ]
    assert records(sketches.estimated_quantiles(df, ["x"], [0.1, 0.5])) == [
        {
            "measure": "x",
            "n_values": 300_000,
            "estimates": pytest.approx([3e4, 15e4], abs=600),
        }
    ]


def test_active_client_estimates_are_within_five_percent(spark, data_dir):
    clients_by_day = defaultdict(list)
    for event in query(
        data_dir, prepend_shared_ctes("SELECT * FROM log_events")
    ).to_pylist():
        clients_by_day[event["sent_at"].date()].append(event["client_id"])

    def expected_count(end_date, n_days: int):
        window = (
            clients_by_day[day]
            for day in clients_by_day
            if end_date - timedelta(n_days) < day <= end_date
        )
        return pytest.approx(len(set().union(*window)), rel=0.05, abs=2)

    actual = records(approx_active_clients(spark, data_dir).orderBy("sent_on"))
    assert [tuple(row.values()) for row in actual] == [
        (
            day,
            len(clients_by_day[day]),
            expected_count(day, 1),
            expected_count(day, 7),
            expected_count(day, 10_000),
        )
        for day in sorted(clients_by_day)
    ]


def test_finds_all_heavy_hitters_and_excludes_infrequent_clients(spark, data_dir):
    counts = Counter(row["client_id"] for row in stored(data_dir, "needs"))
    total = counts.total()
    actual = records(approx_heavy_clients(spark, data_dir))
    heavy_hitters = {
        client_id for client_id, count in counts.items() if count >= total / 100
    }
    assert heavy_hitters <= {row["client_id"] for row in actual}
    for row in actual:
        assert counts[row["client_id"]] >= total / 200 and row["n_total"] == total
        assert row["n_estimate"] == pytest.approx(
            counts[row["client_id"]], abs=total / 200
        )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    model = Dataset(spark, data_dir).model()
    scorable = [row for row in stored(data_dir, "needs") if inputs_of(row)]
    columns = np.array(
        [[*inputs_of(row), reference_score(row, model)] for row in scorable]
    ).T
    exact_values = dict(zip([*(f"slot_{slot}" for slot in range(9)), "score"], columns))
    actual = records(approx_input_quantiles(spark, data_dir))
    assert sorted((row["measure"], row["percent"]) for row in actual) == [
        (measure, percent)
        for measure in sorted(exact_values)
        for percent in DEFAULT_PERCENTILES
    ]
    for row in actual:
        column = exact_values[row["measure"]]
        quantile = row["percent"] / 100
        n_rows = len(scorable)
        tolerance = 1e-9 * abs(row["estimate"])
        assert row["n_values"] == n_rows
        assert (column < row["estimate"] - tolerance).sum() <= (
            quantile + 0.002
        ) * n_rows + 1
        assert (column <= row["estimate"] + tolerance).sum() >= (
            quantile - 0.002
        ) * n_rows - 1
