from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmatch.operators import quantiles
from riskmatch.operators.ordered import (
    sample_range_bounds,
    running,
    with_consecutive_ids,
    with_previous_row,
)
from riskmatch.operators.per_key import apply_quota, earliest_per_key, latest_per_key
from riskmatch.operators.quantiles import ValueRange, exact_quantiles
from riskmatch.schemas import DOUBLE, LONG, build_schema
from tests.samples import create_df, values

_random = Random(4)
ROWS = [
    {
        "seq": seq,
        "key": _random.choice([0, _random.randint(1, 9)]),
        "value": _random.randint(-9, 9),
    }
    for seq in [*range(-50, 400, 3), *range(2**62, 2**62 + 50)]
]
ROWS_BY_KEY = [[row for row in ROWS if row["key"] == key] for key in range(10)]


@pytest.fixture(scope="module")
def rows(spark):
    shuffled = Random(0).sample(ROWS, len(ROWS))
    return create_df(spark, build_schema(seq=LONG, key=LONG, value=LONG), shuffled)


@pytest.fixture(params=[1, 3, 150], ids="{} ranges".format)
def cuts(request, rows) -> list[float]:
    return sample_range_bounds(rows, "seq", request.param)


def test_running_aggregates_across_range_bounds(rows, cuts):
    value_col = F.col("value")
    result_df = running(
        rows,
        "seq",
        cuts,
        ["key"],
        sums={"total": value_col},
        maxima={"peak": value_col},
    )
    expected = []
    for group in ROWS_BY_KEY:
        seqs, group_values = ([row[name] for row in group] for name in ("seq", "value"))
        expected += zip(seqs, accumulate(group_values), accumulate(group_values, max))
    assert values(result_df, "seq", "total", "peak") == sorted(expected)


def test_with_previous_row_across_range_bounds(rows, cuts):
    result_df = with_previous_row(rows, "key", "seq", cuts, ["seq"])
    expected = []
    for group in ROWS_BY_KEY:
        seqs = [row["seq"] for row in group]
        expected += zip(seqs, [None, *seqs])
    lagged_df = result_df.selectExpr("seq", "previous.seq AS last")
    assert values(lagged_df, "seq", "last") == sorted(expected)


def test_consecutive_ids_are_ordered_and_gapless(rows):
    expected = [(row["seq"], id) for id, row in enumerate(ROWS, start=2**40 + 1)]
    assert (
        values(with_consecutive_ids(rows, "seq", after=2**40), "seq", "id") == expected
    )


@pytest.mark.parametrize("quota", [0, 1, 5, 5000])
def test_apply_quota_limits_rows_per_key(rows, quota):
    expected = [
        (row["seq"], slot)
        for group in ROWS_BY_KEY
        for slot, row in enumerate(group[:quota], start=1)
    ]
    assert values(apply_quota(rows, quota, ["key"]), "seq", "slot") == sorted(expected)


def test_deduplication_keeps_one_complete_row_per_key(rows):
    def sort_group(group):
        return sorted((row["key"], row["value"], row["seq"]) for row in group)

    for deduplicate, index in ((earliest_per_key, 0), (latest_per_key, -1)):
        deduped_df = deduplicate(rows.union(rows), ["key"], "value", "seq")
        assert values(deduped_df, "key", "value", "seq") == [
            sort_group(group)[index] for group in ROWS_BY_KEY
        ]


def test_quantiles_are_exact_on_ties_and_long_tails(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = np.random.default_rng(0)
    columns = {
        "flag": rng.integers(0, 2, 1000).astype(float),
        "tailed": np.append(rng.lognormal(0, 3, 998), [1e300, -1e300]),
        "constant": np.full(1000, 0.1),
    }
    input_rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    value_ranges = {
        name: ValueRange(float(min(x)), float(max(x)), len(x))
        for name, x in columns.items()
    }
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    df = create_df(spark, build_schema(**dict.fromkeys(columns, DOUBLE)), input_rows)
    assert exact_quantiles(df, value_ranges, probabilities) == {
        name: pytest.approx(np.quantile(column, probabilities), rel=1e-12)
        for name, column in columns.items()
    }
