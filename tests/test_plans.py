"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from riskmatch.operators import bloom, joins
from riskmatch.operators.events import parse_events
from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.operators.scoring import score
from riskmatch.plans import advice, clients, products, quotas, scores
from riskmatch.session import settings
from riskmatch.sources.buckets import Buckets
from riskmatch.sources.dataset import Dataset


def plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan(df))))
    )


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def data(spark, tiny_dir) -> Dataset:
    return Dataset(spark, tiny_dir)


@pytest.mark.parametrize(
    "job",
    [
        advice.advice_as_of_event,
        advice.batch_advice,
        clients.client_risk_jumps,
        products.best_market_products,
        products.count_market_matches,
        products.match_products,
        products.product_reach,
        quotas.quota_order_audit,
    ],
)
def test_jobs_avoid_cross_joins_and_single_partition_exchanges(spark, tiny_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan(job(spark, tiny_dir))
    )


def test_quota_applies_partial_limit_before_shuffle(spark, tiny_dir):
    physical_plan = plan(quotas.first_requests_per_client(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(client_id.*\n.*WindowGroupLimit.*Partial",
        physical_plan,
    )


def test_features_prune_columns_and_avoid_python_udfs_and_shuffles(spark, tiny_dir):
    features_df = scores.prepare_features(spark, tiny_dir)
    assert not re.search("Python|Exchange", plan(features_df))
    assert get_scanned_columns(features_df) == {
        "id",
        "financial_education",
        "income",
        "wealth",
    }


def test_parsing_and_scoring_are_evaluated_once(data):
    parse_plan = plan(parse_events(data["notifications"]).where("id > 0"))
    # The second parser is a fallback that only receives long payloads the first failed to parse.
    id_types = re.findall(
        r"from_json\(ArrayType\(StructType\(StructField\(id,(\w+)", parse_plan
    )
    assert (
        sorted(id_types) == ["LongType", "VariantType"]
        and parse_plan.count("from_json") == 2
    )
    scoring_plan = plan(
        score(data["needs"], data.model()).where("risk_propensity > 0.5")
    )
    assert scoring_plan.count("ArrowEvalPython") == 1 and "Exchange" not in scoring_plan


def test_counting_products_does_not_shuffle_requests(spark, tiny_dir):
    physical_plan = plan(products.count_market_matches(spark, tiny_dir))
    assert "Exchange" not in physical_plan[: physical_plan.index("needs.parquet")]


def test_lookup_pushes_key_filter_down_to_scan(spark, data):
    physical_plan = plan(KeyPushdownFilter(spark.range(5, 9)).prune(data["needs"]))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(id,5\).*LessThanOrEqual\(id,8",
        physical_plan,
    )


def test_lookup_after_updates_uses_predicate_pushdown(spark, data, folder):
    needs = data.working_copy("needs", folder)
    needs.update(data["needs"].select("id", "risk_propensity"))
    assert "Join" not in plan(needs.read())
    assert "GreaterThanOrEqual(id,5)" in plan(
        needs.lookup(KeyPushdownFilter(spark.range(5, 9)))
    )
    assert "GreaterThanOrEqual(id,7)" in plan(needs.read_from(7))


def test_bloom_filter_prunes_without_shuffle_when_batch_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    table_df = spark.range(1_000_000)
    batch_df = spark.range(0, 1_000_000, 50)
    pruned_df = KeyPushdownFilter(batch_df).prune(table_df)
    assert "Exchange hashpartitioning" not in plan(pruned_df)
    assert (
        pruned_df.where("id % 50 = 0").count() == 20_000 and pruned_df.count() < 30_000
    )

    monkeypatch.setattr(bloom, "MAX_BLOCKS", 100)
    undersized_filter = bloom.BloomFilter(batch_df, "id")
    assert (
        undersized_filter.blocks.count() == 100
        and undersized_filter.sift(batch_df).count() == 20_000
    )


def test_join_does_not_shuffle_bucketed_table(spark, data, tiny_dir, folder):
    Buckets.write(data["needs"], f"{folder}/buckets", n_buckets=3)
    physical_plan = plan(
        scores.attach_scores_by_bucket(spark, tiny_dir, f"{folder}/buckets")
    )
    assert "Exchange" not in physical_plan[: physical_plan.index("Bucketed: true")]
    assert spark.read.parquet(f"{folder}/buckets").count() == data["needs"].count()
    assert spark.catalog.listTables(pattern="riskmatch*") == []
