"""Tests for migrating the quota state to more partitions."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from riskmatch.schemas import FORMS_SCHEMA
from riskmatch.session import settings
from riskmatch.streaming.chain import run_advice_pipeline
from tests import samples
from tests.samples import make_message, values


def raise_failure(*_):
    raise RuntimeError("the machine is gone")


def count_state_partitions(checkpoint_dir: str) -> int:
    return sum(
        entry.name.isdigit() for entry in Path(checkpoint_dir, "state/0").iterdir()
    )


def test_small_first_batch_does_not_reduce_state_partitions(spark, folder):
    needs = samples.create_needs_table(spark, folder, [])
    products = samples.create_products_table(spark, folder, [])
    forms_df = samples.create_df(spark, FORMS_SCHEMA, [samples.form(1)])
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        run_advice_pipeline(forms_df, needs, products, samples.model(), folder)
    assert count_state_partitions(f"{folder}/advice/checkpoint") == 5
