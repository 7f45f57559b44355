"""Tests for quarantining, idempotency and crash recovery in the batch jobs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from riskmatch.models.network import Layer
from riskmatch.models.store import to_record
from riskmatch.operators.events import parse_events
from riskmatch.plans.advice import backfill
from riskmatch.plans.intake import (
    load_forms,
    upsert_dump,
    split_by_validity,
    validate_requests,
)
from riskmatch.plans.messages import publish_new_inserts, republish_missed
from riskmatch.plans.products import merge_product_changes
from riskmatch.plans.scores import merge_score_updates, score_pending, score_requests
from riskmatch.registry import get_sql_definition
from riskmatch.schemas import (
    DUMP_LINES_SCHEMA,
    FORMS_SCHEMA,
    NEEDS_SCHEMA,
    OUTSIDE_SCORES_SCHEMA,
    PRODUCT_CHANGES_SCHEMA,
    PRODUCTS_SCHEMA,
)
from riskmatch.session import settings
from riskmatch.sources import tables
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.tables import read_table
from riskmatch.sources.topics import FolderTopic
from tests import samples
from tests.comparison import assert_same_table, query
from tests.samples import (
    NAN,
    at,
    form,
    create_df,
    make_message,
    messages,
    product,
    request,
    values,
)
from tests.shuffles import count_shuffle_rows


class InjectedFailure(Exception):
    pass


def inject_failure(
    patch: pytest.MonkeyPatch, target, method_name: str, after_call: bool
) -> None:
    original = getattr(target, method_name)

    def failing_method(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise InjectedFailure

    patch.setattr(target, method_name, failing_method)


def test_load_forms_starts_ids_at_one_and_rejects_missing_client(spark, folder):
    needs = samples.create_needs_table(spark, folder, [])
    forms = [
        form(30, 3),
        form(10, 1, wealth=None),
        form(20, None),
        form(20, None),
        form(30, 3),
    ]
    load_forms(create_df(spark, FORMS_SCHEMA, forms), needs, folder)
    assert values(needs.read(), "id", "client_id", "wealth", "risk_propensity") == [
        (1, 1, None, None),
        (2, 3, 100.0, None),
    ]
    rejected_df = read_table(spark, f"{folder}/rejected_forms")
    assert values(rejected_df, "form_no", "reason") == [(20, "missing_client")]


@pytest.mark.parametrize("after_append", [False, True])
def test_load_forms_inserts_no_duplicates_after_crash(spark, folder, after_append):
    needs = samples.create_needs_table(spark, folder, [request(9)])
    forms = [form(1, 11), form(2, 12)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, needs, "append", after_append)
        load_forms(create_df(spark, FORMS_SCHEMA, forms), needs, folder)
    for _ in range(2):
        load_forms(create_df(spark, FORMS_SCHEMA, [*forms, form(3, 13)]), needs, folder)
    assert values(needs.read(), "id", "client_id") == [
        (9, 1),
        (10, 11),
        (11, 12),
        (12, 13),
    ]


def test_load_forms_raises_on_missing_column(spark, folder):
    needs = samples.create_needs_table(spark, folder, [])
    with pytest.raises(ValueError, match="age"):
        load_forms(create_df(spark, FORMS_SCHEMA, [form(1)]).drop("age"), needs, folder)


@pytest.mark.parametrize("after_publish", [False, True])
def test_inserts_are_published_exactly_once_after_crash(spark, folder, after_publish):
    high_water_mark = HighWaterMark(spark, f"{folder}/mark")
    topic = FolderTopic(spark, f"{folder}/topic")
    high_water_mark.start_at(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, topic, "publish", after_publish)
        publish_new_inserts(
            create_df(spark, NEEDS_SCHEMA, map(request, range(3))),
            high_water_mark,
            topic,
        )
    assert HighWaterMark(spark, high_water_mark.path).reached == 1
    updated_needs_df = create_df(spark, NEEDS_SCHEMA, map(request, range(5)))
    for expected in ([2, 3, 4], []):
        published_df = publish_new_inserts(
            updated_needs_df, HighWaterMark(spark, high_water_mark.path), topic
        )
        assert values(published_df, "id") == expected
    assert values(parse_events(topic.read()), "id") == [2, 3, 4]


def test_missed_inserts_are_republished_once(spark, folder):
    needs_df = create_df(spark, NEEDS_SCHEMA, map(request, range(3)))
    topic = FolderTopic(spark, folder)
    for _ in range(2):
        republish_missed(
            needs_df, messages(spark, [make_message(1, id=1, client_id=99)]), topic
        )
    assert values(parse_events(topic.read()), "id") == [0, 2]


def test_backfill_updates_scores_and_quarantines_idempotently(spark, folder):
    rows = [
        request(1, risk_propensity=0.9),
        request(2, wealth=0),
        request(3, risk_propensity=0.3),
    ]
    needs = samples.create_needs_table(spark, folder, rows)
    model = samples.model()
    message_log = [make_message(seq, id) for seq, id in enumerate([1, 2, 404, 3])]
    message_log.append(samples.make_raw_message(5, b""))
    products_df = create_df(
        spark, PRODUCTS_SCHEMA, [product(8, 1, 1, 0.0), product(7, 0, 0, 0.0)]
    )
    for _ in range(2):
        advice_df = backfill(
            messages(spark, message_log), needs, products_df, model, folder, quota=3
        )
        assert values(advice_df, "id", "product_ids") == [(1, [7, 8])]
        assert values(spark.read.parquet(f"{folder}/advice"), "id") == [1]
        assert values(needs.read(), "id", "risk_propensity") == [
            (1, pytest.approx(samples.reference_score(rows[0], model))),
            (2, None),
            (3, 0.3),
        ]
        assert values(read_table(spark, f"{folder}/rejected_messages"), "seq") == [5]
        rejected_df = read_table(spark, f"{folder}/rejected_requests")
        assert values(rejected_df, "id", "reason") == [
            (2, "out_of_domain"),
            (404, "unknown_id"),
        ]


def test_invalid_and_unmatched_updates_are_quarantined(spark, folder):
    needs = samples.create_needs_table(spark, folder, [request(1), request(2)])
    update_rows = [
        (1, 1, 0.4, 1.0, at(5)),
        (2, 1, 0.6, 1.0, at(1)),
        (3, 1, NAN, 1.0, at(9)),
    ]
    update_rows += [(4, 2, 0.5, None, at(1)), (5, 404, 0.5, 1.0, at(1))] * 2
    updates_df = create_df(
        spark,
        OUTSIDE_SCORES_SCHEMA,
        (dict(zip(OUTSIDE_SCORES_SCHEMA.names, row)) for row in update_rows),
    )
    for _ in range(2):
        merge_score_updates(updates_df, needs, folder)
        assert values(needs.read(), "id", "risk_propensity") == [(1, 0.4), (2, None)]
        assert values(
            read_table(spark, f"{folder}/rejected_updates"), "update_no", "reason"
        ) == [
            (3, "not_finite"),
            (4, "not_finite"),
            (5, "unknown_id"),
        ]


def test_score_pending_scores_nothing_on_rerun(spark, folder):
    rows = [request(1), request(2, risk_propensity=NAN), request(3, age=None)]
    needs = samples.create_needs_table(spark, folder, rows)
    assert values(score_pending(needs, samples.model(), folder), "id") == [1]
    assert score_pending(needs, samples.model(), folder).isEmpty()
    rejected_df = read_table(spark, f"{folder}/rejected_requests")
    assert values(rejected_df, "id", "reason", "bad_column") == [(3, "missing", "age")]


def test_upsert_dump_is_idempotent(spark, folder):
    needs = samples.create_needs_table(spark, folder, [request(1), request(2)])
    # Synthetic CSV lines; the last one is deliberately malformed.
    csv_lines = [
        "1,50,,,,,,,,,,7",
        "3,60,,,,,,,,,,7",
        "1,51,,,,,,,,,,7",
        "2,old,,,,,,,,,,7",
    ]
    lines_df = create_df(
        spark,
        DUMP_LINES_SCHEMA,
        ({"line_no": n, "line": line} for n, line in enumerate(csv_lines)),
    )
    for _ in range(2):
        upsert_dump(lines_df, needs, folder)
        merged_rows = values(needs.read(), "id", "age", "gender")
        assert merged_rows == [(1, 51, None), (2, 40, 1), (3, 60, None)]
        rejected_df = read_table(spark, f"{folder}/rejected_lines")
        assert values(rejected_df, "line", "reason") == [(csv_lines[3], "bad_age")]


def test_upsert_dump_shuffles_only_affected_requests(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "_SHUFFLED_WHOLE_BYTES", 0)
    needs = samples.create_needs_table(
        spark, folder, (request(id) for id in range(5000))
    )
    # Synthetic CSV lines.
    csv_lines = ["1,50,,,,,,,,,,7", "9000,60,,,,,,,,,,7"]
    lines_df = create_df(
        spark,
        DUMP_LINES_SCHEMA,
        ({"line_no": n, "line": line} for n, line in enumerate(csv_lines)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffle_rows(spark, lambda: upsert_dump(lines_df, needs, folder))
            < 500
        )
    merged_df = read_table(spark, f"{folder}/merged")
    assert values(merged_df, "id", "origin") == [(1, "replaced"), (9000, "inserted")]
    assert values(needs.read().where("age != 40"), "id", "age") == [(1, 50), (9000, 60)]
    assert needs.read().count() == 5001


def test_merge_product_changes_is_idempotent(spark, folder):
    products = samples.create_products_table(
        spark, folder, [product(1, 0, 0, 0.1), product(2, 0, 0, 0.2)]
    )
    changes = [
        product(id, 1, 1, 0.9)
        | {"change_no": id, "changed_at": at(0), "withdrawn": id % 2 == 0}
        for id in (2, 3, 4)
    ]
    for _ in range(2):
        merge_product_changes(
            create_df(spark, PRODUCT_CHANGES_SCHEMA, changes), products
        )
        assert values(products.read(), "product_id", "risk") == [(1, 0.1), (3, 0.9)]


def test_rejected_requests_keep_all_columns(spark, folder):
    rows = [request(1), request(2, income=-1.0)]
    valid_df, rejected_df = split_by_validity(
        create_df(spark, NEEDS_SCHEMA, rows), samples.model(), folder
    )
    assert samples.records(valid_df) == rows[:1]
    error_fields = {"reason": "out_of_domain", "bad_column": "income"}
    assert samples.records(rejected_df) == [rows[1] | error_fields]


def test_validation_agrees_with_scoring_on_numeric_overflow(spark, tmp_path):
    status_only_layer = Layer("linear", np.array([[0.0] * 8 + [1e10]]), np.zeros(1))
    model = replace(samples.model(), layers=(status_only_layer,))
    education_values = [0.5, 1e308, 1e300, 1e290]
    rows = [
        request(id, financial_education=value)
        for id, value in enumerate(education_values)
    ]
    data_dir = samples.write_dataset(
        tmp_path, needs=rows, risk_models=[to_record(model)]
    )
    validation_df = validate_requests(spark, data_dir)
    assert values(validation_df, "id", "verdict", "bad_column") == [
        (0, "ok", None),
        (1, "overflow", "financial_status"),
        (2, "overflow", "risk_propensity"),
        (3, "ok", None),
    ]
    assert values(score_requests(spark, data_dir), "id") == [0, 3]
    assert_same_table(
        validation_df.toArrow(), query(data_dir, get_sql_definition(validate_requests))
    )
