from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from riskmatch import registry
from riskmatch.cli import main
from riskmatch.models.store import model_version, to_record
from riskmatch.operators.events import parse_events
from riskmatch.schemas import FORMS_SCHEMA
from riskmatch.sources.tables import read_table
from tests import samples
from tests.samples import form, product, request, values


@pytest.fixture
def service(spark, tmp_path):
    """Return a CLI runner backed by fresh tables; `{}` in a command expands to `tmp_path`."""
    samples.write_dataset(
        tmp_path,
        needs=[request(10, client_id=1)],
        new_requests=[form(form_no, client_id=2) for form_no in range(3)],
        products=[product(1, 1, 1, 0.0)],
        risk_models=[to_record(samples.model())],
    )

    def run(command: str) -> None:
        main([arg.replace("{}", str(tmp_path)) for arg in command.split()])

    run("init {} --tables {}/tables")
    return run


def read_scored_ids(spark, table_path: str) -> list[int]:
    return values(read_table(spark, table_path).dropna(subset="risk_propensity"), "id")


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listed] == list(registry.discover_jobs())


def test_list_shows_parameters_for_single_job(capsys):
    main(["list", "stream_quota"])
    assert "--set quota=...  (default: 5)" in capsys.readouterr().out


def test_readme_mentions_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in registry.discover_jobs() if f"`{name}`" not in readme
    ] == []


def test_table_works_without_superseded_directories(spark, service, tmp_path, capsys):
    service("load --tables {}/tables --forms {}/new_requests.parquet --state {}/loader")
    capsys.readouterr()
    service("superseded {}/tables/needs")
    superseded = {Path(line).name for line in capsys.readouterr().out.split()}
    assert superseded == {"version=1"}
    pruned_path = tmp_path / "kept/needs"
    shutil.copytree(
        tmp_path / "tables/needs", pruned_path, ignore=lambda *_: superseded
    )
    service("load --tables {}/kept --forms {}/new_requests.parquet --state {}/loader")
    assert values(read_table(spark, str(pruned_path)), "id") == [10, 11, 12, 13]


def test_run_passes_parameters_to_job(spark, awkward_dir, folder):
    main(
        [
            "run",
            "first_requests_per_client",
            awkward_dir,
            "--set=quota=2",
            f"--output={folder}/o",
        ]
    )
    assert set(values(spark.read.parquet(f"{folder}/o"), "slot")) == {1, 2}


def test_load_relay_and_advise_end_to_end(spark, service, folder, capsys):
    tables_arg = "--tables {}/tables"
    models_arg = "--models {}/risk_models.parquet"
    service(f"load {tables_arg} --forms {{}}/new_requests.parquet --state {{}}/loader")
    service(
        f"relay {tables_arg} --topic {{}}/topic --state {{}}/relay --after 10 --once"
    )
    service(
        f"advise {tables_arg} {models_arg} --topic {{}}/topic --state {{}}/a --quota 2 --once --show"
    )
    assert read_scored_ids(spark, f"{folder}/tables/needs") == [11, 12]
    assert "n_products" in capsys.readouterr().out
    service(f"retry {tables_arg} {models_arg} --state {{}}/a")
    assert capsys.readouterr().out == "advised 0 requests\n"

    service(
        f"rebuild {tables_arg} {models_arg} --topic {{}}/topic --output {{}}/rebuilt"
    )
    assert read_scored_ids(spark, f"{folder}/tables/needs") == [11, 12, 13]
    service(f"score {tables_arg} {models_arg} --output {{}}/scores")
    assert read_scored_ids(spark, f"{folder}/scores") == [10, 11, 12, 13]


def test_invalid_tables_path_fails_before_consuming_quota(service, tmp_path):
    with pytest.raises(FileNotFoundError, match="tabels"):
        service(
            "advise --tables {}/tabels --topic {}/topic --state {}/advice --once"
            " --models {}/risk_models.parquet"
        )
    assert not (tmp_path / "advice").exists()


def test_follow_publishes_inserts_to_topic(spark, service, folder):
    service(
        "follow --inserts {}/needs.parquet --topic {}/topic --state {}/relay --once"
    )
    assert values(
        parse_events(spark.read.parquet(f"{folder}/topic")), "id", "client_id"
    ) == [(10, 1)]


def test_chain_is_idempotent(spark, service, folder):
    for _ in range(2):
        service(
            "chain --forms {}/new_requests.parquet --tables {}/tables --state {}/chain"
            " --models {}/risk_models.parquet"
        )
    assert values(read_table(spark, f"{folder}/tables/needs"), "id") == [10, 11, 12, 13]
    assert values(spark.read.parquet(f"{folder}/chain/advice/report"), "id") == [
        11,
        12,
        13,
    ]


def test_advise_on_numbered_topic_resumes_from_migrated_checkpoint(
    spark, service, folder
):
    common_args = "--tables {}/tables --topic numbered:{}/topic --once"
    advise_cmd = f"advise {common_args} --models {{}}/risk_models.parquet --state {{}}/a --quota 2"
    service(f"poll {common_args} --state {{}}/poller")
    service(f"{advise_cmd} --purges {{}}/purges")
    service("migrate {}/a/checkpoint {}/a/wider --partitions 6")
    service("load --tables {}/tables --forms {}/new_requests.parquet --state {}/loader")
    service(f"poll {common_args} --state {{}}/poller")
    service(f"{advise_cmd} --checkpoint {{}}/a/wider")
    assert values(spark.read.parquet(f"{folder}/a/admitted"), "id") == [10, 11, 12]
    assert read_scored_ids(spark, f"{folder}/tables/needs") == [10, 11, 12]


def test_retrain_reports_promotion_decision_and_bucket_preserves_rows(
    spark, service, folder, capsys
):
    service("init {} --tables {}/all --also risk_models")
    service("retrain --tables {}/all --state {}/retraining")
    assert capsys.readouterr().out.endswith("promoted: False\n")
    assert read_scored_ids(spark, f"{folder}/retraining/scores") == [10]
    service("bucket --tables {}/all --output {}/buckets --partitions 2")
    assert values(read_table(spark, f"{folder}/buckets"), "id") == [10]


def test_chain_on_numbered_topic_resumes_from_offset(spark, service, folder):
    samples.create_df(spark, FORMS_SCHEMA, [form(3, 2), form(4, 2)]).write.parquet(
        f"{folder}/later.parquet"
    )
    for forms_name in ("new_requests", "later"):
        service(
            f"chain --forms {{}}/{forms_name}.parquet --tables {{}}/tables --state {{}}/chain"
            " --models {}/risk_models.parquet --quota 4 --via numbered:{}/topic"
        )
    assert values(spark.read.parquet(f"{folder}/topic"), "delivery") == [0, 0, 0, 1, 1]
    assert values(spark.read.parquet(f"{folder}/chain/advice/report"), "id") == [
        11,
        12,
        13,
        14,
    ]


def test_follow_model_reports_model_version(spark, service, folder):
    common_args = "--tables {}/tables --topic {}/topic --once"
    service(f"relay {common_args} --state {{}}/relay")
    service(
        f"advise {common_args} --state {{}}/a --models {{}}/risk_models.parquet --follow-model"
    )
    report_df = spark.read.parquet(f"{folder}/a/report")
    assert values(report_df, "model_name") == [model_version(samples.model())]
