"""The command line: the service's long-running jobs, and any job on a dataset folder."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskmatch import registry
from riskmatch.models.external import ModelFiles
from riskmatch.models.network import Scorer
from riskmatch.models.store import LIVE, FollowedModel, model_version, load_model
from riskmatch.operators.per_key import DEFAULT_QUOTA
from riskmatch.plans.advice import backfill
from riskmatch.plans.intake import load_forms, get_receipts_purge_target
from riskmatch.plans.messages import publish_new_inserts
from riskmatch.plans.polling import PollingRelay
from riskmatch.plans.refresh import deploy_model, refresh
from riskmatch.plans.retention import (
    ROW_KEYS,
    RetentionPurge,
    get_max_erased_id,
    spent_quota,
)
from riskmatch.plans.scores import write_scores
from riskmatch.schemas import NEEDS_SCHEMA
from riskmatch.sources import files
from riskmatch.sources.buckets import Buckets
from riskmatch.sources.dataset import SCHEMAS, Dataset
from riskmatch.sources.folders import stream_parquet
from riskmatch.sources.locations import create_table, open_table, open_topic
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.tables import (
    ParquetTable,
    Table,
    retry_on_stale_read,
    read_table,
)
from riskmatch.streaming.advice import AdviceRecords, service_job
from riskmatch.streaming.batches import AVAILABLE_NOW, Trigger
from riskmatch.streaming.chain import run_advice_pipeline
from riskmatch.streaming.migration import migrate_checkpoint
from riskmatch.streaming.transport import start_relay

Command = Callable[[SparkSession, argparse.Namespace], None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a dataset folder, and show or store its result."""
    result = registry.discover_jobs()[args.job](spark, args.data_dir, **dict(args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the request and product tables, filled from a dataset folder."""
    data = Dataset(spark, args.data_dir)
    for name in ("needs", "products"):
        create_table(data.as_delivered(name), args.tables, name)
    for name in args.also:
        create_table(data[name], args.tables, name)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append forms to the request table under the next consecutive ids."""
    forms = spark.read.parquet(args.forms)
    needs = _open_needs_table(spark, args)
    issued = load_forms(forms, needs, args.state, _get_max_erased_id(spark, args))
    print(f"added {issued.count()} requests")


def relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Announce each request that is inserted into the request table."""
    needs = _open_needs_table(spark, args)
    mark = HighWaterMark(spark, f"{args.state}/mark")
    topic = open_topic(spark, args.topic, args.keyed)
    mark.start_at(args.after)
    _poll_table(needs, lambda: publish_new_inserts(needs.read(), mark, topic), args)


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Announce each inserted request exactly once, in whatever order the ids commit."""
    needs = _open_needs_table(spark, args)
    topic = open_topic(spark, args.topic, args.keyed)
    poller = PollingRelay(spark, topic, args.state, args.max_lag)
    if args.after is not None:
        poller.start_after(args.after)
    if poller.was_cut_short():
        poller.poll_table(needs)
    _poll_table(needs, lambda: poller.poll_table(needs), args)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Announce each request that lands in a folder of Parquet files, in any order of ids."""
    inserts = stream_parquet(spark, args.inserts, NEEDS_SCHEMA)
    topic = open_topic(spark, args.topic, args.keyed)
    start_relay(
        inserts, topic, f"{args.state}/checkpoint", _build_trigger(args)
    ).awaitTermination()


def advise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Admit requests from the message stream, score them, write back and report."""
    model = _get_scoring_model(spark, args)
    job = service_job(
        spark, args.tables, model, args.state, args.quota, checkpoint=args.checkpoint
    )
    if args.show:
        job.subscribers.append(_show)
    if args.purges:
        job.quota.start_from(spent_quota(spark, args.purges))
    topic = open_topic(spark, args.topic, checkpoint=job.quota.checkpoint)
    if args.once:
        job.catch_up_with(topic)
    else:
        job.start(topic.stream(), _build_trigger(args)).awaitTermination()


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """While `advise` is stopped, copy its checkpoint to a new one with more partitions."""
    migrate_checkpoint(spark, args.old, args.new, args.partitions)


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """While `advise` is stopped, advise the refused requests that have since been corrected."""
    job = service_job(spark, args.tables, _get_scoring_model(spark, args), args.state)
    print(f"advised {job.retry_refused().count()} requests")


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Advise anew, with the live model, the requests that a followed model has advised."""
    models = _open_model_table(spark, args)
    job = service_job(spark, args.tables, FollowedModel(models.read), args.state)
    corrected = job.correct(model_version(load_model(models.read(), args.name)))
    print(f"corrected {corrected.count()} requests")


def chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load forms, announce them and advise them, in one run."""
    forms = spark.read.parquet(args.forms)
    products = open_table(spark, args.tables, "products")
    needs = _open_needs_table(spark, args)
    model = _model(spark, args)
    options = {
        "erased_up_to": _get_max_erased_id(spark, args),
        "topic_address": args.via,
    }
    report = run_advice_pipeline(
        forms, needs, products, model, args.state, args.quota, **options
    )
    print(f"{report.count()} requests have been advised so far")


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all advice from the messages that a topic holds, in one batch run."""
    messages = open_topic(spark, args.topic).read()
    needs = _open_needs_table(spark, args)
    products = open_table(spark, args.tables, "products").read()
    model = _model(spark, args)
    spent = spent_quota(spark, args.purges) if args.purges else None
    advice = backfill(messages, needs, products, model, args.output, args.quota, spent)
    print(f"advised {advice.count()} requests")


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the whole request table, without a quota, into a table of its own."""
    scores = write_scores(
        _open_needs_table(spark, args).read(), _model(spark, args), args.output
    )
    print(f"scored {scores.count()} requests")


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit the model, put it live if it does better, and score all requests with the live one."""
    decision = refresh(
        _open_needs_table(spark, args).read(),
        _open_model_table(spark, args),
        args.state,
    ).decision
    print(*(f"{name}: {value}" for name, value in decision.asDict().items()), sep="\n")


def activate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put a stored model live, be it a candidate or one that was retired."""
    print(
        f"the model that was live is now named {deploy_model(_open_model_table(spark, args), args.name)}"
    )


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase dormant clients, and list the folders of earlier runs that you must still delete."""
    tables = {name: open_table(spark, args.tables, name) for name in ROW_KEYS}
    traces = [
        trace
        for folder in args.advice
        for trace in AdviceRecords(spark, folder).traces()
    ]
    traces += [get_receipts_purge_target(spark, folder) for folder in args.loader]
    for folder in args.advice + args.loader:
        if not files.exists(spark, folder):
            raise FileNotFoundError(f"no job keeps its state in {folder}")
    print(*RetentionPurge(spark, tables, args.state, traces).run(args.since), sep="\n")


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the request table into buckets by id, which later joins need not shuffle."""
    Buckets.write(
        _open_needs_table(spark, args).read(), args.output, "id", args.partitions
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a Parquet table that hold no current rows."""
    table = ParquetTable.open(spark, args.table)
    if table is None:
        raise FileNotFoundError(f"there is no table at {args.table}")
    print(*table.superseded(), sep="\n")


def _print_job_help(name: str | None) -> None:
    jobs = registry.discover_jobs()
    if name is None:
        for listed, job in jobs.items():
            print(f"{listed:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    print(inspect.getdoc(jobs[name]))
    for parameter in list(inspect.signature(jobs[name]).parameters.values())[2:]:
        print(f"  --set {parameter.name}=...  (default: {parameter.default})")


def _open_needs_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return open_table(spark, args.tables, "needs")


def _open_model_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    return open_table(spark, args.model_tables or args.tables, "risk_models")


def _get_max_erased_id(spark: SparkSession, args: argparse.Namespace) -> int | None:
    return get_max_erased_id(spark, args.purges) if args.purges else None


def _poll_table(
    table: Table, look: Callable[[], object], args: argparse.Namespace
) -> None:
    while True:
        retry_on_stale_read(table, look)
        if args.once:
            return
        time.sleep(args.every)


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else {"processingTime": f"{args.every} seconds"}


def _model(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.model_file:
        return ModelFiles(spark, args.model_file, args.scaler_file)
    return load_model(read_table(spark, args.models), args.model_name)


def _get_scoring_model(
    spark: SparkSession, args: argparse.Namespace
) -> Scorer | FollowedModel:
    if not args.follow_model:
        return _model(spark, args)
    if not args.models:
        raise ValueError("--follow-model needs --models")
    return FollowedModel(partial(read_table, spark, args.models), args.model_name)


def _show(advice: DataFrame, batch: str) -> None:
    print(f"batch {batch}")
    advice.select("id", "risk_propensity", "financial_status", "n_products").show()


def _parameter(assignment: str) -> tuple[str, Any]:
    name, _, text = assignment.partition("=")
    try:
        return name, ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return name, datetime.fromisoformat(text) if text[:1].isdigit() else text


_OPTIONS: dict[str, dict[str, Any]] = {
    "data_dir": {"help": "a folder that holds each table as <name>.parquet"},
    "table": {"help": "the folder of one table"},
    "old": {
        "help": "the stream's checkpoint, at first the folder `checkpoint` in its --state"
    },
    "new": {"help": "the folder for the new checkpoint"},
    "name": {"help": "the model's name in the table risk_models"},
    "--tables": {
        "required": True,
        "help": "the JDBC URL or folder of the service's tables",
    },
    "--also": {
        "nargs": "+",
        "default": [],
        "choices": SCHEMAS,
        "help": "further tables to create",
    },
    "--model-tables": {
        "help": "the folder with the table risk_models, if that is not --tables"
    },
    "--topic": {
        "required": True,
        "help": "kafka://servers/topic, numbered:folder, or a folder",
    },
    "--via": {"help": "a topic as for --topic, in place of a plain folder in --state"},
    "--forms": {"required": True, "help": "Parquet data with the incoming forms"},
    "--inserts": {
        "required": True,
        "help": "the folder in which new request rows land",
    },
    "--state": {
        "required": True,
        "help": "this job's own folder, for progress and reports",
    },
    "--output": {"required": True, "help": "the folder to write to"},
    "--quota": {
        "type": int,
        "default": DEFAULT_QUOTA,
        "help": "requests admitted per client",
    },
    "--every": {
        "type": int,
        "default": 5,
        "help": "seconds between looks for new rows",
    },
    "--once": {"action": "store_true", "help": "handle what is there, then stop"},
    "--show": {
        "action": "store_true",
        "help": "print the start of each batch's advice",
    },
    "--keyed": {"action": "store_true", "help": "key Kafka messages by client"},
    "--after": {
        "type": int,
        "help": "on the first run, pass over the ids up to this one",
    },
    "--max-lag": {
        "type": int,
        "help": "give up gaps this many ids below an announced one",
    },
    "--checkpoint": {"help": "the checkpoint that `migrate` made"},
    "--partitions": {
        "type": int,
        "required": True,
        "help": "how many to spread the rows over",
    },
    "--purges": {
        "help": "the --state of `purge`, whose erased ids and slots stay taken"
    },
    "--advice": {
        "nargs": "+",
        "default": [],
        "help": "the --state of stopped advice jobs",
    },
    "--loader": {"nargs": "+", "default": [], "help": "the --state of stopped loaders"},
    "--follow-model": {
        "action": "store_true",
        "help": "look up the model anew for each batch",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the cut-off, in UTC",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskmatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    listing = commands.add_parser(
        "list", help="List the jobs for `run`, or describe one."
    )
    listing.add_argument(
        "job", nargs="?", choices=registry.discover_jobs(), metavar="job"
    )
    listing.set_defaults(command=None)

    def add(
        command: Command, *options: str, model: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for option in options:
            added.add_argument(option, **_OPTIONS[option])
        if model:
            source = added.add_mutually_exclusive_group(required=True)
            source.add_argument("--models", help="a table of models")
            source.add_argument("--model-file", help="a Keras, ONNX or pickled model")
            added.add_argument(
                "--model-name", default=LIVE, help="which of --models to use"
            )
            added.add_argument(
                "--scaler-file", help="the scaler that goes with --model-file"
            )
        return added

    job = add(run)
    job.add_argument(
        "job", choices=registry.discover_jobs(), metavar="job", help="see `list`"
    )
    job.add_argument("data_dir", **_OPTIONS["data_dir"])
    job.add_argument("--output", help="store the result as Parquet in this new folder")
    job.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    add(init, "data_dir", "--tables", "--also")
    add(load, "--forms", "--tables", "--state", "--purges")
    relay_options = (
        "--tables",
        "--topic",
        "--state",
        "--after",
        "--keyed",
        "--every",
        "--once",
    )
    add(relay, *relay_options)
    add(poll, *relay_options, "--max-lag")
    add(follow, "--inserts", "--topic", "--state", "--keyed", "--every", "--once")
    stream_options = (
        "--topic",
        "--tables",
        "--state",
        "--quota",
        "--every",
        "--once",
        "--show",
    )
    add(
        advise,
        *stream_options,
        "--checkpoint",
        "--purges",
        "--follow-model",
        model=True,
    )
    add(migrate, "old", "new", "--partitions")
    add(retry, "--tables", "--state", "--follow-model", model=True)
    add(correct, "name", "--tables", "--model-tables", "--state")
    add(
        chain,
        "--forms",
        "--tables",
        "--state",
        "--quota",
        "--purges",
        "--via",
        model=True,
    )
    add(rebuild, "--topic", "--tables", "--output", "--quota", "--purges", model=True)
    add(score, "--tables", "--output", model=True)
    add(retrain, "--tables", "--model-tables", "--state")
    add(activate, "name", "--tables", "--model-tables")
    add(purge, "--tables", "--since", "--state", "--advice", "--loader")
    add(bucket, "--tables", "--output", "--partitions")
    add(superseded, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _print_job_help(args.job)
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("riskmatch").setLevel(logging.INFO)
        args.command(SparkSession.builder.appName("riskmatch").getOrCreate(), args)
