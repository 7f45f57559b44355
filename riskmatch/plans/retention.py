"""Purge dormant clients' data while preserving their quota usage."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.times import utc_literal
from riskmatch.operators.events import parse_events
from riskmatch.operators.joins import join_skewed
from riskmatch.plans.traces import Gone, Trace
from riskmatch.schemas import LONG, STRING, build_schema
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import scratch_scope, stage, new_work_folder
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import ParquetTable, Table, delete_keys

_logger = logging.getLogger(__name__)

DORMANT_SINCE = datetime(2025, 9, 16)

# Key column of each table that holds client data.
ROW_KEYS = {"needs": "id", "notifications": "seq", "outside_scores": "update_no"}

# One row per key to delete, plus one row under 'clients' per dormant client. `client_id` is set
# only for events and identifies the client whose quota was charged.
ERASURE_PLAN_SCHEMA = build_schema(table_name=STRING, row_key=LONG, client_id=LONG)
SPENT_QUOTA_SCHEMA = build_schema(client_id=LONG, n_events=LONG)


def build_erasure_plan(
    needs: DataFrame,
    notifications: DataFrame,
    outside_scores: DataFrame,
    since: datetime,
    gone: Gone | None = None,
) -> DataFrame:
    """Return the keys of all rows belonging to clients dormant since the UTC cutoff `since`.

    A client with requests is dormant if every request has an event and no event since the cutoff
    references the client or those requests. A request without an event may be new, so its client
    is retained. The plan covers the requests, their external scores and all events that reference
    them or the client. It also includes late-arriving events and scores for the previously erased
    clients and requests in `gone`.
    """
    is_old = F.col("sent_at") < utc_literal(since)
    events_df = stage(
        parse_events(notifications).select(
            "seq", "id", "client_id", is_old.alias("is_old")
        )
    )
    requests_df = needs.select("id", "client_id")

    published_ids_df = events_df.groupBy("id").agg(F.every("is_old").alias("is_old"))
    request_activity_df = requests_df.join(published_ids_df, "id", "left").selectExpr(
        "client_id", "is_old IS TRUE AS is_old", "true AS has_request"
    )
    event_activity_df = events_df.selectExpr(
        "client_id", "is_old", "false AS has_request"
    )
    client_status = request_activity_df.unionByName(event_activity_df).groupBy(
        "client_id"
    )
    client_status = client_status.agg(
        F.expr("every(is_old) AND any(has_request) AS is_dormant")
    )
    dormant_clients_df = stage(client_status.where("is_dormant").select("client_id"))

    dormant_ids_df = stage(
        join_skewed(requests_df, dormant_clients_df, ["client_id"], "id").select("id")
    )
    target_ids_df = dormant_ids_df.union(gone.ids) if gone else dormant_ids_df
    target_clients_df = (
        dormant_clients_df.union(gone.clients) if gone else dormant_clients_df
    )
    old_events_df = events_df.where("is_old")
    target_events_df = join_skewed(
        old_events_df, target_clients_df, ["client_id"], "seq", "left_semi"
    ).unionByName(
        join_skewed(
            events_df if gone else old_events_df,
            target_ids_df,
            ["id"],
            "seq",
            "left_semi",
        )
    )
    score_keys_df = stage(outside_scores.select("update_no", "id").distinct())
    keys_by_table = {
        "clients": dormant_clients_df,
        "needs": dormant_ids_df,
        "notifications": target_events_df.select("seq", "client_id").distinct(),
        "outside_scores": join_skewed(
            score_keys_df, target_ids_df, ["id"], "update_no"
        ).select("update_no"),
    }
    return _union_with_table_name(keys_by_table).select(ERASURE_PLAN_SCHEMA.names)


class RetentionPurge:
    """Deletes dormant clients from the `tables` named in `ROW_KEYS`, storing state under `folder`.

    The three tables cannot be updated atomically, and deleting from one removes the data needed to
    identify dormant clients. A purge therefore persists its plan first, then the quota used by the
    plan's events, and only then deletes. Each step is idempotent, and an interrupted plan is
    completed before a new one is built.

    The plans also serve as tombstones for erased clients. Every run deletes their late-arriving
    data and removes them from the `traces` kept by other jobs. Those jobs must be stopped while
    the purge runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Table],
        folder: str,
        traces: Sequence[Trace] = (),
    ):
        self.spark = spark
        self.tables = {name: tables[name] for name in ROW_KEYS}
        self.traces = traces
        self.plans = _get_plans_folder(spark, folder)
        self.ledger = _get_spent_quota_folder(spark, folder)

    def run(self, since: datetime) -> list[str]:
        """Erase clients that have been dormant since the UTC cutoff `since`.

        A job never deletes files written by another run. Returns the directories that hold such
        stale copies of a table or trace; erasure is complete only once they are deleted.
        """
        last_plan_no = len(self.plans.batches())
        if last_plan_no:
            self._carry_out(str(last_plan_no))
        # Exiting the scope also deletes the staged data used to build the plan.
        with scratch_scope(self.spark):
            table_dfs = {name: table.read() for name, table in self.tables.items()}
            gone = self._gone(since) if last_plan_no else None
            plan_df = stage(build_erasure_plan(**table_dfs, since=since, gone=gone))
            if not plan_df.isEmpty():
                self.plans.publish(plan_df, str(last_plan_no + 1))
                self._carry_out(str(last_plan_no + 1))
            stale_dirs = self._free_files() + self._erase_traces(since)
        if stale_dirs:
            _logger.warning(
                "%d folders with old copies may still hold erased rows", len(stale_dirs)
            )
        return stale_dirs

    def _gone(self, since: datetime) -> Gone:
        plans_df = self.plans.read()
        needs = self.tables["needs"].read()

        def get_erased_keys(table_name: str, key_col: str) -> DataFrame:
            planned_keys_df = plans_df.where(
                F.col("table_name") == table_name
            ).selectExpr(f"row_key AS {key_col}")
            return stage(
                planned_keys_df.distinct().join(
                    needs.select(key_col).distinct(), key_col, "left_anti"
                )
            )

        return Gone(
            get_erased_keys("needs", "id"),
            get_erased_keys("clients", "client_id"),
            since,
        )

    def _erase_traces(self, since: datetime) -> list[str]:
        if not self.traces:
            return []
        gone = self._gone(since)
        stale_dirs_per_trace = run_concurrently(
            self.spark, *(partial(trace.erase, gone) for trace in self.traces)
        )
        return [folder for stale_dirs in stale_dirs_per_trace for folder in stale_dirs]

    def _carry_out(self, plan_id: str) -> None:
        if self.plans.is_done(plan_id):
            return
        plan_df = self.plans.read_batch(plan_id)
        events_by_client = plan_df.where("table_name = 'notifications'").groupBy(
            "client_id"
        )
        self.ledger.publish(
            events_by_client.agg(F.count("*").alias("n_events")), plan_id
        )

        def delete_rows(table_name: str) -> None:
            keys_df = plan_df.where(F.col("table_name") == table_name).select("row_key")
            delete_keys(
                self.tables[table_name],
                keys_df.toDF(ROW_KEYS[table_name]),
                self.plans.batch_path(plan_id),
            )

        run_concurrently(
            self.spark, *(partial(delete_rows, name) for name in self.tables)
        )
        self.plans.mark_done(plan_id)

    def _free_files(self) -> list[str]:
        stale_dirs = []
        for table in self.tables.values():
            if isinstance(table, ParquetTable):
                table.free_superseded()
                stale_dirs += table.superseded()
        return stale_dirs


def spent_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of events (`n_events`) deleted per client by all purges in `folder`.

    Pass this to `QuotaStream.start_from` or `backfill` so that erasure does not free quota slots.
    """
    by_client = _get_spent_quota_folder(spark, folder).read().groupBy("client_id")
    return by_client.agg(F.sum("n_events").alias("n_events"))


def get_max_erased_id(spark: SparkSession, folder: str) -> int | None:
    """Return the highest request id erased by the purges in `folder`, for use by `load_forms`."""
    erased_requests_df = (
        _get_plans_folder(spark, folder).read().where("table_name = 'needs'")
    )
    return erased_requests_df.agg(F.max("row_key")).first()[0]


def create_purged_copies(
    data: Dataset, folder: str, since: datetime
) -> dict[str, Table]:
    """Create purged working copies of a dataset's tables; erased rows never reach their files."""
    tables = {name: data.working_copy(name, folder) for name in ROW_KEYS}
    RetentionPurge(data.spark, tables, folder).run(since)
    return tables


def _get_plans_folder(spark: SparkSession, folder: str) -> BatchFolder:
    return BatchFolder(spark, f"{folder}/plans", ERASURE_PLAN_SCHEMA)


def _get_spent_quota_folder(spark: SparkSession, folder: str) -> BatchFolder:
    return BatchFolder(spark, f"{folder}/spent_quota", SPENT_QUOTA_SCHEMA)


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding `table_name` and renaming the first column of each to `row_key`."""
    tagged_dfs = (
        df.withColumnRenamed(df.columns[0], "row_key").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def purge_dormant_clients(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DORMANT_SINCE,
    folder: str | None = None,
) -> DataFrame:
    """Erase dormant clients from copies of the three tables and count the remaining rows per key.

    Personal data must not be retained once a client is dormant. The quota is a lifetime limit,
    however, so each client's deleted events are reported as 'spent_quota'. Pass `folder` to resume
    an earlier run.
    """
    folder = folder or new_work_folder(spark, "purge")
    tables = create_purged_copies(Dataset(spark, data_dir), folder, since)
    remaining_df = _union_with_table_name(
        {name: table.read().select(ROW_KEYS[name]) for name, table in tables.items()}
    )
    spent_quota_df = spent_quota(spark, folder).selectExpr(
        "'spent_quota'", "client_id", "n_events"
    )
    return (
        remaining_df.groupBy("table_name", "row_key")
        .agg(F.count("*").alias("n_rows"))
        .union(spent_quota_df)
    )
