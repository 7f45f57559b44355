"""Ingestion and data quality jobs for the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import get_unscored_reason
from riskmatch.models.network import Scorer
from riskmatch.operators.dump_lines import parse_lines
from riskmatch.operators.events import OK
from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.operators.ordered import with_consecutive_ids
from riskmatch.operators.per_key import latest_per_key
from riskmatch.operators.scoring import with_scores
from riskmatch.plans.traces import Trace
from riskmatch.schemas import (
    FORMS_SCHEMA,
    LONG,
    NEEDS_SCHEMA,
    STRING,
    conform_to_schema,
    create_empty_df,
    build_schema,
)
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.folders import BatchFolder
from riskmatch.sources.tables import ParquetTable, Table, write_table, write_tables

RECEIPTS_SCHEMA = build_schema(NEEDS_SCHEMA, form_no=LONG)
REJECTED_FORMS_SCHEMA = build_schema(FORMS_SCHEMA, reason=STRING)
MEASURE_COLS = [name for name in NEEDS_SCHEMA.names if name not in ("id", "client_id")]


def get_max_id(df: DataFrame) -> int | None:
    return df.agg(F.max("id")).first()[0]


def get_receipts_purge_target(spark: SparkSession, work_dir: str) -> Trace:
    """Return the loader's receipts as a `RetentionPurge` target.

    A purged form leaves a tombstone, so it is not loaded again.
    """
    return Trace(_get_receipts_folder(spark, work_dir), stub=("id", "form_no"))


def _get_receipts_folder(spark: SparkSession, work_dir: str) -> BatchFolder:
    return BatchFolder(spark, f"{work_dir}/receipts", RECEIPTS_SCHEMA)


def load_forms(
    forms: DataFrame,
    needs_table: Table,
    work_dir: str,
    max_purged_id: int | None = None,
) -> DataFrame:
    """Append forms to `needs_table` with the next consecutive ids and return this run's receipts.

    Ids are assigned in `form_no` order and the score is left null. Receipts map each form to its id
    and act as a write-ahead log: they are written to `work_dir` before `needs_table` is modified.
    A rerun completes an interrupted append and skips forms that already have a receipt. Only one
    job at a time may assign ids.

    New ids are always greater than `max_purged_id`, because the relay and the advice job would
    treat a request that reuses a purged id as already processed.
    """
    spark = forms.sparkSession
    receipts = _get_receipts_folder(spark, work_dir)
    rejected_table = ParquetTable(
        spark, f"{work_dir}/rejected_forms", REJECTED_FORMS_SCHEMA, ["form_no"]
    )

    def append_batch(batch_id: str) -> None:
        if not receipts.is_done(batch_id):
            needs_table.append(
                receipts.read_batch(batch_id), tag=f"forms-after-{batch_id}"
            )
            receipts.mark_done(batch_id)

    if existing_batches := receipts.batches():
        append_batch(max(existing_batches, key=int))

    forms = conform_to_schema(forms, FORMS_SCHEMA)
    missing_client_df = forms.where("client_id IS NULL").withColumn(
        "reason", F.lit("missing_client")
    )
    new_forms_df = forms.where("client_id IS NOT NULL").dropDuplicates(["form_no"])
    new_forms_df, max_id, _ = run_concurrently(
        spark,
        lambda: stage(new_forms_df.join(receipts.read(), "form_no", "left_anti")),
        lambda: get_max_id(needs_table.read()) or 0,
        lambda: rejected_table.merge(missing_client_df),
    )
    if new_forms_df.isEmpty():
        return create_empty_df(spark, RECEIPTS_SCHEMA)
    if max_purged_id is not None:
        max_id = max(max_id, max_purged_id)
    if receipts.has(str(max_id)):
        raise RuntimeError(
            f"the ids after {max_id} were handed out before, but their rows are gone"
        )
    requests_df = with_consecutive_ids(
        new_forms_df, "form_no", after=max_id
    ).withColumns(
        {"risk_propensity": F.lit(None).cast("double"), "financial_status": F.lit(0.0)}
    )
    receipts_df = receipts.publish(requests_df, str(max_id))
    append_batch(str(max_id))
    return receipts_df


def import_dump(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse a text export into typed rows and rejected lines, then write and return both tables."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed_df = stage(parse_lines(lines).withColumn("line", rejected_line))
    return write_tables(
        output_dir,
        rows=parsed_df.where("reason IS NULL").select("line_no", *NEEDS_SCHEMA.names),
        rejected_lines=parsed_df.where("reason IS NOT NULL").select(
            "line_no", "line", "reason"
        ),
    )


def upsert_dump(lines: DataFrame, needs_table: Table, output_dir: str) -> DataFrame:
    """Upsert a text export into `needs_table`, keeping the last valid line for each id.

    Returns the upserted ids with their `origin`: 'replaced' or 'inserted'.
    """
    valid_df, _ = import_dump(lines, output_dir)
    existing_df = needs_table.lookup(KeyPushdownFilter(valid_df)).select(
        "id", F.lit("replaced").alias("origin")
    )
    latest_df = latest_per_key(valid_df, ["id"], "line_no").join(
        existing_df, "id", "left"
    )
    changes_df = write_table(
        latest_df.fillna("inserted", ["origin"]), f"{output_dir}/merged"
    )
    needs_table.merge(changes_df)
    return changes_df.select("id", "origin")


def split_by_validity(
    needs: DataFrame, model: Scorer, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write scorable requests and rejected requests with their reasons, and return both tables."""
    scored_df = stage(with_scores(needs, {"_score": model}))
    rejected_df = scored_df.where("_score IS NULL").withColumn(
        "fault", get_unscored_reason()
    )
    return write_tables(
        output_dir,
        accepted=scored_df.where("_score IS NOT NULL").drop("_score"),
        rejected_requests=rejected_df.select(*needs.columns, "fault.*"),
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming forms to a copy of the request table and return the new rows.

    Forms are deduplicated, and those without a client id are quarantined. Profiles are stored as
    received; whether they can be scored is checked downstream.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "loader")
    needs_table = dataset.working_copy("needs", work_dir)
    receipts_df = load_forms(
        dataset.as_delivered("new_requests"), needs_table, work_dir
    )
    first_id = receipts_df.agg(F.min("id")).first()[0]
    return needs_table.read().where(F.col("id") >= F.lit(first_id))


def read_needs_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of a branch's export into typed columns, all null for malformed lines.

    Exports have many different authors, so malformed lines never fail the job. They are quarantined
    with their raw text and first error.
    """
    parsed_df, rejected_df = import_dump(
        Dataset(spark, data_dir)["needs_dump"], new_work_folder(spark, "dump")
    )
    valid_df = parsed_df.select(
        "line_no", F.lit(True).alias("well_formed"), *NEEDS_SCHEMA.names
    )
    invalid_df = rejected_df.select("line_no", F.lit(False).alias("well_formed"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def upsert_needs_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a branch's export into a copy of the request table and return all rows with `origin`.

    Each line replaces the entire request with the same id or inserts a new one. `origin` is
    'replaced', 'inserted' or 'kept'. Rows are never deleted.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "dump-merge")
    needs_table = dataset.working_copy("needs", work_dir)
    upserted_df = upsert_dump(dataset["needs_dump"], needs_table, work_dir)
    return needs_table.read().join(upserted_df, "id", "left").fillna("kept", ["origin"])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request can be scored, and report the column and reason for failures.

    Accepted and rejected rows are both written, so rejects can be returned to the submitter.
    `verdict` is 'ok', 'missing', 'not_finite', 'out_of_domain' or 'overflow'. The last means that a
    valid profile produced a non-finite financial status or score.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "validation")
    accepted_df, rejected_df = split_by_validity(
        dataset["needs"], dataset.model(), work_dir
    )
    valid_df = accepted_df.select("id", F.lit(OK).alias("verdict"))
    invalid_df = rejected_df.select(
        "id", F.col("reason").alias("verdict"), "bad_column"
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def request_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and non-finite counts and summary statistics for each request measure column.

    Use this to profile newly delivered data before scoring. The min, max, mean and standard
    deviation cover all finite values, including implausible ones.
    """

    def build_stats_expr(col_name: str) -> str:
        finite_expr = (
            f"if(abs(double({col_name})) < double('inf'), double({col_name}), NULL)"
        )
        return f"""struct(
            '{col_name}' AS column_name,
            count(*) - count({col_name}) AS n_null,
            count({col_name}) - count({finite_expr}) AS n_not_finite,
            count({finite_expr}) AS n_finite,
            min({finite_expr}) AS min_value,
            max({finite_expr}) AS max_value,
            avg({finite_expr}) AS mean_value,
            stddev_pop({finite_expr}) AS stddev_value)"""

    column_stats = F.expr(
        f"array({', '.join(map(build_stats_expr, MEASURE_COLS))})"
    ).alias("profiles")
    return (
        Dataset(spark, data_dir)["needs"].agg(column_stats).select(F.inline("profiles"))
    )
