"""Jobs that publish request events and reconcile the message log with the request table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmatch.functions.times import sent_on
from riskmatch.operators.events import (
    OK,
    requests_to_messages,
    parse_events,
    decode_messages,
    get_malformed_messages,
)
from riskmatch.operators.ordered import sample_range_bounds, running
from riskmatch.plans.intake import get_max_id
from riskmatch.session import run_concurrently
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage, new_work_folder
from riskmatch.sources.marks import HighWaterMark
from riskmatch.sources.tables import write_tables
from riskmatch.sources.topics import FolderTopic, Topic

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def publish_new_inserts(
    needs: DataFrame, high_water_mark: HighWaterMark, topic: Topic
) -> DataFrame:
    """Publish requests above the high-water mark, advance it and return their (id, client_id).

    This is the polling relay for tables that do not support streaming reads. It requires ids to be
    committed in increasing order, which a single loader guarantees.
    """
    requests_df = needs.select("id", "client_id")

    def filter_id_range(after_id: int | None, until_id: int | None) -> DataFrame:
        filtered_df = (
            requests_df
            if after_id is None
            else requests_df.where(F.col("id") > after_id)
        )
        return (
            filtered_df
            if until_id is None
            else filtered_df.where(F.col("id") <= until_id)
        )

    def publish_up_to(until_id: int) -> None:
        topic.publish(
            requests_to_messages(filter_id_range(high_water_mark.reached, until_id)),
            f"captured-{until_id}",
        )
        high_water_mark.reach(until_id)

    initial_mark = high_water_mark.reached
    if high_water_mark.planned is not None:
        publish_up_to(high_water_mark.planned)
    if (
        max_id := get_max_id(filter_id_range(high_water_mark.reached, None))
    ) is not None:
        high_water_mark.plan(max_id)
        publish_up_to(max_id)
    return filter_id_range(initial_mark, high_water_mark.reached)


def get_published_ids(messages: DataFrame) -> DataFrame:
    """Return the published request ids, deduplicated so that hot keys cannot skew a join."""
    return parse_events(messages).select("id").distinct()


def republish_missed(needs: DataFrame, message_log: DataFrame, topic: Topic) -> None:
    """Publish every request that has no event in either `message_log` or `topic`."""
    missed_df = needs.join(
        get_published_ids(message_log.unionByName(topic.read())), "id", "left_anti"
    )
    topic.publish(requests_to_messages(missed_df), f"republished-{uuid.uuid4().hex}")


def split_messages(messages: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the parsed events and the malformed messages, and return both tables."""
    return write_tables(
        output_dir,
        events=parse_events(messages),
        rejected_messages=get_malformed_messages(messages),
    )


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's status, with its request and client ids if it is well-formed.

    Events are written to a typed table for downstream jobs. Malformed messages are quarantined with
    their raw payload, as 'bad_id' or 'bad_client', so that the producer can be notified.
    """
    messages_df = Dataset(spark, data_dir)["notifications"]
    events_df, rejected_df = split_messages(
        messages_df, new_work_folder(spark, "messages")
    )
    return events_df.select(
        "seq", F.lit(OK).alias("status"), "id", "client_id"
    ).unionByName(
        rejected_df.select("seq", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


def capture_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requests inserted after the latest request that appears in the log.

    This starts a polling relay from the end of the log. Older missed requests are handled by
    `republish_missed_inserts`.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "capture")
    needs_df = dataset["needs"]
    last_published_id = get_max_id(
        needs_df.join(get_published_ids(dataset["notifications"]), "id", "left_semi")
    )
    high_water_mark = HighWaterMark(spark, f"{work_dir}/mark")
    high_water_mark.start_at(last_published_id)
    captured_df = publish_new_inserts(
        needs_df, high_water_mark, FolderTopic(spark, f"{work_dir}/topic")
    )
    return captured_df.withColumn(
        "previous_mark", F.lit(last_published_id).cast("long")
    )


def republish_missed_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each request missing from the log and return the decoded messages.

    A request without a message never gets advice. Messages already republished to the topic count
    as published, so a rerun does not send duplicates.
    """
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(spark, new_work_folder(spark, "republished"))
    republish_missed(dataset["needs"], dataset["notifications"], topic)
    return decode_messages(topic.read())


def reconcile_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the message log with the request table, returning a status for each id in either.

    Every discrepancy costs a client advice or quota. `status` is the first match among 'unknown',
    'missed', 'wrong_client', 'repeated' and 'ok'.
    """
    dataset = Dataset(spark, data_dir)
    events_df = parse_events(dataset["notifications"]).select(
        "id", "client_id", F.lit(False).alias("stored")
    )
    requests_df = dataset["needs"].select(
        "id", "client_id", F.lit(True).alias("stored")
    )
    # Use two aggregations instead of a join: both combine map-side, so hot ids cause no skew.
    per_client_df = (
        events_df.unionByName(requests_df)
        .groupBy("id", "client_id")
        .agg(
            F.count_if(~F.col("stored")).alias("n"), F.bool_or("stored").alias("owner")
        )
    )
    is_owner, event_count = F.col("owner"), F.col("n")
    per_id_df = per_client_df.groupBy("id").agg(
        F.max(F.when(is_owner, F.col("client_id"))).alias("client_id"),
        F.sum(event_count).alias("n_events"),
        F.coalesce(
            F.sum(event_count) - F.sum(F.when(is_owner, event_count)), F.lit(0)
        ).alias("n_wrong_client"),
    )
    status = (
        F.when(F.col("client_id").isNull(), "unknown")
        .when(F.col("n_events") == 0, "missed")
        .when(F.col("n_wrong_client") > 0, "wrong_client")
        .when(F.col("n_events") > 1, "repeated")
        .otherwise(OK)
    )
    return per_id_df.withColumn("status", status)


def relay_outage_runs(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find runs of consecutive requests, ordered by id, that were never published.

    A single miss is a lost message; `min_length` or more in a row suggest a relay outage.
    Gaps in the id sequence do not break a run.
    """
    dataset = Dataset(spark, data_dir)
    needs_df = dataset["needs"].select("id", "client_id")
    published_df = get_published_ids(dataset["notifications"]).withColumn(
        "announced", F.col("id")
    )
    joined_df, range_bounds = run_concurrently(
        spark,
        lambda: stage(needs_df.join(published_df, "id", "left")),
        lambda: sample_range_bounds(needs_df, "id"),
    )
    # Gaps and islands: all missed rows in a run share the same preceding published id.
    return (
        running(
            joined_df, "id", range_bounds, maxima={"last_announced": F.col("announced")}
        )
        .where(F.col("announced").isNull())
        .groupBy("last_announced")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_missed"),
            F.count_distinct("client_id").alias("n_clients"),
        )
        .where(F.col("n_missed") >= min_length)
        .drop("last_announced")
    )


def watermark_what_if(
    spark: SparkSession,
    data_dir: str,
    delays_minutes: Sequence[int] = (0, 1, 10, 60, 360, 1440, 10080),
) -> DataFrame:
    """Count the late messages that a stream could drop for each watermark delay.

    Lateness is how far a message's event time lags the maximum event time seen before it arrived.
    """
    log_df = Dataset(spark, data_dir)["notifications"].select("seq", "sent_at")
    arrivals_df = running(
        log_df,
        "seq",
        sample_range_bounds(log_df, "seq"),
        maxima={"newest": F.col("sent_at")},
    )
    count_exprs = ", ".join(
        f"struct({delay} AS delay_minutes, count(*) AS n_records,"
        f" count_if(newest - sent_at > INTERVAL {delay} MINUTES) AS n_late)"
        for delay in delays_minutes
    )
    return arrivals_df.agg(F.expr(f"array({count_exprs}) AS tallies")).select(
        F.inline("tallies")
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per day, trailing week and all time, to size the quota state."""
    events_df = parse_events(Dataset(spark, data_dir)["notifications"])
    daily_df = events_df.groupBy(sent_on()).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("client_id", _SKETCH_PRECISION_BITS).alias("clients"),
    )
    # An unpartitioned window is safe here: it sees one sketch per day regardless of event volume.
    date_window = Window.orderBy(F.unix_date("sent_on"))

    def estimate_clients_since(start_offset_days: int):
        merged_sketch = F.hll_union_agg("clients").over(
            date_window.rangeBetween(start_offset_days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_df.select(
        "sent_on",
        "n_events",
        F.hll_sketch_estimate("clients").alias("day_clients"),
        estimate_clients_since(-6).alias("week_clients"),
        estimate_clients_since(Window.unboundedPreceding).alias("total_clients"),
    )
