"""Apply the per-client quota to stored data and report on its effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmatch.operators.events import parse_events
from riskmatch.operators.joins import join_skewed
from riskmatch.operators.per_key import DEFAULT_QUOTA, apply_quota, top_n_per_key
from riskmatch.operators.scoring import with_features
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import stage


def first_requests_per_client(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Return each client's first `quota` requests by id, for historical data without messages."""
    return apply_quota(
        Dataset(spark, data_dir)["needs"].select("id", "client_id"), quota, order="id"
    )


def quota_usage(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Report admitted, dropped and wasted events per client, and when the quota was exhausted.

    A slot is wasted if it was used by a duplicate, an unknown id or an unscorable request.
    """
    data = Dataset(spark, data_dir)
    events_df = stage(parse_events(data["notifications"]))
    exhausted_at = F.max(F.when(F.col("slot") == quota, F.col("sent_at"))).alias(
        "exhausted_at"
    )
    admitted_df = (
        apply_quota(events_df, quota).groupBy("client_id", "id").agg(exhausted_at)
    )
    scorable_df = with_features(data["needs"]).select(
        "id", F.lit(True).alias("scorable")
    )
    usage_df = join_skewed(stage(admitted_df), scorable_df, ["id"], "client_id", "left")
    n_events = F.count("seq")
    n_admitted = F.least(F.count("seq"), F.lit(quota))
    return (
        events_df.select("client_id", "seq")
        .unionByName(usage_df, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            n_events.alias("n_events"),
            n_admitted.alias("n_admitted"),
            (n_events - n_admitted).alias("n_dropped"),
            (n_admitted - F.count("scorable")).alias("n_wasted"),
            F.max("exhausted_at").alias("exhausted_at"),
        )
    )


def quota_what_if(spark: SparkSession, data_dir: str, max_quota: int = 20) -> DataFrame:
    """Simulate the admitted and dropped event counts for every quota from 1 to `max_quota`.

    To help choose a limit, also reports how many clients each quota would cap and how many stored
    requests it would admit.
    """
    data = Dataset(spark, data_dir)
    events_df = stage(parse_events(data["notifications"]).drop("sent_at"))
    slot, quota = F.col("slot"), F.col("quota")
    # Keep one extra slot to detect the clients that the largest quota would cap.
    slot_counts_df = apply_quota(events_df, max_quota + 1).groupBy("id", "slot").count()
    known_ids_df = data["needs"].select("id", F.lit(True).alias("known"))
    is_first_use = slot == F.min(slot).over(Window.partitionBy("id"))
    slot_totals_df = (
        slot_counts_df.join(known_ids_df, "id", "left")
        .withColumn("brings_request", F.col("known") & is_first_use)
        .groupBy("slot")
        .agg(
            F.sum("count").alias("n_events"),
            F.count_if("brings_request").alias("n_ids"),
        )
        .unionByName(
            events_df.agg(F.count("*").alias("n_all")), allowMissingColumns=True
        )
    )
    n_admitted = F.zeroifnull(F.sum(F.when(slot <= quota, F.col("n_events"))))
    return (
        slot_totals_df.withColumn(
            "quota", F.explode(F.sequence(F.lit(1), F.lit(max_quota)))
        )
        .groupBy("quota")
        .agg(
            n_admitted.alias("n_admitted"),
            (F.sum("n_all") - n_admitted).alias("n_dropped"),
            F.sum(F.when(slot == quota + 1, F.col("n_events"))).alias(
                "n_capped_clients"
            ),
            F.sum(F.when(slot <= quota, F.col("n_ids"))).alias("n_requests"),
        )
        .fillna(0)
    )


def quota_order_audit(
    spark: SparkSession, data_dir: str, quota: int = DEFAULT_QUOTA
) -> DataFrame:
    """Find events that were admitted or dropped only because messages arrived out of order.

    Ranking all events of a high-volume client would sort them in a single task. Instead, compare
    the first `quota` events by arrival and by send time, then rank only the mismatches by counting
    the events that precede them.
    """
    events_df = stage(parse_events(Dataset(spark, data_dir)["notifications"]))
    by_arrival_df = top_n_per_key(events_df, ["client_id"], ["seq"], quota, "slot")
    by_send_time_df = top_n_per_key(
        events_df, ["client_id"], ["sent_at", "seq"], quota, "slot"
    )
    mismatched_df = (
        by_arrival_df.unionByName(by_send_time_df)
        .groupBy("client_id", "seq", "id", "sent_at")
        .count()
        .where(F.col("count") == 1)
    )
    client_events_df = events_df.selectExpr(
        "client_id", "seq AS rival_seq", "sent_at AS rival_at"
    )
    sent_earlier_sql = "rival_at < sent_at OR (rival_at = sent_at AND rival_seq <= seq)"
    # Each client has at most 2 * quota mismatched events, which bounds the join fan-out.
    return (
        join_skewed(client_events_df, mismatched_df, ["client_id"], "rival_seq")
        .groupBy("seq", "id", "client_id")
        .agg(
            F.expr("count_if(rival_seq <= seq)").alias("slot_by_arrival"),
            F.expr(f"count_if({sent_earlier_sql})").alias("slot_by_time"),
        )
    )
