"""Serving tables updated by idempotent subscribers to the advice stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmatch.operators.joins import KeyPushdownFilter
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.reach import aggregate_product_demand
from riskmatch.operators.scoring import SCORE_COL
from riskmatch.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, build_schema
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.sources.tables import ParquetTable, Table
from riskmatch.streaming.advice import AdviceStream, dataset_job, replay_through
from riskmatch.streaming.batches import BatchHandler


class ClientAdvice:
    """Maintains the latest advice and the advice count per client."""

    SCHEMA = build_schema(
        client_id=LONG,
        n_advised=LONG,
        seq=LONG,
        id=LONG,
        risk_propensity=DOUBLE,
        n_products=LONG,
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, self.SCHEMA, ["client_id"])

    def __call__(self, advice: DataFrame, batch: str) -> None:
        updates_df = advice.withColumn("n_advised", F.lit(1)).select(self.SCHEMA.names)
        existing_df = self.table.lookup(KeyPushdownFilter(advice, "client_id"))
        existing_df = existing_df.join(updates_df, "client_id", "left_semi")
        latest_cols = (
            F.max_by(name, "seq").alias(name)
            for name in ("seq", "id", SCORE_COL, "n_products")
        )
        by_client = existing_df.unionByName(updates_df).groupBy("client_id")
        self.table.merge(
            by_client.agg(F.sum("n_advised").alias("n_advised"), *latest_cols),
            tag=batch,
        )


class ProductDemand:
    """Maintains the recommendation count and the latest `sent_at` per product."""

    SCHEMA = build_schema(product_id=LONG, n_advised=LONG, last_sent_at=TIMESTAMP_NTZ)

    def __init__(self, spark: SparkSession, path: str, products: Table):
        self.table = ParquetTable(spark, path, self.SCHEMA, ["product_id"])
        self.products = products

    def __call__(self, advice: DataFrame, batch: str) -> None:
        if advice.isEmpty():
            return
        batch_demand_df = aggregate_product_demand(
            ProductCatalogue(self.products.read()),
            advice,
            sums={"n_advised": F.lit(1)},
            maxima={"last_sent_at": F.col("sent_at")},
        )
        totals_df = (
            self.table.read()
            .unionByName(batch_demand_df)
            .groupBy("product_id")
            .agg(
                F.sum("n_advised").alias("n_advised"),
                F.max("last_sent_at").alias("last_sent_at"),
            )
        )
        self.table.replace(totals_df, tag=batch)

    def read(self) -> DataFrame:
        """Return totals for every product in the current catalogue, even if never recommended."""
        product_ids_df = self.products.read().select("product_id")
        return product_ids_df.join(self.table.read(), "product_id", "left").fillna(
            0, ["n_advised"]
        )


class ScoreMonitor:
    """Maintains score summary statistics over sliding event-time windows on `sent_at`.

    Windows are never finalised, because events can arrive arbitrarily late.
    """

    SCHEMA = build_schema(
        window_start=TIMESTAMP_NTZ,
        n_requests=LONG,
        mean_risk=DOUBLE,
        stddev_risk=DOUBLE,
        min_risk=DOUBLE,
        max_risk=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self.table = ParquetTable(spark, path, self.SCHEMA, ["window_start"])
        self.length, self.slide = length, slide

    def __call__(self, advice: DataFrame, batch: str) -> None:
        if advice.isEmpty():
            return
        batch_stats_df = (
            advice.groupBy(F.window("sent_at", self.length, self.slide))
            .agg(
                F.count("*"),
                F.avg(SCORE_COL),
                F.stddev_pop(SCORE_COL),
                F.min(SCORE_COL),
                F.max(SCORE_COL),
            )
            .withColumn("window", F.col("window.start"))
            .toDF(*self.SCHEMA.names)
        )
        n = F.col("n_requests")
        mean = F.col("mean_risk")
        stddev = F.col("stddev_risk")
        window_spec = Window.partitionBy("window_start")
        mean_diff = mean - F.sum(n * mean).over(window_spec) / F.sum(n).over(
            window_spec
        )
        # Law of total variance: within-group variance plus the variance of the group means.
        merged_stats_df = (
            self.table.read()
            .unionByName(batch_stats_df)
            .withColumn("squares", n * (stddev * stddev + mean_diff * mean_diff))
            .groupBy("window_start")
            .agg(
                F.sum(n).alias("n_requests"),
                (F.sum(n * mean) / F.sum(n)).alias("mean_risk"),
                F.sqrt(F.sum("squares") / F.sum(n)).alias("stddev_risk"),
                F.min("min_risk").alias("min_risk"),
                F.max("max_risk").alias("max_risk"),
            )
        )
        self.table.replace(merged_stats_df, tag=batch)


def stream_client_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the serving table of each client's latest advice.

    The table has one row per client and is upserted after every batch, so applications do not have
    to scan the report.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "client-advice")
    client_advice = ClientAdvice(spark, f"{work_dir}/client_advice")
    replay_through(
        dataset_job(dataset, work_dir, write_back=False, subscribers=[client_advice]),
        dataset,
    )
    return client_advice.table.read()


def stream_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the running totals per in-house product.

    Shows product managers what is being recommended. A product is counted once for each advised
    request that it matches.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "product-demand")
    demand = ProductDemand(
        spark, f"{work_dir}/product_demand", dataset.working_copy("products", work_dir)
    )
    _replay_scores_to(demand, dataset, work_dir)
    return demand.read()


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return score statistics over 24-hour windows that slide every 6 hours.

    Drift in the mean or standard deviation is an early sign of a broken input or model. Late events
    are assigned to windows by event time.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "score-monitor")
    monitor = ScoreMonitor(spark, f"{work_dir}/score_windows")
    _replay_scores_to(monitor, dataset, work_dir)
    return monitor.table.read()


def _replay_scores_to(
    subscriber: BatchHandler, dataset: Dataset, work_dir: str
) -> None:
    needs_table = dataset.working_copy("needs", work_dir)
    job = AdviceStream(
        dataset.spark,
        needs_table,
        None,
        dataset.model(),
        work_dir,
        write_back=False,
        subscribers=[subscriber],
    )
    replay_through(job, dataset)
