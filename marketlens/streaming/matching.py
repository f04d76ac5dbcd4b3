"""Match orders with their payments while both arrive as streams.

Either side may come first, and nothing is ever too late: the state store keeps
each order's status and its different payments. Every micro-batch writes the
orders that it changed to a folder of its own, so a batch that is repeated after
a stop replaces itself, and readers take the latest version of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import money, money_to_double

PAID, UNPAID, UNKNOWN = "paid", "unpaid", "unknown order"


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id, from both streams so far: whether it is an order, its status, and its payments once each.

    Payments that share order and number are copies.
    """
    payment = F.struct("payment_sequential", money("payment_value").alias("value"))
    arrived = orders.select("order_id", F.lit(True).alias("known"), "order_status").unionByName(
        payments.select("order_id", payment.alias("payment")), allowMissingColumns=True
    )
    return arrived.where("order_id is not null").groupBy("order_id").agg(
        F.coalesce(F.bool_or("known"), F.lit(False)).alias("known"), F.max("order_status").alias("order_status"), F.collect_set("payment").alias("payments")
    )


def start_match(matches: DataFrame, table_path: str, checkpoint_path: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the matches at ``table_path`` up to date; without ``processing_time``, take what has landed and stop."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = matches.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write_changes)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order id found in either stream: paid, unpaid or of an unknown order, and what was paid."""
    changes = spark.read.parquet(table_path)
    latest = changes.groupBy("order_id").agg(F.max_by(F.struct("known", "order_status", "payments"), "batch").alias("now")).select("order_id", "now.*")
    paid = F.aggregate("payments", F.lit(0).cast("decimal(38,6)"), lambda total, p: (total + F.coalesce(p["value"], F.lit(0))).cast("decimal(38,6)"))
    return latest.select(
        "order_id",
        F.when(~F.col("known"), UNKNOWN).when(F.size("payments") > 0, PAID).otherwise(UNPAID).alias("match"),
        "order_status",
        F.size("payments").cast("bigint").alias("payment_count"),
        money_to_double(paid).alias("paid_value"),
    )
