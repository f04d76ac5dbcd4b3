"""KPIs kept current while orders or order items arrive as a stream.

The arriving table is joined to the static ones in each micro-batch and the
counts or exact sums are kept in Spark's checkpointed state store, keyed by
the KPI's group.  Each micro-batch writes the complete current result as a new
version of a Parquet table. Readers take the latest complete version, so they
always find the KPI over everything received so far, also while the next one is written.  On restart from the same checkpoint,
state and source progress resume together: nothing is counted twice.

Money is summed as an exact decimal, so the final result does not depend on the
arrival order or the batch sizes and equals the batch KPI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import failure_rate, flag, money, money_to_double
from marketlens.model import DELIVERED_STATUS, DELIVERED_STATUSES, FAILED_STATUSES
from marketlens.sources.versions import latest_version, remove_folder

KEPT_VERSIONS = 3


def order_status_counts_stream(orders: DataFrame) -> DataFrame:
    """Running count of orders per exact status (NULL is a group)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def sales_by_state_stream(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Running exact delivered sales per state; orders stream, the rest static."""
    pay = payments.select("order_id", money("payment_value").alias("value"))
    cust = customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    paid = (
        orders.where(F.col("order_status") == DELIVERED_STATUS)
        .select("order_id", "customer_id")
        .join(pay, "order_id", "left")
        .join(cust, "customer_id")
    )
    return paid.groupBy("customer_state").agg(F.sum("value").alias("payment_value"))


def _flags(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        flag(F.col("order_status").isin(list(FAILED_STATUSES))).alias("is_failed"),
        flag(F.col("order_status").isin(list(DELIVERED_STATUSES))).alias("is_delivered"),
    )


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("is_failed").cast("bigint").alias("is_failed"),
        F.sum("is_delivered").cast("bigint").alias("is_delivered"),
    )


def category_failure_counts_stream(orders, items, products, translation) -> DataFrame:
    """Running failed and delivered lines per English category; orders stream."""
    lines = (
        _flags(orders)
        .join(items.select("order_id", "product_id"), "order_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .join(
            translation.select("product_category_name", "product_category_name_english"),
            "product_category_name",
        )
        .where(F.col("product_category_name_english").isNotNull())
    )
    return _counts(lines, "product_category_name_english")


def product_failure_counts_stream(items, orders, products) -> DataFrame:
    """Running failed and delivered lines per product; order items stream."""
    copies = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    lines = (
        items.select("order_id", "product_id")
        .where(F.col("product_id").isNotNull())
        .join(_flags(orders), "order_id")
        .join(copies, "product_id", "left")
        .select(
            "product_id",
            (F.col("is_failed") * F.coalesce("copies", F.lit(1))).alias("is_failed"),
            (F.col("is_delivered") * F.coalesce("copies", F.lit(1))).alias("is_delivered"),
        )
    )
    return _counts(lines, "product_id")


def with_rate(counts: DataFrame, key: str) -> DataFrame:
    """Streamed counts with the failure rate added, per key."""
    return counts.select(
        key, "is_failed", "is_delivered", failure_rate("is_failed", "is_delivered").alias("failed_rate_pct")
    )


def start_snapshot_sink(
    result: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``table_path`` equal to the complete current result of a streaming aggregate.

    A version that is repeated after a stop replaces itself. The last few versions
    stay for jobs that still read them; older ones of this run are removed.
    """

    written: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_path}/version={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        if len(written) > KEPT_VERSIONS:
            remove_folder(batch.sparkSession, written.pop(0))

    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_snapshot)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time or "1 minute")
    )
    return writer.start()


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete result written by :func:`start_snapshot_sink`."""
    return spark.read.parquet(latest_version(spark, table_path))


def sales_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The sales stream's table as (customer_state, payment_value double)."""
    return read_snapshot(spark, table_path).select(
        "customer_state",
        money_to_double(F.coalesce("payment_value", F.lit(0).cast("decimal(38,6)"))).alias("payment_value"),
    ).orderBy(F.desc("payment_value"), F.asc("customer_state"))
