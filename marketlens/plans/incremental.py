"""Delivered sales per state maintained by adding new orders instead of recomputing.

Each run counts the delivered orders that no earlier run has counted, and
records two things in one committed write below ``<root>/run=<n>/``: exact sums
per state, and the ids of the orders in them. An order that arrives late, or is
delivered only after its month was first counted, is thus counted by the next
run, and an order that comes again changes nothing. Because money is an exact
decimal, the merged sums equal a full recompute.

A run that stops before its write is committed leaves no record; the next run
takes its number and counts the same orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money_to_double
from marketlens.model import DELIVERED_STATUSES
from marketlens.plans import sales

LEDGER = "customer_state string, payment_value decimal(38,6), order_id string, purchase_month string, run int, kind string"
UNDATED = "undated"


def _recorded(spark: SparkSession, root: str, run: int) -> bool:
    """True when a run's record was committed (its success marker exists)."""
    try:
        spark.read.format("text").load(f"{root.rstrip('/')}/run={run}/_SUCCESS")
        return True
    except AnalysisException as error:
        if (error.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return False
        raise


def _ledger(spark: SparkSession, root: str, runs: int, kind: str) -> DataFrame:
    """One kind of rows, ``sum`` or ``order``, of the first ``runs`` runs."""
    if not runs:
        return spark.createDataFrame([], LEDGER)
    paths = [f"{root.rstrip('/')}/run={k}" for k in range(runs)]
    return spark.read.schema(LEDGER).option("basePath", root).parquet(*paths).where(F.col("kind") == kind)


def _run_count(spark: SparkSession, root: str) -> int:
    run = 0
    while _recorded(spark, root, run):
        run += 1
    return run


def purchase_month(orders: DataFrame) -> DataFrame:
    """Orders with their UTC purchase month as ``yyyy-MM``, null without a purchase time."""
    month = F.date_format(F.to_utc_timestamp(F.col("order_purchase_timestamp"), F.current_timezone()), "yyyy-MM")
    return orders.withColumn("purchase_month", month)


def _month_start(month: str, later: int = 0) -> dt.datetime:
    year, number = (int(part) for part in month.split("-"))
    years, place = divmod(number - 1 + later, 12)
    return dt.datetime(year + years, place + 1, 1, tzinfo=dt.timezone.utc)


def orders_of_months(orders: DataFrame, months: Iterable[str]) -> DataFrame:
    """The orders bought in the given UTC months; ``undated`` stands for orders without a purchase time.

    Months that follow each other become one range of purchase times, which the
    file scan can use to skip data.
    """
    bought = F.col("order_purchase_timestamp")
    chosen = F.lit(False)
    dated = sorted({m for m in months if m != UNDATED})
    while dated:
        count = 1
        while count < len(dated) and _month_start(dated[0], count) == _month_start(dated[count]):
            count += 1
        chosen = chosen | ((bought >= F.lit(_month_start(dated[0]))) & (bought < F.lit(_month_start(dated[0], count))))
        dated = dated[count:]
    return orders.where(chosen | bought.isNull() if UNDATED in months else chosen)


def apply_orders(spark: SparkSession, root: str, orders: DataFrame, payments: DataFrame, customers: DataFrame) -> list[str]:
    """Count the delivered orders that are not counted yet; the months they were bought in.

    Orders without a purchase time are counted too, as month ``undated``. Only
    the payments of the new orders are added up.
    """
    run = _run_count(spark, root)
    counted = _ledger(spark, root, run, "order").select("order_id")
    delivered = purchase_month(orders).where(F.col("order_status").isin(*DELIVERED_STATUSES))
    fresh = delivered.select("order_id", "customer_id", "order_status", "purchase_month").join(counted, "order_id", "left_anti")
    if fresh.isEmpty():
        return []
    paid = payments.join(fresh.select("order_id"), "order_id", "left_semi")
    sums = sales.state_sales_exact(fresh, paid, customers)
    empty = {"customer_state": "string", "payment_value": "decimal(38,6)", "order_id": "string", "purchase_month": "string"}

    def rows(frame: DataFrame, kind: str) -> DataFrame:
        columns = [(F.col(c) if c in frame.columns else F.lit(None)).cast(t).alias(c) for c, t in empty.items()]
        return frame.select(*columns, F.lit(kind).alias("kind"))

    ids = fresh.select("order_id", F.coalesce("purchase_month", F.lit(UNDATED)).alias("purchase_month"))
    record = rows(sums, "sum").unionByName(rows(ids, "order"))
    record.write.mode("overwrite").partitionBy("kind").parquet(f"{root.rstrip('/')}/run={run}")
    months = _ledger(spark, root, run + 1, "order").where(F.col("run") == run).select("purchase_month").distinct()
    return sorted(r.purchase_month for r in months.collect())


def apply_monthly(
    spark: SparkSession,
    root: str,
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    months: Iterable[str] | None = None,
) -> list[str]:
    """Count what is new in the given months, or in all of them, in one pass; the months with new orders."""
    batch = orders if months is None else orders_of_months(orders, list(months))
    return apply_orders(spark, root, batch, payments, customers)


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals per state: the merge of every recorded run."""
    return (
        _ledger(spark, root, _run_count(spark, root), "sum")
        .groupBy("customer_state")
        .agg(money_to_double(F.sum("payment_value")).alias("payment_value"))
        .orderBy(F.desc("payment_value"), F.asc("customer_state"))
    )
