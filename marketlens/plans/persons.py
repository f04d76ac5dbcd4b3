"""Whom to reward and whom to win back: scores of persons by recency, frequency and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flag
from marketlens.model import DELIVERED_STATUS
from marketlens.operators.ranks import order_statistics
from marketlens.plans.sales import person_totals
from marketlens.plans.trends import account_rows

SCORES = 5

#: Measures by score, and the width of the cells in which their bounds are looked for: a day, an order, one unit of money.
MEASURES = {"recency": ("bought_at", 86_400_000_000), "frequency": ("order_count", 1), "spend": ("cents", 100)}


def customer_rfm_scores(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Every person with a delivered order: latest purchase, orders and spend, each scored from 1 to 5.

    A score tells how many fifths of all persons have a strictly lower value, so
    equal values share a score. It needs only the four values that bound the
    fifths of each measure; these are found without sorting all persons.
    """
    accounts = account_rows(customers, "customer_unique_id").where("customer_unique_id is not null")
    bought = (
        orders.where(F.col("order_status") == DELIVERED_STATUS)
        .groupBy("customer_id")
        .agg(F.max("order_purchase_timestamp").alias("last_order_at"), F.count(F.lit(1)).alias("order_count"))
        .join(accounts, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("last_order_at").alias("last_order_at"), F.sum("order_count").alias("order_count"))
    )
    spend = person_totals(orders, payments, customers).select("customer_unique_id", F.col("customer_lifetime_value").alias("spend"))
    persons = (
        bought.join(spend, "customer_unique_id")
        .withColumn("bought_at", F.unix_micros("last_order_at"))
        .withColumn("cents", F.round(F.col("spend").cast("decimal(38,6)") * 100).cast("bigint"))
    )

    measured = persons.select(
        F.inline(F.array(*[F.struct(F.lit(score).alias("score"), F.col(c).alias("measure"), F.lit(width).cast("bigint").alias("width")) for score, (c, width) in MEASURES.items()]))
    )
    # A value is in the fifth number k, from 0, if at least k fifths of all persons are below it.
    last_below = F.array(*[F.expr(f"cast(ceil(total * {k} / {SCORES}) as bigint) - 1") for k in range(1, SCORES)])
    bounds = order_statistics(measured, ["score", "width"], "measure", F.col("width"), last_below)

    def score(name: str) -> Column:
        below = bounds.where(F.col("score") == name).select(F.sort_array(F.collect_list("value"))).scalar()
        return sum((flag(below[k] < F.col(MEASURES[name][0])) for k in range(SCORES - 1)), F.lit(1)).alias(f"{name}_score")

    return persons.select("customer_unique_id", "last_order_at", "order_count", "spend", *[score(name) for name in MEASURES])
