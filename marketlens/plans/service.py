"""Service quality and seller sales: late deliveries, review scores, where sellers sell from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flag, money, money_to_double, utc_date
from marketlens.model import DELIVERED_STATUS
from marketlens.plans.failures import category_failure_counts
from marketlens.plans.sales import delivered_orders


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, those after their estimated day, and the mean delay in days.

    Days are calendar days in UTC. Early orders have a negative delay. Repeated customer rows are copies of one
    account. Orders without a delivery date or a known state are left out.
    """
    delay = F.datediff(utc_date("order_delivered_customer_date"), utc_date("order_estimated_delivery_date"))
    arrived = orders.where((F.col("order_status") == DELIVERED_STATUS) & F.col("order_delivered_customer_date").isNotNull())
    accounts = customers.where(F.col("customer_state").isNotNull()).select("customer_id", "customer_state").distinct()
    return (
        arrived.select("customer_id", delay.alias("delay"))
        .join(accounts, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.sum(flag(F.col("delay") > 0)).cast("bigint").alias("late_orders"),
            F.avg(flag(F.col("delay") > 0)).alias("late_share"),
            F.avg("delay").alias("mean_delay_days"),
        )
    )


def seller_sales_by_state(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Price plus freight of delivered items per state of their seller.

    A missing price or freight counts as 0, and repeated item rows count again.
    Items are summed per seller before they meet the seller table.
    """
    zero = F.lit(0)
    value = F.coalesce(money("price"), zero) + F.coalesce(money("freight_value"), zero)
    per_seller = (
        items.select("order_id", "seller_id", value.alias("value"))
        .join(delivered_orders(orders).select("order_id"), "order_id")
        .groupBy("seller_id")
        .agg(F.sum("value").alias("value"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state")
        .agg(money_to_double(F.sum("value")).alias("item_value"))
    )


def review_score_by_category(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Per English category: reviews, their mean score, the share of 1 and 2 stars, and the failure rate.

    A review counts once for each category in its order, however many items of
    it the order has. A category without reviews has a count of 0 and no score.
    """
    categories = products.select("product_id", "product_category_name").join(translation, "product_category_name")
    ordered = (
        items.select("order_id", "product_id")
        .join(orders.select("order_id"), "order_id")
        .join(categories.select("product_id", "product_category_name_english").distinct(), "product_id")
        .select("order_id", "product_category_name_english")
        .distinct()
    )
    scores = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("review_score").alias("stars"),
            F.sum(flag(F.col("review_score").isin(1, 2))).alias("low"),
        )
    )
    per_category = (
        ordered.join(scores, "order_id")
        .groupBy("product_category_name_english")
        .agg(*[F.sum(c).alias(c) for c in ("reviews", "stars", "low")])
    )
    rates = category_failure_counts(orders, items, products, translation)
    return rates.join(per_category, "product_category_name_english", "left").select(
        "product_category_name_english",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("review_count"),
        (F.col("stars") / F.col("reviews")).alias("mean_review_score"),
        (F.col("low") / F.col("reviews")).alias("low_score_share"),
        "failed_rate_pct",
    )
