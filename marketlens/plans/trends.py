"""How the marketplace develops: KPIs by month, returning customers, and sales by every split of a dashboard.

Months are calendar months in UTC. Results hold a row per month, cohort or
dashboard cell, so they are small however many orders there are; sums of money
are exact decimals until the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flag, money, money_to_double, status_in, utc_date, utc_month
from marketlens.model import DELIVERED_STATUS, FAILED_STATUSES
from marketlens.plans.sales import order_payment_totals


def monthly_kpi_trend(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per month from the first to the last purchase, months without orders included.

    Payments, deliveries and reviews belong to the month their order was bought.
    Each of them is summed per order before it meets the orders. The change of
    sales is a percentage of the previous month's, and missing where that was 0.
    """
    delivered = F.col("order_status") == DELIVERED_STATUS
    arrived = delivered & F.col("order_delivered_customer_date").isNotNull()
    late = arrived & (utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date"))
    dated = orders.select(
        "order_id",
        utc_month("order_purchase_timestamp").alias("month"),
        flag(delivered).alias("delivered"),
        flag(status_in("order_status", FAILED_STATUSES)).alias("failed"),
        flag(arrived).alias("arrived"),
        flag(late).alias("late"),
    )
    counts = dated.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("failed", "arrived", "late")])
    paid = (
        order_payment_totals(payments)
        .join(dated.where("delivered = 1").select("order_id", "month"), "order_id")
        .groupBy("month")
        .agg(F.sum("order_value").alias("paid"))
    )
    scores = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("stars"), F.count(F.lit(1)).alias("reviews"))
        .join(dated.select("order_id", "month"), "order_id")
        .groupBy("month")
        .agg(F.sum("stars").alias("stars"), F.sum("reviews").alias("reviews"))
    )
    calendar = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = calendar.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    rows = months.join(counts, "month", "left").join(paid, "month", "left").join(scores, "month", "left")
    value = F.coalesce("paid", F.lit(0))
    # One row per month: the window over all of them stays small.
    before = F.lag("payment_value").over(Window.orderBy("month"))
    return (
        rows.withColumn("payment_value", money_to_double(value))
        .select(
            "month",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("order_count"),
            "payment_value",
            (F.try_divide(F.col("payment_value") - before, before) * 100).alias("sales_change_pct"),
            F.try_divide("failed", "orders").alias("failed_share"),
            F.try_divide("late", "arrived").alias("late_share"),
            F.try_divide("stars", "reviews").alias("mean_review_score"),
        )
        .orderBy("month")
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons by the month of their first delivered order, and how many of them buy again later.

    A person's accounts count together. Each account is reduced to the months it
    bought in before it meets its person, so neither a busy account nor repeated
    customer rows weigh anything, and a person has at most a row per month.
    """
    bought = (
        orders.where((F.col("order_status") == DELIVERED_STATUS) & F.col("customer_id").isNotNull())
        .select("customer_id", utc_month("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    accounts = customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null").distinct()
    persons = bought.join(accounts, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return (
        active.withColumn("cohort_size", size)
        .select("cohort_month", "months_since", "cohort_size", "active_persons", (F.col("active_persons") / F.col("cohort_size")).alias("retention"))
        .orderBy("cohort_month", "months_since")
    )


def delivered_items(orders: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """Each item of a delivered order once, with ``customer_id``, ``sold_at`` and the given item columns.

    Rows that share order and item number are copies.
    """
    bought = orders.where(F.col("order_status") == DELIVERED_STATUS).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("sold_at")
    )
    return items.select("order_id", "order_item_id", *columns).dropDuplicates(["order_id", "order_item_id"]).join(bought, "order_id")


def account_rows(customers: DataFrame, *columns: str) -> DataFrame:
    """Each account once, with the given columns; rows that share an account are copies."""
    return customers.select("customer_id", *columns).where("customer_id is not null").dropDuplicates(["customer_id"])


def sales_subtotals(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Delivered item value by customer state, English category and month, with every subtotal.

    ``by_state``, ``by_category`` and ``by_month`` tell what a row is split by. In
    a column that it is split by, NULL means unknown. A product with several
    categories counts under the English name that sorts first. Items are summed
    per product, account and month first, and the eight splits are made from the
    sums per state, category and month.
    """
    zero = F.lit(0)
    value = F.coalesce(money("price"), zero) + F.coalesce(money("freight_value"), zero)

    def summed(frame: DataFrame, *keys: str) -> DataFrame:
        return frame.groupBy(*keys).agg(F.sum("item_count").alias("item_count"), F.sum("item_value").alias("item_value"))

    lines = delivered_items(orders, items, "product_id", "price", "freight_value").select(
        "customer_id", "product_id", utc_month("sold_at").alias("month"), F.lit(1).alias("item_count"), value.alias("item_value")
    )
    names = products.join(translation, "product_category_name").groupBy("product_id").agg(F.min("product_category_name_english").alias("product_category_name_english"))
    by_state = summed(summed(lines, "customer_id", "product_id", "month").join(account_rows(customers, "customer_state"), "customer_id", "left"), "customer_state", "product_id", "month")
    cells = summed(by_state.join(names, "product_id", "left"), "customer_state", "product_category_name_english", "month")
    split = ("customer_state", "product_category_name_english", "month")
    return (
        cells.cube(*split)
        .agg(
            *[(F.grouping(c) == 0).alias(flag_name) for c, flag_name in zip(split, ("by_state", "by_category", "by_month"))],
            F.sum("item_count").cast("bigint").alias("item_count"),
            money_to_double(F.sum("item_value")).alias("item_value"),
        )
        .select("by_state", "by_category", "by_month", *split, "item_count", "item_value")
        .where("item_count is not null")
    )
