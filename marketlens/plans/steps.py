"""The intermediate row sets of the KPI pipelines, as jobs of their own.

Analysts inspect these when a KPI looks wrong: which orders count as
delivered, how delivered orders meet their payments, how every order meets
its items and their products, and the maxima the scaled state measures are
divided by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null
from marketlens.model import DELIVERED_STATUS
from marketlens.operators import left_join
from marketlens.plans import sales


def delivered_order_rows(orders: DataFrame, status: str = DELIVERED_STATUS) -> DataFrame:
    """Every column of the orders whose status is exactly ``status``."""
    return orders.where(F.col("order_status") == status)


def delivered_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders with each payment row; an unpaid order keeps one row."""
    pay = payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        nan_to_null("payment_value").alias("payment_value"),
    )
    return left_join(sales.delivered_orders(orders), pay, "order_id")


def order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders of every status with each item row; an order without items keeps one row."""
    return left_join(
        orders.select("order_id", "customer_id", "order_status"),
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price"),
        "order_id",
    )


def order_item_products(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`order_items` extended by each matching product row's category."""
    return order_items(orders, items).join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )


def state_value_maxima(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """The largest mean lifetime value and person count over states: the scaling divisors."""
    stats = sales.state_value_stats(orders, payments, customers).where(F.col("customer_count") > 0)
    return stats.agg(
        F.max("avg_customer_value").alias("max_avg_customer_value"),
        F.max("customer_count").alias("max_customer_count"),
    )
