"""A small hand-built marketplace that hits every null, duplicate and rate rule.

All ids and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ORDERS = [
    ("o1", "c1", "delivered"),
    ("o2", "c2", "delivered"),
    ("o3", "c3", "delivered"),
    ("o4", "c4", "delivered"),
    ("o5", "c5", "delivered"),
    ("o6", "c9", "delivered"),
    ("o7", "c1", "canceled"),
    ("o8", "c3", "unavailable"),
    ("o9", "c4", "shipped"),
    ("o10", "c4", None),
    ("o11", "c5", "canceled"),
]
PAYMENTS = [
    ("o1", 1, 60.0),
    ("o1", 2, 40.0),
    ("o2", 1, 50.0),
    ("o3", 1, 30.0),
    ("o4", 1, 120.0),
    ("o6", 1, 500.0),
    ("o7", 1, 999.0),
]
ITEMS = [
    ("o1", 1, "p1", "s1"),
    ("o1", 2, "p1", "s1"),
    ("o2", 1, "p2", "s2"),
    ("o3", 1, "p5", "s1"),
    ("o4", 1, "p6", "s2"),
    ("o5", 1, "p7", "s3"),
    ("o7", 1, "p1", "s1"),
    ("o7", 2, "p2", "s2"),
    ("o7", 3, "p2", "s2"),
    ("o8", 1, "p3", "s3"),
    ("o9", 1, "p4", "s3"),
    ("o10", 1, "p4", "s3"),
]
CUSTOMERS = [
    ("c1", "u1", "SP"),
    ("c2", "u1", "SP"),
    ("c3", "u2", "SP"),
    ("c4", "u1", "RJ"),
    ("c5", "u3", "MG"),
]
PRODUCTS = [
    ("p1", "ka"),
    ("p2", "kb"),
    ("p3", "kc"),
    ("p4", "kd"),
    ("p5", "ke"),
    ("p6", None),
    ("p7", "kx"),
]
TRANSLATION = [("ka", "A"), ("kb", "B"), ("kc", "C"), ("kd", "D"), ("ke", "E")]

SCHEMAS = {
    "orders": "order_id string, customer_id string, order_status string",
    "payments": "order_id string, payment_sequential int, payment_value double",
    "items": "order_id string, order_item_id int, product_id string, seller_id string",
    "customers": "customer_id string, customer_unique_id string, customer_state string",
    "products": "product_id string, product_category_name string",
    "translation": "product_category_name string, product_category_name_english string",
}


def frames(spark: SparkSession, **overrides):
    data = {
        "orders": ORDERS,
        "payments": PAYMENTS,
        "items": ITEMS,
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "translation": TRANSLATION,
    }
    data.update(overrides)
    return {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in data.items()}
