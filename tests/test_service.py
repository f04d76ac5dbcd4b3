"""Service KPIs on small made-up tables, against values worked out by hand."""

from datetime import datetime

from marketlens.plans import service

from fixture import frames


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_delays_count_calendar_days(spark):
    due = datetime(2024, 5, 10, 0, 0)
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", datetime(2024, 5, 10, 23, 0), due),
            ("o2", "c1", "delivered", datetime(2024, 5, 13, 1, 0), due),
            ("o3", "c2", "delivered", datetime(2024, 5, 6, 9, 0), due),
            ("o4", "c2", "delivered", None, due),
            ("o5", "c2", "shipped", datetime(2024, 5, 30, 0, 0), due),
            ("o6", None, "delivered", datetime(2024, 5, 30, 0, 0), due),
        ],
        "order_id string, customer_id string, order_status string, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )
    customers = spark.createDataFrame([("c1", "SP"), ("c1", "SP"), ("c2", "RJ"), (None, "MG")], "customer_id string, customer_state string")
    assert rows(service.delivery_delay_by_state(orders, customers)) == [("RJ", 1, 0, 0.0, -4.0), ("SP", 2, 1, 0.5, 1.5)]


def test_seller_sales_count_missing_amounts_as_zero(spark):
    items = [("o1", "s1", 10.0, 1.5), ("o1", "s1", 10.0, 1.5), ("o2", "s2", None, 2.0), ("o3", "s2", float("nan"), 1.0), ("o7", "s1", 99.0, 9.0), ("o1", "s9", 5.0, 5.0)]
    items = spark.createDataFrame(items, "order_id string, seller_id string, price double, freight_value double")
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "RJ")], "seller_id string, seller_state string")
    assert rows(service.seller_sales_by_state(frames(spark)["orders"], items, sellers)) == [("RJ", 3.0), ("SP", 23.0)]


def test_a_review_counts_once_per_category(spark):
    t = frames(spark)
    reviews = spark.createDataFrame([("o1", 5), ("o7", 1), ("o7", None), ("o2", 4), ("o99", 1)], "order_id string, review_score int")
    found = service.review_score_by_category(t["orders"], t["items"], reviews, t["products"], t["translation"])
    assert rows(found) == [("A", 2, 3.0, 0.5, 50.0), ("B", 2, 2.5, 0.5, 200.0), ("C", 0, None, None, 100.0), ("D", 0, None, None, 0.0), ("E", 0, None, None, 0.0)]
