"""Trends, items, persons, words and visits on small made-up tables, against rows worked out by hand."""

import math
import random
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.operators.ranks import exact_median, order_statistics
from marketlens.plans import items, persons, service, trends, visits, words

NAN = float("nan")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def orders(spark):
    made = [
        ("o1", "c1", "delivered", datetime(2024, 1, 31, 23), datetime(2024, 2, 3), datetime(2024, 2, 2)),
        ("o2", "c2", "delivered", datetime(2024, 1, 5), datetime(2024, 1, 6), datetime(2024, 1, 6)),
        ("o3", "c1", "canceled", datetime(2024, 1, 9), None, datetime(2024, 1, 20)),
        ("o4", "c1", "delivered", datetime(2024, 4, 1), None, datetime(2024, 4, 9)),
        ("o5", "c3", "delivered", datetime(2024, 4, 2), datetime(2024, 4, 4), datetime(2024, 4, 9)),
        ("o6", None, "delivered", datetime(2024, 4, 2), datetime(2024, 4, 4), datetime(2024, 4, 9)),
    ]
    return spark.createDataFrame(
        made,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    )


@pytest.fixture(scope="module")
def customers(spark):
    # c1 and c3 are accounts of one person, and c2 comes twice.
    made = [("c1", "p1", "SP", 1000), ("c2", "p2", "RJ", 2000), ("c2", "p2", "RJ", 2000), ("c3", "p1", None, 3000)]
    return spark.createDataFrame(made, "customer_id string, customer_unique_id string, customer_state string, customer_zip_code_prefix long")


@pytest.fixture(scope="module")
def payments(spark):
    made = [("o1", 1, 100.0), ("o1", 2, NAN), ("o2", 1, 50.0), ("o2", 1, 50.0), ("o3", 1, 999.0), ("o5", 1, 30.0)]
    return spark.createDataFrame(made, "order_id string, payment_sequential int, payment_value double")


@pytest.fixture(scope="module")
def sold(spark):
    made = [
        ("o1", 1, "x", "s1", 12.0, 2.0), ("o1", 2, "x", "s1", None, 2.0), ("o2", 1, "x", "s1", 10.0, 1.0), ("o2", 1, "x", "s1", 10.0, 1.0),
        ("o2", 2, "y", "s2", 5.0, NAN), ("o4", 1, "x", "s1", 9.0, 1.0), ("o5", 1, "y", "s1", 0.0, 0.0), ("o3", 1, "x", "s1", 1.0, 1.0),
    ]
    return spark.createDataFrame(made, "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")


def test_months_without_orders_are_listed(spark, orders, payments):
    reviews = spark.createDataFrame([("o1", 5), ("o1", 2), ("o2", None), ("o9", 1)], "order_id string, review_score int")
    assert rows(trends.monthly_kpi_trend(orders, payments, reviews)) == [
        (date(2024, 1, 1), 3, 200.0, None, 1 / 3, 1 / 2, 3.5),
        (date(2024, 2, 1), 0, 0.0, -100.0, None, None, None),
        (date(2024, 3, 1), 0, 0.0, None, None, None, None),
        (date(2024, 4, 1), 3, 30.0, None, 0.0, 0.0, None),
    ]


def test_days_and_months_are_those_of_utc(spark, orders, payments, customers):
    reviews = spark.createDataFrame([], "order_id string, review_score int")
    here = [rows(trends.monthly_kpi_trend(orders, payments, reviews)), rows(service.delivery_delay_by_state(orders, customers))]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        there = [rows(trends.monthly_kpi_trend(orders, payments, reviews)), rows(service.delivery_delay_by_state(orders, customers))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert here == there


def test_accounts_of_a_person_count_together(orders, customers):
    january, april = date(2024, 1, 1), 3
    assert rows(trends.customer_cohort_retention(orders, customers)) == [(january, 0, 2, 2, 1.0), (january, april, 2, 1, 0.5)]


def test_subtotals_add_up(spark, orders, sold, customers):
    products = spark.createDataFrame([("x", "b"), ("x", "a"), ("x", None), ("y", "none")], "product_id string, product_category_name string")
    names = spark.createDataFrame([("a", "Y"), ("b", "X")], "product_category_name string, product_category_name_english string")
    found = trends.sales_subtotals(orders, sold, customers, products, names).collect()
    total = {(r.by_state, r.by_category, r.by_month): 0.0 for r in found}
    for r in found:
        total[r.by_state, r.by_category, r.by_month] += r.item_value
    assert len(total) == 8 and set(total.values()) == {42.0}
    by_state = {r.customer_state: (r.item_count, r.item_value) for r in found if (r.by_state, r.by_category, r.by_month) == (True, False, False)}
    assert by_state == {"SP": (3, 26.0), "RJ": (2, 16.0), None: (1, 0.0)}
    by_category = {r.product_category_name_english: r.item_count for r in found if (r.by_state, r.by_category, r.by_month) == (False, True, False)}
    assert by_category == {"X": 4, None: 2}


def test_prices_compare_with_the_previous_sale(orders, sold):
    found = {(r.order_id, r.order_item_id): (r.previous_sold_at, r.previous_price, r.change_pct) for r in items.item_price_changes(orders, sold).collect()}
    assert found == {
        ("o2", 1): (None, None, None),
        ("o1", 1): (datetime(2024, 1, 5), 10.0, 20.0),
        ("o1", 2): (datetime(2024, 1, 5), 10.0, None),
        ("o4", 1): (datetime(2024, 1, 31, 23), 12.0, -25.0),
        ("o2", 2): (None, None, None),
        ("o5", 1): (datetime(2024, 1, 5), 5.0, -100.0),
    }


def test_prices_within_a_day_and_at_one_moment(spark):
    times = [datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 10), datetime(2024, 1, 3)]
    made = [(f"o{k}", "c", "delivered", at) for k, at in enumerate(times)]
    orders = spark.createDataFrame(made, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp")
    priced = [("o0", 1, "x", 4.0), ("o1", 1, "x", 3.0), ("o2", 1, "x", 2.0), ("o3", 1, "x", None), ("o4", 1, "x", 1.0)]
    sold = spark.createDataFrame(priced, "order_id string, order_item_id int, product_id string, price double")
    found = {r.order_id: r.previous_price for r in items.item_price_changes(orders, sold).collect()}
    assert found == {"o0": None, "o1": 4.0, "o2": 4.0, "o3": 2.0, "o4": 2.0}


def test_shipping_lanes(spark, orders, sold, customers):
    sellers = spark.createDataFrame([("s1", "SP", 1000), ("s2", None, 1000)], "seller_id string, seller_state string, seller_zip_code_prefix long")
    # The prefix 2000 lies a quarter of the equator away; one of its points is far off.
    points = [(1000, 0.0, 0.0), (2000, 0.0, 90.0), (2000, 0.0, 90.0), (2000, 80.0, -170.0)]
    places = spark.createDataFrame(points, "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double")
    lanes = {(r.seller_state, r.customer_state): tuple(r)[2:] for r in items.state_shipping_lanes(orders, sold, sellers, customers, places).collect()}
    assert lanes.keys() == {("SP", "SP"), ("SP", "RJ")}
    count, located, freight, distance, days = lanes["SP", "RJ"]
    assert (count, located, freight, days) == (1, 1, 1.0, 1.0) and distance == pytest.approx(6371 * math.pi / 2)
    assert lanes["SP", "SP"][:4] == (3, 3, 5 / 3, 0.0) and lanes["SP", "SP"][4] == pytest.approx(2 + 1 / 24)


def test_products_bought_together(orders, sold):
    assert rows(items.products_bought_together(orders, sold)) == [("x", "y", 1, 3, 2, 1 * 4 / (3 * 2))]


def test_person_scores(orders, payments, customers):
    found = {r.customer_unique_id: tuple(r)[2:] for r in persons.customer_rfm_scores(orders, payments, customers).collect()}
    # The payments of p2 count once for each of its two account rows.
    assert found == {"p1": (3, 130.0, 3, 3, 1), "p2": (1, 200.0, 1, 1, 3)}


def test_complaint_words(spark):
    made = [(1, "Ruim", "Não GOSTEI, não!"), (5, None, "gostei\r\nmuito"), (2, None, "123 !"), (None, "ruim", None), (4, "muito", "bom")]
    reviews = spark.createDataFrame(made, "review_score int, review_comment_title string, review_comment_message string")
    assert rows(words.review_complaint_words(reviews)) == [
        ("bom", 1, 0, 0.0, 0.0), ("gostei", 2, 1, 0.5, 1.5), ("muito", 2, 0, 0.0, 0.0), ("não", 1, 1, 1.0, 3.0), ("ruim", 1, 1, 1.0, 3.0),
    ]


def test_visits_last_over_midnight(spark):
    def at(day, hour, minute):
        return datetime(2024, 1, day, hour, minute)

    made = [
        (1, at(1, 23, 50), 7, "view", None), (2, at(2, 0, 19), 7, "purchase", 5.0), (2, at(2, 0, 19), 7, "purchase", 5.0), (2, at(2, 0, 19), 7, None, 5.0),
        (3, at(2, 0, 49), 7, "purchase", NAN), (4, at(2, 0, 49), 8, "view", 1.0), (5, None, 8, "view", 1.0), (6, at(2, 9, 0), None, "view", 1.0),
    ]
    events = spark.createDataFrame(made, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")
    assert rows(visits.user_visits(events)) == [
        (7, at(1, 23, 50), at(2, 0, 19), 3, 1, 5.0), (7, at(2, 0, 49), at(2, 0, 49), 1, 1, 0.0), (8, at(2, 0, 49), at(2, 0, 49), 1, 0, 0.0),
    ]


def test_order_statistics_equal_a_sort(spark):
    chosen = random.Random(5)
    values = [(k % 3, None if chosen.random() < 0.05 else round(chosen.gauss(0, 3), 1)) for k in range(999)] + [(9, 4.5)]
    frame = spark.createDataFrame(values, "key int, value double")
    kept = {key: sorted(v for k, v in values if k == key and v is not None) for key in (0, 1, 2, 9)}
    assert dict(rows(exact_median(frame, ["key"], "value", 0.5))) == {key: pytest.approx(statistics.median(v)) for key, v in kept.items()}
    ends = order_statistics(frame, ["key"], "value", F.lit(2.0), F.array(F.lit(0).cast("long"), F.col("total") - 1))
    assert {(r.key, r.nth): r.value for r in ends.collect()} == {(k, n): v[-n] for k, v in kept.items() for n in (0, 1)}
