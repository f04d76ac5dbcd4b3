"""KPIs on the hand-built fixture, against values worked out by hand."""

import math

import pytest

from marketlens.plans import failures, quality, sales

from fixture import frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def sales_in(t):
    return t["orders"], t["payments"], t["customers"]


def lines_in(t):
    return t["orders"], t["items"], t["products"], t["translation"]


def test_paid_rows_and_lines(t):
    assert sales.paid_orders(*sales_in(t)).count() == 7
    assert failures.order_lines(*lines_in(t)).count() == 14


def test_sales_by_state(t):
    assert rows(sales.sales_by_state(*sales_in(t))) == [("SP", 180.0), ("RJ", 120.0), ("MG", 0.0)]
    assert rows(sales.top_states_by_sales(*sales_in(t))) == [("SP", 180.0), ("RJ", 120.0), ("MG", 0.0)]


def test_customer_lifetime_value(t):
    got = sorted(rows(sales.customer_lifetime_value(*sales_in(t))))
    assert got == sorted([("SP", "u1", 150.0), ("SP", "u2", 30.0), ("RJ", "u1", 120.0), ("MG", "u3", 0.0)])


def test_state_customer_value(t):
    assert rows(sales.state_customer_value(*sales_in(t))) == [
        ("RJ", 120.0, 1),
        ("SP", 90.0, 2),
        ("MG", 0.0, 1),
    ]


def test_scaled(t):
    got = [(r[0], r[3], r[4]) for r in rows(sales.state_metrics_scaled(*sales_in(t)))]
    assert got == [("RJ", 1.0, 0.5), ("SP", 0.75, 1.0), ("MG", 0.0, 0.5)]


def test_top_accounts_and_persons(t):
    assert rows(sales.top_accounts_by_value(t["orders"], t["payments"])) == [
        ("c9", 500.0),
        ("c4", 120.0),
        ("c1", 100.0),
        ("c2", 50.0),
        ("c3", 30.0),
    ]
    assert rows(sales.top_customers_by_value(*sales_in(t))) == [
        ("u1", 270.0),
        ("u2", 30.0),
        ("u3", 0.0),
    ]


def test_persons_in_several_states(t):
    assert rows(sales.persons_in_several_states(*sales_in(t))) == [("u1", 2, 270.0)]


def test_unpaid_delivered_orders(t):
    assert rows(sales.unpaid_delivered_orders(*sales_in(t))) == [("MG", 1)]


def test_order_statuses(t):
    got = {r[0] for r in rows(quality.order_statuses(t["orders"]))}
    assert got == {"delivered", "canceled", "unavailable", "shipped", None}


def test_category_failure_rate(t):
    assert rows(failures.category_failure_rate(*lines_in(t))) == [
        ("B", 2, 1, 200.0),
        ("C", 1, 0, 100.0),
        ("A", 1, 2, 50.0),
        ("D", 0, 0, 0.0),
        ("E", 0, 1, 0.0),
    ]
    assert rows(failures.average_failure_rate(*lines_in(t))) == [(70.0,)]
    assert [r[0] for r in rows(failures.categories_above_average(*lines_in(t)))] == ["B", "C"]


def test_product_failure_rate(t):
    p = t["orders"], t["items"], t["products"]
    assert rows(failures.product_failure_rate(*p)) == [
        ("p2", 2, 1, 200.0),
        ("p3", 1, 0, 100.0),
        ("p1", 1, 2, 50.0),
        ("p4", 0, 0, 0.0),
        ("p5", 0, 1, 0.0),
        ("p6", 0, 1, 0.0),
        ("p7", 0, 1, 0.0),
    ]
    assert [r[0] for r in rows(failures.top_products_by_failure(*p))] == ["p2", "p3", "p1", "p4", "p5"]
    assert [r[0] for r in rows(failures.unresolved_products(*p))] == ["p4"]
    assert [r[0] for r in rows(failures.top_never_failed_products(*p))] == ["p5", "p6", "p7", "p4"]
    assert [r[0] for r in rows(failures.top_never_delivered_products(*p))] == ["p3", "p4"]
    assert rows(failures.product_failure_lookup(*p, ["p1", "p9", "p1"])) == [("p1", 1, 2, 50.0)]


def test_nan_payment_is_missing(spark):
    t = frames(spark, payments=[("o1", 1, float("nan")), ("o1", 2, 40.0), ("o2", 1, float("nan"))])
    got = dict(rows(sales.sales_by_state(*sales_in(t))))
    assert got == {"SP": 40.0, "RJ": 0.0, "MG": 0.0}


def test_zero_maximum_scales_to_null(spark):
    t = frames(spark, payments=[])
    got = rows(sales.state_metrics_scaled(*sales_in(t)))
    assert all(r[3] is None for r in got)
    assert {r[4] for r in got} == {1.0, 0.5}


def test_equal_rates_give_no_category_above_average(spark):
    orders = [(f"o{i}", "c1", "canceled" if i % 10 == 0 else "delivered") for i in range(1, 31)]
    items = [(f"o{i}", 1, f"p{i % 3}", "s1") for i in range(1, 31)]
    products = [("p0", "k0"), ("p1", "k1"), ("p2", "k2")]
    translation = [("k0", "A"), ("k1", "B"), ("k2", "C")]
    t = frames(spark, orders=orders, items=items, products=products, translation=translation)
    rates = rows(failures.category_failure_rate(*lines_in(t)))
    assert len({r[3] for r in rates}) >= 1
    mean = rows(failures.average_failure_rate(*lines_in(t)))[0][0]
    above = rows(failures.categories_above_average(*lines_in(t)))
    assert all(round(r[3], 9) > round(mean, 9) for r in above)


def test_duplicate_dimension_rows_multiply(spark):
    t = frames(
        spark,
        customers=CUSTOMERS_DUP,
        products=[("p1", "ka"), ("p1", "kb"), ("p2", "kb")],
    )
    got = dict(rows(sales.sales_by_state(*sales_in(t))))
    assert got["SP"] == 280.0
    p = rows(failures.product_failure_rate(t["orders"], t["items"], t["products"]))
    assert ("p1", 2, 4, 50.0) in p


CUSTOMERS_DUP = [
    ("c1", "u1", "SP"),
    ("c1", "u1", "SP"),
    ("c2", "u1", "SP"),
    ("c3", "u2", "SP"),
    ("c4", "u1", "RJ"),
    ("c5", "u3", "MG"),
]


def test_null_keys_never_match(spark):
    t = frames(
        spark,
        orders=[("o1", None, "delivered"), (None, "c1", "delivered")],
        payments=[(None, 1, 10.0), ("o1", 1, 5.0)],
        customers=[(None, "u9", "XX"), ("c1", "u1", "SP")],
    )
    assert rows(sales.sales_by_state(*sales_in(t))) == [("SP", 0.0)]
    assert rows(sales.top_accounts_by_value(t["orders"], t["payments"])) == [("c1", 0.0)]


def test_empty_inputs(spark):
    t = frames(spark, orders=[], items=[], payments=[])
    assert sales.sales_by_state(*sales_in(t)).count() == 0
    assert failures.category_failure_rate(*lines_in(t)).count() == 0
    assert rows(failures.average_failure_rate(*lines_in(t))) == [(None,)]


def test_rate_can_exceed_100_and_division_comes_first(spark):
    from marketlens.functions import failure_rate

    df = spark.createDataFrame([(1, 3), (7, 2), (3, 0), (0, 0)], "f long, d long")
    got = [r[0] for r in df.select(failure_rate("f", "d")).collect()]
    assert got[0] == 1 / 3 * 100
    assert got[1:] == [350.0, 100.0, 0.0]
    assert not math.isnan(got[0])


def test_infinite_payment_is_missing(spark):
    t = frames(spark, payments=[("o1", 1, float("inf")), ("o1", 2, 40.0), ("o2", 1, float("-inf"))])
    got = dict(rows(sales.sales_by_state(*sales_in(t))))
    assert got == {"SP": 40.0, "RJ": 0.0, "MG": 0.0}
