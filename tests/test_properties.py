"""Randomised tables: the pre-aggregated plans equal a row-by-row evaluation of the rules.

Tables are drawn from tiny key alphabets, so NULL keys, NaN payments, repeated
customer and product rows and keys holding most of the rows are all common.
All rows are made up by the generator.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.plans import failures, sales

from fixture import SCHEMAS

ORDER_IDS = st.sampled_from(["o1", "o2", "o3", "o4", None])
CUSTOMER_IDS = st.sampled_from(["c1", "c2", "c3", None])
STATUSES = st.sampled_from(["delivered", "canceled", "unavailable", "shipped", "Delivered", None])
STATES = st.sampled_from(["SP", "RJ", "sp", None])
PERSONS = st.sampled_from(["u1", "u2", None])
PRODUCTS = st.sampled_from(["p1", "p2", "p3", None])
CATEGORIES = st.sampled_from(["ka", "kb", "kz", None])
VALUES = st.one_of(
    st.none(), st.just(float("nan")), st.integers(0, 50000).map(lambda c: c / 100)
)

tables = st.fixed_dictionaries(
    {
        "orders": st.lists(st.tuples(ORDER_IDS, CUSTOMER_IDS, STATUSES), max_size=8),
        "payments": st.lists(st.tuples(ORDER_IDS, st.just(1), VALUES), max_size=8),
        "customers": st.lists(st.tuples(CUSTOMER_IDS, PERSONS, STATES), max_size=6),
        "items": st.lists(st.tuples(ORDER_IDS, st.just(1), PRODUCTS, st.just("s1")), max_size=8),
        "products": st.lists(st.tuples(PRODUCTS, CATEGORIES), max_size=5),
        "translation": st.just([("ka", "A"), ("kb", "B")]),
    }
)


def _money(v):
    if v is None or v != v:
        return None
    return Decimal(str(v))


def paid_rows(t):
    out = []
    for oid, cid, status in t["orders"]:
        if status != "delivered":
            continue
        pays = [p for p in t["payments"] if oid is not None and p[0] == oid] or [None]
        custs = [c for c in t["customers"] if cid is not None and c[0] == cid] or [None]
        for p in pays:
            for c in custs:
                out.append(
                    (
                        c[2] if c else None,
                        c[1] if c else None,
                        _money(p[2]) if p else None,
                    )
                )
    return out


def lines(t):
    out = []
    for oid, _, status in t["orders"]:
        items = [i for i in t["items"] if oid is not None and i[0] == oid] or [None]
        for i in items:
            pid = i[2] if i else None
            prods = [p for p in t["products"] if pid is not None and p[0] == pid] or [None]
            for p in prods:
                cat = p[1] if p else None
                names = [n for n in t["translation"] if cat is not None and n[0] == cat] or [None]
                for n in names:
                    out.append(
                        (
                            pid,
                            n[1] if n else None,
                            int(status in ("canceled", "unavailable")),
                            int(status == "delivered"),
                        )
                    )
    return out


def rate(f, d):
    return f / d * 100 if d > 0 else (100.0 if f > 0 else 0.0)


def group_counts(rows, key):
    groups = {}
    for r in rows:
        k = r[key]
        if k is None:
            continue
        f, d = groups.get(k, (0, 0))
        groups[k] = (f + r[2], d + r[3])
    return sorted((k, f, d, rate(f, d)) for k, (f, d) in groups.items())


def sums(rows, key):
    groups = {}
    for r in rows:
        k = key(r)
        if k is None:
            continue
        groups.setdefault(k, Decimal(0))
        if r[2] is not None:
            groups[k] += r[2]
    return groups


def close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables)
def test_plans_equal_row_by_row_rules(spark, data):
    t = {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in data.items()}
    o, p, c = t["orders"], t["payments"], t["customers"]
    paid = paid_rows(data)

    want_sales = {k: float(v) for k, v in sums(paid, lambda r: r[0]).items()}
    got_sales = {r[0]: r[1] for r in sales.sales_by_state(o, p, c).collect()}
    assert got_sales.keys() == want_sales.keys()
    assert all(close(got_sales[k], want_sales[k]) for k in want_sales)

    pairs = sums(paid, lambda r: (r[0], r[1]) if r[0] is not None and r[1] is not None else None)
    got_clv = {(r[0], r[1]): r[2] for r in sales.customer_lifetime_value(o, p, c).collect()}
    assert got_clv.keys() == pairs.keys()
    assert all(close(got_clv[k], float(v)) for k, v in pairs.items())

    per_state = {}
    for (state, _), v in pairs.items():
        per_state.setdefault(state, []).append(v)
    got_stats = {r[0]: (r[1], r[2]) for r in sales.state_customer_value(o, p, c).collect()}
    assert got_stats.keys() == per_state.keys()
    for state, values in per_state.items():
        assert got_stats[state][1] == len(values)
        assert close(got_stats[state][0], float(sum(values)) / len(values))

    ln = lines(data)
    i, pr, tr = t["items"], t["products"], t["translation"]
    got_products = sorted(tuple(r) for r in failures.product_failure_rate(o, i, pr).collect())
    assert got_products == group_counts(ln, 0)
    got_categories = sorted(
        tuple(r) for r in failures.category_failure_rate(o, i, pr, tr).collect()
    )
    assert got_categories == group_counts(ln, 1)
