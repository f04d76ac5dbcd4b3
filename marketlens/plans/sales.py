"""Delivered sales and customer lifetime value.

The shared input is the set of *paid rows*: orders whose status is exactly
``delivered``, left-joined to each of their payment rows (an unpaid order keeps
one row with a NULL payment), then left-joined to each customer row of their
account.  NULL keys never match; repeated payment or customer rows count again;
a NaN payment is missing.

Only :func:`paid_orders` materialises those rows.  The aggregates never do: they
sum payments per order, join the delivered orders and sum per account, and only
then meet the customer table with each customer row counted by its copies.  Each
step shuffles pre-aggregated rows, and a key that holds a large share of the
data (a hot account, a busy state) is combined map-side before it moves.
Because money is an exact decimal, this regrouping changes no digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import money, money_to_double, nan_to_null, scaled_by
from marketlens.model import DELIVERED_STATUS, TOP_K
from marketlens.operators import left_join, over_all_rows, sort_by, top_k, top_k_per_group

# ---------------------------------------------------------------- building blocks


def delivered_orders(orders: DataFrame, status: str = DELIVERED_STATUS) -> DataFrame:
    """Orders whose status equals ``status`` exactly (case and spaces count)."""
    return orders.where(F.col("order_status") == status).select("order_id", "customer_id")


def paid_orders(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per paid row: the delivered order, one payment, one customer row.

    Each join has the rows that can pile up on one key, such as a very active
    account, on its left, where adaptive execution splits them.
    """
    pay = payments.select(
        "order_id", "payment_sequential", nan_to_null("payment_value").alias("payment_value")
    )
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    with_payments = left_join(delivered_orders(orders), pay, "order_id")
    return with_payments.join(cust, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "payment_sequential",
        "payment_value",
        "customer_unique_id",
        "customer_state",
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Exact sum of each order's payments (NULL when none has a value)."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(money("payment_value")).alias("order_value"))
    )


def account_spend(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered spend per account (``customer_id``), from orders and payments only.

    Every account with a delivered order has a row; ``spend`` is NULL when none
    of its delivered orders has a payment value.
    """
    return (
        delivered_orders(orders)
        .where(F.col("customer_id").isNotNull())
        .join(order_payment_totals(payments), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("order_value").alias("spend"))
    )


def customer_copies(customers: DataFrame, *columns: str) -> DataFrame:
    """Distinct customer rows over the given columns with how often each occurs."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def person_state_spend(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend of the paid rows per (customer_state, customer_unique_id), NULLs kept.

    ``value`` is the exact sum (NULL when the group has no payment value).  Paid
    rows of unknown accounts are not here: they have neither state nor person.
    """
    acc = customer_copies(customers, "customer_state", "customer_unique_id")
    return (
        account_spend(orders, payments)
        .join(acc, "customer_id")
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.sum(F.col("spend") * F.col("copies")).alias("value"))
    )


def state_sales_exact(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered sales per non-NULL state as an exact decimal (0 when unpaid).

    Goes from accounts straight to states, without the person level.
    """
    acc = customer_copies(customers, "customer_state").where(F.col("customer_state").isNotNull())
    return (
        account_spend(orders, payments)
        .join(acc, "customer_id")
        .groupBy("customer_state")
        .agg(F.sum(F.col("spend") * F.col("copies")).alias("value"))
        .select("customer_state", _zero("value").alias("payment_value"))
    )


def state_sales(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered sales per non-NULL state as a double."""
    return state_sales_exact(orders, payments, customers).select(
        "customer_state", money_to_double("payment_value").alias("payment_value")
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(38,6)"))


def clv_pairs(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact lifetime value per (state, person), both non-NULL; 0 when unpaid."""
    return (
        person_state_spend(orders, payments, customers)
        .where(F.col("customer_state").isNotNull() & F.col("customer_unique_id").isNotNull())
        .select("customer_state", "customer_unique_id", _zero("value").alias("clv"))
    )


def state_value_stats(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: exact sales, mean lifetime value of its persons and their count."""
    return (
        person_state_spend(orders, payments, customers)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.sum("value").alias("sales"),
            F.sum(F.when(F.col("customer_unique_id").isNotNull(), _zero("value"))).alias("person_total"),
            F.count("customer_unique_id").alias("customer_count"),
        )
        .select(
            "customer_state",
            money_to_double(_zero("sales")).alias("payment_value"),
            F.try_divide(F.col("person_total").cast("double"), F.col("customer_count")).alias(
                "avg_customer_value"
            ),
            "customer_count",
        )
    )


# ---------------------------------------------------------------- KPIs


def sales_by_state(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered payment value per state, highest first (ties by state)."""
    return sort_by(state_sales(orders, payments, customers), "payment_value", tie_keys=["customer_state"])


def top_states_by_sales(orders, payments, customers, k: int = TOP_K) -> DataFrame:
    """The k states with the highest delivered payment value."""
    return top_k(state_sales(orders, payments, customers), "payment_value", k, tie_keys=["customer_state"])


def customer_lifetime_value(orders, payments, customers) -> DataFrame:
    """Delivered spend of each person within each state where they hold an account."""
    return clv_pairs(orders, payments, customers).select(
        "customer_state",
        "customer_unique_id",
        money_to_double("clv").alias("customer_lifetime_value"),
    )


def state_customer_value(orders, payments, customers) -> DataFrame:
    """Mean lifetime value and number of persons per state, highest mean first."""
    out = state_value_stats(orders, payments, customers).where(F.col("customer_count") > 0)
    out = out.select("customer_state", "avg_customer_value", "customer_count")
    return sort_by(out, "avg_customer_value", tie_keys=["customer_state"])


def top_states_by_customer_value(orders, payments, customers, k: int = TOP_K) -> DataFrame:
    """The k states with the highest mean customer lifetime value."""
    out = state_value_stats(orders, payments, customers).where(F.col("customer_count") > 0)
    out = out.select("customer_state", "avg_customer_value", "customer_count")
    return top_k(out, "avg_customer_value", k, tie_keys=["customer_state"])


def _with_scaled(stats: DataFrame) -> DataFrame:
    # One row per state: the maxima are taken over the whole (small) result in
    # the same pass, with no join and no second computation of the statistics.
    return stats.withColumns(
        {
            "avg_customer_value_scaled": scaled_by(
                "avg_customer_value", over_all_rows(F.max("avg_customer_value"))
            ),
            "customer_count_scaled": scaled_by(
                "customer_count", over_all_rows(F.max("customer_count"))
            ),
        }
    )


def state_metrics_scaled(orders, payments, customers) -> DataFrame:
    """Mean value and person count per state, each also divided by its maximum."""
    stats = state_customer_value(orders, payments, customers)
    out = _with_scaled(stats).select(
        "customer_state",
        "avg_customer_value",
        "customer_count",
        "avg_customer_value_scaled",
        "customer_count_scaled",
    )
    return sort_by(out, "avg_customer_value", tie_keys=["customer_state"])


def state_kpi_summary(orders, payments, customers) -> DataFrame:
    """One dashboard row per state: sales, mean value, person count and both scaled measures."""
    stats = state_value_stats(orders, payments, customers)
    return _with_scaled(stats).select(
        "customer_state",
        "payment_value",
        "avg_customer_value",
        "customer_count",
        "avg_customer_value_scaled",
        "customer_count_scaled",
    )


def top_accounts_by_value(orders, payments, k: int = TOP_K) -> DataFrame:
    """The k accounts with the highest delivered spend, known to the customer table or not."""
    acc = account_spend(orders, payments).select(
        "customer_id", money_to_double(_zero("spend")).alias("customer_lifetime_value")
    )
    return top_k(acc, "customer_lifetime_value", k, tie_keys=["customer_id"])


def person_totals(orders, payments, customers) -> DataFrame:
    """Delivered spend per person across all accounts and states (NULL states included)."""
    return (
        person_state_spend(orders, payments, customers)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.sum("value").alias("value"))
        .select("customer_unique_id", money_to_double(_zero("value")).alias("customer_lifetime_value"))
    )


def top_customers_by_value(orders, payments, customers, k: int = TOP_K) -> DataFrame:
    """The k persons with the highest delivered spend across accounts and states."""
    return top_k(
        person_totals(orders, payments, customers),
        "customer_lifetime_value",
        k,
        tie_keys=["customer_unique_id"],
    )


def top_customers_per_state(orders, payments, customers, k: int = TOP_K) -> DataFrame:
    """The k highest-spending persons of each state, ranked 1..k."""
    clv = customer_lifetime_value(orders, payments, customers)
    ranked = top_k_per_group(
        clv, "customer_state", "customer_lifetime_value", k, tie_keys=["customer_unique_id"]
    )
    return ranked.select(
        "customer_state", "rank", "customer_unique_id", "customer_lifetime_value"
    ).orderBy("customer_state", "rank")


def persons_in_several_states(orders, payments, customers) -> DataFrame:
    """Persons whose delivered spend lands in two or more states, with their total."""
    return (
        clv_pairs(orders, payments, customers)
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("state_count"), F.sum("clv").alias("total"))
        .where(F.col("state_count") >= 2)
        .select("customer_unique_id", "state_count", money_to_double("total").alias("total_value"))
    )


def unpaid_delivered_orders(orders, payments, customers) -> DataFrame:
    """Delivered orders without any payment row, counted per customer state.

    An unknown or NULL account, or a NULL state, lands in the NULL state row.  An
    order counts once per distinct state its account maps to: order ids are
    unique and states are de-duplicated per account, so each (order, state)
    row is counted once.
    """
    paid_ids = payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    unpaid = delivered_orders(orders).join(paid_ids, "order_id", "left_anti")
    states = customers.select("customer_id", "customer_state").distinct()
    return (
        unpaid.join(states, "customer_id", "left")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("unpaid_orders"))
    )


def approx_customer_count_by_state(
    orders, payments, customers, sketch_bits: int = 12
) -> DataFrame:
    """HyperLogLog estimate of persons with delivered orders per state.

    Payments do not change which persons have delivered orders, so the estimate
    reads only delivered orders and customers.  Accounts are de-duplicated on the
    same partitioning the join needs, and sketches are built per map task and
    merged, so no (state, person) pair is ever shuffled. Sketches of 2**12 slots
    count small groups nearly exactly: a state of up to 100 persons is off by
    less than one.
    """
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    return (
        delivered_orders(orders)
        .select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .join(cust, "customer_id")
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", F.lit(sketch_bits)))
            .cast("double")
            .alias("customer_count_estimate")
        )
    )


def approx_clv_median_by_state(orders, payments, customers, accuracy: int = 10000) -> DataFrame:
    """Exact person count and approximate median lifetime value per state."""
    return (
        clv_pairs(orders, payments, customers)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.percentile_approx(F.col("clv").cast("double"), 0.5, accuracy).alias(
                "median_clv_estimate"
            ),
        )
    )
