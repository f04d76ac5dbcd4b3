"""Forecast of each state's delivered sales for the coming weeks, tested on the last ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import MONEY, money_to_double
from marketlens.operators import over_all_rows
from marketlens.plans.sales import customer_copies, delivered_orders, order_payment_totals

HORIZON_WEEKS = 8
HISTORY_WEEKS = 52
WEEK_MICROS = 7 * 86_400_000_000


def weekly_state_sales(orders: DataFrame, payments: DataFrame, customers: DataFrame, latest: Column) -> DataFrame:
    """(customer_state, week, value) of delivered orders; week 0 ends with the purchase time ``latest``, in microseconds.

    Payments are summed per order and then per account and week before they meet
    the customer rows, whose copies count again.
    """
    week = F.ceil((F.unix_micros("order_purchase_timestamp") - latest) / WEEK_MICROS).cast("int")
    bought = orders.select("order_id", week.alias("week")).join(delivered_orders(orders), "order_id")
    spent = bought.join(order_payment_totals(payments), "order_id", "left").groupBy("customer_id", "week").agg(F.sum("order_value").alias("value"))
    states = customer_copies(customers, "customer_state").where("customer_state is not null")
    value = F.coalesce(F.sum(F.col("value") * F.col("copies")), F.lit(0))
    return spent.join(states, "customer_id").groupBy("customer_state", "week").agg(value.cast(MONEY).alias("value"))


def sales_forecast_by_state(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales of each state in the last eight weeks and forecasts for them and for the next eight.

    A state is expected to sell what it sold in the median week of the past year,
    times how the last eight weeks of all states compare with that year. The
    median is not misled by single large orders, and all states together show the
    trend better than each alone. Forecasts up to week 0 use only the weeks before
    those eight.
    """
    latest = orders.select(F.max(F.unix_micros("order_purchase_timestamp"))).scalar()
    weekly = weekly_state_sales(orders, payments, customers, latest)
    # From here on there is one row per state, or one per state and week.
    first = over_all_rows(F.min("first"))
    states = weekly.groupBy("customer_state").agg(F.min("week").alias("first")).select("customer_state", first.alias("first"))
    past = (
        states.withColumn("week", F.explode(F.sequence("first", F.lit(0))))
        .join(weekly, ["customer_state", "week"], "left")
        .withColumn("value", money_to_double(F.coalesce("value", F.lit(0))))
    )
    measures = []
    for name, last in (("tested", -HORIZON_WEEKS), ("coming", 0)):
        for span, weeks in (("year", HISTORY_WEEKS), ("recent", HORIZON_WEEKS)):
            value = F.when((F.col("week") <= last) & (F.col("week") > last - weeks), F.col("value"))
            measures += [F.median(value).alias(f"{name}_{span}_median"), F.avg(value).alias(f"{name}_{span}_mean")]
    known = past.groupBy("customer_state").agg(*measures)

    def expected(name: str) -> Column:
        level = F.try_divide(over_all_rows(F.sum(f"{name}_recent_mean")), over_all_rows(F.sum(f"{name}_year_mean")))
        return F.coalesce(F.col(f"{name}_year_median") * level, F.lit(0.0)).alias(name)

    forecasts = known.select("customer_state", expected("tested"), expected("coming"))
    week = F.col("week")
    return (
        forecasts.withColumn("week", F.explode(F.sequence(F.lit(1 - HORIZON_WEEKS), F.lit(HORIZON_WEEKS))))
        .join(weekly, ["customer_state", "week"], "left")
        .select(
            "customer_state",
            "week",
            F.timestamp_micros(latest + week * F.lit(WEEK_MICROS)).alias("week_end"),
            F.when(week <= 0, money_to_double(F.coalesce("value", F.lit(0)))).alias("actual_value"),
            F.when(week <= 0, F.col("tested")).otherwise(F.col("coming")).alias("forecast_value"),
        )
    )
