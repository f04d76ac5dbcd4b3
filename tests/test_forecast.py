"""Sales forecasts: the test weeks don't see their own orders, and beat last season's figures."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.forecast import sales_forecast_by_state


@pytest.mark.parametrize("sample_name", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_sales_of_eight_weeks_earlier(spark, data_root, sample_name):
    folder = os.path.join(data_root, sample_name)
    found = jobs.sales_forecast_by_state(spark, folder).collect()
    states = {r.customer_state for r in found}
    assert len(found) == 16 * len(states)
    sold = {(r.customer_state, r.week): r.actual_value for r in found}
    assert all(r.forecast_value >= 0 and (r.actual_value is None) == (r.week > 0) for r in found)

    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("orders_dataset", "order_payments_dataset", "customers_dataset")]
    start = max(r.week_end for r in found if r.week == -8 + 1) - timedelta(days=7)
    earlier = {(r.customer_state, r.week): r.actual_value for r in _at(spark, tables, start).collect()}
    tested = [r for r in found if r.week <= 0]
    error = sum(abs(r.forecast_value - r.actual_value) for r in tested)
    naive = sum(abs(earlier.get((r.customer_state, r.week), 0.0) - sold[r.customer_state, r.week]) for r in tested)
    assert error <= 0.9 * naive


def _at(spark, tables, start):
    """The forecast as it stood at ``start``: later orders are gone, one without payment marks the time."""
    orders, payments, customers = tables
    mark = orders.limit(1).withColumn("order_id", F.lit("mark")).withColumn("order_status", F.lit("created")).withColumn("order_purchase_timestamp", F.lit(start))
    return sales_forecast_by_state(orders.where(F.col("order_purchase_timestamp") <= F.lit(start)).unionByName(mark), payments, customers)


def test_test_weeks_depend_on_earlier_orders_only(spark, sample):
    tables = [spark.read.parquet(f"{sample}/{t}.parquet") for t in ("orders_dataset", "order_payments_dataset", "customers_dataset")]
    found = {(r.customer_state, r.week): r for r in sales_forecast_by_state(*tables).collect()}
    start = next(r.week_end for (_, week), r in found.items() if week == -7) - timedelta(days=7)
    then = {(r.customer_state, r.week): r.forecast_value for r in _at(spark, tables, start).collect()}
    for (state, week), row in found.items():
        if week <= 0:
            assert row.forecast_value == pytest.approx(then.get((state, week + 8), 0.0))
