"""Report run, whole run and incremental upsert on small made-up tables."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import incremental, sales

from fixture import frames


def kpi_tables(t):
    return {
        "orders_dataset": t["orders"],
        "order_payments_dataset": t["payments"],
        "customers_dataset": t["customers"],
        "order_items_dataset": t["items"],
        "products_dataset": t["products"],
        "product_category_name_translation": t["translation"],
    }


def test_incremental_upsert_skips_applied_batches(spark, scratch_dir):
    t = frames(spark)
    orders = t["orders"].withColumn(
        "order_purchase_timestamp",
        F.when(F.col("order_id").isin("o1", "o2", "o7"), F.lit("2023-01-15 10:00:00"))
        .when(F.col("order_id").isin("o3", "o4"), F.lit("2023-02-01 00:00:00"))
        .otherwise(F.lit("2023-03-31 23:59:59"))
        .cast("timestamp"),
    )
    ledger = os.path.join(scratch_dir, "ledger")
    assert incremental.apply_monthly(spark, ledger, orders, t["payments"], t["customers"], ["2023-01"]) == ["2023-01"]
    assert incremental.apply_monthly(spark, ledger, orders, t["payments"], t["customers"], ["2023-01"]) == []
    assert incremental.apply_monthly(spark, ledger, orders, t["payments"], t["customers"]) == ["2023-02", "2023-03"]
    assert incremental.apply_monthly(spark, ledger, orders, t["payments"], t["customers"]) == []
    got = sorted(tuple(r) for r in incremental.sales_totals(spark, ledger).collect())
    want = sorted(tuple(r) for r in sales.sales_by_state(orders, t["payments"], t["customers"]).collect())
    assert got == want


def test_late_and_undated_orders_are_counted_once(spark, scratch_dir):
    t = frames(spark)
    bought = F.when(F.col("order_id") != "o2", F.lit("2023-01-15 10:00:00").cast("timestamp"))
    orders = t["orders"].withColumn("order_purchase_timestamp", bought)
    ledger = os.path.join(scratch_dir, "ledger")
    early = orders.where("order_id in ('o1', 'o3')")
    for batch in (early, early, orders, orders):
        incremental.apply_orders(spark, ledger, batch, t["payments"], t["customers"])
    got = sorted(tuple(r) for r in incremental.sales_totals(spark, ledger).collect())
    assert got == sorted(tuple(r) for r in sales.sales_by_state(orders, t["payments"], t["customers"]).collect())


def test_month_filter_reaches_the_scan(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders")
    rows = [("a", "2023-01-31 23:59:59"), ("b", "2023-02-01 00:00:00"), ("c", "2023-03-31 23:59:59"), ("d", "2023-05-01 00:00:00"), ("e", None)]
    spark.createDataFrame(rows, "order_id string, at string").selectExpr("order_id", "cast(at as timestamp) as order_purchase_timestamp").write.parquet(path)
    chosen = incremental.orders_of_months(spark.read.parquet(path), ["2023-03", "2023-02", "undated"])
    assert sorted(r.order_id for r in chosen.collect()) == ["b", "c", "e"]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan.split("PushedFilters")[1]


def test_preview_rows_come_from_the_table(spark, scratch_dir):
    from marketlens import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{folder}/customers_dataset.parquet")
    for n in (2, 5, 10_000):
        shown = jobs.table_preview(spark, folder, "customers_dataset", n)
        assert shown.columns == table.columns
        rows = shown.collect()
        assert len(rows) == min(n, table.count())
        counts = {}
        for r in rows:
            counts[tuple(r)] = counts.get(tuple(r), 0) + 1
        stored = {}
        for r in table.collect():
            stored[tuple(r)] = stored.get(tuple(r), 0) + 1
        assert all(stored.get(k, 0) >= v for k, v in counts.items())


def _write_csv(folder, name, schema, rows):
    import csv

    columns = [c.split()[0] for c in schema.split(",")]
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(columns)
        for row in rows:
            writer.writerow(["" if v is None else v for v in row])
