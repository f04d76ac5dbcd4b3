"""Streaming KPIs and the landing-folder ingest survive a stop and restart.

Orders arrive in files written by the test; their content is made up.
"""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.plans import failures, sales
from marketlens.streaming import ingest, kpis

from fixture import frames


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_kpis_equal_batch_after_restart(spark, scratch_dir):
    t = frames(spark)
    orders = t["orders"]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    first = orders.where(F.col("order_id").isin("o1", "o2", "o7", "o10"))
    second = orders.subtract(first)
    builds = {
        "sales": lambda s: kpis.sales_by_state_stream(s, t["payments"], t["customers"]),
        "status": kpis.order_status_counts_stream,
        "category": lambda s: kpis.category_failure_counts_stream(s, t["items"], t["products"], t["translation"]),
    }
    results = {k: os.path.join(scratch_dir, f"result-{k}") for k in builds}
    checkpoints = {k: os.path.join(scratch_dir, f"checkpoint-{k}") for k in builds}
    for wave, df in (("w1", first), ("w2", second)):
        _land(spark, df, landing, wave)
        for key, build in builds.items():
            stream = spark.readStream.schema(orders.schema).parquet(f"{landing}/*")
            _finish(kpis.start_snapshot_sink(build(stream), results[key], checkpoints[key]))
    # A restart with nothing new must not count anything twice.
    for key, build in builds.items():
        stream = spark.readStream.schema(orders.schema).parquet(f"{landing}/*")
        _finish(kpis.start_snapshot_sink(build(stream), results[key], checkpoints[key]))

    got_sales = sorted(tuple(r) for r in kpis.sales_snapshot(spark, results["sales"]).collect())
    want_sales = sorted(tuple(r) for r in sales.sales_by_state(orders, t["payments"], t["customers"]).collect())
    assert got_sales == want_sales
    got_status = [tuple(r) for r in kpis.read_snapshot(spark, results["status"]).collect()]
    assert len(got_status) == 5
    assert sum(r[1] for r in got_status) == orders.count()
    got_cat = sorted(
        tuple(r)
        for r in kpis.with_rate(kpis.read_snapshot(spark, results["category"]), "product_category_name_english").collect()
    )
    want_cat = sorted(
        tuple(r) for r in failures.category_failure_rate(orders, t["items"], t["products"], t["translation"]).collect()
    )
    assert got_cat == want_cat


def test_item_stream_equals_product_rates(spark, scratch_dir):
    t = frames(spark)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    items = t["items"]
    first = items.where(F.col("order_id").isin("o1", "o7"))
    result, checkpoint = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "cp")
    for wave, df in (("w1", first), ("w2", items.subtract(first))):
        _land(spark, df, landing, wave)
        stream = spark.readStream.schema(items.schema).parquet(f"{landing}/*")
        counts = kpis.product_failure_counts_stream(stream, t["orders"], t["products"])
        _finish(kpis.start_snapshot_sink(counts, result, checkpoint))
    got = sorted(tuple(r) for r in kpis.with_rate(kpis.read_snapshot(spark, result), "product_id").collect())
    want = sorted(tuple(r) for r in failures.product_failure_rate(t["orders"], items, t["products"]).collect())
    assert got == want


def test_csv_ingest_resumes_without_duplicates(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = ",".join(f.name for f in ingest.ORDERS_SCHEMA.fields)

    def land(name, rows):
        tmp = os.path.join(landing, f".{name}.tmp")
        with open(tmp, "w") as out:
            out.write(header + "\n")
            for i in rows:
                out.write(f'o{i},c{i},"deli,vered",2022-0{1 + i % 3}-01 10:00:00,,,,2022-05-01 00:00:00\n')
        os.replace(tmp, os.path.join(landing, f"{name}.csv"))

    table, checkpoint = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "cp")
    land("2022-03", range(0, 5))
    land("2022-01", range(5, 9))
    _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint, max_files_per_trigger=1))
    land("2022-02", range(9, 12))
    _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint, max_files_per_trigger=1))
    _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint))
    got = spark.read.schema(ingest.ORDERS_SCHEMA).parquet(table)
    assert sorted(r.order_id for r in got.collect()) == sorted(f"o{i}" for i in range(12))
    row = got.where("order_id = 'o1'").first()
    assert row.order_status == "deli,vered"
    assert str(row.order_purchase_timestamp) == "2022-02-01 10:00:00"
    assert row.order_approved_at is None


def test_csv_ingest_takes_a_late_file_with_an_old_timestamp(spark, scratch_dir):
    import time

    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    header = ",".join(f.name for f in ingest.ORDERS_SCHEMA.fields)

    def land(name, ids, age_days=0):
        path = os.path.join(landing, f"{name}.csv")
        with open(path, "w") as out:
            out.write(header + "\n")
            for i in ids:
                out.write(f"o{i},c{i},delivered,2022-01-01 10:00:00,,,,2022-02-01 00:00:00\n")
        stamp = time.time() - age_days * 86400
        os.utime(path, (stamp, stamp))

    table, checkpoint = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "cp")
    land("2022-03", range(0, 3))
    _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint))
    # A month exported long ago lands now, keeping its original modification time.
    land("2022-01", range(3, 6), age_days=60)
    _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint))
    got = spark.read.schema(ingest.ORDERS_SCHEMA).parquet(table)
    assert sorted(r.order_id for r in got.collect()) == sorted(f"o{i}" for i in range(6))


def test_csv_ingest_rejects_a_reordered_header(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing_reordered")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w") as out:
        out.write("customer_id,order_id\nc1,o1\n")
    schema = StructType.fromDDL("order_id string, customer_id string")
    table, checkpoint = (os.path.join(scratch_dir, f"reordered_{part}") for part in ("table", "checkpoint"))
    with pytest.raises(StreamingQueryException):
        _finish(ingest.start_csv_ingest(spark, landing, table, checkpoint, schema))
