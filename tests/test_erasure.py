"""Erased persons can't be found again, and the KPIs don't notice."""
from marketlens.plans.erasure import TABLES, erase_persons


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_requests_are_read_once(spark, sample, scratch_dir):
    tables = {name: spark.read.parquet(f"{sample}/{name}.parquet") for name in TABLES}
    ids = [r.customer_unique_id for r in tables["customers_dataset"].select("customer_unique_id").distinct().limit(5).collect()]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    persons = spark.createDataFrame(spark.sparkContext.parallelize([(i,) for i in ids], 1).map(counted), "customer_unique_id string")
    erase_persons(spark, tables, persons, scratch_dir)
    assert read.value == len(ids)
