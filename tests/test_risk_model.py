"""The failure risk model must beat the base rate on held-out lines."""

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import risk


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.order_failure_risk_model(spark, folder).cache()
    try:
        items = spark.read.parquet(f"{folder}/order_items_dataset.parquet")
        orders = spark.read.parquet(f"{folder}/orders_dataset.parquet")
        assert scores.count() == items.join(orders.select("order_id"), "order_id").count()
        assert scores.where(F.col("failure_probability").isNull()).count() == 0
        metrics = risk.holdout_metrics(scores).first()
        assert metrics.test_lines > 0 and metrics.test_failures > 0
        assert metrics.auc > 0.6, metrics
        assert metrics.log_loss < metrics.base_rate_log_loss, metrics
    finally:
        scores.unpersist()


def test_items_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    n = 60
    status = ["delivered", "canceled", "shipped"]
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", status[i % 3]) for i in range(n)], "order_id string, customer_id string, order_status string")
    lines = spark.sparkContext.parallelize([(f"o{i}", 1, f"p{i % 4}", f"s{i % 5}", float(i)) for i in range(n)], 2).map(counted)
    items = spark.createDataFrame(lines, "order_id string, order_item_id long, product_id string, seller_id string, price double")
    products = spark.createDataFrame([(f"p{i}", f"category {i % 2}") for i in range(4)], "product_id string, product_category_name string")
    customers = spark.createDataFrame([(f"c{i}", "SP" if i % 2 else "RJ") for i in range(n)], "customer_id string, customer_state string")
    scores = risk.failure_risk_scores(orders, items, products, customers)
    assert len(scores.collect()) == n
    assert read.value == n
