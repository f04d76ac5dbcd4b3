"""Laws between KPIs, accuracy of the approximate ones, and plan shape."""

import io
import math
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import sales
from marketlens.plans import segments


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_clv_sums_to_sales(spark, sample):
    clv = jobs.customer_lifetime_value(spark, sample).groupBy("customer_state").agg(
        F.sum("customer_lifetime_value").alias("v")
    )
    by_state = dict((r[0], r[1]) for r in clv.collect())
    for state, value in jobs.sales_by_state(spark, sample).collect():
        assert math.isclose(by_state.get(state, 0.0), value, rel_tol=1e-9, abs_tol=1e-6)


def test_summary_law_and_scaled_bounds(spark, sample):
    rows = jobs.state_kpi_summary(spark, sample).collect()
    for r in rows:
        assert math.isclose(r.payment_value, r.avg_customer_value * r.customer_count, rel_tol=1e-9)
        assert 0 <= r.avg_customer_value_scaled <= 1 and 0 <= r.customer_count_scaled <= 1
    assert max(r.avg_customer_value_scaled for r in rows) == 1.0
    assert max(r.customer_count_scaled for r in rows) == 1.0
    assert jobs.report_scaled_metrics(spark, sample).count() == 2 * len(rows)


def test_accounts_per_person_law(spark, sample):
    bad = jobs.accounts_per_person(spark, sample).where(
        (F.col("account_count") < 1) | (F.col("state_count") > F.col("account_count"))
    )
    assert bad.count() == 0


def test_status_counts_sum_to_rows(spark, sample):
    total = jobs.order_status_counts(spark, sample).agg(F.sum("order_count")).first()[0]
    assert total == spark.read.parquet(f"{sample}/orders_dataset.parquet").count()


def test_approx_customer_count_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = dict(
        (r[0], r[1]) for r in jobs.state_customer_value(spark, folder).select("customer_state", "customer_count").collect()
    )
    for state, estimate in jobs.approx_customer_count_by_state(spark, folder).collect():
        n = exact[state]
        if n <= 100:
            assert abs(estimate - n) <= 1, (state, n, estimate)
        else:
            assert abs(estimate - n) <= 0.1 * n, (state, n, estimate)


def test_approx_median_rank_error(spark, sample):
    clv = jobs.customer_lifetime_value(spark, sample).collect()
    values = {}
    for r in clv:
        values.setdefault(r.customer_state, []).append(r.customer_lifetime_value)
    for state, count, median in jobs.approx_clv_median_by_state(spark, sample).collect():
        ordered = sorted(values[state])
        assert count == len(ordered)
        n = len(ordered)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == median]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_status_sets_default_and_lookup_agree(spark, sample):
    full = sorted(tuple(r) for r in jobs.product_failure_rate(spark, sample).collect())
    assert sorted(tuple(r) for r in jobs.failure_rate_by_status_sets(spark, sample).collect()) == full
    some = [r[0] for r in full[:7]] + ["not-a-product"]
    looked = sorted(tuple(r) for r in jobs.product_failure_lookup(spark, sample, some).collect())
    assert looked == full[:7]


def test_status_sets_change_the_rate(spark, sample):
    wide = jobs.failure_rate_by_status_sets(
        spark, sample, failed=["canceled", "unavailable", "CANCELED"], delivered=["delivered", "Delivered", "delivered "]
    )
    narrow = jobs.product_failure_rate(spark, sample)
    assert wide.agg(F.sum("is_delivered")).first()[0] > narrow.agg(F.sum("is_delivered")).first()[0]


def test_segments_match_rule(spark, sample):
    rows = jobs.state_value_segments(spark, sample).collect()
    value_cut = sum(r.avg_customer_value_scaled for r in rows) / len(rows)
    count_cut = sum(r.customer_count_scaled for r in rows) / len(rows)
    for r in rows:
        expected = segments.SEGMENT_LABELS[
            (r.avg_customer_value_scaled >= value_cut, r.customer_count_scaled >= count_cut)
        ]
        assert r.segment == expected


def test_results_do_not_depend_on_partitioning(spark, sample):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(
                (
                    [tuple(r) for r in jobs.sales_by_state(spark, sample).collect()],
                    [tuple(r) for r in jobs.state_customer_value(spark, sample).collect()],
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize(
    "name",
    ["sales_by_state", "state_customer_value", "category_failure_rate", "product_failure_rate", "seller_failure_rate"],
)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sample, name):
    plan = plan_text(getattr(jobs, name)(spark, sample))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if line.strip().startswith("ReadSchema:") and "order_purchase_timestamp" in line:
            pytest.fail(f"unused column scanned: {line}")


def test_delivered_filter_reaches_the_scan(spark, sample):
    plan = plan_text(jobs.sales_by_state(spark, sample))
    assert "EqualTo(order_status,delivered)" in plan


def test_top_k_is_bounded(spark, sample):
    plan = plan_text(jobs.top_products_by_failure(spark, sample))
    assert "TakeOrderedAndProject" in plan
    per_state = plan_text(jobs.top_customers_per_state(spark, sample))
    assert "WindowGroupLimit" in per_state and "Partial" in per_state


def test_results_do_not_depend_on_ansi_mode(spark, data_root):
    folder = f"{data_root}/odd"
    names = ["sales_by_state", "state_kpi_summary", "category_failure_overview", "product_failure_rate"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results[ansi] = {
                n: sorted(map(str, (tuple(r) for r in getattr(jobs, n)(spark, folder).collect())))
                for n in names
            }
        assert results["true"] == results["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_person_sketch_is_within_one_for_small_groups(spark):
    """300 made-up states of 1 to 100 persons each."""
    persons = spark.range(300).selectExpr("id as state", "explode(sequence(0, pmod(id, 100))) as person")
    accounts = persons.selectExpr("concat(state, '-', person) as customer_id", "md5(concat(state, '-', person)) as customer_unique_id", "cast(state as string) as customer_state")
    orders = accounts.selectExpr("customer_id as order_id", "customer_id", "'delivered' as order_status")
    for row in sales.approx_customer_count_by_state(orders, None, accounts).collect():
        assert abs(row.customer_count_estimate - (int(row.customer_state) % 100 + 1)) <= 1
