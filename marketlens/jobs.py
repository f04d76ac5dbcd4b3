"""Runnable jobs: each takes a session and a folder of ``<table>.parquet`` tables.

These are the entry points a scheduler or notebook calls.  Each opens the
tables it needs from the folder (raw exports or the warehouse; both use the
same layout) and returns the lazy result DataFrame of one KPI or report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.model import DELIVERED_STATUSES, FAILED_STATUSES, RAW_TABLES
from marketlens.operators import preview
from marketlens.plans import (
    cleaning,
    failures,
    forecast,
    items,
    persons,
    quality,
    reports,
    risk,
    runs,
    sales,
    segments,
    service,
    steps,
    trends,
    visits,
    words,
)
from marketlens.session import scratch_path
from marketlens.sources.tables import TableFolder


def _sales_inputs(spark: SparkSession, folder: str):
    t = TableFolder(spark, folder)
    return t.orders, t.payments, t.customers


def _line_inputs(spark: SparkSession, folder: str):
    t = TableFolder(spark, folder)
    return t.orders, t.items, t.products, t.translation


def _product_inputs(spark: SparkSession, folder: str):
    t = TableFolder(spark, folder)
    return t.orders, t.items, t.products


# ---------------------------------------------------------------- sales


def paid_orders(spark, folder) -> DataFrame:
    """Delivered orders with each payment and their account's person and state.

    These are the rows every sales KPI sums.
    """
    return sales.paid_orders(*_sales_inputs(spark, folder))


def sales_by_state(spark, folder) -> DataFrame:
    """Delivered payment value per customer state, highest first: the flagship sales KPI."""
    return sales.sales_by_state(*_sales_inputs(spark, folder))


def top_states_by_sales(spark, folder) -> DataFrame:
    """The five states with the highest delivered payment value."""
    return sales.top_states_by_sales(*_sales_inputs(spark, folder))


def customer_lifetime_value(spark, folder) -> DataFrame:
    """Delivered spend of each person within each state where they hold an account."""
    return sales.customer_lifetime_value(*_sales_inputs(spark, folder))


def state_customer_value(spark, folder) -> DataFrame:
    """Mean lifetime value and number of persons per state, highest mean first."""
    return sales.state_customer_value(*_sales_inputs(spark, folder))


def top_states_by_customer_value(spark, folder) -> DataFrame:
    """The five states with the highest mean customer lifetime value."""
    return sales.top_states_by_customer_value(*_sales_inputs(spark, folder))


def state_metrics_scaled(spark, folder) -> DataFrame:
    """Mean value and person count per state, each also divided by its maximum over states."""
    return sales.state_metrics_scaled(*_sales_inputs(spark, folder))


def state_kpi_summary(spark, folder) -> DataFrame:
    """One dashboard row per state: sales, mean value, person count and both scaled measures."""
    return sales.state_kpi_summary(*_sales_inputs(spark, folder))


def top_accounts_by_value(spark, folder) -> DataFrame:
    """The five accounts with the highest delivered spend.

    Accounts unknown to the customer table count too.
    """
    t = TableFolder(spark, folder)
    return sales.top_accounts_by_value(t.orders, t.payments)


def top_customers_by_value(spark, folder) -> DataFrame:
    """The five persons with the highest delivered spend across all accounts and states."""
    return sales.top_customers_by_value(*_sales_inputs(spark, folder))


def top_customers_per_state(spark, folder) -> DataFrame:
    """The five highest-spending persons of each state, ranked."""
    return sales.top_customers_per_state(*_sales_inputs(spark, folder))


def persons_in_several_states(spark, folder) -> DataFrame:
    """Persons whose delivered spend is counted in two or more states, with their total."""
    return sales.persons_in_several_states(*_sales_inputs(spark, folder))


def unpaid_delivered_orders(spark, folder) -> DataFrame:
    """Delivered orders with no payment row per customer state: gaps in the payment export."""
    return sales.unpaid_delivered_orders(*_sales_inputs(spark, folder))


def approx_customer_count_by_state(spark, folder) -> DataFrame:
    """HyperLogLog estimate of persons with delivered orders per state."""
    return sales.approx_customer_count_by_state(*_sales_inputs(spark, folder))


def approx_clv_median_by_state(spark, folder) -> DataFrame:
    """Exact person count and approximate median lifetime value per state."""
    return sales.approx_clv_median_by_state(*_sales_inputs(spark, folder))


# ---------------------------------------------------------------- failures


def order_lines(spark, folder) -> DataFrame:
    """Every order with each item, product category and English category, flagged failed or delivered."""
    return failures.order_lines(*_line_inputs(spark, folder))


def category_failure_rate(spark, folder) -> DataFrame:
    """Failed item lines per 100 delivered lines for each English category, highest first."""
    return failures.category_failure_rate(*_line_inputs(spark, folder))


def top_categories_by_failure(spark, folder) -> DataFrame:
    """The five English categories with the highest failure rate."""
    return failures.top_categories_by_failure(*_line_inputs(spark, folder))


def average_failure_rate(spark, folder) -> DataFrame:
    """The plain mean of the category failure rates: the threshold for failing categories."""
    return failures.average_failure_rate(*_line_inputs(spark, folder))


def categories_above_average(spark, folder) -> DataFrame:
    """English categories whose failure rate is strictly above the mean category rate."""
    return failures.categories_above_average(*_line_inputs(spark, folder))


def category_failure_overview(spark, folder) -> DataFrame:
    """Every category's counts, rate and rank with the mean rate and an above-mean flag."""
    return failures.category_failure_overview(*_line_inputs(spark, folder))


def category_failure_rate_by_state(spark, folder) -> DataFrame:
    """Failure rate per English category within each customer state."""
    t = TableFolder(spark, folder)
    return failures.category_failure_rate_by_state(
        t.orders, t.items, t.products, t.translation, t.customers
    )


def product_failure_rate(spark, folder) -> DataFrame:
    """Failed item lines per 100 delivered lines for each product, highest first."""
    return failures.product_failure_rate(*_product_inputs(spark, folder))


def top_products_by_failure(spark, folder) -> DataFrame:
    """The five products with the highest failure rate."""
    return failures.top_products_by_failure(*_product_inputs(spark, folder))


def unresolved_products(spark, folder) -> DataFrame:
    """Ordered products with neither a failed nor a delivered line (only in-flight orders)."""
    return failures.unresolved_products(*_product_inputs(spark, folder))


def top_never_failed_products(spark, folder) -> DataFrame:
    """The five most-delivered products that never failed."""
    return failures.top_never_failed_products(*_product_inputs(spark, folder))


def top_never_delivered_products(spark, folder) -> DataFrame:
    """The five most-failed products that were never delivered."""
    return failures.top_never_delivered_products(*_product_inputs(spark, folder))


def product_failure_lookup(spark, folder, product_ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Failure counts of the given products; by default every id in the product table."""
    t = TableFolder(spark, folder)
    if product_ids is None:
        product_ids = t.products.select("product_id")
    return failures.product_failure_lookup(t.orders, t.items, t.products, product_ids)


def failure_rate_by_status_sets(
    spark, folder, failed: Iterable[str] = FAILED_STATUSES, delivered: Iterable[str] = DELIVERED_STATUSES
) -> DataFrame:
    """Product failure rates with caller-chosen failed and delivered status sets."""
    return failures.failure_rate_by_status_sets(*_product_inputs(spark, folder), failed, delivered)


def seller_failure_rate(spark, folder) -> DataFrame:
    """Failed item lines per 100 delivered lines for each seller, highest first."""
    t = TableFolder(spark, folder)
    return failures.seller_failure_rate(t.orders, t.items)


def state_failure_rate(spark, folder) -> DataFrame:
    """Failed item lines per 100 delivered lines for each customer state, highest first."""
    t = TableFolder(spark, folder)
    return failures.state_failure_rate(t.orders, t.items, t.customers)


# ---------------------------------------------------------------- reports


def report_sales_by_state(spark, folder) -> DataFrame:
    """Chart rows: delivered sales per state with their position, descending."""
    return reports.report_sales_by_state(*_sales_inputs(spark, folder))


def report_customer_value(spark, folder) -> DataFrame:
    """Chart rows: mean customer lifetime value per state with their position, descending."""
    return reports.report_customer_value(*_sales_inputs(spark, folder))


def report_scaled_metrics(spark, folder) -> DataFrame:
    """Chart rows: two scaled bars per state, mean value and person count."""
    return reports.report_scaled_metrics(*_sales_inputs(spark, folder))


def report_failing_categories(spark, folder) -> DataFrame:
    """Chart rows: categories above the mean failure rate, ascending, with the mean and its label."""
    return reports.report_failing_categories(*_line_inputs(spark, folder))


def report_failing_categories_desc(spark, folder) -> DataFrame:
    """The failing-categories chart rows in descending order."""
    return reports.report_failing_categories_desc(*_line_inputs(spark, folder))


# ---------------------------------------------------------------- data quality


def order_statuses(spark, folder) -> DataFrame:
    """The distinct order status values, spelled exactly as stored."""
    return quality.order_statuses(TableFolder(spark, folder).orders)


def order_status_counts(spark, folder) -> DataFrame:
    """Orders per exact status value, NULL included: the order funnel."""
    return quality.order_status_counts(TableFolder(spark, folder).orders)


def accounts_per_person(spark, folder) -> DataFrame:
    """Distinct accounts and states per person: the gap between account and person identities."""
    return quality.accounts_per_person(TableFolder(spark, folder).customers)


def untranslated_categories(spark, folder) -> DataFrame:
    """Category names without an English translation and how many products use them."""
    t = TableFolder(spark, folder)
    return quality.untranslated_categories(t.products, t.translation)


def _raw(spark, folder) -> dict[str, DataFrame]:
    t = TableFolder(spark, folder)
    return {name: t.table(name) for name in RAW_TABLES}


def orphan_reference_report(spark, folder) -> DataFrame:
    """For each reference between the tables, child rows pointing to nothing and NULL keys."""
    return quality.orphan_reference_report(_raw(spark, folder))


def duplicate_row_report(spark, folder) -> DataFrame:
    """Row count and distinct-row count of each raw table."""
    return quality.duplicate_row_report(_raw(spark, folder))


def column_null_profile(spark, folder) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column of each raw table."""
    return quality.column_null_profile(_raw(spark, folder))


def table_preview(spark, folder, table: str = "customers_dataset", n: int = 5) -> DataFrame:
    """Up to n rows of a table, to eyeball its columns and values."""
    return preview(TableFolder(spark, folder).table(table), n)


# ---------------------------------------------------------------- runs and models


def kpi_report_export(spark, folder, output_root: str | None = None) -> DataFrame:
    """Write the four reports from the tables in ``folder``; returns rows written per report.

    Without ``output_root`` the reports go to a fresh folder under the session's
    checkpoint folder.
    """
    output_root = output_root or scratch_path(spark, "reports")
    return runs.kpi_report_export(spark, folder, output_root)


def warehouse_clean_refresh(spark, folder, root: str | None = None) -> DataFrame:
    """Write clean versions of the raw tables below ``root`` and count what was dropped, set aside and put right.

    Without ``root`` they go to a fresh folder under the session's checkpoint folder.
    """
    return cleaning.clean_refresh(spark, _raw(spark, folder), root or scratch_path(spark, "clean"))


def state_value_segments(spark, folder) -> DataFrame:
    """States grouped into value/customer-base segments from their scaled measures."""
    return segments.state_value_segments(*_sales_inputs(spark, folder))


def order_failure_risk_model(spark, folder) -> DataFrame:
    """Every order item scored with its learned failure probability."""
    t = TableFolder(spark, folder)
    return risk.failure_risk_scores(t.orders, t.items, t.products, t.customers)


def order_failure_risk_metrics(spark, folder) -> DataFrame:
    """Held-out quality of the failure risk model."""
    return risk.holdout_metrics(order_failure_risk_model(spark, folder))


# ---------------------------------------------------------------- service and sellers


def delivery_delay_by_state(spark, folder) -> DataFrame:
    """Share of late deliveries and mean delay in days per customer state."""
    t = TableFolder(spark, folder)
    return service.delivery_delay_by_state(t.orders, t.customers)


def review_score_by_category(spark, folder) -> DataFrame:
    """Review scores per English category, next to its failure rate."""
    t = TableFolder(spark, folder)
    return service.review_score_by_category(t.orders, t.items, t.reviews, t.products, t.translation)


def seller_sales_by_state(spark, folder) -> DataFrame:
    """Delivered item value per seller state."""
    t = TableFolder(spark, folder)
    return service.seller_sales_by_state(t.orders, t.items, t.sellers)


# ---------------------------------------------------------------- trends, items, persons and visits


def monthly_kpi_trend(spark, folder) -> DataFrame:
    """Orders, delivered sales and their change, failures, late deliveries and review scores by month."""
    t = TableFolder(spark, folder)
    return trends.monthly_kpi_trend(t.orders, t.payments, t.reviews)


def customer_cohort_retention(spark, folder) -> DataFrame:
    """Share of the persons who first bought in a month that buy again in each later month."""
    t = TableFolder(spark, folder)
    return trends.customer_cohort_retention(t.orders, t.customers)


def sales_subtotals(spark, folder) -> DataFrame:
    """Delivered item value by state, category and month with every subtotal, for a drill-down dashboard."""
    t = TableFolder(spark, folder)
    return trends.sales_subtotals(t.orders, t.items, t.customers, t.products, t.translation)


def item_price_changes(spark, folder) -> DataFrame:
    """Each sold item's price compared with the same product's previous sale."""
    t = TableFolder(spark, folder)
    return items.item_price_changes(t.orders, t.items)


def state_shipping_lanes(spark, folder) -> DataFrame:
    """Delivered items between seller and customer states: how many, how far, how long, at what freight."""
    t = TableFolder(spark, folder)
    return items.state_shipping_lanes(t.orders, t.items, t.sellers, t.customers, t.geolocation)


def products_bought_together(spark, folder) -> DataFrame:
    """Pairs of products that share orders, and their lift over chance."""
    t = TableFolder(spark, folder)
    return items.products_bought_together(t.orders, t.items)


def customer_rfm_scores(spark, folder) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    return persons.customer_rfm_scores(*_sales_inputs(spark, folder))


def sales_forecast_by_state(spark, folder) -> DataFrame:
    """Each state's delivered sales of the last eight weeks, with forecasts for them and the next eight."""
    return forecast.sales_forecast_by_state(*_sales_inputs(spark, folder))


def review_complaint_words(spark, folder) -> DataFrame:
    """The words of reviews, and how much more often than usual they come with a bad score."""
    return words.review_complaint_words(TableFolder(spark, folder).reviews)


def user_visits(spark, folder) -> DataFrame:
    """The events of each user grouped into visits, with the purchases in each."""
    return visits.user_visits(TableFolder(spark, folder).table("events"))


# ---------------------------------------------------------------- pipeline steps


def delivered_order_rows(spark, folder) -> DataFrame:
    """Every column of the orders whose status is exactly delivered."""
    return steps.delivered_order_rows(TableFolder(spark, folder).orders)


def delivered_order_payments(spark, folder) -> DataFrame:
    """Delivered orders with each payment row; unpaid orders keep one row."""
    t = TableFolder(spark, folder)
    return steps.delivered_order_payments(t.orders, t.payments)


def order_items(spark, folder) -> DataFrame:
    """Orders of every status with each item row; orders without items keep one row."""
    t = TableFolder(spark, folder)
    return steps.order_items(t.orders, t.items)


def order_item_products(spark, folder) -> DataFrame:
    """Order items extended by each matching product row's category."""
    t = TableFolder(spark, folder)
    return steps.order_item_products(t.orders, t.items, t.products)


def state_value_maxima(spark, folder) -> DataFrame:
    """The largest mean customer value and person count over states: the scaling divisors."""
    return steps.state_value_maxima(*_sales_inputs(spark, folder))
