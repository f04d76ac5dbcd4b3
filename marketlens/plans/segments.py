"""State segments from scaled mean customer value and customer count.

A state is *high value* when its scaled mean lifetime value is at or above the
mean of that measure over all states, and has a *large base* when its scaled
customer count is at or above that measure's mean.  The four combinations
separate states with few but valuable customers from those with many customers
who spend less, the two views the sales team compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import over_all_rows
from marketlens.plans import sales

SEGMENT_LABELS = {
    (True, True): "high value, large base",
    (True, False): "high value, small base",
    (False, True): "low value, large base",
    (False, False): "low value, small base",
}


def state_value_segments(orders, payments, customers) -> DataFrame:
    """Each state's scaled measures and its value/customer-base segment."""
    scaled = sales.state_metrics_scaled(orders, payments, customers)
    scaled = scaled.withColumns(
        {
            "value_cut": over_all_rows(F.avg("avg_customer_value_scaled")),
            "count_cut": over_all_rows(F.avg("customer_count_scaled")),
        }
    )
    high = F.col("avg_customer_value_scaled") >= F.col("value_cut")
    large = F.col("customer_count_scaled") >= F.col("count_cut")
    segment = (
        F.when(high & large, SEGMENT_LABELS[(True, True)])
        .when(high, SEGMENT_LABELS[(True, False)])
        .when(large, SEGMENT_LABELS[(False, True)])
        .otherwise(SEGMENT_LABELS[(False, False)])
    )
    return scaled.select(
        "customer_state",
        "avg_customer_value",
        "customer_count",
        "avg_customer_value_scaled",
        "customer_count_scaled",
        segment.alias("segment"),
    ).orderBy(F.desc("avg_customer_value"), F.asc("customer_state"))
