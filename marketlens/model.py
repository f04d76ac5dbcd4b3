"""Names and defaults of the marketplace data model."""

# The nine raw exports, in load order.
RAW_TABLES = (
    "customers_dataset",
    "orders_dataset",
    "order_reviews_dataset",
    "product_category_name_translation",
    "geolocation_dataset",
    "order_payments_dataset",
    "sellers_dataset",
    "order_items_dataset",
    "products_dataset",
)

# The six tables the KPIs read.
KPI_TABLES = (
    "orders_dataset",
    "order_payments_dataset",
    "customers_dataset",
    "order_items_dataset",
    "products_dataset",
    "product_category_name_translation",
)

# Order statuses that decide the KPIs. Matching is exact: case and spaces count.
DELIVERED_STATUS = "delivered"
FAILED_STATUSES = ("canceled", "unavailable")
DELIVERED_STATUSES = (DELIVERED_STATUS,)

# Columns the KPI run needs; checked before anything is written.
KPI_REQUIRED_COLUMNS = {
    "orders_dataset": ("order_id", "customer_id", "order_status"),
    "order_payments_dataset": ("order_id", "payment_value"),
    "customers_dataset": ("customer_id", "customer_unique_id", "customer_state"),
    "order_items_dataset": ("order_id", "product_id"),
    "products_dataset": ("product_id", "product_category_name"),
    "product_category_name_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
}

# How many rows the top-k views show.
TOP_K = 5
