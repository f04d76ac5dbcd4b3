"""Order failure rates.

A *line* is an order with one of its item rows (an order without items is one
line with no item), extended by each matching product row and the English
category name.  A line is *failed* when its order status is exactly one of the
failed statuses (``canceled``, ``unavailable``) and *delivered* when it is
exactly ``delivered``; a NULL or other status is neither.  The rate of a group
is failed lines per 100 delivered lines (100 or 0 when nothing was delivered,
see :func:`marketlens.functions.failure_rate`).

Only :func:`order_lines` materialises lines.  The rate plans join items to the
order outcomes, sum the flags per product (or seller, or account) with a
map-side partial aggregate, and only then join the product, translation or
customer rows, multiplying by how often each dimension row occurs.  A product
or order holding a large share of the items is therefore one row per map task
by the time it is shuffled, and the dimension joins see one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import failure_rate, flag
from marketlens.functions.columns import status_in
from marketlens.model import DELIVERED_STATUSES, FAILED_STATUSES, TOP_K
from marketlens.operators import left_join, over_all_rows, sort_by, top_k, with_position

RATE_COLUMNS = ("is_failed", "is_delivered", "failed_rate_pct")


def order_outcomes(
    orders: DataFrame,
    failed: Iterable[str] = FAILED_STATUSES,
    delivered: Iterable[str] = DELIVERED_STATUSES,
) -> DataFrame:
    """Each order with its 0/1 failed and delivered flags."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        flag(status_in("order_status", failed)).alias("is_failed"),
        flag(status_in("order_status", delivered)).alias("is_delivered"),
    )


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
) -> DataFrame:
    """Every line with its product, category, English category and flags."""
    outcomes = order_outcomes(orders).drop("customer_id")
    lines = left_join(outcomes, items.select("order_id", "product_id"), "order_id")
    prod = products.select("product_id", "product_category_name")
    return (
        lines.join(prod, "product_id", "left")
        .join(translation.select("product_category_name", "product_category_name_english"),
              "product_category_name", "left")
        .select(
            "order_id",
            "order_status",
            "product_id",
            "product_category_name",
            "product_category_name_english",
            "is_failed",
            "is_delivered",
        )
    )


def _item_outcomes(orders, items, failed, delivered, *item_columns: str) -> DataFrame:
    """Item rows of known orders with the order's account and flags."""
    outcomes = order_outcomes(orders, failed, delivered).select(
        "order_id", "customer_id", "is_failed", "is_delivered"
    )
    return items.select("order_id", *item_columns).join(outcomes, "order_id")


def _sum_flags(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("is_failed").alias("is_failed"), F.sum("is_delivered").alias("is_delivered")
    )


def _times(copies: str):
    return [
        F.sum(F.col("is_failed") * F.col(copies)).alias("is_failed"),
        F.sum(F.col("is_delivered") * F.col(copies)).alias("is_delivered"),
    ]


def with_rate(counts: DataFrame, key: str | list[str]) -> DataFrame:
    """Counts as bigint plus the failure rate, per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return counts.select(
        *keys,
        F.col("is_failed").cast("bigint").alias("is_failed"),
        F.col("is_delivered").cast("bigint").alias("is_delivered"),
        failure_rate("is_failed", "is_delivered").alias("failed_rate_pct"),
    )


def product_line_counts(
    orders, items, failed=FAILED_STATUSES, delivered=DELIVERED_STATUSES
) -> DataFrame:
    """Failed and delivered item lines per product id, before product rows fan out."""
    lines = _item_outcomes(orders, items, failed, delivered, "product_id")
    return _sum_flags(lines.where(F.col("product_id").isNotNull()), "product_id")


# ---------------------------------------------------------------- per product


def product_failure_counts(
    orders, items, products, failed=FAILED_STATUSES, delivered=DELIVERED_STATUSES
) -> DataFrame:
    """Per product id (known to the product table or not): counts and rate.

    A product id listed n times in the product table gives each of its lines n
    times; an id missing from it gives its lines once.
    """
    counts = product_line_counts(orders, items, failed, delivered)
    copies = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    fanned = counts.join(copies, "product_id", "left").select(
        "product_id",
        (F.col("is_failed") * F.coalesce("copies", F.lit(1))).alias("is_failed"),
        (F.col("is_delivered") * F.coalesce("copies", F.lit(1))).alias("is_delivered"),
    )
    return with_rate(fanned, "product_id")


def product_failure_rate(orders, items, products) -> DataFrame:
    """Per product: failed and delivered lines and the rate, highest rate first."""
    out = product_failure_counts(orders, items, products)
    return sort_by(out, "failed_rate_pct", tie_keys=["product_id"])


def failure_rate_by_status_sets(
    orders, items, products, failed: Iterable[str] = FAILED_STATUSES,
    delivered: Iterable[str] = DELIVERED_STATUSES,
) -> DataFrame:
    """Product failure rates with caller-chosen failed and delivered status sets."""
    failed = [s for s in failed if s is not None]
    delivered = [s for s in delivered if s is not None]
    out = product_failure_counts(orders, items, products, failed, delivered)
    return sort_by(out, "failed_rate_pct", tie_keys=["product_id"])


def top_products_by_failure(orders, items, products, k: int = TOP_K) -> DataFrame:
    """The k products with the highest failure rate (ties by product id)."""
    out = product_failure_counts(orders, items, products)
    return top_k(out, "failed_rate_pct", k, tie_keys=["product_id"])


def unresolved_products(orders, items, products) -> DataFrame:
    """Ordered products with neither a failed nor a delivered line."""
    out = product_failure_counts(orders, items, products)
    return out.where((F.col("is_failed") == 0) & (F.col("is_delivered") == 0))


def top_never_failed_products(orders, items, products, k: int = TOP_K) -> DataFrame:
    """Among products that never failed, the k most delivered."""
    out = product_failure_counts(orders, items, products).where(F.col("is_failed") == 0)
    return top_k(out, "is_delivered", k, tie_keys=["product_id"])


def top_never_delivered_products(orders, items, products, k: int = TOP_K) -> DataFrame:
    """Among products never delivered, the k most failed."""
    out = product_failure_counts(orders, items, products).where(F.col("is_delivered") == 0)
    return top_k(out, "is_failed", k, tie_keys=["product_id"])


def product_failure_lookup(orders, items, products, product_ids) -> DataFrame:
    """Counts and rate for the listed product ids; an id without lines gives no row.

    ``product_ids`` is a list of ids or a DataFrame with a ``product_id`` column.
    A list becomes an ``IN`` filter on the scans; a DataFrame of ids is applied
    with semi joins, so a long list is never collected to the driver.  Listing
    an id twice gives one row.
    """
    if isinstance(product_ids, DataFrame):
        ids = product_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        kept_items = items.join(ids, "product_id", "left_semi")
        kept_products = products.join(ids, "product_id", "left_semi")
    else:
        wanted = sorted({i for i in product_ids if i is not None})
        kept_items = items.where(F.col("product_id").isin(wanted))
        kept_products = products.where(F.col("product_id").isin(wanted))
    return product_failure_counts(orders, kept_items, kept_products)


# ---------------------------------------------------------------- per category


def category_failure_counts(orders, items, products, translation) -> DataFrame:
    """Per English category: failed and delivered lines and the rate."""
    counts = product_line_counts(orders, items)
    prod = products.select("product_id", "product_category_name").where(
        F.col("product_id").isNotNull() & F.col("product_category_name").isNotNull()
    )
    names = translation.select("product_category_name", "product_category_name_english").where(
        F.col("product_category_name").isNotNull()
        & F.col("product_category_name_english").isNotNull()
    )
    per_category = _sum_flags(
        counts.join(prod, "product_id").join(names, "product_category_name"),
        "product_category_name_english",
    )
    return with_rate(per_category, "product_category_name_english")


def category_failure_rate(orders, items, products, translation) -> DataFrame:
    """Per English category: failed and delivered lines and the rate, highest rate first."""
    out = category_failure_counts(orders, items, products, translation)
    return sort_by(out, "failed_rate_pct", tie_keys=["product_category_name_english"])


def top_categories_by_failure(orders, items, products, translation, k: int = TOP_K) -> DataFrame:
    """The k English categories with the highest failure rate."""
    out = category_failure_counts(orders, items, products, translation)
    return top_k(out, "failed_rate_pct", k, tie_keys=["product_category_name_english"])


def average_failure_rate(orders, items, products, translation) -> DataFrame:
    """The unweighted mean of the category rates (NULL when there is no category)."""
    out = category_failure_counts(orders, items, products, translation)
    return out.agg(F.avg("failed_rate_pct").alias("average_failure_rate"))


def with_average(rates: DataFrame, decimals: int = 9) -> DataFrame:
    """Category rates with the mean of all rates and whether each is strictly above it.

    One row per category, so the mean is taken over the whole (small) result in
    the same pass.  Both sides are rounded to ``decimals`` places first.
    """
    mean = over_all_rows(F.avg("failed_rate_pct"))
    return rates.withColumn("average_failure_rate", mean.cast("double")).withColumn(
        "above_average",
        F.round(F.col("failed_rate_pct"), decimals) > F.round(F.col("average_failure_rate"), decimals),
    )


def categories_above_average(orders, items, products, translation) -> DataFrame:
    """Categories whose rate is strictly above the mean rate (both rounded to 9 places)."""
    rates = with_average(category_failure_counts(orders, items, products, translation))
    out = rates.where("above_average").select(
        "product_category_name_english", *RATE_COLUMNS
    )
    return sort_by(out, "failed_rate_pct", tie_keys=["product_category_name_english"])


def category_failure_overview(orders, items, products, translation) -> DataFrame:
    """Every category with its rank, the overall mean and an above-mean flag."""
    rates = with_average(category_failure_counts(orders, items, products, translation))
    ranked = with_position(rates, "failed_rate_pct", tie_keys=["product_category_name_english"])
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "product_category_name_english",
        "is_failed",
        "is_delivered",
        "failed_rate_pct",
        "average_failure_rate",
        "above_average",
    ).orderBy("position")


# ---------------------------------------------------------------- per seller, state


def seller_failure_rate(orders, items) -> DataFrame:
    """Per seller of the items: failed and delivered lines and the rate."""
    lines = _item_outcomes(orders, items, FAILED_STATUSES, DELIVERED_STATUSES, "seller_id")
    out = with_rate(_sum_flags(lines.where(F.col("seller_id").isNotNull()), "seller_id"), "seller_id")
    return sort_by(out, "failed_rate_pct", tie_keys=["seller_id"])


def _state_copies(customers: DataFrame) -> DataFrame:
    return (
        customers.where(F.col("customer_id").isNotNull() & F.col("customer_state").isNotNull())
        .groupBy("customer_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def state_failure_rate(orders, items, customers) -> DataFrame:
    """Per customer state (as stored): failed and delivered item lines and the rate."""
    lines = _item_outcomes(orders, items, FAILED_STATUSES, DELIVERED_STATUSES)
    per_account = _sum_flags(lines.where(F.col("customer_id").isNotNull()), "customer_id")
    per_state = (
        per_account.join(_state_copies(customers), "customer_id")
        .groupBy("customer_state")
        .agg(*_times("copies"))
    )
    return sort_by(with_rate(per_state, "customer_state"), "failed_rate_pct", tie_keys=["customer_state"])


def category_failure_rate_by_state(orders, items, products, translation, customers) -> DataFrame:
    """Per (customer state, English category): failed and delivered lines and the rate."""
    prod = products.select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    names = translation.select("product_category_name", "product_category_name_english").where(
        F.col("product_category_name_english").isNotNull()
    )
    # The state joins the orders, so items shrink to a row per state and product before they meet more tables.
    placed = order_outcomes(orders).join(_state_copies(customers), "customer_id").select(
        "order_id", "customer_state", *[(F.col(c) * F.col("copies")).alias(c) for c in ("is_failed", "is_delivered")]
    )
    per_product = _sum_flags(items.select("order_id", "product_id").join(placed, "order_id"), "customer_state", "product_id")
    per_pair = _sum_flags(
        per_product.join(prod, "product_id").join(names, "product_category_name"), "customer_state", "product_category_name_english"
    )
    out = with_rate(per_pair, ["customer_state", "product_category_name_english"])
    return out.orderBy(
        F.asc("customer_state"), F.desc("failed_rate_pct"), F.asc("product_category_name_english")
    )
