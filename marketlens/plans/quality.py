"""Data-quality reports over the raw exports.

They size the problems that change KPI results: unknown references, repeated
rows, missing values, untranslated categories, status spellings and the gap
between accounts and persons.  Each is one pass (or one pass per table) with
map-side partial aggregation; none changes a row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.operators import distinct_values

# (child table, child column, parent table, parent column) for each reference.
REFERENCES = (
    ("orders_dataset", "customer_id", "customers_dataset", "customer_id"),
    ("order_items_dataset", "order_id", "orders_dataset", "order_id"),
    ("order_payments_dataset", "order_id", "orders_dataset", "order_id"),
    ("order_reviews_dataset", "order_id", "orders_dataset", "order_id"),
    ("order_items_dataset", "product_id", "products_dataset", "product_id"),
    ("order_items_dataset", "seller_id", "sellers_dataset", "seller_id"),
    ("products_dataset", "product_category_name", "product_category_name_translation",
     "product_category_name"),
)


def order_statuses(orders: DataFrame) -> DataFrame:
    """Distinct status values, compared exactly; NULL is one value."""
    return distinct_values(orders, "order_status")


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status value, NULL as its own group."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def accounts_per_person(customers: DataFrame) -> DataFrame:
    """Distinct accounts and distinct non-NULL states per person."""
    return (
        customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("customer_id").alias("account_count"),
            F.countDistinct("customer_state").alias("state_count"),
        )
    )


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category names with no English translation and how many product rows use them."""
    names = translation.select("product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    return (
        products.select("product_category_name")
        .where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_rows"))
        .join(names, "product_category_name", "left_anti")
    )


def reference_orphans(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, name: str
) -> DataFrame:
    """One row: child rows with a key, those matching no parent row, and NULL keys.

    Child keys are counted per key first, so the join sees one row per distinct
    key however often a key repeats.
    """
    per_key = child.groupBy(F.col(child_column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_column).alias("key")).where(F.col("key").isNotNull()).distinct()
    marked = per_key.join(parents.withColumn("known", F.lit(True)), "key", "left")
    return marked.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).alias("child_rows"),
        F.coalesce(
            F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)
        ).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
    )


def orphan_reference_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each reference between the tables, how many child rows point to nothing."""
    parts = [
        reference_orphans(tables[c], cc, tables[p], pc, f"{c}.{cc}")
        for c, cc, p, pc in REFERENCES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's row count and its count of distinct rows.

    Rows repeat when every column is equal; grouping treats NULL as equal to
    NULL and NaN as equal to NaN.  Copies are merged per map task before the
    shuffle, so a value repeated very often costs one row per task.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and distinct-row counts of each named table."""
    parts = [duplicate_rows(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.count_if(col.isNull() | F.isnan(col))
    return F.count_if(col.isNull())


def column_nulls(df: DataFrame, name: str) -> DataFrame:
    """One row per column of the table: its row count and missing values (NULL or NaN).

    All columns are counted in a single aggregate pass and then unpivoted.
    """
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[_missing(df, c).alias(f"m{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("c")
    return wide.select(F.col("__rows").alias("row_count"), stacked).select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        "row_count",
        F.col("c.missing_count").cast("bigint").alias("missing_count"),
    )


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column of each named table."""
    parts = [column_nulls(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
