"""Clean tables from raw ones, with the faulty rows set aside.

Tables are cleaned in the order of their references, so a fault carries on: an
order of an unknown account goes, and its items, payments and reviews go with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.quality import REFERENCES
from marketlens.sources.warehouse import publish, read_table, table_path

#: Tables that can be cleaned together once those before them are clean.
WAVES = (
    ("customers_dataset", "products_dataset", "sellers_dataset", "geolocation_dataset", "product_category_name_translation"),
    ("orders_dataset",),
    ("order_items_dataset", "order_payments_dataset", "order_reviews_dataset"),
)

#: A category without translation is no fault, so products refer to nothing here.
CHECKED = [reference for reference in REFERENCES if reference[0] != "products_dataset"]

#: Labels whose spelling is put right: outer spaces go, and all letters get one case.
SPELLINGS = {"order_status": F.lower, "customer_state": F.upper}

CLEAN_REPORT = "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_written long, rows_corrected long"


def _one_category(products: DataFrame) -> DataFrame:
    """Products with a reason on all but one row of each id: the one whose category comes first, if any has one."""
    rest = [c for c in products.columns if c not in ("product_id", "product_category_name")]
    rank = F.struct(F.col("product_category_name").isNull().alias("none"), F.col("product_category_name").alias("category"), *rest)
    best = products.groupBy("product_id").agg(F.min(rank).alias("best"))
    ranked = products.withColumn("rank", rank).join(best, "product_id", "left")
    return ranked.withColumn("reason", F.when(F.col("rank") != F.col("best"), "another row has the product's category")).drop("rank", "best")


def _judged(name: str, raw: DataFrame, clean: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct row once as ``row``, with why it is faulty (or NULL) and whether its spelling was put right."""
    rows = raw.distinct()
    rows = _one_category(rows) if name == "products_dataset" else rows.withColumn("reason", F.lit(None).cast("string"))
    for child, column, parent, parent_column in CHECKED:
        if child == name:
            known = clean[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
            rows = rows.join(known.withColumn("known", F.lit(True)), column, "left")
            lost = F.when(F.col(column).isNotNull() & F.col("known").isNull(), f"{column} is not in {parent}")
            rows = rows.withColumn("reason", F.coalesce("reason", lost)).drop("known")
    spelled: dict[str, Column] = {c: change(F.trim(c)) for c, change in SPELLINGS.items() if c in raw.columns}
    corrected = F.lit(False)
    for column, right in spelled.items():
        corrected = corrected | ~F.col(column).eqNullSafe(right)
    fine = F.col("reason").isNull()
    row = F.struct(*[F.when(fine, spelled[c]).otherwise(F.col(c)).alias(c) if c in spelled else F.col(c) for c in raw.columns])
    return rows.select(row.alias("row"), "reason", (fine & corrected).alias("corrected"))


def clean_refresh(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, parallel_tables: int = 4) -> DataFrame:
    """Write a clean version of the nine raw tables below ``root``; one row of counts per table.

    Exact repeats are dropped. Rows that refer to nothing, and surplus rows of a
    product, go to ``<table>_quarantine`` with the ``reason``. A row with several
    faults shows the first. NULL refers to nothing and is no fault. In the other
    rows the spelling of statuses and states is put right. The raw tables stay as
    they are.

    All tables are complete before the first one is replaced, and a failure leaves
    the old ones in place. Each table is judged once; what is written and counted
    comes from that result.
    """
    label = uuid.uuid4().hex[:12]
    staged, incoming = f"{root.rstrip('/')}/_judged-{label}", f"{root.rstrip('/')}/_incoming-{label}"
    clean: dict[str, DataFrame] = {}

    def clean_one(name: str) -> tuple:
        _judged(name, tables[name], clean).write.parquet(table_path(staged, name))
        judged = read_table(spark, staged, name)
        judged.where("reason is null").select("row.*").write.parquet(table_path(incoming, name))
        judged.where("reason is not null").select("row.*", "reason").write.parquet(table_path(incoming, f"{name}_quarantine"))
        different, faulty, corrected = judged.agg(F.count(F.lit(1)), F.count("reason"), F.count_if("corrected")).first()
        read = tables[name].count()
        return name, read, read - different, faulty, different - faulty, corrected

    report = []
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        for wave in WAVES:
            report += pool.map(clean_one, wave)
            clean.update({name: read_table(spark, incoming, name) for name in wave})
    written = [table for name in clean for table in (name, f"{name}_quarantine")]
    publish(spark, incoming, root, written, f"{root.rstrip('/')}/_replaced-{label}")
    return spark.createDataFrame(report, CLEAN_REPORT)
