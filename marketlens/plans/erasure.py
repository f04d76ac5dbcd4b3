"""Erase persons from the tables that lead to them, without changing any KPI."""

from __future__ import annotations

import hashlib
import hmac
import secrets
import uuid
from collections.abc import Mapping
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.warehouse import publish, read_table, table_path

TABLES = ("customers_dataset", "orders_dataset", "order_reviews_dataset")

#: What else of a person's rows goes, by table.
ERASED = {
    "customers_dataset": ("customer_zip_code_prefix", "customer_city"),
    "orders_dataset": (),
    "order_reviews_dataset": ("review_comment_title", "review_comment_message"),
}


def _new_ids():
    """A function that gives each id a new one: equal ids the same, different ids different ones.

    The new ids are keyed digests. The key is drawn for this run, travels to the
    tasks inside the function (so no plan or log shows it) and is never stored.
    Without it nobody can tell which old id a new one belongs to, not even by
    trying known ids, and a repeated task still gives the same ids.
    """
    key = secrets.token_bytes(32)

    @F.pandas_udf("string")
    def renewed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda old: None if old is None else hmac.new(key, old.encode(), hashlib.sha256).hexdigest()[:32])

    return renewed


def erase_persons(spark: SparkSession, tables: Mapping[str, DataFrame], persons: DataFrame, root: str) -> DataFrame:
    """Write the three tables without the data of ``persons`` (customer_unique_id); rows and changed rows per table.

    Persons and their accounts get new ids, in the orders too, so a person's
    orders stay together and sales, states and person counts keep their values.
    Zip prefix, city and the texts of their reviews go. All other values and
    rows stay, repeated ones included. Persons that the tables don't hold change nothing,
    so the same request can be repeated. ``persons`` is read once.

    The tables appear below ``root`` together, once a check found none of the old
    ids in them. Versions that were there before move to ``<root>/_replaced-<id>/``:
    they still hold the data, so delete them.
    """
    renewed = _new_ids()
    label = uuid.uuid4().hex[:12]
    incoming = f"{root.rstrip('/')}/_incoming-{label}"
    with ExitStack() as kept:

        def found_once(ids: DataFrame) -> DataFrame:
            """Ids that stay in the executors' storage; with their number known, Spark can send a short list to the rows."""
            kept.callback(ids.persist().unpersist)
            ids.count()
            return ids

        asked = found_once(persons.select("customer_unique_id").where("customer_unique_id is not null").distinct())
        accounts = found_once(tables["customers_dataset"].join(asked, "customer_unique_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias("rows")))
        orders = found_once(tables["orders_dataset"].join(accounts, "customer_id", "left_semi").groupBy("order_id").agg(F.count("*").alias("rows")))
        texts = tables["order_reviews_dataset"].where(" or ".join(f"{c} is not null" for c in ERASED["order_reviews_dataset"]))
        found = {
            "customers_dataset": (asked, "customer_unique_id", accounts.agg(F.sum("rows"))),
            "orders_dataset": (accounts, "customer_id", orders.agg(F.sum("rows"))),
            "order_reviews_dataset": (orders, "order_id", texts.join(orders, "order_id", "left_semi").agg(F.count("*"))),
        }
        report = []
        for name in TABLES:
            frame, (keys, key, changed) = tables[name], found[name]
            theirs = F.col("theirs").isNotNull()
            marked = frame.join(keys.select(key, F.lit(True).alias("theirs")), key, "left")

            def erased(column: str) -> Column:
                if column in ERASED[name]:
                    return F.when(~F.coalesce("theirs", F.lit(False)), F.col(column)).alias(column)
                if column in ("customer_unique_id", "customer_id"):
                    return F.when(theirs, F.col(f"new_{column}")).otherwise(F.col(column)).alias(column)
                return F.col(column)

            for column in {"customer_unique_id", "customer_id"} & set(frame.columns):
                marked = marked.withColumn(f"new_{column}", renewed(F.when(theirs, F.col(column))))
            marked.select(*[erased(c) for c in frame.columns]).write.parquet(table_path(incoming, name))
            report.append((name, frame.count(), changed.first()[0] or 0))

        written = {name: read_table(spark, incoming, name) for name in TABLES}
        for name, column, keys in (
            ("customers_dataset", "customer_unique_id", asked), ("customers_dataset", "customer_id", accounts), ("orders_dataset", "customer_id", accounts)
        ):
            if not written[name].join(keys, column, "left_semi").isEmpty():
                raise RuntimeError(f"{name} still holds an erased {column}")
    publish(spark, incoming, root, TABLES, f"{root.rstrip('/')}/_replaced-{label}")
    return spark.createDataFrame(report, "table_name string, row_count long, changed_count long")
