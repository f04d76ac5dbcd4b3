"""Access to a folder of tables stored as ``<folder>/<table>.parquet``.

Both the raw exports and the warehouse use this layout, so every KPI job can
run on either.  Reads are lazy: only the columns a plan uses are scanned and
filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Lazily opened Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    __getitem__ = table

    @property
    def orders(self) -> DataFrame:
        return self.table("orders_dataset")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments_dataset")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers_dataset")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items_dataset")

    @property
    def products(self) -> DataFrame:
        return self.table("products_dataset")

    @property
    def translation(self) -> DataFrame:
        return self.table("product_category_name_translation")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews_dataset")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers_dataset")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation_dataset")
