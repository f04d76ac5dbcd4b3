"""Bring a stored table up to date with a newer export, and tell what changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.warehouse import publish, read_table, table_path

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"


def _aligned(newer: DataFrame, schema: StructType, table: str) -> DataFrame:
    """The export in the table's columns and types; columns that it lacks are NULL."""
    extra = [c for c in newer.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in table '{table}': {', '.join(extra)}")
    return newer.select(*[(F.col(f.name) if f.name in newer.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def compare_versions(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """(key, change, old, new) of every row that differs between two versions of a table.

    ``old`` and ``new`` hold the whole rows. Rows are paired by ``key``, which must be
    unique in either version. NULL equals NULL, NaN equals NaN, and text compares exactly.
    """
    old = older.select(F.col(key), F.struct(*older.columns).alias("old"))
    new = newer.select(F.col(key), F.struct(*older.columns).alias("new"))
    change = F.when(F.col("old").isNull(), INSERTED).when(F.col("new").isNull(), DELETED).when(~F.col("old").eqNullSafe(F.col("new")), UPDATED)
    return old.join(new, key, "full").withColumn("change", change).where("change is not null").select(key, "change", "old", "new")


def merge_export(spark: SparkSession, root: str, table: str, newer: DataFrame, key: str) -> DataFrame:
    """Make a warehouse table equal ``newer``; returns the changes, as :func:`compare_versions` does.

    The list of changes is stored as ``<table>_changes``. Table and list appear
    together, or neither does if the run fails, so it can simply be repeated.
    If nothing changed, the table's files are left alone and only the list, now
    empty, is replaced.
    """
    stored = read_table(spark, root, table)
    newer = _aligned(newer, stored.schema, table)
    label, changes = uuid.uuid4().hex[:12], f"{table}_changes"
    incoming = f"{root.rstrip('/')}/_incoming-{label}"
    compare_versions(stored, newer, key).write.parquet(table_path(incoming, changes))
    written = [changes]
    if not read_table(spark, incoming, changes).isEmpty():
        newer.write.parquet(table_path(incoming, table))
        written.insert(0, table)
    publish(spark, incoming, root, written, f"{root.rstrip('/')}/_replaced-{label}")
    return read_table(spark, root, changes)
