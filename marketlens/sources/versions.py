"""Versions of a table as folders ``version=<number>`` side by side."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def latest_version(spark: SparkSession, table_path: str) -> str:
    """The folder of the latest version whose write was committed; ``ValueError`` if there is none."""
    store, target = _store(spark, table_path)
    paths = [status.getPath().toString() for status in store.listStatus(target)] if store.exists(target) else []
    complete = [path for path in paths if "/version=" in path and store.exists(_store(spark, f"{path}/_SUCCESS")[1])]
    if not complete:
        raise ValueError(f"no version of {table_path} is complete yet")
    return max(complete)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    store, target = _store(spark, path)
    store.delete(target, True)
