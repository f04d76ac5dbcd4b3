"""Exact order statistics (medians, quantile bounds) of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, width: Column, places: Column, name: str = "value"
) -> DataFrame:
    """For each key, the values at chosen places of its sorted values: (keys, nth, ``name``).

    ``places`` is an array of 0-based places; it may refer to ``total``, the
    number of values of the key. ``nth`` is the place's index in that array.
    NULLs count as no values.

    No group is sorted as a whole. Equal values are counted before they move, and
    the counts are added up in cells of ``width`` (which may depend on the keys).
    That tells which cell holds each place, and only those cells are sorted. A
    task sees one row per cell of a key and then the distinct values of one cell,
    so choose the width such that both stay small.
    """
    keys = list(keys)
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("cell", F.floor(F.col("value") / width))
    )
    cells = Window.partitionBy(*keys)
    wanted = (
        counted.groupBy(*keys, "cell")
        .agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(cells))
        .withColumn("end", F.sum("n").over(cells.orderBy("cell")))
        .select(*keys, "cell", (F.col("end") - F.col("n")).alias("start"), "end", F.posexplode(places).alias("nth", "place"))
        .where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("end")))
        .select(*keys, "cell", "nth", (F.col("place") - F.col("start")).alias("rest"))
    )
    inside = Window.partitionBy(*keys, "cell", "nth").orderBy("value")
    return (
        counted.join(wanted, [*keys, "cell"])
        .withColumn("reached", F.sum("n").over(inside))
        .where((F.col("reached") > F.col("rest")) & (F.col("reached") - F.col("n") <= F.col("rest")))
        .select(*keys, "nth", F.col("value").alias(name))
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, width: float, name: str = "median") -> DataFrame:
    """The median per key; for an even number of values, the mean of the middle two."""
    middle = F.array(F.expr("(total - 1) div 2"), F.expr("total div 2"))
    return order_statistics(df, keys, value, F.lit(width), middle).groupBy(*keys).agg(F.avg("value").alias(name))
