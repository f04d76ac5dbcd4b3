"""Sorts, top-k and 1-based positions with a defined tie order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str, ascending: bool, tie_keys: Sequence[str]) -> list[Column]:
    first = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    return [first, *[F.asc_nulls_last(k) for k in tie_keys]]


def sort_by(df: DataFrame, by: str, ascending: bool = False, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Sort on one measure, NULLs last, ties broken by the keys ascending."""
    return df.orderBy(*_order(by, ascending, tie_keys))


def top_k(
    df: DataFrame, by: str, k: int, ascending: bool = False, tie_keys: Sequence[str] = ()
) -> DataFrame:
    """First k rows by the measure; Spark plans it as a bounded top-k, not a full sort."""
    return sort_by(df, by, ascending, tie_keys).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str,
    by: str,
    k: int,
    tie_keys: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """First k rows of each group by the measure descending, with their 1-based rank.

    ``row_number() <= k`` lets Spark insert a partial per-task limit before the
    shuffle, so a hot group ships at most k rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*_order(by, False, tie_keys))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def with_position(
    df: DataFrame,
    by: str,
    ascending: bool = False,
    tie_keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add the 1-based place of each row in the given order.

    The window has no partition, so the rows meet in one task: use it only on
    results bounded by a dimension (one row per state or category).
    """
    w = Window.orderBy(*_order(by, ascending, tie_keys))
    return df.withColumn(name, F.row_number().over(w))


def preview(df: DataFrame, n: int) -> DataFrame:
    """Up to n rows of a table, as stored; which rows is not defined."""
    if n < 0:
        raise ValueError(f"a preview needs n >= 0, got {n}")
    return df.limit(n)
