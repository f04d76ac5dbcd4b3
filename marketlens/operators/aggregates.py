"""Distinct values, and aggregates over all rows of a small result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, c: str) -> DataFrame:
    """Distinct values of a column, NULL included as one value; no order promised."""
    return df.select(c).distinct()


def over_all_rows(aggregate: Column) -> Column:
    """An aggregate over every row of the DataFrame, repeated on each row.

    The rows meet in one task, so use it on results bounded by a dimension (one
    row per state or category): there it costs one tiny exchange and no second
    pass, where a scalar subquery would recompute the per-state plan.
    """
    return aggregate.over(Window.partitionBy())
