"""Wide-to-long reshaping and label recoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """One row per (id row, value column); NULL values keep their row."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def map_labels(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Recode values through a dictionary; values not listed become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, c)
