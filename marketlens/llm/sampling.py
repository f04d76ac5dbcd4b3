"""Bounded samples that are the same in every run, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values drawn beyond the number asked for, as the number of different values is estimated.
SPARE = 1.25


def draw_limit(hashes: DataFrame, size: int) -> int:
    """The hash up to which a little more than ``size`` different values lie.

    ``hashes`` has one column of 64-bit hashes. Filtering by the limit before
    sorting keeps a sample small on its way: a sort with a limit alone takes
    ``size`` rows from every partition.
    """
    values = hashes.agg(F.approx_count_distinct(hashes.columns[0])).first()[0]
    share = SPARE * size / max(values, 1)
    return (1 << 63) - 1 if share >= 1 else int(share * (1 << 64)) - (1 << 63)
