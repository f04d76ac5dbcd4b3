"""Single-key left outer equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    match_nulls: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left outer join on one key column present on both sides.

    Every left row is kept; each matching right row adds a row (duplicate right
    keys multiply).  NULL keys match nothing unless ``match_nulls`` is set, in
    which case NULL equals NULL.  Non-key columns present on both sides get the
    two suffixes.  The key appears once, taken from the left side.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lf = left.select(
        *[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    )
    rkey = "__right_key"
    rf = right.select(
        F.col(on).alias(rkey),
        *[
            F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c)
            for c in right.columns
            if c != on
        ],
    )
    cond = lf[on].eqNullSafe(rf[rkey]) if match_nulls else lf[on] == rf[rkey]
    return lf.join(rf, cond, "left").drop(rkey)
