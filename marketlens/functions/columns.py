"""Scalar column functions.

Money is summed as an exact decimal.  Double sums depend on the order in which
partitions are combined, so the same data could give different last digits on
different cluster sizes; a decimal sum does not, and it lets the plans
pre-aggregate (per order, per account) before joining without changing a digit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact money type: 6 decimals (micro-units) and 32 integer digits.
MONEY = DecimalType(38, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c: str | Column) -> Column:
    """A double money column as an exact decimal.

    NaN, NULL and infinite values become NULL: none is an amount of money, and
    an infinite value could not be represented as a decimal.
    """
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c).cast(MONEY)


def money_to_double(c: str | Column) -> Column:
    """An exact money column as a double, for output."""
    return _col(c).cast("double")


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def status_in(status: str | Column, values: Iterable[str]) -> Column:
    """True where the status is exactly one of the values; never for NULL."""
    values = list(values)
    if not values:
        return F.lit(False)
    return _col(status).isin(values)


def failure_rate(failed: str | Column, delivered: str | Column) -> Column:
    """Failed lines per 100 delivered lines.

    With nothing delivered the rate is 100 when something failed and 0
    otherwise, so it is always defined; it can exceed 100.  The division comes
    before the multiplication, as in ``failed / delivered * 100``.
    """
    failed, delivered = _col(failed), _col(delivered)
    return (
        F.when(delivered > 0, failed.cast("double") / delivered.cast("double") * 100.0)
        .when(failed > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )


def scaled_by(value: str | Column, maximum: Column) -> Column:
    """``value / maximum`` as a double; NULL when the maximum is 0 or NULL."""
    return F.try_divide(_col(value).cast("double"), maximum.cast("double"))


def format_pct(c: str | Column) -> Column:
    """A rate as text with two decimals and a percent sign, e.g. ``70.00%``."""
    return F.format_string("%.2f%%", _col(c))


def utc_date(c: str | Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_month(c: str | Column) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    return F.trunc(utc_date(c), "month").cast("date")
