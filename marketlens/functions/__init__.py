"""Column expressions shared by the KPI plans (all JVM-side, codegen-friendly)."""

from marketlens.functions.columns import (
    MONEY,
    failure_rate,
    flag,
    format_pct,
    money,
    money_to_double,
    nan_to_null,
    scaled_by,
    status_in,
    utc_date,
    utc_month,
)

__all__ = [
    "MONEY",
    "failure_rate",
    "flag",
    "format_pct",
    "money",
    "money_to_double",
    "nan_to_null",
    "scaled_by",
    "status_in",
    "utc_date",
    "utc_month",
]
