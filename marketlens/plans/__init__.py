"""KPI plans: functions from DataFrames to DataFrames.

``plans/sql/<query>.sql`` states, in plain SQL over the raw tables (one view
per table name), the rows each KPI returns.  The SQL is written naively, row by
row, the way the rules read; the Spark plans pre-aggregate instead.  The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """The SQL statement of each KPI that has one, keyed by query name."""
    folder = resources.files(__name__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
