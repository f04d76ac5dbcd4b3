"""Each KPI with a SQL statement of its rows must return exactly those rows."""

import os

import pytest

from marketlens import jobs
from marketlens.plans import expected_sql

from helpers import duckdb_rows, same_rows

SQL = expected_sql()
# Queries whose order is part of the result: a position column or a top-k cut.
ORDERED = {name for name in SQL if name.startswith("top_") or name.startswith("report_")} | {
    "category_failure_overview"
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    problem = same_rows(df.collect(), expected, ordered=name in ORDERED)
    assert problem is None, problem
