"""Command line: run one job over a folder of tables and show or write its result.

    python -m marketlens list
    python -m marketlens run sales_by_state --tables /data/exports
    python -m marketlens run category_failure_rate --tables /data/warehouse --out /data/out/rates.parquet
    python -m marketlens refresh --csv /data/csv --warehouse /data/warehouse
    python -m marketlens reports --warehouse /data/warehouse --out /data/reports
"""

from __future__ import annotations

import argparse
import inspect

from marketlens import jobs
from marketlens.model import RAW_TABLES
from marketlens.plans import runs
from marketlens.session import build_session
from marketlens.sources import warehouse


def job_names() -> list[str]:
    """Names of the runnable jobs in :mod:`marketlens.jobs`."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="marketlens")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of <table>.parquet tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=50)
    refresh = sub.add_parser("refresh", help="reload the warehouse from <table>.csv exports")
    refresh.add_argument("--csv", required=True)
    refresh.add_argument("--warehouse", required=True)
    reports = sub.add_parser("reports", help="write the four report tables")
    reports.add_argument("--warehouse", required=True)
    reports.add_argument("--out", required=True)
    reports.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}".rstrip())
        return
    spark = build_session(master=args.master)
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "refresh":
        warehouse.full_refresh(spark, args.csv, args.warehouse, RAW_TABLES).show(truncate=False)
    elif args.command == "reports":
        runs.kpi_report_export(spark, args.warehouse, args.out, args.format).show(truncate=False)


if __name__ == "__main__":
    main()
