"""The command line lists the jobs and runs one into a Parquet folder."""

import os

from marketlens.__main__ import job_names, main


def test_list(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert listed == job_names()
    assert all(len(line.split()) > 1 for line in lines)
    assert {"sales_by_state", "category_failure_rate", "order_lines"} <= set(listed)


def test_run_writes_result(spark, sample, scratch_dir):
    out = os.path.join(scratch_dir, "sales.parquet")
    main(["run", "sales_by_state", "--tables", sample, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["customer_state", "payment_value"]
    assert written.count() > 0
