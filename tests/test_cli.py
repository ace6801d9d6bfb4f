"""The command line runs a job over a landed snapshot and writes its rows."""

import os

from caresheet.__main__ import main


def test_run_writes_job_rows(spark, sf001, scratch):
    out = os.path.join(scratch, "visits")
    assert main(["run", "visit_report", sf001, out, "--as-of", "2025-06-15"]) == 0
    from caresheet.plans.visit_report import visit_report
    assert spark.read.parquet(out).count() == visit_report(spark, sf001, "2025-06-15").count()
