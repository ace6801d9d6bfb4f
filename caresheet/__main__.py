"""Command line: ``spark-submit --py-files caresheet.zip -m caresheet <command> ...`` or ``python -m caresheet``.

Commands:

* ``refresh SOURCE TARGET [--as-of DATE]``: publish the four clinic reports.
* ``backfill SOURCE OUTPUT FROM_MONTH TO_MONTH``: rebuild the reports for past month-ends.
* ``snapshot SOURCE LANDING``: land the clinic tables as typed Parquet.
* ``run JOB SOURCE OUTPUT [--as-of DATE]``: run one job and write its rows as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

#: Jobs available to ``run``, by name, as ``module:function`` under ``caresheet.plans``.
JOBS = {
    "plan_lifecycle_report": "plan_report:plan_lifecycle_report",
    "visit_report": "visit_report:visit_report",
    "feedback_report": "event_reports:feedback_report",
    "session_report": "event_reports:session_report",
    "plan_report_export": "exports:plan_report_export",
    "visit_report_export": "exports:visit_report_export",
    "feedback_report_export": "exports:feedback_report_export",
    "session_report_export": "exports:session_report_export",
    "monthly_plan_status_summary": "summaries:monthly_plan_status_summary",
    "hospital_monthly_kpis": "summaries:hospital_monthly_kpis",
    "patient_360": "patients:patient_360",
    "source_validation_audit": "quality:source_validation_audit",
    "lead_sheet_latest": "leads:lead_sheet_latest",
    "lead_response_unnest": "leads:lead_response_unnest",
    "plan_renewal_propensity": "propensity:plan_renewal_propensity",
    "monthly_plan_forecast": "forecast:monthly_plan_forecast",
}


def _job(name: str):
    module, func = JOBS[name].split(":")
    return getattr(importlib.import_module(f"caresheet.plans.{module}"), func)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caresheet", description="Clinic CRM reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--as-of")
    p = sub.add_parser("backfill")
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("from_month")
    p.add_argument("to_month")
    p = sub.add_parser("snapshot")
    p.add_argument("source")
    p.add_argument("landing")
    p = sub.add_parser("run")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("source")
    p.add_argument("output")
    p.add_argument("--as-of")
    args = parser.parse_args(argv)

    from caresheet.plans import refresh
    from caresheet.session import build_session

    spark = build_session(f"caresheet-{args.command}")
    if args.command == "refresh":
        result = refresh.clinic_reports_refresh(spark, args.source, args.target, args.as_of)
    elif args.command == "backfill":
        result = refresh.report_backfill(spark, args.source, args.from_month, args.to_month, args.output)
    elif args.command == "snapshot":
        result = refresh.clinic_source_snapshot(spark, args.source, args.landing)
    else:
        job = _job(args.job)
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in job.__code__.co_varnames else {}
        job(spark, args.source, **kwargs).write.mode("errorifexists").parquet(args.output)
        return 0
    for row in result.collect():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
