"""Scheduled jobs: land the sources, refresh and publish the four reports, backfill past dates."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from caresheet.plans.event_reports import feedback_rows, session_rows
from caresheet.plans.exports import feedback_cells, plan_cells, session_cells, visit_cells
from caresheet.plans.lookups import PatientLookups
from caresheet.plans.plan_report import lifecycle_report
from caresheet.plans.visit_report import visit_rows
from caresheet.session import new_work_dir, work_root
from caresheet.sources.published import PublishedTarget
from caresheet.sources.relational import read_database_table, read_landed_copy
from caresheet.sources.tables import CLINIC_TABLES, SCHEMAS, ClinicTables, as_date

REPORT_NAMES = ("plans", "visits", "feedback", "sessions")


def _default_root(spark: SparkSession, name: str) -> str:
    return os.path.join(work_root(spark), "caresheet", name)


def typed_reports(t: ClinicTables, as_of: dt.date, lookups: PatientLookups | None = None) -> dict[str, DataFrame]:
    """The four typed reports for one report date, optionally over materialized lookups."""
    lk = lookups or PatientLookups(t)
    return {
        "plans": lifecycle_report(t, as_of, lk),
        "visits": visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, as_of,
                             lk["first_visit"], lk["prescription"]),
        "feedback": feedback_rows(t.feedback, t.registration, t.csr_terms, as_of, lk["csr_counts"]),
        "sessions": session_rows(t.sessions, t.registration, t.csr_terms, as_of, lk["csr_counts"]),
    }


def sheet_reports(t: ClinicTables, as_of: dt.date) -> dict[str, DataFrame]:
    """The four reports in their published, spreadsheet-ready form."""
    typed = typed_reports(t, as_of)
    return {
        "plans": plan_cells(typed["plans"]),
        "visits": visit_cells(typed["visits"]),
        "feedback": feedback_cells(typed["feedback"]),
        "sessions": session_cells(typed["sessions"]),
    }


def _summary(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def clinic_reports_refresh(spark: SparkSession, source_dir: str, target_root: str | None = None,
                           as_of=None) -> DataFrame:
    """Refresh and publish the plan, visit, feedback and session reports for one report date.

    All four share one ``as_of`` (today unless given). Each report replaces its
    own target whole; an empty visit result keeps the previous visit output,
    while the other reports publish a header alone. A report that fails leaves
    its previous output current, the others are still published, and the run
    then fails. Returns the number of data rows of each report.
    """
    report_date = as_date(as_of) if as_of is not None else dt.date.today()
    root = target_root or _default_root(spark, "published")
    t = ClinicTables(spark, source_dir)
    counts, failures = [], []
    for name, df in sheet_reports(t, report_date).items():
        target = PublishedTarget(spark, os.path.join(root, name))
        try:
            result = target.publish(df, keep_previous_when_empty=(name == "visits"))
            counts.append((name, result.rows))
        except Exception as exc:  # each report is published on its own; the run fails at the end
            failures.append((name, exc))
    if failures:
        raise RuntimeError("reports failed: " + ", ".join(f"{n}: {e}" for n, e in failures)) from failures[0][1]
    schema = StructType([StructField("report", StringType(), False), StructField("rows", LongType(), False)])
    return _summary(spark, counts, schema)


def month_ends(from_month: dt.date, to_month: dt.date) -> list[dt.date]:
    """Last day of every month from ``from_month`` to ``to_month`` inclusive."""
    out = []
    y, m = from_month.year, from_month.month
    while (y, m) <= (to_month.year, to_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def report_backfill(spark: SparkSession, source_dir: str, from_month=None, to_month=None,
                    output_root: str | None = None) -> DataFrame:
    """Rebuild the four reports as if run on each month-end of a past period, and count rows.

    Each report date's typed reports are written to their own folder
    (``as_of=YYYY-MM-DD/<report>``) as a new published version, so rerunning
    a date replaces only that date's output. Rows entered after a date are not
    removed: the reports see the current tables. Without explicit months the
    period is the three months before the snapshot's month.

    The per-patient lookups do not depend on the date; they are written once
    to the shared work folder and read by every date's reports.
    """
    t = ClinicTables(spark, source_dir)
    if from_month is None or to_month is None:
        snap = t.snapshot_date
        last = dt.date(snap.year, snap.month, 1) - dt.timedelta(days=1)
        first = dt.date(last.year, last.month, 1)
        for _ in range(2):
            first = dt.date(first.year, first.month, 1) - dt.timedelta(days=1)
        from_month, to_month = dt.date(first.year, first.month, 1), last
    root = output_root or _default_root(spark, "backfill")
    lookups = PatientLookups(t).materialize(spark, new_work_dir(spark, "backfill-lookups"))
    counts = []
    for day in month_ends(as_date(from_month), as_date(to_month)):
        for name, df in typed_reports(t, day, lookups).items():
            target = PublishedTarget(spark, os.path.join(root, f"as_of={day.isoformat()}", name), fmt="parquet")
            counts.append((day, name, target.publish(df).rows))
    schema = StructType([StructField("as_of", DateType(), False), StructField("report", StringType(), False),
                         StructField("rows", LongType(), False)])
    return _summary(spark, counts, schema)


def clinic_source_snapshot(spark: SparkSession, source_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the nine clinic tables as typed Parquet tables and count the rows written.

    ``source_dir`` is a folder of exported tables, or the JDBC address of the clinic's
    database. Each table is read in parallel slices, checked against its declared schema (a mismatching column fails the run before anything is replaced) and
    written as a new published version of its landed table. Rerunning after a
    stop writes the same landed tables again.
    """
    root = landing_root or _default_root(spark, "landed")
    read = read_database_table if source_dir.startswith("jdbc:") else read_landed_copy
    frames = {name: read(spark, source_dir, name) for name in CLINIC_TABLES}
    counts = []
    for name, df in frames.items():
        counts.append((name, PublishedTarget(spark, os.path.join(root, name), fmt="parquet").publish(df).rows))
    schema = StructType([StructField("table_name", StringType(), False), StructField("rows", LongType(), False)])
    return _summary(spark, counts, schema)


def merge_registration_changes(registrations: DataFrame, changes: DataFrame) -> DataFrame:
    """``registrations`` after the last change (greatest ``change_no``) of each patient in the log.

    A last change of *delete* removes the patient; any other one replaces or adds the whole
    row, NULLs included. Only each patient's last change is shuffled, and merging a log twice changes nothing.
    """
    values = [c for c in registrations.columns if c != "patient_id"]
    last = changes.groupBy("patient_id").agg(F.max_by(F.struct("op", *values), "change_no").alias("change"))
    merged = registrations.select("patient_id", F.struct(*values).alias("landed")).join(last, "patient_id", "full")
    deleted = F.col("change").isNotNull() & F.col("change.op").eqNullSafe("delete")
    return merged.where(~deleted).select("patient_id", *[
        F.when(F.col("change").isNull(), F.col(f"landed.{c}")).otherwise(F.col(f"change.{c}")).alias(c) for c in values])


def registration_change_merge(spark: SparkSession, source_dir: str, landing_root: str | None = None) -> DataFrame:
    """Bring the landed registrations up to date from the database's change log, and return them.

    The merged table becomes a new version under ``landing_root``, where reports can read it; a run that
    fails leaves the version before it current.
    """
    t = ClinicTables(spark, source_dir)
    root = landing_root or new_work_dir(spark, "landed")
    target = PublishedTarget(spark, os.path.join(root, "patient_registration"), fmt="parquet")
    target.publish(merge_registration_changes(t.registration, t["registration_changes"]))
    return spark.read.schema(SCHEMAS["patient_registration"]).parquet(target.current())
