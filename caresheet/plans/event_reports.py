"""Feedback and session reports: the last 12 months of events, tagged Regular or CSR.

A patient with k sponsored-care records has each event repeated k times, the
way a one-to-many join would. Instead of joining the raw records (which would
shuffle k copies of every event), the records are counted per patient, the
count is joined once, and each event row is repeated locally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import day_window
from caresheet.functions.labels import category
from caresheet.operators.relational import repeat_rows
from caresheet.operators.sheets import feedback_cells, session_cells
from caresheet.plans.lookups import csr_record_counts
from caresheet.sources.published import publish_sheet
from caresheet.sources.tables import ClinicTables

#: Months of events the reports cover, plus the month to date.
EVENT_MONTHS = 12

FEEDBACK_REPORT_COLUMNS = ("patient_id", "hosp_name", "feedback_date", "lead_source", "is_absent",
                           "updated_by_user_id", "category_type")
SESSION_REPORT_COLUMNS = ("created_by_user_id", "session_date", "lead_source", "is_absent", "category_type")


def tag_events(events: DataFrame, registration: DataFrame, csr_terms: DataFrame, date_col: str,
               as_of: dt.date, csr_counts: DataFrame | None = None) -> DataFrame:
    """Events of the window with ``lead_source`` and ``category_type``, repeated per CSR record."""
    windowed = events.where(day_window(date_col, as_of, EVENT_MONTHS))
    reg = registration.select("patient_id", "lead_source", "is_nvf_facility",
                              F.lit(True).alias("_registered"))
    tagged = (windowed.join(reg, "patient_id", "left")
              .join(csr_counts if csr_counts is not None else csr_record_counts(csr_terms), "patient_id", "left")
              .withColumn("category_type",
                          category(F.col("_registered").isNotNull(), F.col("is_nvf_facility"),
                                   F.coalesce(F.col("csr_records"), F.lit(0)) > 0)))
    return repeat_rows(tagged, F.col("csr_records"))


def feedback_rows(feedback: DataFrame, registration: DataFrame, csr_terms: DataFrame,
                  as_of: dt.date, csr_counts: DataFrame | None = None) -> DataFrame:
    return tag_events(feedback, registration, csr_terms, "feedback_date", as_of, csr_counts).select(
        *FEEDBACK_REPORT_COLUMNS)


def session_rows(sessions: DataFrame, registration: DataFrame, csr_terms: DataFrame,
                 as_of: dt.date, csr_counts: DataFrame | None = None) -> DataFrame:
    return tag_events(sessions, registration, csr_terms, "session_date", as_of, csr_counts).select(
        *SESSION_REPORT_COLUMNS)


def feedback_report(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Feedback of the 12-month window tagged Regular or CSR (typed); published at ``target``, if given."""
    t = ClinicTables(spark, source_dir)
    report = feedback_rows(t.feedback, t.registration, t.csr_terms, t.report_date(as_of))
    publish_sheet(feedback_cells(report), target)
    return report


def session_report(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """Therapy sessions of the 12-month window tagged Regular or CSR (typed); published at ``target``, if given."""
    t = ClinicTables(spark, source_dir)
    report = session_rows(t.sessions, t.registration, t.csr_terms, t.report_date(as_of))
    publish_sheet(session_cells(report), target)
    return report
