"""The outpatient visit report: eligible slotted visits of the last 12 months, first or repeat.

The appointment table is the largest input. Its window filter is a timestamp
range that reaches the Parquet scan; everything known per patient (the
registration, the first visit day over all history and the prescription flag)
is first reduced to one row per patient and joined once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.casts import money_to_bigint
from caresheet.functions.dates import day_of, timestamp_day_window
from caresheet.functions.labels import visit_kind, yes_no
from caresheet.functions.text import non_blank, real_patient_name
from caresheet.operators.relational import exclude_matching, keep_one_per_group
from caresheet.operators.sheets import visit_cells
from caresheet.plans.lookups import first_visit_day, prescription_flag
from caresheet.sources.published import publish_sheet
from caresheet.sources.tables import ClinicTables

#: Months of visits the report covers, plus the month to date.
VISIT_MONTHS = 12
#: Appointment statuses that count as a visit.
VISIT_STATUSES = (1, 5)

VISIT_REPORT_COLUMNS = (
    "patient_id", "gender_name", "hosp_name", "mobile_number", "patient_name", "lead_source",
    "marketing_person_name", "assigned_to", "assigned_to_role_name", "opd_date", "appointment_time_slot",
    "opd_status", "amount", "is_suggest_rpp",
)


def visit_candidates(appointments: DataFrame, registration: DataFrame, csr_terms: DataFrame,
                     prescriptions: DataFrame, as_of: dt.date, first_visits: DataFrame | None = None,
                     prescription_flags: DataFrame | None = None) -> DataFrame:
    """Latest eligible visit per patient and day, before the phone-day rule, with the patient facts attached.

    Whatever a patient's phone, only their latest visit of a day can be reported. The
    others go before the join, so a placeholder patient with very many visits is one row a day there.
    ``first_visits`` and ``prescription_flags`` may be passed in when they are
    already materialized; otherwise they are computed from the tables.
    """
    windowed = appointments.where(
        non_blank("appointment_time_slot")
        & F.col("appointment_status").isin(*VISIT_STATUSES)
        & timestamp_day_window("appointment_date", as_of, VISIT_MONTHS))
    windowed = exclude_matching(windowed, csr_terms, "_id", "appointmentobjectid").withColumn(
        "opd_date", day_of("appointment_date"))
    windowed = keep_one_per_group(windowed, ["patient_id", "opd_date"], [F.col("appointment_date").desc(), F.col("_id")])
    patients = (registration
                .where((F.col("is_nvf_facility") == F.lit(False)) & real_patient_name("patient_name"))
                .select("patient_id", "gender_name", "mobile_number", "patient_name", "lead_source",
                        "marketing_person_name", F.col("amount").alias("registration_amount"))
                .join(first_visits if first_visits is not None else first_visit_day(appointments), "patient_id", "left")
                .join(prescription_flags if prescription_flags is not None else prescription_flag(prescriptions),
                      "patient_id", "left"))
    return windowed.join(patients, "patient_id")


def visit_rows(appointments: DataFrame, registration: DataFrame, csr_terms: DataFrame,
               prescriptions: DataFrame, as_of: dt.date, first_visits: DataFrame | None = None,
               prescription_flags: DataFrame | None = None) -> DataFrame:
    """One visit per raw phone text and day (NULL phones form one group): the latest appointment."""
    return finish_visits(visit_candidates(appointments, registration, csr_terms, prescriptions, as_of,
                                          first_visits, prescription_flags))


def finish_visits(candidates: DataFrame) -> DataFrame:
    """Apply the phone-day rule to candidate visits and shape the report columns."""
    kept = keep_one_per_group(candidates, ["mobile_number", "opd_date"],
                              [F.col("appointment_date").desc(), F.col("patient_id"), F.col("_id")])
    return kept.select(
        "patient_id", "gender_name", "hosp_name", "mobile_number", "patient_name", "lead_source",
        "marketing_person_name", "assigned_to", "assigned_to_role_name", "opd_date",
        "appointment_time_slot",
        visit_kind(F.col("first_visit_day") < F.col("opd_date")).alias("opd_status"),
        money_to_bigint("registration_amount").alias("amount"),
        yes_no(F.col("suggest_rpp")).alias("is_suggest_rpp"))


def visit_report(spark: SparkSession, source_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """The visit report (typed); its spreadsheet form replaces the output at ``target``, if given, unless it is empty."""
    t = ClinicTables(spark, source_dir)
    report = visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, t.report_date(as_of))
    publish_sheet(visit_cells(report), target, keep_previous_when_empty=True)
    return report
