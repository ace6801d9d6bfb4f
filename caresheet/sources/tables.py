"""Declared schemas of the landed clinic tables and a typed reader for them.

Every table is read with its declared schema, so Spark never infers types and a
file whose column type disagrees fails the read instead of silently changing a
report. Timestamps carry no time zone (``timestamp_ntz``): they are the clinic's
wall-clock times.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(12, 2)

SCHEMAS: dict[str, StructType] = {
    "patient_registration": _schema(
        ("patient_id", LongType()), ("patient_name", StringType()), ("gender_name", StringType()),
        ("mobile_number", StringType()), ("lead_source", StringType()),
        ("marketing_person_name", StringType()), ("amount", MONEY),
        ("is_nvf_facility", BooleanType()), ("is_nvf_support_revoked", BooleanType())),
    "patient_rpp_registration": _schema(
        ("_id", StringType()), ("patient_id", LongType()), ("enrollment_date", DateType()),
        ("due_date", DateType()), ("remark", StringType()), ("hosp_id", LongType()),
        ("hosp_name", StringType()), ("assigned_to", LongType()), ("counsellor_user_id", LongType()),
        ("patient_ref_id", LongType()), ("package_name", StringType()), ("amount", MONEY)),
    "patient_appointment": _schema(
        ("_id", StringType()), ("patient_id", LongType()), ("patient_rpp_id", LongType()),
        ("appointment_date", TimestampNTZType()), ("appointment_time_slot", StringType()),
        ("appointment_status", IntegerType()), ("hosp_name", StringType()), ("assigned_to", LongType()),
        ("assigned_to_role_name", StringType()), ("date_created", TimestampNTZType())),
    "patient_rpp_assignment": _schema(
        ("patient_rpp_id", LongType()), ("assigned_to_role_name", StringType()),
        ("assigned_to_name", StringType()), ("date_created", TimestampNTZType())),
    "patient_prescription": _schema(
        ("patient_id", LongType()), ("suggest_rpp", BooleanType())),
    "patient_provision_diagnosis_treatment": _schema(
        ("patient_id", LongType()), ("diagnosis_name", StringType()), ("assessment_name", StringType())),
    "patient_csr_terms": _schema(
        ("patientid", LongType()), ("rppobjectid", StringType()), ("appointmentobjectid", StringType())),
    "patient_feedback": _schema(
        ("patient_id", LongType()), ("hosp_name", StringType()), ("feedback_date", DateType()),
        ("is_absent", BooleanType()), ("updated_by_user_id", LongType()),
        ("date_created", TimestampNTZType())),
    "patient_session": _schema(
        ("patient_id", LongType()), ("session_date", DateType()), ("is_absent", BooleanType()),
        ("created_by_user_id", LongType()), ("date_created", TimestampNTZType())),
    "leads": _schema(
        ("row_no", LongType()), ("lead_id", StringType()), ("lead_name", StringType()),
        ("lead_phone", StringType()), ("lead_email", StringType()), ("lead_source", StringType()),
        ("lead_stage", StringType()), ("treatment", StringType()), ("lead_created_at", StringType()),
        ("nextcallback_at", StringType()), ("comments", StringType()), ("last_updated", StringType())),
    "lead_responses": _schema(
        ("request_id", LongType()), ("fetched_at", TimestampNTZType()), ("stage_id", IntegerType()),
        ("page_offset", LongType()), ("page_limit", IntegerType()), ("status_code", IntegerType()),
        ("body", StringType())),
    "lead_sweep_pages": _schema(
        ("request_id", LongType()), ("sweep_id", LongType()), ("fetched_at", TimestampNTZType()),
        ("stage_id", IntegerType()), ("page_offset", LongType()), ("page_limit", IntegerType()),
        ("status_code", IntegerType()), ("body", StringType())),
}
SCHEMAS["registration_changes"] = _schema(
    ("change_no", LongType()), ("changed_at", TimestampNTZType()), ("op", StringType()),
    *[(f.name, f.dataType) for f in SCHEMAS["patient_registration"]])

#: The nine operational clinic tables, in the order the snapshot lands them.
CLINIC_TABLES = (
    "patient_registration", "patient_rpp_registration", "patient_appointment",
    "patient_rpp_assignment", "patient_prescription", "patient_provision_diagnosis_treatment",
    "patient_csr_terms", "patient_feedback", "patient_session",
)

#: The lead spreadsheet's eleven columns, in sheet order.
LEAD_SHEET_COLUMNS = (
    "lead_id", "lead_name", "lead_phone", "lead_email", "lead_source", "lead_stage",
    "treatment", "lead_created_at", "nextcallback_at", "comments", "last_updated",
)


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table: ``<dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(source_dir, f"{name}.parquet")


def resolve_table(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where to read a table: ``<dir>/<name>.parquet`` if present, else the current version landed under ``<dir>/<name>``.

    The second form is what :func:`caresheet.plans.refresh.clinic_source_snapshot`
    writes, so reports can run straight on a landed snapshot.
    """
    from caresheet.sources.published import PublishedTarget

    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return path
    landed = PublishedTarget(spark, os.path.join(source_dir, name), fmt="parquet").current()
    return landed or path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(resolve_table(spark, source_dir, name))


def schema_mismatches(actual: StructType, declared: StructType) -> list[str]:
    """Columns whose stored type differs from the declared one, or that are missing."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return problems


#: Session setting that fixes the report date of jobs not given one.
REPORT_DATE_SETTING = "caresheet.report.as_of"


class ClinicTables:
    """Lazily read, typed DataFrames of one landed snapshot.

    Each table is read once per instance; the DataFrames are lazy, so only the
    columns and row ranges a report needs are scanned.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    registration = property(lambda self: self["patient_registration"])
    plans = property(lambda self: self["patient_rpp_registration"])
    appointments = property(lambda self: self["patient_appointment"])
    assignments = property(lambda self: self["patient_rpp_assignment"])
    prescriptions = property(lambda self: self["patient_prescription"])
    diagnoses = property(lambda self: self["patient_provision_diagnosis_treatment"])
    csr_terms = property(lambda self: self["patient_csr_terms"])
    feedback = property(lambda self: self["patient_feedback"])
    sessions = property(lambda self: self["patient_session"])
    leads = property(lambda self: self["leads"])
    lead_responses = property(lambda self: self["lead_responses"])

    @cached_property
    def snapshot_date(self) -> dt.date:
        """Day of the latest appointment entry: the report date of this snapshot.

        The operational reports run "as of today". Over a landed snapshot, today
        is the day its newest appointment row was entered, which keeps reruns
        over the same snapshot reproducible. This is one aggregate over one
        column; the result is a single value.
        """
        row = self.appointments.agg(F.max("date_created").alias("last")).first()
        if row is None or row["last"] is None:
            return dt.date.today()
        return row["last"].date()

    def report_date(self, as_of: dt.date | str | None) -> dt.date:
        """The report date: ``as_of`` if given, else the session's ``caresheet.report.as_of``, else the snapshot's.

        Setting ``caresheet.report.as_of`` on a session fixes the report date
        of every job run in it that is not given one, without the scan that
        finds the snapshot's date.
        """
        if as_of is not None:
            return as_date(as_of)
        configured = self.spark.conf.get(REPORT_DATE_SETTING, None)
        if configured:
            return as_date(configured)
        return self.snapshot_date


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
