"""Per-patient lookups over all history: care team, diagnosis, visit facts, prescriptions.

Each lookup is one aggregation with one output row per patient, so Spark
combines on the map side before the shuffle and the reports join a table of
patient grain, never the raw many-rows-per-patient tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of
from caresheet.functions.text import non_blank
from caresheet.sources.tables import ClinicTables

#: Care-team roles that the plan report names, with their output columns (exact role text).
CARE_TEAM_ROLES = {
    "Psychologist": "psychologist_name",
    "Psychiatrist": "psychiatrist_name",
    "Counsellor": "counsellor_name",
}


def care_team(assignments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Latest assigned name per patient for each care-team role.

    Assignments are attached to plan numbers; a patient is reached through any
    of their appointments carrying that plan number. Per patient and role the
    assignment with the greatest ``date_created`` wins, an undated one ranking
    above every date. One aggregation does all three roles: ``max_by`` keeps
    only the winning name per role in the aggregation buffer.
    """
    reach = (appointments.where(F.col("patient_rpp_id").isNotNull())
             .select("patient_rpp_id", "patient_id").distinct())
    counted = (assignments.where(F.col("assigned_to_role_name").isin(*CARE_TEAM_ROLES))
               .select("patient_rpp_id", "assigned_to_role_name", "assigned_to_name", "date_created"))
    rank = F.struct(F.col("date_created").isNull().alias("undated"), F.col("date_created"),
                    F.col("assigned_to_name"))
    picks = [F.max_by("assigned_to_name", F.when(F.col("assigned_to_role_name") == role, rank)).alias(name)
             for role, name in CARE_TEAM_ROLES.items()]
    return counted.join(reach, "patient_rpp_id").groupBy("patient_id").agg(*picks)


def diagnosis_summary(diagnoses: DataFrame) -> DataFrame:
    """Greatest diagnosis and greatest assessment text per patient, each chosen on its own.

    Text order is binary (Unicode code points), so case variants stay distinct.
    """
    return (diagnoses.groupBy("patient_id")
            .agg(F.max("diagnosis_name").alias("diagnosis_name"),
                 F.max("assessment_name").alias("assessment_name")))


def first_visit_day(appointments: DataFrame) -> DataFrame:
    """Earliest day of any slotted appointment per patient, any status, all history."""
    return (appointments.where(non_blank("appointment_time_slot"))
            .groupBy("patient_id").agg(F.min(day_of("appointment_date")).alias("first_visit_day")))


def visited_patients(appointments: DataFrame) -> DataFrame:
    """Patients with any slotted appointment, flagged ``has_visit`` = TRUE."""
    return (appointments.where(non_blank("appointment_time_slot"))
            .select("patient_id").distinct().withColumn("has_visit", F.lit(True)))


def prescription_flag(prescriptions: DataFrame) -> DataFrame:
    """One plan-suggestion flag per patient: TRUE if any prescription says so, else FALSE if any, else NULL."""
    return prescriptions.groupBy("patient_id").agg(F.bool_or("suggest_rpp").alias("suggest_rpp"))


def csr_record_counts(csr_terms: DataFrame) -> DataFrame:
    """Number of sponsored-care records per patient."""
    return (csr_terms.where(F.col("patientid").isNotNull()).groupBy(F.col("patientid").alias("patient_id"))
            .agg(F.count(F.lit(1)).alias("csr_records")))


# --------------------------------------------------------------------------- jobs


def patient_care_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest psychologist, psychiatrist and counsellor per patient (all history)."""
    t = ClinicTables(spark, source_dir)
    return care_team(t.assignments, t.appointments)


def patient_diagnosis_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest diagnosis and assessment text per patient."""
    t = ClinicTables(spark, source_dir)
    return diagnosis_summary(t.diagnoses)


PATIENT_DIAGNOSIS_SUMMARY_SQL = """
SELECT patient_id, max(diagnosis_name) AS diagnosis_name, max(assessment_name) AS assessment_name
FROM patient_provision_diagnosis_treatment GROUP BY patient_id
"""


class PatientLookups:
    """The per-patient lookups of one snapshot, built on first use.

    None of them depends on the report date, so a job that computes reports
    for many dates can :meth:`materialize` them once to the shared work folder
    and read the written tables for every date instead of rescanning the
    appointment table each time.
    """

    def __init__(self, t: ClinicTables):
        self._t = t
        self._frames: dict[str, DataFrame] = {}

    def _builders(self):
        t = self._t
        return {
            "care_team": lambda: care_team(t.assignments, t.appointments),
            "diagnosis": lambda: diagnosis_summary(t.diagnoses),
            "first_visit": lambda: first_visit_day(t.appointments),
            "visited": lambda: visited_patients(t.appointments),
            "prescription": lambda: prescription_flag(t.prescriptions),
            "csr_counts": lambda: csr_record_counts(t.csr_terms),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._builders()[name]()
        return self._frames[name]

    def materialize(self, spark: SparkSession, folder: str) -> "PatientLookups":
        """Write every lookup under ``folder`` and read them back from there."""
        for name in self._builders():
            path = f"{folder.rstrip('/')}/{name}"
            self[name].write.mode("errorifexists").parquet(path)
            self._frames[name] = spark.read.parquet(path)
        return self
