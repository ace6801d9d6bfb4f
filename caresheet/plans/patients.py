"""Per-patient and per-appointment analyses over all history.

Per-patient facts are aggregated table by table (map-side combined) and then
joined on ``patient_id``; appointments, the largest table, are never joined
to another many-rows-per-patient table without first reducing that table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of
from caresheet.functions.labels import GRACE_DAYS, NEW_OPD, OLD_OPD
from caresheet.functions.text import non_blank
from caresheet.operators.relational import join_counted_facts
from caresheet.plans.lookups import care_team, csr_record_counts, diagnosis_summary
from caresheet.plans.summaries import valid_plans
from caresheet.sources.tables import ClinicTables


def patient_profiles(t: ClinicTables) -> DataFrame:
    plans = t.plans.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("plans"), F.min("enrollment_date").alias("first_enrolment"),
        F.max("due_date").alias("last_due"))
    visits = (t.appointments.where(non_blank("appointment_time_slot")).groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("visits"), F.max(day_of("appointment_date")).alias("last_visit")))
    sessions = t.sessions.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("is_absent") == F.lit(True), 1)).alias("absent_sessions"))
    feedback = t.feedback.groupBy("patient_id").agg(F.count(F.lit(1)).alias("feedback"))
    joined = (t.registration.select("patient_id")
              .join(plans, "patient_id", "left").join(visits, "patient_id", "left")
              .join(sessions, "patient_id", "left").join(feedback, "patient_id", "left")
              .join(csr_record_counts(t.csr_terms), "patient_id", "left")
              .join(care_team(t.assignments, t.appointments), "patient_id", "left")
              .join(diagnosis_summary(t.diagnoses), "patient_id", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "patient_id", F.coalesce("plans", zero).alias("plans"), "first_enrolment", "last_due",
        F.coalesce("visits", zero).alias("visits"), "last_visit",
        F.coalesce("sessions", zero).alias("sessions"), F.coalesce("absent_sessions", zero).alias("absent_sessions"),
        F.coalesce("feedback", zero).alias("feedback"), F.coalesce("csr_records", zero).alias("csr_records"),
        "psychologist_name", "psychiatrist_name", "counsellor_name", "diagnosis_name", "assessment_name")


def patient_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide profile row per registered patient."""
    return patient_profiles(ClinicTables(spark, source_dir))


def plan_standing(registration: DataFrame, plans: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.lit(as_of)
    dated = plans.where(F.col("enrollment_date").isNotNull() & F.col("due_date").isNotNull())
    per_patient = dated.groupBy("patient_id").agg(
        F.max(((F.col("enrollment_date") <= day) & (day <= F.col("due_date"))).cast("int")).alias("active"),
        F.max(F.when(F.col("due_date") < day, F.col("due_date"))).alias("last_past_due"),
        F.max(F.when(F.col("due_date") <= day, F.col("due_date"))).alias("last_due"))
    joined = registration.select("patient_id").join(per_patient, "patient_id", "left")
    standing = (F.when(F.col("active") == 1, "active")
                .when(F.col("last_past_due") >= F.date_sub(day, GRACE_DAYS), "grace")
                .when(F.col("last_past_due").isNotNull(), "lapsed")
                .otherwise("never"))
    return joined.select("patient_id", standing.alias("standing"), "last_due")


def patient_plan_standing(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each registered patient's plan standing on the report date."""
    t = ClinicTables(spark, source_dir)
    return plan_standing(t.registration, t.plans, t.report_date(as_of))


def episodes(plans: DataFrame) -> DataFrame:
    """Continuous care episodes: a plan starting more than the grace period after all earlier cover opens a new one.

    A plan's episode break depends only on the greatest due date of the plans
    before it (that maximum always belongs to the current episode). A plan
    after another on the same day never breaks (the earlier one's due date is
    not before their shared start), so breaks are decided per patient and day:
    the running windows run over one row per patient and day, bounded by the
    calendar, and the episode number is joined back to the plans.
    """
    valid = valid_plans(plans).select("patient_id", "_id", "enrollment_date", "due_date")
    days = valid.groupBy("patient_id", "enrollment_date").agg(F.max("due_date").alias("_day_due"))
    order = Window.partitionBy("patient_id").orderBy("enrollment_date")
    days = (days.withColumn("_cover_end", F.max("_day_due").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_opens", F.when(F.col("_cover_end").isNull()
                                         | (F.col("enrollment_date") > F.date_add(F.col("_cover_end"), GRACE_DAYS)),
                                         1).otherwise(0))
            .withColumn("episode_no", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("patient_id", "enrollment_date", "episode_no"))
    numbered = valid.join(days, ["patient_id", "enrollment_date"])
    return (numbered.groupBy("patient_id", F.col("episode_no").cast("int").alias("episode_no"))
            .agg(F.min("enrollment_date").alias("start_date"), F.max("due_date").alias("end_date"),
                 F.count(F.lit(1)).alias("plans")))


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's plans grouped into continuous care episodes."""
    return episodes(ClinicTables(spark, source_dir).plans)


def plan_coverage(appointments: DataFrame, plans: DataFrame) -> DataFrame:
    """For each dated appointment, the patient's plans whose [enrolment, due] contains its day.

    An interval join done as an equi-join: every plan is listed under each
    month it touches (months clipped to the appointment date range, so a
    mistyped far-future due date cannot blow up), appointments join on
    (patient, month) and then test the exact day. The work per appointment is
    the number of plans overlapping its month, never all pairs of a patient.
    """
    appts = (appointments.where(F.col("appointment_date").isNotNull())
             .select("_id", "patient_id", day_of("appointment_date").alias("day")))
    span = appts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span is None or span["lo"] is None:
        lo = hi = dt.date(1970, 1, 1)
    else:
        lo, hi = span["lo"].replace(day=1), span["hi"].replace(day=1)
    dated = plans.where(F.col("enrollment_date").isNotNull() & F.col("due_date").isNotNull()
                        & (F.col("due_date") >= F.col("enrollment_date")))
    first = F.greatest(F.trunc("enrollment_date", "month"), F.lit(lo))
    last = F.least(F.trunc("due_date", "month"), F.lit(hi))
    by_month = (dated.where(first <= last)
                .select(F.col("_id").alias("plan_id"), "patient_id", "enrollment_date", "due_date",
                        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    joined = (appts.withColumn("month", F.trunc("day", "month"))
              .join(by_month, ["patient_id", "month"], "left")
              .withColumn("_covers", (F.col("enrollment_date") <= F.col("day")) & (F.col("day") <= F.col("due_date"))))
    rank = F.when(F.col("_covers"), F.struct(
        (-F.datediff(F.col("enrollment_date"), F.lit(dt.date(1970, 1, 1)))).alias("newest_first"),
        F.col("plan_id")))
    out = joined.groupBy("_id", "patient_id").agg(
        F.count(F.when(F.col("_covers"), 1)).alias("covering_plans"),
        F.min_by("plan_id", rank).alias("plan_id"))
    return out.select("_id", "patient_id", (F.col("covering_plans") > 0).alias("covered"), "covering_plans",
                      "plan_id")


def appointment_plan_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each appointment fell inside one of the patient's plans, and which."""
    t = ClinicTables(spark, source_dir)
    return plan_coverage(t.appointments, t.plans)


def visit_kinds(appointments: DataFrame) -> DataFrame:
    slotted = (appointments.where(non_blank("appointment_time_slot") & F.col("appointment_date").isNotNull())
               .select("_id", "patient_id", day_of("appointment_date").alias("visit_day")))
    first = slotted.groupBy("patient_id").agg(F.min("visit_day").alias("first_visit_day"), F.count("*").alias("visits"))
    return (join_counted_facts(slotted, first, "patient_id", "visits")
            .select("_id", "patient_id", "visit_day", "first_visit_day",
                    F.when(F.col("visit_day") > F.col("first_visit_day"), OLD_OPD).otherwise(NEW_OPD)
                    .alias("opd_status")))


def appointment_visit_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every slotted appointment marked as its patient's first-day visit or a repeat visit."""
    return visit_kinds(ClinicTables(spark, source_dir).appointments)


def assignment_history(assignments: DataFrame) -> DataFrame:
    """Validity intervals of staff assignments per plan and role.

    Each distinct assignment is valid from its ``date_created`` until the next
    later ``date_created`` of the same plan and role. The next date is found on
    the distinct dates of each plan and role, then joined back.
    """
    rows = (assignments.where(F.col("date_created").isNotNull())
            .select("patient_rpp_id", "assigned_to_role_name", "assigned_to_name", "date_created").distinct())
    keys = ["patient_rpp_id", "assigned_to_role_name"]
    nxt = (rows.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("date_created").alias("valid_from"))
           .distinct()
           .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*[f"_{k}" for k in keys])
                                                             .orderBy("valid_from"))))
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("date_created") == F.col("valid_from")]
    return rows.join(nxt, cond).select(*keys, "assigned_to_name", "valid_from", "valid_to",
                                       F.col("valid_to").isNull().alias("current"))


def staff_assignment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slowly changing history of staff assignments per plan and role."""
    return assignment_history(ClinicTables(spark, source_dir).assignments)


# --------------------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from caresheet.plans.lookups import PATIENT_DIAGNOSIS_SUMMARY_SQL
    slotted = "appointment_time_slot IS NOT NULL AND appointment_time_slot <> ''"
    as_of = "(SELECT CAST(max(date_created) AS DATE) FROM patient_appointment)"
    return {
        "patient_360": f"""
SELECT r.patient_id,
  (SELECT count(*) FROM patient_rpp_registration p WHERE p.patient_id = r.patient_id) AS plans,
  (SELECT min(enrollment_date) FROM patient_rpp_registration p WHERE p.patient_id = r.patient_id) AS first_enrolment,
  (SELECT max(due_date) FROM patient_rpp_registration p WHERE p.patient_id = r.patient_id) AS last_due,
  (SELECT count(*) FROM patient_appointment a WHERE a.patient_id = r.patient_id AND {slotted}) AS visits,
  (SELECT max(CAST(appointment_date AS DATE)) FROM patient_appointment a WHERE a.patient_id = r.patient_id AND {slotted}) AS last_visit,
  (SELECT count(*) FROM patient_session s WHERE s.patient_id = r.patient_id) AS sessions,
  (SELECT count(*) FROM patient_session s WHERE s.patient_id = r.patient_id AND s.is_absent) AS absent_sessions,
  (SELECT count(*) FROM patient_feedback f WHERE f.patient_id = r.patient_id) AS feedback,
  (SELECT count(*) FROM patient_csr_terms c WHERE c.patientid = r.patient_id) AS csr_records,
  ct.psychologist_name, ct.psychiatrist_name, ct.counsellor_name, dd.diagnosis_name, dd.assessment_name
FROM patient_registration r
LEFT JOIN patient_care_team ct ON ct.patient_id = r.patient_id
LEFT JOIN ({PATIENT_DIAGNOSIS_SUMMARY_SQL}) dd ON dd.patient_id = r.patient_id""",
        "patient_plan_standing": f"""
WITH d AS (SELECT * FROM patient_rpp_registration WHERE enrollment_date IS NOT NULL AND due_date IS NOT NULL),
x AS (
  SELECT r.patient_id, {as_of} AS as_of,
    EXISTS (SELECT 1 FROM d WHERE d.patient_id = r.patient_id AND d.enrollment_date <= {as_of} AND {as_of} <= d.due_date) AS active,
    (SELECT max(due_date) FROM d WHERE d.patient_id = r.patient_id AND d.due_date < {as_of}) AS past_due,
    (SELECT max(due_date) FROM d WHERE d.patient_id = r.patient_id AND d.due_date <= {as_of}) AS last_due
  FROM patient_registration r
)
SELECT patient_id, CASE WHEN active THEN 'active' WHEN past_due >= as_of - 45 THEN 'grace'
                        WHEN past_due IS NOT NULL THEN 'lapsed' ELSE 'never' END AS standing, last_due
FROM x""",
        "care_episodes": """
WITH RECURSIVE v AS (
  SELECT patient_id, enrollment_date, due_date,
         row_number() OVER (PARTITION BY patient_id ORDER BY enrollment_date, _id) AS k
  FROM patient_rpp_registration
  WHERE enrollment_date IS NOT NULL AND due_date IS NOT NULL AND due_date >= enrollment_date
),
walk AS (
  SELECT patient_id, k, 1 AS episode_no, due_date AS episode_end FROM v WHERE k = 1
  UNION ALL
  SELECT v.patient_id, v.k,
         CASE WHEN v.enrollment_date > w.episode_end + 45 THEN w.episode_no + 1 ELSE w.episode_no END,
         CASE WHEN v.enrollment_date > w.episode_end + 45 THEN v.due_date ELSE greatest(w.episode_end, v.due_date) END
  FROM walk w JOIN v ON v.patient_id = w.patient_id AND v.k = w.k + 1
)
SELECT v.patient_id, CAST(w.episode_no AS INTEGER) AS episode_no, min(v.enrollment_date) AS start_date,
       max(v.due_date) AS end_date, count(*) AS plans
FROM v JOIN walk w ON w.patient_id = v.patient_id AND w.k = v.k GROUP BY 1, 2""",
        "appointment_plan_coverage": """
SELECT a._id, a.patient_id, count(p._id) > 0 AS covered, count(p._id) AS covering_plans,
       arg_min(p._id, (-(p.enrollment_date - DATE '1970-01-01'), p._id)) AS plan_id
FROM patient_appointment a
LEFT JOIN patient_rpp_registration p
  ON p.patient_id = a.patient_id AND p.enrollment_date <= CAST(a.appointment_date AS DATE)
 AND CAST(a.appointment_date AS DATE) <= p.due_date
WHERE a.appointment_date IS NOT NULL
GROUP BY a._id, a.patient_id""",
        "appointment_visit_kind": f"""
WITH s AS (SELECT _id, patient_id, CAST(appointment_date AS DATE) AS visit_day FROM patient_appointment
           WHERE {slotted} AND appointment_date IS NOT NULL)
SELECT s.*, f.fv AS first_visit_day, CASE WHEN s.visit_day > f.fv THEN 'OLD OPD' ELSE 'NEW OPD' END AS opd_status
FROM s JOIN (SELECT patient_id, min(visit_day) AS fv FROM s GROUP BY patient_id) f ON f.patient_id = s.patient_id""",
        "staff_assignment_history": """
WITH d AS (SELECT DISTINCT patient_rpp_id, assigned_to_role_name, assigned_to_name, date_created
           FROM patient_rpp_assignment WHERE date_created IS NOT NULL)
SELECT d.patient_rpp_id, d.assigned_to_role_name, d.assigned_to_name, d.date_created AS valid_from,
       (SELECT min(e.date_created) FROM d e WHERE e.patient_rpp_id = d.patient_rpp_id
          AND e.assigned_to_role_name IS NOT DISTINCT FROM d.assigned_to_role_name
          AND e.date_created > d.date_created) AS valid_to,
       (SELECT min(e.date_created) FROM d e WHERE e.patient_rpp_id = d.patient_rpp_id
          AND e.assigned_to_role_name IS NOT DISTINCT FROM d.assigned_to_role_name
          AND e.date_created > d.date_created) IS NULL AS current
FROM d""",
    }


_SQL = _reference_sql()
PATIENT_360_SQL = _SQL["patient_360"]
PATIENT_PLAN_STANDING_SQL = _SQL["patient_plan_standing"]
CARE_EPISODES_SQL = _SQL["care_episodes"]
APPOINTMENT_PLAN_COVERAGE_SQL = _SQL["appointment_plan_coverage"]
APPOINTMENT_VISIT_KIND_SQL = _SQL["appointment_visit_kind"]
STAFF_ASSIGNMENT_HISTORY_SQL = _SQL["staff_assignment_history"]
