"""Monthly summaries and roll-ups built on the reports and the raw clinic tables.

All of them are single aggregations (with map-side partial aggregation) over
either a report or a windowed table; none gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of, day_window, month_of, month_start, timestamp_day_window
from caresheet.functions.labels import GRACE_DAYS, LATE_RENEWAL, NEW_PLAN, RENEWAL, REVIVAL, INACTIVE
from caresheet.functions.text import non_blank
from caresheet.operators.sequences import next_later_day
from caresheet.plans.event_reports import feedback_rows, session_rows
from caresheet.plans.lookups import first_visit_day
from caresheet.plans.plan_report import PLAN_HISTORY_MONTHS, lifecycle_report
from caresheet.plans.visit_report import VISIT_MONTHS, visit_rows
from caresheet.sources.tables import ClinicTables


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _attendance(flag: str) -> list[Column]:
    absent = _count_if(F.col(flag) == F.lit(True)).alias("absent")
    present = _count_if(F.col(flag) == F.lit(False)).alias("present")
    return [absent, present]


def monthly_plan_status_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Plan report rows per enrolment month, hospital and status, with patients and revenue."""
    t = ClinicTables(spark, source_dir)
    report = lifecycle_report(t, t.report_date(as_of))
    return (report.groupBy(month_of("enrollment_date").alias("month"), "hosp_name", "plan_status")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("patient_id").alias("patients"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount")))


def renewal_outcome_by_hospital(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Outcome of every plan that fell due in the 24-month window, per due month and hospital.

    The next plan of a plan is the patient's earliest enrolment on a later day
    (any plan in all history), found over one row per patient and day.
    """
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    plans = t.plans.select("patient_id", "enrollment_date", "due_date", "hosp_id")
    due = next_later_day(plans, "patient_id", "enrollment_date", "next_enrolment").where(
        F.col("due_date").isNotNull()
        & (F.col("due_date") >= F.lit(month_start(day, PLAN_HISTORY_MONTHS))) & (F.col("due_date") < F.lit(day)))
    nxt, due_c = F.col("next_enrolment"), F.col("due_date")
    grace_end = F.date_add(due_c, GRACE_DAYS)
    outcome = (F.when(nxt.isNull() & (grace_end >= F.lit(day)), "open")
               .when(nxt.isNull(), "lapsed")
               .when(nxt <= due_c, "renewed")
               .when(nxt <= grace_end, "late")
               .otherwise("revived"))
    due = due.withColumn("outcome", outcome)
    return (due.groupBy(month_of("due_date").alias("due_month"), "hosp_id")
            .agg(F.count(F.lit(1)).alias("plans"),
                 *[_count_if(F.col("outcome") == o).alias(o)
                   for o in ("renewed", "late", "revived", "lapsed", "open")]))


def visit_monthly_summary(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """First and repeat visits of the visit report per month and hospital."""
    t = ClinicTables(spark, source_dir)
    visits = visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, t.report_date(as_of))
    return (visits.groupBy(month_of("opd_date").alias("month"), "hosp_name", "opd_status")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("patient_id").alias("patients")))


def feedback_absence_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Absence in the feedback report per month, hospital and category."""
    t = ClinicTables(spark, source_dir)
    rows = feedback_rows(t.feedback, t.registration, t.csr_terms, t.report_date(as_of))
    out = (rows.groupBy(month_of("feedback_date").alias("month"), "hosp_name", "category_type")
           .agg(F.count(F.lit(1)).alias("rows"), *_attendance("is_absent"),
                _count_if(F.col("is_absent").isNull()).alias("unknown")))
    return out.withColumn("absence_rate", _rate(F.col("absent"), F.col("absent") + F.col("present")))


def session_absence_by_staff(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Session attendance per recording staff member and month, over the 12-month window."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    rows = t.sessions.where(day_window("session_date", day, 12))
    out = (rows.groupBy("created_by_user_id", month_of("session_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("sessions"), *_attendance("is_absent"),
                F.countDistinct("patient_id").alias("patients")))
    return out.select("created_by_user_id", "month", "sessions", "absent", "present", "patients",
                      _rate(F.col("absent"), F.col("absent") + F.col("present")).alias("absence_rate"))


def staff_caseload(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly appointment load per staff member over the 12-month window."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    rows = t.appointments.where(F.col("assigned_to").isNotNull()
                                & timestamp_day_window("appointment_date", day, 12))
    return (rows.groupBy("assigned_to", month_of("appointment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("appointments"),
                 _count_if(F.col("appointment_status").isin(1, 5)).alias("status_1_or_5"),
                 F.countDistinct("patient_id").alias("patients"),
                 _count_if(non_blank("appointment_time_slot")).alias("slotted")))


def opd_to_plan_conversion(spark: SparkSession, source_dir: str, as_of=None, n_days: int = 30) -> DataFrame:
    """Share of new outpatients (first visit in the 12-month window) enrolling within ``n_days``."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    new = first_visit_day(t.appointments).where(day_window("first_visit_day", day, VISIT_MONTHS))
    plans = t.plans.where(F.col("enrollment_date").isNotNull()).select("patient_id", "enrollment_date")
    joined = new.join(plans, "patient_id", "left")
    converts = (F.col("enrollment_date") >= F.col("first_visit_day")) & (
        F.col("enrollment_date") <= F.date_add(F.col("first_visit_day"), n_days))
    per_patient = (joined.groupBy("patient_id", "first_visit_day")
                   .agg(F.max(F.coalesce(converts, F.lit(False)).cast("int")).alias("converted")))
    out = (per_patient.groupBy(month_of("first_visit_day").alias("month"))
           .agg(F.count(F.lit(1)).alias("new_patients"), F.sum("converted").cast("long").alias("converted")))
    return out.withColumn("conversion_rate", F.col("converted") / F.col("new_patients"))


def valid_plans(plans: DataFrame) -> DataFrame:
    """Plans with both dates and a due date not before the enrolment."""
    return plans.where(F.col("enrollment_date").isNotNull() & F.col("due_date").isNotNull()
                       & (F.col("due_date") >= F.col("enrollment_date")))


def plan_retention_cohorts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Cohorts by month of first plan: how many patients hold a plan in each later month.

    Each plan is expanded into the months it covers, clipped at the report
    month, so the expansion is bounded by the reporting horizon rather than by
    a plan's (possibly mistyped) due date.
    """
    t = ClinicTables(spark, source_dir)
    report_month = month_start(t.report_date(as_of), 0)
    plans = valid_plans(t.plans)
    cohorts = (plans.groupBy("patient_id").agg(month_of(F.min("enrollment_date")).alias("cohort_month"))
               .where(F.col("cohort_month") <= F.lit(report_month)))
    covered = (plans.where(month_of("enrollment_date") <= F.lit(report_month))
               .select("patient_id", F.explode(F.sequence(
                   month_of("enrollment_date"), F.least(month_of("due_date"), F.lit(report_month)),
                   F.expr("INTERVAL 1 MONTH"))).alias("month"))
               .distinct())
    active = (covered.join(cohorts, "patient_id")
              .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_patients")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(F.lit(report_month), F.col("cohort_month")).cast("int"))).alias("months_since"))
    return (grid.join(active, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size",
                    F.coalesce(F.col("active_patients"), F.lit(0)).alias("active_patients")))


def lead_source_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered patients per lead source, and how many visited, enrolled or have CSR records."""
    t = ClinicTables(spark, source_dir)
    visited = (t.appointments.where(non_blank("appointment_time_slot")).select("patient_id").distinct()
               .withColumn("visited", F.lit(1)))
    enrolled = t.plans.select("patient_id").distinct().withColumn("enrolled", F.lit(1))
    csr = (t.csr_terms.select(F.col("patientid").alias("patient_id")).where(F.col("patient_id").isNotNull())
           .distinct().withColumn("csr", F.lit(1)))
    joined = (t.registration.select("patient_id", "lead_source")
              .join(visited, "patient_id", "left").join(enrolled, "patient_id", "left")
              .join(csr, "patient_id", "left"))
    return (joined.groupBy("lead_source")
            .agg(F.count(F.lit(1)).alias("patients"), F.count("visited").alias("visited"),
                 F.count("enrolled").alias("enrolled"), F.count("csr").alias("csr")))


def hospital_monthly_kpis(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Visit, plan, lapse and feedback counts per month and hospital from the reports."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    zero = F.lit(0)
    visits = visit_rows(t.appointments, t.registration, t.csr_terms, t.prescriptions, day).select(
        month_of("opd_date").alias("month"), "hosp_name", F.lit(1).alias("visits"), zero.alias("new_plans"),
        zero.alias("renewals"), zero.alias("revivals"), zero.alias("inactive"), zero.alias("feedback"))
    status = F.col("plan_status")
    plans = lifecycle_report(t, day).select(
        month_of("enrollment_date").alias("month"), "hosp_name", zero.alias("visits"),
        (status == NEW_PLAN).cast("int").alias("new_plans"),
        status.isin(RENEWAL, LATE_RENEWAL).cast("int").alias("renewals"),
        (status == REVIVAL).cast("int").alias("revivals"), (status == INACTIVE).cast("int").alias("inactive"),
        zero.alias("feedback"))
    feedback = feedback_rows(t.feedback, t.registration, t.csr_terms, day).select(
        month_of("feedback_date").alias("month"), "hosp_name", zero.alias("visits"), zero.alias("new_plans"),
        zero.alias("renewals"), zero.alias("revivals"), zero.alias("inactive"), F.lit(1).alias("feedback"))
    counts = ("visits", "new_plans", "renewals", "revivals", "inactive", "feedback")
    return (visits.unionByName(plans).unionByName(feedback)
            .groupBy("month", "hosp_name").agg(*[F.sum(c).cast("long").alias(c) for c in counts]))


def csr_share_by_hospital(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly share of CSR rows in the feedback and session reports, per hospital; sessions record none."""
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    fb = feedback_rows(t.feedback, t.registration, t.csr_terms, day).select(
        F.lit("feedback").alias("source"), month_of("feedback_date").alias("month"), "hosp_name",
        "category_type")
    ss = session_rows(t.sessions, t.registration, t.csr_terms, day).select(
        F.lit("sessions").alias("source"), month_of("session_date").alias("month"),
        F.lit(None).cast("string").alias("hosp_name"), "category_type")
    out = (fb.unionByName(ss).groupBy("source", "month", "hosp_name")
           .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("category_type") == "CSR").alias("csr"),
                _count_if(F.col("category_type") == "Regular").alias("regular")))
    return out.withColumn("csr_share", F.col("csr") / F.col("rows"))


def plan_revenue_by_month(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Plans, revenue and patients per enrolment month, hospital and package (24-month window)."""
    t = ClinicTables(spark, source_dir)
    rows = t.plans.where(day_window("enrollment_date", t.report_date(as_of), PLAN_HISTORY_MONTHS))
    return (rows.groupBy(month_of("enrollment_date").alias("month"), "hosp_id", "package_name")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(22,2)")).alias("amount"),
                 F.countDistinct("patient_id").alias("patients")))


def slot_load_by_hospital(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Appointments per hospital, ISO weekday and start time over the 12-month window."""
    t = ClinicTables(spark, source_dir)
    rows = t.appointments.where(timestamp_day_window("appointment_date", t.report_date(as_of), 12))
    return (rows.groupBy("hosp_name", (F.weekday(day_of("appointment_date")) + 1).alias("weekday"),
                         F.date_format("appointment_date", "HH:mm").alias("start_time"))
            .agg(F.count(F.lit(1)).alias("appointments"),
                 _count_if(F.col("appointment_status").isin(1, 5)).alias("attended")))


# --------------------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from caresheet.plans.plan_report import REPORT_BOUNDS_SQL
    b = REPORT_BOUNDS_SQL
    slotted = "appointment_time_slot IS NOT NULL AND appointment_time_slot <> ''"
    return {
        "monthly_plan_status_summary": f"""
SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS month, hosp_name, plan_status,
       count(*) AS rows, count(DISTINCT patient_id) AS patients, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM plan_lifecycle_report GROUP BY ALL""",
        "renewal_outcome_by_hospital": f"""
WITH {b},
d AS (
  SELECT p.*, (SELECT min(n.enrollment_date) FROM patient_rpp_registration n
               WHERE n.patient_id = p.patient_id AND n.enrollment_date > p.enrollment_date) AS nxt, b.as_of
  FROM patient_rpp_registration p, bounds b
  WHERE p.due_date IS NOT NULL AND p.due_date >= b.start24 AND p.due_date < b.as_of
),
o AS (
  SELECT *, CASE WHEN nxt IS NULL AND due_date + 45 >= as_of THEN 'open' WHEN nxt IS NULL THEN 'lapsed'
                 WHEN nxt <= due_date THEN 'renewed' WHEN nxt <= due_date + 45 THEN 'late' ELSE 'revived' END AS oc
  FROM d
)
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, hosp_id, count(*) AS plans,
       count(*) FILTER (WHERE oc = 'renewed') AS renewed, count(*) FILTER (WHERE oc = 'late') AS late,
       count(*) FILTER (WHERE oc = 'revived') AS revived, count(*) FILTER (WHERE oc = 'lapsed') AS lapsed,
       count(*) FILTER (WHERE oc = 'open') AS open
FROM o GROUP BY ALL""",
        "visit_monthly_summary": f"""
SELECT CAST(date_trunc('month', opd_date) AS DATE) AS month, hosp_name, opd_status, count(*) AS visits,
       count(DISTINCT patient_id) AS patients
FROM visit_report GROUP BY ALL""",
        "feedback_absence_rate": f"""
SELECT CAST(date_trunc('month', feedback_date) AS DATE) AS month, hosp_name, category_type, count(*) AS rows,
       count(*) FILTER (WHERE is_absent) AS absent, count(*) FILTER (WHERE NOT is_absent) AS present,
       count(*) FILTER (WHERE is_absent IS NULL) AS unknown,
       CASE WHEN count(*) FILTER (WHERE is_absent IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE is_absent) / count(*) FILTER (WHERE is_absent IS NOT NULL) END AS absence_rate
FROM feedback_report GROUP BY ALL""",
        "session_absence_by_staff": f"""
WITH {b}
SELECT created_by_user_id, CAST(date_trunc('month', session_date) AS DATE) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE is_absent) AS absent, count(*) FILTER (WHERE NOT is_absent) AS present,
       count(DISTINCT patient_id) AS patients,
       CASE WHEN count(*) FILTER (WHERE is_absent IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE is_absent) / count(*) FILTER (WHERE is_absent IS NOT NULL) END AS absence_rate
FROM patient_session, bounds WHERE session_date BETWEEN start12 AND as_of GROUP BY ALL""",
        "staff_caseload": f"""
WITH {b}
SELECT assigned_to, CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(*) AS appointments,
       count(*) FILTER (WHERE appointment_status IN (1, 5)) AS status_1_or_5,
       count(DISTINCT patient_id) AS patients, count(*) FILTER (WHERE {slotted}) AS slotted
FROM patient_appointment, bounds
WHERE assigned_to IS NOT NULL AND CAST(appointment_date AS DATE) BETWEEN start12 AND as_of GROUP BY ALL""",
        "opd_to_plan_conversion": f"""
WITH {b},
f AS (SELECT patient_id, min(CAST(appointment_date AS DATE)) AS fv FROM patient_appointment
      WHERE {slotted} GROUP BY patient_id),
n AS (SELECT f.*, EXISTS (SELECT 1 FROM patient_rpp_registration p WHERE p.patient_id = f.patient_id
                          AND p.enrollment_date BETWEEN f.fv AND f.fv + 30) AS conv
      FROM f, bounds WHERE fv BETWEEN start12 AND as_of)
SELECT CAST(date_trunc('month', fv) AS DATE) AS month, count(*) AS new_patients,
       count(*) FILTER (WHERE conv) AS converted, count(*) FILTER (WHERE conv) / count(*) AS conversion_rate
FROM n GROUP BY ALL""",
        "plan_retention_cohorts": f"""
WITH {b},
v AS (SELECT * FROM patient_rpp_registration WHERE enrollment_date IS NOT NULL AND due_date IS NOT NULL
      AND due_date >= enrollment_date),
c AS (SELECT patient_id, CAST(date_trunc('month', min(enrollment_date)) AS DATE) AS cohort_month FROM v
      GROUP BY patient_id),
rm AS (SELECT CAST(date_trunc('month', as_of) AS DATE) AS m FROM bounds),
grid AS (SELECT c.cohort_month, CAST(g.k AS INTEGER) AS months_since,
                CAST(c.cohort_month + to_months(CAST(g.k AS INTEGER)) AS DATE) AS mon
         FROM (SELECT DISTINCT cohort_month FROM c) c, rm,
              range(0, 1000) g(k)
         WHERE c.cohort_month + to_months(CAST(g.k AS INTEGER)) <= rm.m)
SELECT g.cohort_month, g.months_since,
       (SELECT count(*) FROM c WHERE c.cohort_month = g.cohort_month) AS cohort_size,
       (SELECT count(DISTINCT c.patient_id) FROM c JOIN v ON v.patient_id = c.patient_id
        WHERE c.cohort_month = g.cohort_month AND v.enrollment_date <= last_day(g.mon)
          AND v.due_date >= g.mon) AS active_patients
FROM grid g""",
        "lead_source_funnel": f"""
SELECT lead_source, count(*) AS patients,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM patient_appointment a WHERE a.patient_id = r.patient_id
                                      AND a.{slotted.replace(' AND ', ' AND a.')})) AS visited,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM patient_rpp_registration p
                                      WHERE p.patient_id = r.patient_id)) AS enrolled,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM patient_csr_terms c WHERE c.patientid = r.patient_id)) AS csr
FROM patient_registration r GROUP BY lead_source""",
        "hospital_monthly_kpis": f"""
WITH u AS (
  SELECT CAST(date_trunc('month', opd_date) AS DATE) AS month, hosp_name, 1 AS v, NULL AS st, 0 AS f
  FROM visit_report
  UNION ALL
  SELECT CAST(date_trunc('month', enrollment_date) AS DATE), hosp_name, 0, plan_status, 0
  FROM plan_lifecycle_report
  UNION ALL
  SELECT CAST(date_trunc('month', feedback_date) AS DATE), hosp_name, 0, NULL, 1 FROM feedback_report
)
SELECT month, hosp_name, CAST(sum(v) AS BIGINT) AS visits,
       count(*) FILTER (WHERE st = 'NEW PLAN') AS new_plans,
       count(*) FILTER (WHERE st IN ('RENEWAL', 'LATE RENEWAL')) AS renewals,
       count(*) FILTER (WHERE st = 'REVIVAL') AS revivals, count(*) FILTER (WHERE st = 'INACTIVE') AS inactive,
       CAST(sum(f) AS BIGINT) AS feedback
FROM u GROUP BY ALL""",
        "csr_share_by_hospital": f"""
WITH u AS (
  SELECT 'feedback' AS source, CAST(date_trunc('month', feedback_date) AS DATE) AS month, hosp_name, category_type
  FROM feedback_report
  UNION ALL
  SELECT 'sessions', CAST(date_trunc('month', session_date) AS DATE), NULL, category_type FROM session_report
)
SELECT source, month, hosp_name, count(*) AS rows, count(*) FILTER (WHERE category_type = 'CSR') AS csr,
       count(*) FILTER (WHERE category_type = 'Regular') AS regular,
       count(*) FILTER (WHERE category_type = 'CSR') / count(*) AS csr_share
FROM u GROUP BY ALL""",
        "plan_revenue_by_month": f"""
WITH {b}
SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS month, hosp_id, package_name, count(*) AS plans,
       coalesce(sum(amount), 0) AS amount, count(DISTINCT patient_id) AS patients
FROM patient_rpp_registration, bounds WHERE enrollment_date BETWEEN start24 AND as_of GROUP BY ALL""",
        "slot_load_by_hospital": f"""
WITH {b}
SELECT hosp_name, CAST(isodow(appointment_date) AS INTEGER) AS weekday, strftime(appointment_date, '%H:%M')
         AS start_time, count(*) AS appointments, count(*) FILTER (WHERE appointment_status IN (1, 5)) AS attended
FROM patient_appointment, bounds WHERE CAST(appointment_date AS DATE) BETWEEN start12 AND as_of GROUP BY ALL""",
    }


_SQL = _reference_sql()
MONTHLY_PLAN_STATUS_SUMMARY_SQL = _SQL["monthly_plan_status_summary"]
RENEWAL_OUTCOME_BY_HOSPITAL_SQL = _SQL["renewal_outcome_by_hospital"]
VISIT_MONTHLY_SUMMARY_SQL = _SQL["visit_monthly_summary"]
FEEDBACK_ABSENCE_RATE_SQL = _SQL["feedback_absence_rate"]
SESSION_ABSENCE_BY_STAFF_SQL = _SQL["session_absence_by_staff"]
STAFF_CASELOAD_SQL = _SQL["staff_caseload"]
OPD_TO_PLAN_CONVERSION_SQL = _SQL["opd_to_plan_conversion"]
PLAN_RETENTION_COHORTS_SQL = _SQL["plan_retention_cohorts"]
LEAD_SOURCE_FUNNEL_SQL = _SQL["lead_source_funnel"]
HOSPITAL_MONTHLY_KPIS_SQL = _SQL["hospital_monthly_kpis"]
CSR_SHARE_BY_HOSPITAL_SQL = _SQL["csr_share_by_hospital"]
PLAN_REVENUE_BY_MONTH_SQL = _SQL["plan_revenue_by_month"]
SLOT_LOAD_BY_HOSPITAL_SQL = _SQL["slot_load_by_hospital"]
