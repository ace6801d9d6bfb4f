"""Data-quality jobs over the landed clinic tables: audits, quarantines, orphans, repeats, phones.

Every audit is a handful of aggregations with conditional counts, one pass per
table; reference checks aggregate the child values first, so a value repeated
a million times is looked up once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of, timestamp_day_window
from caresheet.functions.text import non_blank, real_patient_name, ten_digit_phone
from caresheet.operators.relational import key_flag
from caresheet.plans.visit_report import VISIT_MONTHS, VISIT_STATUSES
from caresheet.session import work_root
from caresheet.sources.tables import SCHEMAS, ClinicTables


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _checks(table: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df`` producing (table_name, check, failing) rows."""
    counts = df.agg(*[_count_if(cond).alias(name) for name, cond in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, failing)").select(
        F.lit(table).alias("table_name"), "check", F.col("failing").cast("long"))


def row_digest(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row, NULL-aware, as a 128-bit row identity.

    Every column enters with its NULL flag, so rows that differ only in which
    column is NULL hash apart. Two rows collide only if both hashes collide
    (about n^2 / 2^129 for n distinct rows: 10^-17 at 10^11 rows).
    """
    fields = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
    row = F.struct(*fields)
    return [F.xxhash64(F.lit(1), row).alias("_h1"), F.xxhash64(F.lit(2), row).alias("_h2")]


def repeat_summary(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and ``repeated_groups`` (distinct rows seen more than once).

    Rows are counted per 128-bit row digest in one aggregation, combined on
    the map side, so only digests and counts cross the network, never whole
    rows (JSON bodies, long comments).
    """
    per_row = df.select(*row_digest(df)).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("k"))
    return per_row.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.count(F.when(F.col("k") > 1, 1)).alias("repeated_groups"))


def repeated_row_count(df: DataFrame) -> DataFrame:
    """Rows that are exact copies of an earlier row: a row seen k times adds k - 1."""
    return repeat_summary(df).select((F.col("rows") - F.col("distinct_rows")).alias("failing"))


def _registered_flag(df: DataFrame, registration: DataFrame, key: str = "patient_id") -> DataFrame:
    # Registered ids are unique, so no aggregate keeps Spark from splitting a patient with very many rows.
    reg = registration.select(F.col("patient_id").alias("_reg_key"), F.lit(True).alias("_registered"))
    return df.join(reg, df[key] == reg["_reg_key"], "left").drop("_reg_key")


def source_validation(t: ClinicTables) -> DataFrame:
    reg = t.registration
    phone_ok = F.col("mobile_number").rlike(r"^\+?[0-9]+\z")
    registration = _checks("patient_registration", reg, {
        "null_name": F.col("patient_name").isNull(),
        "bad_phone": F.col("mobile_number").isNotNull() & ~phone_ok,
        "null_nvf": F.col("is_nvf_facility").isNull(),
    })
    same_day = Window.partitionBy("patient_id", "enrollment_date")
    plans = _registered_flag(t.plans.withColumn("_day_rows", F.count(F.lit(1)).over(same_day)), reg)
    plan_checks = _checks("patient_rpp_registration", plans, {
        "null_due": F.col("due_date").isNull(),
        "due_before_enrolment": F.col("due_date") < F.col("enrollment_date"),
        "unregistered_patient": F.col("_registered").isNull(),
        "duplicate_day": F.col("_day_rows") > 1,
    })
    appts = _registered_flag(t.appointments.select("patient_id", "appointment_time_slot", "appointment_status"),
                             reg)
    appt_checks = _checks("patient_appointment", appts, {
        "blank_slot": ~non_blank("appointment_time_slot"),
        "null_status": F.col("appointment_status").isNull(),
        "unregistered_patient": F.col("_registered").isNull(),
    })
    plan_ids = key_flag(t.plans, "_id", "_plan_found").withColumnRenamed("_id", "_plan_key")
    appt_ids = key_flag(t.appointments, "_id", "_appt_found").withColumnRenamed("_id", "_appt_key")
    csr = (t.csr_terms.join(plan_ids, F.col("rppobjectid") == F.col("_plan_key"), "left")
           .join(appt_ids, F.col("appointmentobjectid") == F.col("_appt_key"), "left"))
    csr_checks = _checks("patient_csr_terms", csr, {
        "unmatched_plan": F.col("rppobjectid").isNotNull() & F.col("_plan_found").isNull(),
        "unmatched_appointment": F.col("appointmentobjectid").isNotNull() & F.col("_appt_found").isNull(),
    })
    out = [registration, plan_checks, appt_checks, csr_checks]
    for name, events in (("patient_feedback", t.feedback), ("patient_session", t.sessions)):
        unregistered = _checks(name, _registered_flag(events.select("patient_id"), reg),
                               {"unregistered_patient": F.col("_registered").isNull()})
        repeats = repeated_row_count(events).select(F.lit(name).alias("table_name"),
                                                    F.lit("repeated_row").alias("check"), "failing")
        out += [unregistered, repeats]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def source_validation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each basic check, per clinic table (zero counts included)."""
    return source_validation(ClinicTables(spark, source_dir))


# --------------------------------------------------------------------------- quarantines


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def classify_appointments(appointments: DataFrame, registration: DataFrame) -> DataFrame:
    """Every appointment with the first reason it is unusable for reports, NULL when usable."""
    flagged = _registered_flag(appointments, registration)
    return flagged.withColumn("reason", _first_reason([
        ("unregistered_patient", F.col("_registered").isNull()),
        ("null_date", F.col("appointment_date").isNull()),
        ("blank_slot", ~non_blank("appointment_time_slot")),
        ("null_status", F.col("appointment_status").isNull()),
    ])).drop("_registered")


def classify_plans(plans: DataFrame, registration: DataFrame) -> DataFrame:
    """Every plan with the first reason it is unusable, NULL when usable."""
    same_day = Window.partitionBy("patient_id", "enrollment_date")
    flagged = _registered_flag(plans.withColumn("_first_id", F.min("_id").over(same_day)), registration)
    return flagged.withColumn("reason", _first_reason([
        ("unregistered_patient", F.col("_registered").isNull()),
        ("null_enrolment", F.col("enrollment_date").isNull()),
        ("null_due", F.col("due_date").isNull()),
        ("due_before_enrolment", F.col("due_date") < F.col("enrollment_date")),
        ("same_day_repeat", F.col("_id") > F.col("_first_id")),
    ])).drop("_registered", "_first_id")


def write_split(classified: DataFrame, output_dir: str) -> DataFrame:
    """Write usable rows and quarantined rows (with reason) as two tables in one pass.

    The rows are written once, partitioned by disposition, so ``usable`` and
    ``quarantined`` are separate folders; the written rows are read back.
    """
    disposition = F.when(F.col("reason").isNull(), "usable").otherwise("quarantined")
    (classified.withColumn("disposition", disposition)
     .write.mode("errorifexists").partitionBy("disposition").parquet(output_dir))
    return classified.sparkSession.read.parquet(output_dir)


def _split_dir(spark: SparkSession, name: str) -> str:
    import uuid
    return os.path.join(work_root(spark), "caresheet", "quarantine", f"{name}-{uuid.uuid4().hex[:12]}")


def appointment_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split appointments into usable and quarantined tables; returns (_id, patient_id, reason)."""
    t = ClinicTables(spark, source_dir)
    written = write_split(classify_appointments(t.appointments, t.registration),
                          output_dir or _split_dir(spark, "appointments"))
    return written.select("_id", "patient_id", "reason")


def plan_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split plan enrolments into usable and quarantined tables; returns (_id, patient_id, reason)."""
    t = ClinicTables(spark, source_dir)
    written = write_split(classify_plans(t.plans, t.registration), output_dir or _split_dir(spark, "plans"))
    return written.select("_id", "patient_id", "reason")


# --------------------------------------------------------------------------- references and repeats

#: (child table, child column, parent table, parent column) for every reference between clinic tables.
REFERENCES = (
    ("patient_rpp_registration", "patient_id", "patient_registration", "patient_id"),
    ("patient_appointment", "patient_id", "patient_registration", "patient_id"),
    ("patient_prescription", "patient_id", "patient_registration", "patient_id"),
    ("patient_provision_diagnosis_treatment", "patient_id", "patient_registration", "patient_id"),
    ("patient_feedback", "patient_id", "patient_registration", "patient_id"),
    ("patient_session", "patient_id", "patient_registration", "patient_id"),
    ("patient_csr_terms", "patientid", "patient_registration", "patient_id"),
    ("patient_rpp_assignment", "patient_rpp_id", "patient_appointment", "patient_rpp_id"),
    ("patient_csr_terms", "rppobjectid", "patient_rpp_registration", "_id"),
    ("patient_csr_terms", "appointmentobjectid", "patient_appointment", "_id"),
)


def orphan_counts(t: ClinicTables) -> DataFrame:
    parts = []
    for child, col, parent, pcol in REFERENCES:
        values = (t[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")))
        keys = key_flag(t[parent], pcol, "_found").withColumnRenamed(pcol, "value")
        joined = values.join(keys, "value", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("orphans"),
            _count_if(F.col("_found").isNull()).cast("long").alias("distinct_orphans"),
        ).select(F.lit(f"{child}.{col}").alias("child"), "rows", "orphans", "distinct_orphans"))
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    return result


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References from child tables to patients, plans and appointments that do not exist."""
    return orphan_counts(ClinicTables(spark, source_dir))


#: Tables covered by the repeated-row report.
REPEAT_TABLES = (
    "patient_registration", "patient_rpp_registration", "patient_appointment", "patient_rpp_assignment",
    "patient_prescription", "patient_provision_diagnosis_treatment", "patient_csr_terms", "patient_feedback",
    "patient_session", "leads", "lead_responses")


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per table: all rows, distinct rows and groups occurring more than once."""
    t = ClinicTables(spark, source_dir)
    parts = [repeat_summary(t[name]).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                                            "repeated_groups") for name in REPEAT_TABLES]
    result = parts[0]
    for df in parts[1:]:
        result = result.unionByName(df)
    return result


# --------------------------------------------------------------------------- visit report audit

#: Visit exclusion rules in the order they are tested, then the surviving candidates.
VISIT_EXCLUSIONS = ("unregistered", "blank_slot", "status", "csr", "nvf", "test_name", "candidate")


def visit_exclusions(t: ClinicTables, as_of) -> DataFrame:
    windowed = t.appointments.where(timestamp_day_window("appointment_date", as_of, VISIT_MONTHS))
    reg = t.registration.select("patient_id", "mobile_number", "patient_name", "is_nvf_facility",
                                F.lit(True).alias("_registered"))
    csr_ids = key_flag(t.csr_terms, "appointmentobjectid", "_csr").withColumnRenamed("appointmentobjectid", "_id")
    joined = windowed.join(reg, "patient_id", "left").join(csr_ids, "_id", "left")
    reason = _first_reason([
        ("unregistered", F.col("_registered").isNull()),
        ("blank_slot", ~non_blank("appointment_time_slot")),
        ("status", ~F.coalesce(F.col("appointment_status").isin(*VISIT_STATUSES), F.lit(False))),
        ("csr", F.col("_csr").isNotNull()),
        ("nvf", ~F.coalesce(F.col("is_nvf_facility") == F.lit(False), F.lit(False))),
        ("test_name", ~real_patient_name("patient_name")),
    ])
    classified = joined.withColumn("reason", F.coalesce(reason, F.lit("candidate")))
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("appointments"))
    spark = windowed.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(VISIT_EXCLUSIONS)], "reason string, ord int")
    per_reason = (reasons.join(counts, "reason", "left")
                  .select("reason", "ord", F.coalesce(F.col("appointments"), F.lit(0)).alias("appointments")))
    candidates = classified.where(F.col("reason") == "candidate")
    phone_days = candidates.groupBy("mobile_number", day_of("appointment_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    merged = phone_days.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("appointments")).select(
        F.lit("merged").alias("reason"), F.lit(len(VISIT_EXCLUSIONS)).alias("ord"), "appointments")
    return per_reason.unionByName(merged).select("reason", "appointments")


def visit_exclusion_audit(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """How many windowed appointments each visit-report rule removed, and how many rows merged."""
    t = ClinicTables(spark, source_dir)
    return visit_exclusions(t, t.report_date(as_of))


# --------------------------------------------------------------------------- phones


def phone_normalized(registration: DataFrame) -> DataFrame:
    phone = ten_digit_phone("mobile_number")
    return registration.select("patient_id", "mobile_number", phone.alias("phone"),
                               phone.isNotNull().alias("valid"))


def patient_phone_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered mobile numbers reduced to ten digits, with a validity flag."""
    return phone_normalized(ClinicTables(spark, source_dir).registration)


def shared_phone_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid phones held by two or more registrations, with their patients and raw spellings.

    ``patient_ids`` lists every patient of the phone, so its size grows with
    the group; it is built by partial aggregation on each map task.
    """
    phones = phone_normalized(ClinicTables(spark, source_dir).registration).where(F.col("valid"))
    return (phones.groupBy("phone")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.sort_array(F.collect_list("patient_id")).alias("patient_ids"),
                 F.countDistinct("mobile_number").alias("raw_forms"))
            .where(F.col("patients") >= 2))


# --------------------------------------------------------------------------- reference SQL

def _reference_sql() -> dict[str, str]:
    from caresheet.plans.plan_report import REPORT_BOUNDS_SQL
    reg = "(SELECT patient_id FROM patient_registration)"
    def unreg(alias="x"):
        return f"{alias}.patient_id NOT IN {reg} OR {alias}.patient_id IS NULL"
    audit = f"""
SELECT 'patient_registration' AS table_name, 'null_name' AS "check", count(*) FILTER (WHERE patient_name IS NULL) AS failing FROM patient_registration
UNION ALL SELECT 'patient_registration', 'bad_phone', count(*) FILTER (WHERE mobile_number IS NOT NULL AND NOT regexp_full_match(mobile_number, '\\+?[0-9]+')) FROM patient_registration
UNION ALL SELECT 'patient_registration', 'null_nvf', count(*) FILTER (WHERE is_nvf_facility IS NULL) FROM patient_registration
UNION ALL SELECT 'patient_rpp_registration', 'null_due', count(*) FILTER (WHERE due_date IS NULL) FROM patient_rpp_registration
UNION ALL SELECT 'patient_rpp_registration', 'due_before_enrolment', count(*) FILTER (WHERE due_date < enrollment_date) FROM patient_rpp_registration
UNION ALL SELECT 'patient_rpp_registration', 'unregistered_patient', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = x.patient_id)) FROM patient_rpp_registration x
UNION ALL SELECT 'patient_rpp_registration', 'duplicate_day', count(*) FROM (SELECT count(*) OVER (PARTITION BY patient_id, enrollment_date) AS c FROM patient_rpp_registration) WHERE c > 1
UNION ALL SELECT 'patient_appointment', 'blank_slot', count(*) FILTER (WHERE appointment_time_slot IS NULL OR appointment_time_slot = '') FROM patient_appointment
UNION ALL SELECT 'patient_appointment', 'null_status', count(*) FILTER (WHERE appointment_status IS NULL) FROM patient_appointment
UNION ALL SELECT 'patient_appointment', 'unregistered_patient', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = x.patient_id)) FROM patient_appointment x
UNION ALL SELECT 'patient_csr_terms', 'unmatched_plan', count(*) FILTER (WHERE rppobjectid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_rpp_registration p WHERE p._id = x.rppobjectid)) FROM patient_csr_terms x
UNION ALL SELECT 'patient_csr_terms', 'unmatched_appointment', count(*) FILTER (WHERE appointmentobjectid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_appointment a WHERE a._id = x.appointmentobjectid)) FROM patient_csr_terms x
UNION ALL SELECT 'patient_feedback', 'unregistered_patient', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = x.patient_id)) FROM patient_feedback x
UNION ALL SELECT 'patient_feedback', 'repeated_row', (SELECT count(*) FROM patient_feedback) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_feedback))
UNION ALL SELECT 'patient_session', 'unregistered_patient', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = x.patient_id)) FROM patient_session x
UNION ALL SELECT 'patient_session', 'repeated_row', (SELECT count(*) FROM patient_session) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_session))"""

    appt_q = """
SELECT _id, patient_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = a.patient_id) THEN 'unregistered_patient'
       WHEN appointment_date IS NULL THEN 'null_date'
       WHEN appointment_time_slot IS NULL OR appointment_time_slot = '' THEN 'blank_slot'
       WHEN appointment_status IS NULL THEN 'null_status' END AS reason
FROM patient_appointment a"""
    plan_q = """
SELECT _id, patient_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM patient_registration r WHERE r.patient_id = p.patient_id) THEN 'unregistered_patient'
       WHEN enrollment_date IS NULL THEN 'null_enrolment'
       WHEN due_date IS NULL THEN 'null_due'
       WHEN due_date < enrollment_date THEN 'due_before_enrolment'
       WHEN EXISTS (SELECT 1 FROM patient_rpp_registration q WHERE q.patient_id = p.patient_id
                    AND q.enrollment_date = p.enrollment_date AND q._id < p._id) THEN 'same_day_repeat' END AS reason
FROM patient_rpp_registration p"""
    orphans = []
    for child, col, parent, pcol in REFERENCES:
        orphans.append(f"""
SELECT '{child}.{col}' AS child, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})) AS orphans,
       count(DISTINCT c.{col}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}))
         AS distinct_orphans
FROM {child} c WHERE c.{col} IS NOT NULL""")
    dups = []
    for name in REPEAT_TABLES:
        dups.append(f"""
SELECT '{name}' AS table_name, sum(k) AS rows, count(*) AS distinct_rows, count(*) FILTER (WHERE k > 1) AS repeated_groups
FROM (SELECT count(*) AS k FROM {name} GROUP BY {", ".join(SCHEMAS[name].fieldNames())})""")
    exclusion = f"""
WITH {REPORT_BOUNDS_SQL},
w AS (
  SELECT a.*, r.patient_id AS reg_id, r.mobile_number, r.patient_name, r.is_nvf_facility
  FROM patient_appointment a CROSS JOIN bounds b
  LEFT JOIN patient_registration r ON r.patient_id = a.patient_id
  WHERE CAST(a.appointment_date AS DATE) BETWEEN b.start12 AND b.as_of
),
c AS (
  SELECT *, CASE WHEN reg_id IS NULL THEN 'unregistered'
                 WHEN appointment_time_slot IS NULL OR appointment_time_slot = '' THEN 'blank_slot'
                 WHEN appointment_status IS NULL OR appointment_status NOT IN (1, 5) THEN 'status'
                 WHEN EXISTS (SELECT 1 FROM patient_csr_terms t WHERE t.appointmentobjectid = w._id) THEN 'csr'
                 WHEN is_nvf_facility IS NULL OR is_nvf_facility THEN 'nvf'
                 WHEN patient_name IS NULL OR lower(patient_name) LIKE 'test%' OR lower(patient_name) LIKE '%test' THEN 'test_name'
                 ELSE 'candidate' END AS reason
  FROM w
),
names AS (SELECT unnest(['unregistered', 'blank_slot', 'status', 'csr', 'nvf', 'test_name', 'candidate']) AS reason)
SELECT n.reason, (SELECT count(*) FROM c WHERE c.reason = n.reason) AS appointments FROM names n
UNION ALL
SELECT 'merged', (SELECT count(*) FROM c WHERE reason = 'candidate')
               - (SELECT count(*) FROM (SELECT DISTINCT mobile_number, CAST(appointment_date AS DATE) FROM c
                                        WHERE reason = 'candidate'))"""
    phone = """
CASE WHEN regexp_full_match(
  CASE WHEN length(d) = 12 AND d LIKE '91%' THEN substr(d, 3) WHEN length(d) = 11 AND d LIKE '0%' THEN substr(d, 2) ELSE d END,
  '[6-9][0-9]{9}')
THEN CASE WHEN length(d) = 12 AND d LIKE '91%' THEN substr(d, 3) WHEN length(d) = 11 AND d LIKE '0%' THEN substr(d, 2) ELSE d END END"""
    phones = f"""
SELECT patient_id, mobile_number, {phone} AS phone, ({phone}) IS NOT NULL AS valid
FROM (SELECT *, regexp_replace(mobile_number, '[^0-9]', '', 'g') AS d FROM patient_registration)"""
    return {
        "source_validation_audit": audit,
        "appointment_quarantine": appt_q,
        "plan_quarantine": plan_q,
        "orphan_references": " UNION ALL ".join(orphans),
        "duplicate_row_report": " UNION ALL ".join(dups),
        "visit_exclusion_audit": exclusion,
        "patient_phone_normalized": phones,
        "shared_phone_groups": f"""
SELECT phone, count(*) AS patients, list_sort(list(patient_id)) AS patient_ids, count(DISTINCT mobile_number) AS raw_forms
FROM ({phones}) WHERE valid GROUP BY phone HAVING count(*) >= 2""",
    }


_SQL = _reference_sql()
SOURCE_VALIDATION_AUDIT_SQL = _SQL["source_validation_audit"]
APPOINTMENT_QUARANTINE_SQL = _SQL["appointment_quarantine"]
PLAN_QUARANTINE_SQL = _SQL["plan_quarantine"]
ORPHAN_REFERENCES_SQL = _SQL["orphan_references"]
DUPLICATE_ROW_REPORT_SQL = _SQL["duplicate_row_report"]
VISIT_EXCLUSION_AUDIT_SQL = _SQL["visit_exclusion_audit"]
PATIENT_PHONE_NORMALIZED_SQL = _SQL["patient_phone_normalized"]
SHARED_PHONE_GROUPS_SQL = _SQL["shared_phone_groups"]
