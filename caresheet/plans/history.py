"""Month-end history of patients as it was known then, for training and back-testing predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of, month_of, month_start
from caresheet.functions.text import non_blank
from caresheet.sources.tables import ClinicTables, as_date

RECENT_DAYS = 90
MONTH = "INTERVAL 1 MONTH"


def _by_month(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per event (``patient_id``, ``day``, ``known``) and month at whose end it is news or recent.

    ``news`` marks the first of the months in which the event is known, ``recent``
    those that end within ``RECENT_DAYS`` of it. That is a handful of months for each
    event, however long the history is.
    """
    start = F.greatest(month_of("known"), F.lit(first))
    until = F.least(F.greatest(start, month_of(F.date_add("day", RECENT_DAYS - 1))), F.lit(last))
    return (events.where(F.col("day").isNotNull() & F.col("known").isNotNull() & (month_of("known") <= F.lit(last)))
            .withColumn("start", start).withColumn("month", F.explode(F.sequence("start", until, F.expr(MONTH))))
            .withColumn("news", F.col("month") == F.col("start"))
            .withColumn("recent", F.date_diff(F.last_day("month"), "day") < RECENT_DAYS))


def month_features(t: ClinicTables, first: dt.date, last: dt.date) -> DataFrame:
    """Plans, visits and attendance of every registered patient at the end of each month from ``first`` to ``last``.

    An appointment or session counts from the day on which it had both happened and been
    entered, so a late entry never changes an earlier month. Everything is summed per
    patient and month before it is shuffled; running totals then go over one row per month.
    """
    def entered(rows: DataFrame, date: str, *more: str) -> DataFrame:
        day, created = day_of(date), day_of("date_created")
        return rows.where(created.isNotNull()).select("patient_id", day.alias("day"), F.greatest(day, created).alias("known"), *more)

    def count(condition: Column) -> Column:
        return condition.cast("long")

    visits = _by_month(entered(t.appointments.where(non_blank("appointment_time_slot")), "appointment_date"), first, last).select(
        "patient_id", "month", count(F.col("news")).alias("visits"), count(F.col("recent")).alias("visits_90"),
        F.when(F.col("news"), F.col("day")).alias("last_visit"))
    sessions = _by_month(entered(t.sessions, "session_date", "is_absent"), first, last).where("recent").select(
        "patient_id", "month", F.lit(1).cast("long").alias("sessions_90"),
        count(F.coalesce("is_absent", F.lit(False))).alias("absent_90"))
    plans = (t.plans.where(month_of("enrollment_date") <= F.lit(last))
             .select("patient_id", F.greatest(month_of("enrollment_date"), F.lit(first)).alias("month"),
                     F.lit(1).cast("long").alias("plans"), F.col("due_date").alias("last_due")))
    asked = t.registration.select("patient_id", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(MONTH))).alias("month"),
                                  F.lit(True).alias("registered"))

    rows = asked
    for part in (visits, sessions, plans):
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = ("plans", "visits", "visits_90", "sessions_90", "absent_90")
    monthly = rows.groupBy("patient_id", "month").agg(
        F.max("registered").alias("registered"), F.max("last_visit").alias("last_visit"), F.max("last_due").alias("last_due"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums))
    so_far = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month_end = F.last_day("month")
    return monthly.where("patient_id IS NOT NULL").select(
        "patient_id", month_end.alias("month_end"), "registered", F.sum("plans").over(so_far).alias("plans"),
        F.date_diff(F.max("last_due").over(so_far), month_end).alias("days_to_due"),
        F.sum("visits").over(so_far).alias("visits"), "visits_90",
        F.date_diff(month_end, F.max("last_visit").over(so_far)).alias("days_since_visit"),
        "sessions_90", "absent_90").where("registered").drop("registered")


def patient_month_features(spark: SparkSession, source_dir: str, from_month=None, to_month=None) -> DataFrame:
    """Month-end features of each registered patient; by default for the twelve months that ended by the report date."""
    t = ClinicTables(spark, source_dir)
    if to_month is None:
        to_month = month_start(t.report_date(None) + dt.timedelta(days=1), 1)
    last = as_date(to_month).replace(day=1)
    first = as_date(from_month).replace(day=1) if from_month is not None else month_start(last, 11)
    return month_features(t, first, last)


#: Every patient's rows are looked up anew at each month's end.
PATIENT_MONTH_FEATURES_SQL = """
WITH bounds AS (SELECT date_trunc('month', max(date_created) + INTERVAL 1 DAY) AS after FROM patient_appointment),
months AS (SELECT last_day(unnest(generate_series(after - INTERVAL 12 MONTH, after - INTERVAL 1 MONTH, INTERVAL 1 MONTH))) AS e FROM bounds),
asked AS (SELECT DISTINCT patient_id, e FROM patient_registration, months),
p AS (SELECT a.patient_id, e, count(*) AS plans, max(due_date) AS due FROM asked a
      JOIN patient_rpp_registration r ON r.patient_id = a.patient_id AND enrollment_date <= e GROUP BY ALL),
v AS (SELECT a.patient_id, e, count(*) AS visits, max(CAST(appointment_date AS DATE)) AS last_visit,
             count(*) FILTER (WHERE CAST(appointment_date AS DATE) > e - 90) AS visits_90
      FROM asked a JOIN patient_appointment r ON r.patient_id = a.patient_id AND CAST(appointment_date AS DATE) <= e
        AND CAST(date_created AS DATE) <= e AND appointment_time_slot <> '' GROUP BY ALL),
s AS (SELECT a.patient_id, e, count(*) AS sessions_90, count(*) FILTER (WHERE is_absent) AS absent_90
      FROM asked a JOIN patient_session r ON r.patient_id = a.patient_id AND CAST(session_date AS DATE) BETWEEN e - 89 AND e
        AND CAST(date_created AS DATE) <= e GROUP BY ALL)
SELECT patient_id, e AS month_end, coalesce(plans, 0) AS plans, CAST(due - e AS INTEGER) AS days_to_due,
       coalesce(visits, 0) AS visits, coalesce(visits_90, 0) AS visits_90, CAST(e - last_visit AS INTEGER) AS days_since_visit,
       coalesce(sessions_90, 0) AS sessions_90, coalesce(absent_90, 0) AS absent_90
FROM asked LEFT JOIN p USING (patient_id, e) LEFT JOIN v USING (patient_id, e) LEFT JOIN s USING (patient_id, e)"""
