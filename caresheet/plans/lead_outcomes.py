"""What became of the CRM's leads: registrations, visits and plans of patients who share a lead's phone.

Leads carry no patient id, and a phone may belong to many patients and many leads
(a family, or the front desk's own number). So nothing here pairs leads with
patients. Questions of whether anything happened on or after a lead's day are
answered by one row per phone with the latest date; questions that need the next
or earlier visits, by one row per phone and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import day_of, text_day
from caresheet.functions.text import folded, non_blank, ten_digit_phone
from caresheet.plans.lead_sync import lead_field, lead_id, lead_sheet_refresh, page_records, swept_pages
from caresheet.plans.leads import latest_leads
from caresheet.plans.propensity import auc, fit_logistic, probability
from caresheet.sources.tables import ClinicTables

#: A lead is expected to come for a visit within this many days.
VISIT_DAYS = 90


def current_leads(good: DataFrame) -> DataFrame:
    """Latest record of each lead the sweeps returned: ``lead_id``, ``lead_source``, ``day`` and ``phone``."""
    created = lead_field("created_at")
    day = F.when(created.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(created, 1, 10), "yyyy-MM-dd"))
    record = F.struct(lead_field("lead_source", "source").alias("lead_source"), day.alias("day"),
                      ten_digit_phone(lead_field("lead_phone", "mobile")).alias("phone"))
    return (page_records(good).select(lead_id().alias("lead_id"), record.alias("record"),
                                      F.struct("fetched_at", "request_id", "position").alias("seen"))
            .where("lead_id != ''").groupBy("lead_id").agg(F.max_by("record", "seen").alias("record"))
            .select("lead_id", "record.*"))


def _patient_phones(t: ClinicTables) -> DataFrame:
    return t.registration.select("patient_id", ten_digit_phone("mobile_number").alias("phone")).where("phone IS NOT NULL")


def _visits(t: ClinicTables) -> DataFrame:
    return t.appointments.where(non_blank("appointment_time_slot") & F.col("appointment_date").isNotNull()).select(
        "patient_id", day_of("appointment_date").alias("visit_day"), day_of("date_created").alias("entry_day"))


def phone_facts(t: ClinicTables) -> DataFrame:
    """One row per registered phone: the latest visit and the latest enrolment of any patient who has it."""
    visits = _visits(t).groupBy("patient_id").agg(F.max("visit_day").alias("last_visit"))
    plans = t.plans.groupBy("patient_id").agg(F.max("enrollment_date").alias("last_enrolment"))
    return (_patient_phones(t).join(visits, "patient_id", "left").join(plans, "patient_id", "left")
            .groupBy("phone").agg(F.max("last_visit").alias("last_visit"), F.max("last_enrolment").alias("last_enrolment")))


def conversions(leads: DataFrame, facts: DataFrame) -> DataFrame:
    """Leads per source and month, and how many were registered, visited and enrolled since their day."""
    known = leads.join(facts.withColumn("known", F.lit(True)), "phone", "left")
    return known.groupBy("lead_source", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("leads"), F.count("known").alias("registered"),
        F.count(F.when(F.col("last_visit") >= F.col("day"), 1)).alias("visited"),
        F.count(F.when(F.col("last_enrolment") >= F.col("day"), 1)).alias("enrolled"))


def lead_conversion_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead source and month: leads, and those who became patients, came for a visit and bought a plan.

    A lead counts once, however many patients share its phone. Leads without a
    valid day form a month of their own, and are neither visited nor enrolled.
    """
    return conversions(current_leads(swept_pages(spark, source_dir)), phone_facts(ClinicTables(spark, source_dir)))


def lead_call_list(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Phones to ring back by the report date: leads of the refreshed sheet whose callback day has come.

    Each phone is listed once, with its latest sheet row, unless a patient with
    that phone has already come for a visit.
    """
    t = ClinicTables(spark, source_dir)
    day = t.report_date(as_of)
    callback = text_day("nextcallback_at")
    due = (latest_leads(lead_sheet_refresh(spark, source_dir)).withColumn("phone", ten_digit_phone("lead_phone"))
           .where(F.col("phone").isNotNull() & (callback <= F.lit(day))))
    came = (_visits(t).where(F.col("visit_day") <= F.lit(day)).select("patient_id").distinct()
            .join(_patient_phones(t), "patient_id").select("phone"))
    return (due.join(came, "phone", "left_anti").groupBy("phone")
            .agg(F.min(callback).alias("due_since"), F.count("*").alias("leads"),
                 F.max_by(F.struct("lead_id", "lead_name", "comments"), "row_no").alias("latest"))
            .select("phone", "due_since", "leads", "latest.*"))


# --------------------------------------------------------------------------- who will come

LEAD_FEATURES = ["source_rate", "has_phone", "earlier_visits", "days_since_visit", "booked"]


def lead_history(t: ClinicTables, leads: DataFrame) -> DataFrame:
    """Leads with what was known of their phone before their day, and ``next_visit``, the first on or after it.

    Visits, entries and leads are first reduced to one row per phone and day, so a
    number shared by many patients is no larger than the calendar.
    """
    visits = _patient_phones(t).join(_visits(t), "patient_id")
    # What an entry made on some day says of later days: the farthest appointment it books.
    days = (visits.select("phone", F.col("visit_day").alias("day"), F.lit(1).alias("visit"), F.lit(None).cast("date").alias("booked"))
            .unionByName(visits.select("phone", F.col("entry_day").alias("day"), F.lit(0).alias("visit"),
                                       F.col("visit_day").alias("booked")))
            .unionByName(leads.where("phone IS NOT NULL").select("phone", "day", F.lit(0).alias("visit"),
                                                                 F.lit(None).cast("date").alias("booked")))
            .groupBy("phone", "day").agg(F.sum("visit").alias("visits"), F.max("booked").alias("booked")))
    by_day = Window.partitionBy("phone").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    visit_day = F.when(F.col("visits") > 0, F.col("day"))
    known = days.select(
        "phone", "day", F.min(visit_day).over(by_day.rowsBetween(0, Window.unboundedFollowing)).alias("next_visit"),
        F.sum("visits").over(before).alias("earlier_visits"), F.max(visit_day).over(before).alias("last_visit"),
        F.max("booked").over(before).alias("booked_until"))
    return leads.join(known, ["phone", "day"], "left").select(
        "lead_id", "day", F.trim(folded("lead_source")).alias("source"), "next_visit",
        F.col("phone").isNotNull().cast("double").alias("has_phone"),
        F.log1p(F.coalesce("earlier_visits", F.lit(0))).alias("earlier_visits"),
        F.log1p(F.coalesce(F.datediff("day", "last_visit"), F.lit(1500))).alias("days_since_visit"),
        F.coalesce((F.col("booked_until") >= F.col("day")).cast("double"), F.lit(0.0)).alias("booked"),
        F.coalesce((F.datediff("next_visit", "day") <= VISIT_DAYS).cast("int"), F.lit(0)).alias("label"))


def _with_rates(history: DataFrame, learned: DataFrame) -> DataFrame:
    """Add the share of each source's learned leads that came, drawn towards the share of all where they are few."""
    overall = learned.agg(F.avg("label")).first()[0] or 0.0
    rates = learned.groupBy("source").agg(((F.sum("label") + 20 * overall) / (F.count("*") + 20)).alias("source_rate"))
    return history.join(rates, "source", "left").fillna({"source_rate": overall})


def score_leads(history: DataFrame, cutoff: dt.date, scored: DataFrame) -> DataFrame:
    """``visit_probability`` of the leads to be ``scored``, learned from those whose outcome was known at ``cutoff``."""
    learned = history.where(F.date_add("day", VISIT_DAYS) < F.lit(cutoff))
    outcomes = {row["label"] for row in learned.select("label").distinct().collect()}
    if len(outcomes) < 2:
        # Nothing tells leads apart yet: all have the share seen so far.
        return scored.withColumn("visit_probability", F.lit(float(max(outcomes, default=0))))
    model = fit_logistic(_with_rates(learned, learned), LEAD_FEATURES)
    found = model.transform(_with_rates(scored, learned))
    return found.withColumn("visit_probability", probability(found))


def _dated_history(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = current_leads(swept_pages(spark, source_dir)).where("day IS NOT NULL")
    return lead_history(ClinicTables(spark, source_dir), leads).checkpoint()


def lead_visit_propensity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Chance that each recent lead who has not come yet comes for a visit within 90 days of getting in touch."""
    day = ClinicTables(spark, source_dir).report_date(as_of)
    history = _dated_history(spark, source_dir)
    recent = history.where(F.col("day").between(F.lit(day - dt.timedelta(days=VISIT_DAYS)), F.lit(day))
                           & ~F.coalesce(F.col("next_visit") <= F.lit(day), F.lit(False)))
    return score_leads(history, day, recent).select("lead_id", "visit_probability")


def lead_visit_quality(spark: SparkSession, source_dir: str, as_of=None) -> float:
    """AUC over all leads of the half year that ended 90 days ago, learned from what was known before it."""
    day = ClinicTables(spark, source_dir).report_date(as_of)
    history = _dated_history(spark, source_dir)
    cutoff = day - dt.timedelta(days=270)
    held_out = history.where(F.col("day").between(F.lit(cutoff), F.lit(day - dt.timedelta(days=VISIT_DAYS + 1))))
    return auc(score_leads(history, cutoff, held_out), score="visit_probability")
