"""Monthly plan forecast per hospital: new plans, renewals and lapses for the coming months.

The forecast uses what is already on the books. Plans falling due in a
coming month are known; each hospital's renewal rate over recently settled
plans (renewed within the 45-day grace period or not) splits them into
expected renewals and lapses, and plans already renewed early count as
renewals outright. New patients' first plans are forecast as the hospital's
average monthly count over the last six complete months. Everything is a
handful of aggregations over the plan table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import month_of, month_start
from caresheet.functions.labels import GRACE_DAYS
from caresheet.plans.propensity import renewal_labels
from caresheet.sources.tables import ClinicTables

#: Months forecast after the report month.
HORIZON_MONTHS = 3
#: Complete months averaged for the new-plan forecast.
NEW_PLAN_MONTHS = 6
#: Months of settled plans behind each hospital's renewal rate.
RATE_MONTHS = 12


def _months_ahead(as_of: dt.date, horizon: int) -> list[dt.date]:
    return [month_start(as_of, -k) for k in range(1, horizon + 1)]


def plan_forecast(plans: DataFrame, as_of: dt.date, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Expected new plans, renewals and lapses per hospital and month, from plans enrolled by ``as_of``."""
    plans = plans.where(F.col("enrollment_date") <= F.lit(as_of))
    labelled = renewal_labels(plans)
    # Renewal rate per hospital over plans whose outcome is settled by the report date.
    settled = labelled.where((F.date_add("due_date", GRACE_DAYS) < F.lit(as_of))
                             & (F.col("due_date") >= F.lit(month_start(as_of, RATE_MONTHS))))
    rates = settled.groupBy("hosp_id").agg(F.avg("label").alias("renewal_rate"))
    overall = settled.agg(F.avg("label").alias("r")).first()["r"]
    fallback = float(overall) if overall is not None else 0.0
    months = _months_ahead(as_of, horizon)
    # Plans due in the coming months; one already followed by a new plan before the report date is renewed.
    due = (labelled.where(F.col("due_date").between(F.lit(months[0]), F.lit(month_start(as_of, -horizon - 1)
                                                                             - dt.timedelta(days=1))))
           .withColumn("renewed_early", F.coalesce(F.col("next_enrolment") <= F.lit(as_of), F.lit(False))))
    booked = due.groupBy(month_of("due_date").alias("month"), "hosp_id").agg(
        F.count(F.lit(1)).alias("due_plans"),
        F.count(F.when(F.col("renewed_early"), 1)).alias("renewed_early"))
    first_plans = plans.where(F.col("enrollment_date").isNotNull()).groupBy("patient_id").agg(
        F.min_by(F.struct("enrollment_date", "hosp_id"), F.struct("enrollment_date", "_id")).alias("f")).select(
        "f.enrollment_date", "f.hosp_id")
    recent = first_plans.where(F.col("enrollment_date").between(
        F.lit(month_start(as_of, NEW_PLAN_MONTHS)), F.lit(month_start(as_of, 0) - dt.timedelta(days=1))))
    new_rate = recent.groupBy("hosp_id").agg((F.count(F.lit(1)) / NEW_PLAN_MONTHS).alias("new_per_month"))
    hospitals = plans.select("hosp_id").distinct()
    # Plans not enrolled yet may fall due within the horizon too: as many as in the last months, seen from as far ahead.
    ended = labelled.where(F.col("due_date").between(F.lit(month_start(as_of, RATE_MONTHS)),
                                                     F.lit(month_start(as_of, 0) - dt.timedelta(days=1))))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    since = F.months_between(F.lit(month_start(as_of, 0)), month_of("due_date")).cast("int")
    later = (ended.select("hosp_id", "enrollment_date", since.alias("since"), ahead)
             .where(F.col("enrollment_date") > F.add_months(F.lit(as_of), -(F.col("since") + F.col("ahead"))))
             .groupBy("hosp_id", F.add_months(F.lit(month_start(as_of, 0)), F.col("ahead")).alias("month"))
             .agg((F.count(F.lit(1)) / RATE_MONTHS).alias("later_plans")))
    grid = hospitals.select("hosp_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    out = grid
    for part in (booked, later, rates, new_rate):
        # Plans without a hospital form a group of their own.
        keys = [name for name in ("month", "hosp_id") if name in part.columns]
        other = part.withColumnsRenamed({name: f"_{name}" for name in keys})
        out = out.join(other, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left").drop(
            *[f"_{name}" for name in keys])
    rate = F.coalesce(F.col("renewal_rate"), F.lit(fallback))
    open_due = (F.coalesce(F.col("due_plans"), F.lit(0)) - F.coalesce(F.col("renewed_early"), F.lit(0))
                + F.coalesce(F.col("later_plans"), F.lit(0)))
    return out.select(
        "month", "hosp_id",
        F.coalesce(F.col("new_per_month"), F.lit(0.0)).cast("double").alias("new_plans"),
        (F.coalesce(F.col("renewed_early"), F.lit(0)) + open_due * rate).cast("double").alias("renewals"),
        (open_due * (F.lit(1.0) - rate)).cast("double").alias("lapses"),
        F.coalesce(F.col("due_plans"), F.lit(0)).alias("due_plans"))


def actual_outcomes(plans: DataFrame, months: list[dt.date]) -> DataFrame:
    """What happened in ``months``: first plans per hospital, and due plans renewed or lapsed."""
    labelled = renewal_labels(plans).where(F.col("enrollment_date").isNotNull())
    first_plans = plans.where(F.col("enrollment_date").isNotNull()).groupBy("patient_id").agg(
        F.min_by(F.struct("enrollment_date", "hosp_id"), F.struct("enrollment_date", "_id")).alias("f")).select(
        month_of("f.enrollment_date").alias("month"), F.col("f.hosp_id").alias("hosp_id"))
    new = first_plans.where(F.col("month").isin(*months)).groupBy("month", "hosp_id").agg(
        F.count(F.lit(1)).alias("new_plans"))
    due = labelled.withColumn("month", month_of("due_date")).where(F.col("month").isin(*months)).groupBy(
        "month", "hosp_id").agg(F.sum("label").alias("renewals"), F.sum(1 - F.col("label")).alias("lapses"))
    return new.join(due, ["month", "hosp_id"], "full").na.fill(0, ["new_plans", "renewals", "lapses"])


def monthly_plan_forecast(spark: SparkSession, source_dir: str, as_of=None, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast of new plans, renewals and lapses per hospital for the months after the report month."""
    t = ClinicTables(spark, source_dir)
    return plan_forecast(t.plans, t.report_date(as_of), horizon)
