"""Month-end accounts: plan fees are billed at once, but earned day by day as care is given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresheet.functions.dates import month_of, month_start
from caresheet.sources.tables import ClinicTables


def _earned_cents(days: Column) -> Column:
    """Cents of a plan earned by the end of its first ``days`` days, rounded half away from zero in whole numbers."""
    cents = (F.col("amount") * 100).cast("long")
    doubled = 2 * F.col("plan_days")
    return F.sign(cents).cast("long") * F.call_function("div", 2 * F.abs(cents) * days + F.col("plan_days"), doubled)


def revenue_earned(plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Fees billed, earned and still deferred per hospital and month, up to the month of ``as_of``.

    A plan earns its amount evenly over its days, first and last included. Plans
    without an amount or a date, or due before they start, do not count; each
    repeated row does. A hospital has a row for every month since its first plan,
    also for those in which nothing happened; plans without a hospital form one group.

    Each plan becomes one row per month that it runs, and these are summed before
    they are shuffled. What follows has one row per hospital and month.
    """
    last_month = F.lit(month_start(as_of, 0))
    start, due, month = F.col("enrollment_date"), F.col("due_date"), F.col("month")
    running = (plans.where(F.col("amount").isNotNull() & (due >= start) & (month_of("enrollment_date") <= last_month))
               .select("hosp_name", "amount", "enrollment_date", (F.date_diff(due, start) + 1).cast("long").alias("plan_days"),
                       F.explode(F.sequence(month_of("enrollment_date"), F.least(month_of("due_date"), last_month),
                                            F.expr("INTERVAL 1 MONTH"))).alias("month")))
    before = F.greatest(F.date_diff(month, start), F.lit(0)).cast("long")
    by_end = F.least(F.date_diff(F.last_day(month), start) + 1, F.col("plan_days")).cast("long")
    cents = (_earned_cents(by_end) - _earned_cents(before)).cast("decimal(14,0)")
    monthly = running.groupBy("hosp_name", "month").agg(
        F.sum(F.when(month == month_of("enrollment_date"), F.col("amount")).otherwise(0)).alias("billed"),
        (F.sum(cents) / 100).cast("decimal(22,2)").alias("earned"))

    in_order = Window.partitionBy("hosp_name").orderBy("month")
    next_month = F.coalesce(F.lead("month").over(in_order), F.add_months(last_month, 1))
    known = monthly.select("hosp_name", "billed", "earned", month.alias("active"), F.add_months(next_month, -1).alias("last"),
                           F.sum(F.col("billed") - F.col("earned")).over(in_order).alias("deferred"))
    filled = known.withColumn("month", F.explode(F.sequence("active", "last", F.expr("INTERVAL 1 MONTH"))))

    def money(column: str, whole: Column) -> Column:
        return F.when(whole, F.col(column)).otherwise(0).cast("decimal(22,2)").alias(column)

    return filled.select("hosp_name", "month", money("billed", month == F.col("active")), money("earned", month == F.col("active")),
                         F.col("deferred").cast("decimal(22,2)").alias("deferred"))


def plan_revenue_earned(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Month-end accounts of plan fees per hospital: billed, earned by care given so far, and still owed as care."""
    t = ClinicTables(spark, source_dir)
    return revenue_earned(t.plans, t.report_date(as_of))


#: Balances at each month's end, from all plans anew; a month's earnings are the difference of two balances.
PLAN_REVENUE_EARNED_SQL = """
WITH plans AS (
  SELECT hosp_name, enrollment_date AS s, due_date - enrollment_date + 1 AS days, CAST(amount * 100 AS HUGEINT) AS cents
  FROM patient_rpp_registration WHERE amount IS NOT NULL AND due_date >= enrollment_date
),
months AS (
  SELECT hosp_name, CAST(unnest(generate_series(date_trunc('month', min(s)),
           (SELECT date_trunc('month', max(date_created)) FROM patient_appointment), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM plans GROUP BY hosp_name
),
balances AS (
  SELECT m.hosp_name, m.month, sum(p.cents) AS billed,
         sum(sign(p.cents) * ((2 * abs(p.cents) * least(last_day(m.month) - p.s + 1, p.days) + p.days) // (2 * p.days))) AS earned
  FROM months m JOIN plans p ON p.hosp_name IS NOT DISTINCT FROM m.hosp_name AND p.s <= last_day(m.month)
  GROUP BY m.hosp_name, m.month
)
SELECT hosp_name, month,
       CAST((billed - coalesce(lag(billed) OVER w, 0)) / 100 AS DECIMAL(22,2)) AS billed,
       CAST((earned - coalesce(lag(earned) OVER w, 0)) / 100 AS DECIMAL(22,2)) AS earned,
       CAST((billed - earned) / 100 AS DECIMAL(22,2)) AS deferred
FROM balances WINDOW w AS (PARTITION BY hosp_name ORDER BY month)"""
