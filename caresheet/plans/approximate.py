"""Approximate and sampled answers: distinct patients, gap quantiles, frequent phones, audit samples.

Sketch aggregates have fixed-size buffers per group, so a hospital with a
third of all appointments costs the same as any other; they merge across map
tasks without shuffling the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.functions.dates import month_of
from caresheet.functions.text import ten_digit_phone
from caresheet.plans.plan_report import plan_history
from caresheet.sources.tables import ClinicTables

#: log2 of the HLL sketch's bucket count: about 0.8% relative standard error, 16 KiB per group.
HLL_LG_K = 14
#: Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def distinct_patients_by_month(appointments: DataFrame) -> DataFrame:
    rows = appointments.where(F.col("appointment_date").isNotNull())
    return (rows.groupBy(month_of("appointment_date").alias("month"), "hosp_name")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).cast("double")
                 .alias("patients_estimate")))


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments and estimated distinct patients per month and hospital (HLL sketches)."""
    return distinct_patients_by_month(ClinicTables(spark, source_dir).appointments)


def plan_gap_quantiles(plans: DataFrame, as_of) -> DataFrame:
    gaps = (plan_history(plans, as_of).where(F.col("prev_due").isNotNull())
            .select("hosp_id", F.datediff("enrollment_date", "prev_due").alias("gap_days")))
    return (gaps.groupBy("hosp_id")
            .agg(F.count(F.lit(1)).alias("plans"),
                 F.percentile_approx("gap_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
            .select("hosp_id", "plans", F.col("q")[0].cast("int").alias("p50_gap"),
                    F.col("q")[1].cast("int").alias("p90_gap")))


def approx_plan_gap_quantiles(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of renewal gaps per hospital (quantile summaries)."""
    t = ClinicTables(spark, source_dir)
    return plan_gap_quantiles(t.plans, t.report_date(as_of))


#: Phones must be reported at 0.1% of rows and never below 0.05%; the cut sits between.
FREQUENT_SHARE = 0.00075


def frequent_phones(leads: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Phones found in at least ``share`` of the lead rows that have a valid phone.

    Counting is one aggregation with map-side combining. The number of rows
    with a valid phone is a scalar computed first, so the cut is a constant
    filter on the per-phone counts.
    """
    phones = leads.select(ten_digit_phone("lead_phone").alias("phone")).where(F.col("phone").isNotNull())
    total = phones.count()
    counts = phones.groupBy("phone").agg(F.count(F.lit(1)).alias("n_phone"))
    return (counts.where(F.col("n_phone") >= F.lit(total * share))
            .select("phone", F.col("n_phone").cast("double").alias("rows_estimate")))


def approx_frequent_lead_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers that recur in at least about 0.1% of lead-sheet rows."""
    return frequent_phones(ClinicTables(spark, source_dir).leads)


def sample_by_hash(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, so the same seed gives
    the same sample however the input is partitioned or ordered.
    """
    unit = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.where(unit < F.lit(fraction))


def sampled_visit_audit(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of appointments, drawn at the same rate in every hospital."""
    appts = ClinicTables(spark, source_dir).appointments.select("_id", "hosp_name")
    return sample_by_hash(appts, "_id", fraction, seed)
