"""Approximate answers stay within their stated error; samples are reproducible."""

import collections
import math
import os

import pyarrow.parquet as pq

from caresheet.plans import approximate
from tests.oracle import duck


def test_distinct_patients_within_error(spark, sf01):
    exact = {(r[0], r[1]): r[2] for r in duck(sf01).execute(
        "SELECT CAST(date_trunc('month', appointment_date) AS DATE), hosp_name, count(DISTINCT patient_id) "
        "FROM patient_appointment WHERE appointment_date IS NOT NULL GROUP BY ALL").fetchall()}
    got = approximate.approx_distinct_patients_by_month(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.month, r.hosp_name)]
        assert (r.patients_estimate == e) if e <= 100 else abs(r.patients_estimate - e) <= 0.05 * e


def test_frequent_phones_against_exact_counts(spark, scratch):
    # Lead phones made up for the test: one phone on 30% of rows, one on 0.2%, the rest unique.
    rows = [("9800000000" if i % 10 < 3 else ("9811111111" if i % 500 == 7 else f"97{i:08d}"),) for i in range(5000)]
    spark.createDataFrame(rows, "lead_phone string").write.parquet(os.path.join(scratch, "leads"))
    got = {r.phone: r.rows_estimate for r in approximate.frequent_phones(
        spark.read.parquet(os.path.join(scratch, "leads"))).collect()}
    assert got == {"9800000000": 1500.0, "9811111111": 10.0}


def test_sample_is_reproducible_and_stratified(spark, sf01):
    a = {r._id for r in approximate.sampled_visit_audit(spark, sf01, 0.05, 3).collect()}
    b = {r._id for r in approximate.sampled_visit_audit(spark, sf01, 0.05, 3).repartition(7).collect()}
    assert a == b
    table = pq.read_table(os.path.join(sf01, "patient_appointment.parquet"), columns=["_id", "hosp_name"]).to_pylist()
    per = collections.Counter(r["hosp_name"] for r in table)
    kept = collections.Counter(r["hosp_name"] for r in table if r["_id"] in a)
    for hosp, n in per.items():
        assert abs(kept[hosp] - n * 0.05) <= 3 * math.sqrt(n * 0.05 * 0.95) + 1
