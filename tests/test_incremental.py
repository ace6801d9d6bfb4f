"""Maintained tables equal a full rebuild after every run, and reruns change nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from caresheet.plans import incremental, visit_report
from caresheet.sources.tables import ClinicTables
from tests.oracle import spark_rows


def _snapshot(src, dst, change=None):
    os.makedirs(dst)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(src, name))
            if change:
                table = change(name, table)
            pq.write_table(table, os.path.join(dst, name))
    return dst


def _changed(name, table):
    """A later snapshot, made up for the test: plans and visits edited, phones changed."""
    if name == "patient_rpp_registration.parquet":
        dates = table.column("enrollment_date").to_pylist()
        for i in range(0, len(dates), 50):
            if dates[i] is not None:
                dates[i] = dates[i] + dt.timedelta(days=3)
        table = table.set_column(table.schema.get_field_index("enrollment_date"), "enrollment_date",
                                 pa.array(dates, pa.date32()))
        return table.slice(0, table.num_rows - 25)
    if name == "patient_appointment.parquet":
        hosp = table.column("hosp_name").to_pylist()
        for i in range(0, len(hosp), 40):
            hosp[i] = "Changed Clinic"
        table = table.set_column(table.schema.get_field_index("hosp_name"), "hosp_name", pa.array(hosp))
        return table.slice(25, table.num_rows - 25)
    if name == "patient_registration.parquet":
        phones = table.column("mobile_number").to_pylist()
        phones[5], phones[9] = "9999912345", None
        return table.set_column(table.schema.get_field_index("mobile_number"), "mobile_number", pa.array(phones))
    return table


def test_a_small_change_touches_few_visits(spark, sf01, scratch):
    """One visit moves to another clinic, in a later snapshot made up for the test."""
    def change(name, table):
        if name == "patient_appointment.parquet":
            at = next(i for i, row in enumerate(table.to_pylist()) if row["_id"] == visit["_id"])
            clinics = table.column("hosp_name").to_pylist()
            clinics[at] = "Changed Clinic"
            return table.set_column(table.schema.get_field_index("hosp_name"), "hosp_name", pa.array(clinics))
        return table

    t = ClinicTables(spark, sf01)
    day = t.snapshot_date
    visit = incremental.visit_candidates(t.appointments, t.registration, t.csr_terms, t.prescriptions, day).where(
        "mobile_number IS NOT NULL").first()
    later = ClinicTables(spark, _snapshot(sf01, os.path.join(scratch, "later"), change))
    table = visit_report.visit_report(spark, sf01)
    changed = incremental.changed_inputs(incremental.visit_inputs(later, day), incremental.visit_inputs(t, day))
    touched = incremental.touched_visits(later, day, table, changed)
    assert [tuple(row) for row in touched.collect()] == [(visit["mobile_number"], visit["opd_date"])]
    assert incremental.visits_of(later, day, touched).count() == 1


def test_visit_table_follows_the_report_date(spark, sf01, scratch):
    for day in ("2025-05-31", "2025-06-15", "2025-03-10"):
        got = incremental.visit_report_incremental(spark, sf01, os.path.join(scratch, "visits"), day)
        assert spark_rows(got) == spark_rows(visit_report.visit_report(spark, sf01, day))


def test_maintained_table_deletes_keys_and_compacts(spark, scratch):
    from pyspark.sql import functions as F
    table = incremental.MaintainedTable(spark, os.path.join(scratch, "t"), ["k"], compact_every=2)

    def run(rows):
        df = spark.createDataFrame(rows, "k string, v int")
        prints = df.groupBy("k").agg(incremental.fingerprint(["v"]).alias(incremental.FINGERPRINT))

        def recompute(changed):
            src = incremental._semi(df, changed, ["k"])
            p = prints.select(F.col("k").alias("_pk"), incremental.FINGERPRINT)
            return src.join(p, F.col("k").eqNullSafe(F.col("_pk"))).drop("_pk")
        return sorted(((r.k or ""), r.v) for r in table.apply(prints, recompute).drop(incremental.FINGERPRINT)
                      .collect())

    assert run([("a", 1), ("b", 1), (None, 1)]) == [("", 1), ("a", 1), ("b", 1)]
    assert run([("a", 2), (None, 1)]) == [("", 1), ("a", 2)]
    assert run([("a", 2), (None, 3), ("c", 1)]) == [("", 3), ("a", 2), ("c", 1)]
    assert run([("a", 2), (None, 3), ("c", 1)]) == [("", 3), ("a", 2), ("c", 1)]
    kinds = [attempt.split("-")[1] for _, attempt in table.log.committed()]
    assert kinds == ["full", "delta", "full"]


def test_fingerprint_notices_values_that_move_and_rows_that_repeat(spark):
    groups = [[("x", None)], [(None, "x")], [("a", "a")] * 2, [("b", "b")] * 2]
    rows = spark.createDataFrame([(i, *row) for i, group in enumerate(groups) for row in group], "g int, a string, b string")
    prints = rows.groupBy("g").agg(incremental.fingerprint(["a", "b"]).alias("p")).select("p").distinct()
    assert prints.count() == len(groups)
