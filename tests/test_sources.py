"""Landing checks column types against the declared schemas before anything is written."""

import os

import pytest

from caresheet.plans import refresh
from caresheet.sources.relational import SLICE_COLUMNS, SchemaMismatch, conform, key_slices
from caresheet.sources.tables import CLINIC_TABLES, SCHEMAS, ClinicTables


def test_conform_orders_columns_and_rejects_wrong_types(spark):
    ok = spark.createDataFrame([(True, 1, "x")], "suggest_rpp boolean, patient_id bigint, extra string")
    assert conform(ok, "patient_prescription").columns == ["patient_id", "suggest_rpp"]
    wrong = spark.createDataFrame([("1", True)], "patient_id string, suggest_rpp boolean")
    with pytest.raises(SchemaMismatch):
        conform(wrong, "patient_prescription")
    missing = spark.createDataFrame([(1,)], "patient_id bigint")
    with pytest.raises(SchemaMismatch):
        conform(missing, "patient_prescription")


def test_snapshot_fails_before_writing_on_a_mistyped_table(spark, sf001, scratch):
    source = os.path.join(scratch, "export")
    os.makedirs(source)
    for name in CLINIC_TABLES:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(source, f"{name}.parquet"))
    # A prescription table whose patient id arrives as text, made up for the test.
    os.remove(os.path.join(source, "patient_prescription.parquet"))
    spark.createDataFrame([("1", True)], "patient_id string, suggest_rpp boolean").write.parquet(
        os.path.join(source, "patient_prescription.parquet"))
    landing = os.path.join(scratch, "landed")
    with pytest.raises(SchemaMismatch):
        refresh.clinic_source_snapshot(spark, source, landing)
    assert not os.path.exists(landing)


def test_declared_schemas_read_the_landed_tables(spark, sf001):
    t = ClinicTables(spark, sf001)
    for name in SCHEMAS:
        assert t[name].schema == SCHEMAS[name]
        t[name].limit(1).collect()


def test_report_date_setting_applies_when_no_date_is_given(spark, sf001):
    from caresheet.sources.tables import REPORT_DATE_SETTING
    t = ClinicTables(spark, sf001)
    assert t.report_date(None) == t.snapshot_date
    spark.conf.set(REPORT_DATE_SETTING, "2025-01-31")
    try:
        assert str(t.report_date(None)) == "2025-01-31"
        assert str(t.report_date("2024-12-31")) == "2024-12-31"
    finally:
        spark.conf.unset(REPORT_DATE_SETTING)
    assert t.report_date(None) == t.snapshot_date


def test_reports_run_on_a_landed_snapshot(spark, sf001, scratch):
    from caresheet.plans.visit_report import visit_report
    from tests.oracle import spark_rows
    landing = os.path.join(scratch, "landed")
    refresh.clinic_source_snapshot(spark, sf001, landing)
    assert spark_rows(visit_report(spark, landing, "2025-06-15")) == spark_rows(visit_report(spark, sf001, "2025-06-15"))


def test_every_row_is_in_one_slice_of_its_table(spark, sf001):
    t = ClinicTables(spark, sf001)
    for name, key in SLICE_COLUMNS.items():
        rows = t[name].select(key)
        rows = rows.union(rows.sparkSession.createDataFrame([(None,)], rows.schema))
        keys = sorted(row[0] for row in rows.collect() if row[0] is not None)
        conditions = key_slices(key, keys[::len(keys) // 5])
        counts = rows.selectExpr(*[f"count_if({condition})" for condition in conditions]).first()
        assert len(conditions) > 5 and sum(counts) == rows.count(), name
    assert key_slices("k", []) == ["1 = 1"]
    assert key_slices("k", ["a'b", "a'b"]) == ["k < 'a''b' OR k IS NULL", "k >= 'a''b'"]
