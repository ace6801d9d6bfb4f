"""Hand-worked month-end accounts; all plans are made up for the test."""

import datetime as dt
from decimal import Decimal

from caresheet.plans.accounts import revenue_earned
from caresheet.sources.tables import SCHEMAS
from tests.builder import d


def accounts(spark, plans, as_of):
    schema = SCHEMAS["patient_rpp_registration"]
    names = ("hosp_name", "enrollment_date", "due_date", "amount")
    rows = [dict(zip(names, (hosp, start and d(start), due and d(due), amount and Decimal(amount)), strict=True)) | {
        "_id": str(i), "patient_id": i} for i, (hosp, start, due, amount) in enumerate(plans)]
    plans = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)
    return {(row["hosp_name"], row["month"].isoformat()[:7]): tuple(map(str, row[2:]))
            for row in revenue_earned(plans, dt.date.fromisoformat(as_of)).collect()}


def test_fees_are_earned_by_the_day(spark):
    got = accounts(spark, [
        ("A", "2024-01-31", "2024-02-01", "0.05"),     # half a cent is rounded away from zero, and evened out later
        ("A", "2024-04-21", "2024-05-20", "300.00"),   # nothing happens in March
        ("B", "2024-01-31", "2024-02-01", "-0.05"),
        (None, "2024-05-01", "2024-05-31", "31.00"), (None, "2024-05-01", "2024-05-31", "31.00"),
        ("A", "2024-06-01", "2024-06-30", "9.00"),     # after the last month
        ("C", "2024-01-02", "2024-01-01", "9.00"), ("C", None, "2024-01-01", "9.00"), ("C", "2024-01-01", None, "9.00"),
        ("C", "2024-01-01", "2024-01-31", None),
    ], "2024-05-02")
    assert got == {
        ("A", "2024-01"): ("0.05", "0.03", "0.02"), ("A", "2024-02"): ("0.00", "0.02", "0.00"),
        ("A", "2024-03"): ("0.00", "0.00", "0.00"), ("A", "2024-04"): ("300.00", "100.00", "200.00"),
        ("A", "2024-05"): ("0.00", "200.00", "0.00"),
        ("B", "2024-01"): ("-0.05", "-0.03", "-0.02"), ("B", "2024-02"): ("0.00", "-0.02", "0.00"),
        ("B", "2024-03"): ("0.00", "0.00", "0.00"), ("B", "2024-04"): ("0.00", "0.00", "0.00"),
        ("B", "2024-05"): ("0.00", "0.00", "0.00"), (None, "2024-05"): ("62.00", "62.00", "0.00")}
    assert accounts(spark, [], "2024-05-02") == {}
